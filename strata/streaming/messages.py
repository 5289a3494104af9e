"""Score text messages for spam as they arrive, with a saved filter."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.ml.evaluation import positive_score
from strata.ml.spam import saved_spam_filter
from strata.session import fresh_dir, table_path

MESSAGE_SCHEMA = "msg_id long, text string"
SCORE_SCHEMA = "msg_id long, probability double, prediction double"


def score_messages(stream: DataFrame, model_path: str, table: str, checkpoint: str) -> StreamingQuery:
    """Append (msg_id, probability, prediction) of every message with text to the Parquet table ``table``.

    Scoring keeps no state. The sink's commit log and the checkpoint let a restarted query
    score each message exactly once."""
    scored = PipelineModel.load(model_path).transform(stream.where(F.col("text").isNotNull()))
    out = scored.select("msg_id", positive_score("probability").alias("probability"), "prediction")
    return (out.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def spam_stream_scoring(spark: SparkSession, tables_dir: str, filter_path: str | None = None) -> DataFrame:
    """Spam scores of the messages that the filter was not fitted on (msg_id % 5 = 4), read as a stream.

    The saved filter at ``filter_path`` is loaded, by default the one last saved for these messages."""
    folder = fresh_dir(spark, "spam_stream")
    filter_path = filter_path or saved_spam_filter(spark, tables_dir)
    # As a pattern, the path may name a single file; a plain one has to be a folder.
    arriving = spark.readStream.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "{messages}"))
    score_messages(arriving.where("msg_id % 5 = 4"), filter_path, f"{folder}/scores",
                   f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{folder}/scores")
