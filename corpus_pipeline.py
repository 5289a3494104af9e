"""From raw documents to token-id records for training.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with their
columns; the last returns what it wrote. ``run`` stores every stage's result in the shared
folder and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import benchmark_matches
from strata.llm.mixing import mix_sources
from strata.llm.near_copies import one_of_each
from strata.llm.quality import fit_quality_model, score_quality
from strata.llm.queries import GOOD_FROM, tokenizer_file
from strata.llm.records import with_corpus_starts, write_token_records
from strata.session import fresh_dir, load_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality_model(docs, load_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_FROM).select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (80% of five-word shingles)."""
    return one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = benchmark_matches(docs, load_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return mix_sources(docs).select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def token_records(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token-id records; return the index with each document's place in the corpus."""
    folder = fresh_dir(spark, "training_records")
    index = write_token_records(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    return with_corpus_starts(index, index).select(
        "doc_id", "start", "n_tokens", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "offset", "length")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID output", token_records),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
