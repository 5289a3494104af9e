"""Search messages by phrase: a stored term index and cosine relevance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import blank_punctuation_and_digits
from strata.operators.text import tokens_and_terms
from strata.plans.text import read_messages
from strata.session import fresh_dir, stored

PHRASES = ["free prize", "late for dinner", "birthday party"]


def term_counts(texts: DataFrame, id_col: str) -> DataFrame:
    """(id, term, n): how often each term stands in each text, after the usual clean-up."""
    terms = tokens_and_terms(texts.select(id_col, blank_punctuation_and_digits("text").alias("text")), "text")
    return terms.select(id_col, F.explode("terms").alias("term")).where(F.col("term") != "").groupBy(id_col, "term").agg(
        F.count(F.lit(1)).alias("n"))


def _rarity(texts: Column | int, holding: Column) -> Column:
    return F.ln((texts + F.lit(1.0)) / (holding + F.lit(1.0)))


def write_term_index(messages: DataFrame, folder: str) -> None:
    """Write what any search needs under ``folder``: each term's rarity, and its weight in every message.

    Weights are stored in order of terms, so a search reads only the files of its own terms."""
    texts = messages.where(F.col("text").isNotNull())
    counts = stored(term_counts(texts, "msg_id"), "term_counts")
    holding = counts.groupBy("term").agg(F.count(F.lit(1)).alias("messages"))
    rarity = holding.select("term", _rarity(F.lit(texts.count()), F.col("messages")).alias("rarity"))
    rarity.write.parquet(f"{folder}/terms")
    texts.agg(F.count(F.lit(1)).alias("messages")).write.parquet(f"{folder}/size")
    weights = counts.join(messages.sparkSession.read.parquet(f"{folder}/terms"), "term").select(
        "term", "msg_id", (F.col("n") * F.col("rarity")).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("msg_id")))
    (weights.withColumn("length", length).repartitionByRange("term", "msg_id").sortWithinPartitions("term")
     .write.parquet(f"{folder}/weights"))


def search(spark: SparkSession, folder: str, phrases: list[str], k: int = 10) -> DataFrame:
    """(phrase, position, msg_id, relevance): the ``k`` most relevant messages for each phrase, from the index alone.

    Relevance is the cosine between the term weights of phrase and message. Only messages that
    share a term of some weight are found."""
    asked = spark.createDataFrame([(p, p) for p in dict.fromkeys(phrases)], "phrase string, text string")
    messages = spark.read.parquet(f"{folder}/size").first()[0]
    wanted = term_counts(asked, "phrase").join(spark.read.parquet(f"{folder}/terms"), "term", "left")
    weight = F.col("n") * F.coalesce("rarity", _rarity(F.lit(messages), F.lit(0)))
    wanted = wanted.select("phrase", "term", weight.alias("asked")).withColumn(
        "asked_length", F.sqrt(F.sum(F.col("asked") * F.col("asked")).over(Window.partitionBy("phrase"))))
    # As many rows as the phrases have terms; as literals they prune the index.
    terms = [r.term for r in wanted.select("term").distinct().collect()]
    weights = spark.read.parquet(f"{folder}/weights").where(F.col("term").isin(terms) & (F.col("weight") > 0))
    cosine = F.sum(F.col("asked") * F.col("weight")) / F.max(F.col("asked_length") * F.col("length"))
    found = weights.join(F.broadcast(wanted), "term").groupBy("phrase", "msg_id").agg(F.round(cosine, 6).alias("relevance"))
    place = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("relevance"), "msg_id"))
    return found.where("relevance > 0").withColumn("position", place).where(F.col("position") <= k).select(
        "phrase", "position", "msg_id", "relevance")


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten messages most relevant to each of three phrases, with their texts."""
    messages, folder = read_messages(spark, tables_dir), fresh_dir(spark, "message_index")
    write_term_index(messages, folder)
    found = stored(search(spark, folder, PHRASES), "search_results")
    ids = [r.msg_id for r in found.select("msg_id").distinct().collect()]
    texts = messages.where(F.col("msg_id").isin(ids)).select("msg_id", "text")
    return found.join(texts, "msg_id").select("phrase", "position", "msg_id", "relevance", "text")
