"""Jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.archive import derived_records, page_responses
from strata.llm.contamination import benchmark_matches
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.mixing import mix_sources
from strata.llm.near_copies import Similarity, near_copy_components
from strata.llm.pair_merges import decode_ids, encode_texts
from strata.llm.quality import fit_quality_model, score_quality
from strata.llm.records import read_token_records, with_corpus_starts, write_token_records
from strata.llm.secret_scan import KINDS, find_secrets, span_list
from strata.llm.spelling import spelling_forms
from strata.llm.token_counts import prefix_token_counts, token_total
from strata.llm.whitening import fit_whitening, in_steps, usable, whiten
from strata.session import fresh_dir, load_table

GOOD_FROM = 0.3
TOKEN_LIMIT = 2048
LETTERS = "A-Za-z\u00C0-\u00FF"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def held_out() -> Column:
    """One document in five, by a checksum of its id, never teaches a model; nor does one without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies at 85% of four-word shingles: each document with the smallest doc_id linked to it."""
    found = near_copy_components(load_table(spark, tables_dir, "documents"), like=Similarity(4, 85, 100))
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix at weights 1, 2, 3 takes from each document, beside its source's target."""
    mixed = mix_sources(load_table(spark, tables_dir, "documents"), (1, 2, 3))
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from 0 to 1, by a model of the labelled documents that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, load_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model, keep=["doc_id"]).select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    docs = load_table(spark, tables_dir, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = prefix_token_counts(docs, tokenizer_file("word_bpe_49k.json"), keep=["doc_id", "n_bytes"])
    return counted.select("doc.*", token_total(F.col("prefixes")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_id_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id records, read the files back and describe what they hold."""
    folder = fresh_dir(spark, "token_records")
    index = write_token_records(load_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    read = read_token_records(index, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_corpus_starts(read, index).select("doc_id", "start", "n_tokens", "ids_crc32")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each item found."""
    found = benchmark_matches(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"),
                              keep=["doc_id"])
    return found.select("doc.doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest of those that fixed patterns find."""
    found = find_secrets(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["kind"] < 3)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:3])]
    return found.select("doc.doc_id", *counts, F.sha2(span_list(fixed), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def page_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text records of every saved page."""
    return derived_records(page_responses(load_table(spark, tables_dir, "pages")))


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = load_table(spark, tables_dir, "documents")
    return drop_recurring_lines(docs, keep=["doc_id"]).select("doc.doc_id", "text", "n_lines", "n_dropped")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of at least seven letters in all documents, each with the frequent spelling it is one letter from.

    One run of letters in 31, chosen by a checksum of document and run, is read with a letter
    missing: misspellings whose right form is known.
    """
    runs = load_table(spark, tables_dir, "documents").select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{7,}}"), F.lit(0))).alias("run"))
    runs = runs.select(F.translate("run", CAPITALS, SMALL).alias("run"), "doc_id")
    chosen = runs.withColumn("sum", F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run")))
    at = (F.col("sum") % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = chosen.select(F.when(F.col("sum") % 31 == 0, cut).otherwise(F.col("run")).alias("word"))
    counted = words.where(F.length("word") >= 7).groupBy("word").agg(F.count("*").alias("n")).where("n >= 2")
    return spelling_forms(counted).select("word", "form", "root", "n", "n_near", "form_n")


def pair_merge_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    path = tokenizer_file("word_bpe_49k.json")
    ids = encode_texts(load_table(spark, tables_dir, "documents"), path, keep=["doc_id"])
    return decode_ids(ids, path).select(
        "doc.doc.doc_id", F.size("doc.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("doc.ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four strongest whitened components, with exact distances from the mean.

    A distance beyond 64 bits is null.
    """
    rows = load_table(spark, tables_dir, "embeddings")
    vectors = rows.where(usable(F.col("embedding"))).select("vec_id", in_steps(F.col("embedding")).alias("x"))
    model = fit_whitening(vectors, "x", components=4)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    found = whiten(vectors, model, "x").select("doc.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error"))
