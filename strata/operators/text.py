"""Word counts, tokens, hashed term counts and TF-IDF weights as DataFrames."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import lower_words, split_keep_empty

# Serialized layout of MLlib's vector type, used to read sparse entries back.


def english_stop_words() -> list[str]:
    """The engine's default English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def word_counts(df: DataFrame, text_col: str, separator_regex: str = " ") -> DataFrame:
    """(word, occurrences) over all rows, splitting at each separator match and
    keeping empty pieces. Tokens keep case and punctuation. Counting is a
    grouped aggregate with map-side combining, so frequent words (or the empty
    token) do not create a hot partition."""
    tokens = df.select(F.explode(split_keep_empty(F.col(text_col), separator_regex)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def tokens_and_terms(df: DataFrame, text_col: str, stop_words: list[str] | None = None) -> DataFrame:
    """Add ``words`` (lower-cased, split at each whitespace character, trailing
    empties dropped) and ``terms`` (words without stop words, compared
    case-insensitively; order and repeats kept). NULL text gives NULL words
    and terms.

    Stop words are removed by ``StopWordsRemover``, whose hash-set lookup is
    cheaper per word than scanning the list in a SQL expression."""
    stops = english_stop_words() if stop_words is None else stop_words
    with_words = df.withColumn("words", lower_words(F.col(text_col)))
    guarded = with_words.withColumn("__w", F.coalesce(F.col("words"), F.array().cast("array<string>")))
    removed = StopWordsRemover(inputCol="__w", outputCol="__t", stopWords=stops, caseSensitive=False).transform(guarded)
    terms = F.when(F.col("words").isNotNull(), F.col("__t"))
    return removed.withColumn("terms", terms).drop("__w", "__t")


def hashed_term_counts(
    df: DataFrame, id_col: str, terms_col: str, num_features: int = 1024, binary: bool = False
) -> DataFrame:
    """(id, bucket, tf): per row, the number of its terms hashing to each bucket
    (MurmurHash3 x86 32-bit, seed 42, of the UTF-8 bytes, non-negative modulo
    ``num_features``), only buckets with a term. ``binary`` records presence.

    Hashing runs in the JVM through ``HashingTF``; the sparse entries are read
    straight from the vector's fields, so no dense array is built.
    """
    hashed = HashingTF(
        inputCol=terms_col, outputCol="__tf", numFeatures=num_features, binary=binary
    ).transform(df.select(id_col, terms_col).where(F.col(terms_col).isNotNull()))
    return hashed.select(id_col, F.unwrap_udt("__tf").alias("__v")).select(
        id_col, F.inline(F.arrays_zip(
            F.col("__v.indices").alias("bucket"), F.col("__v.values").alias("tf")
        ))
    )


def tfidf_weights(tf: DataFrame, id_col: str, documents: DataFrame) -> DataFrame:
    """Add ``tfidf = tf * ln((N + 1) / (df + 1))`` to (id, bucket, tf) rows.

    N is the number of ``documents`` rows (a scalar subquery); df, the number
    of documents with the bucket, is a grouped count. It has at most one row
    for each of the ``num_features`` buckets, so it is broadcast and the term
    counts are never shuffled on their uneven buckets.
    """
    n_docs = documents.agg(F.count(F.lit(1))).scalar()
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("__df"))
    weighted = tf.join(F.broadcast(doc_freq), on="bucket", how="inner")
    idf = F.ln((n_docs + F.lit(1)).cast("double") / (F.col("__df") + F.lit(1)).cast("double"))
    return weighted.select(id_col, "bucket", "tf", (F.col("tf") * idf).alias("tfidf"))
