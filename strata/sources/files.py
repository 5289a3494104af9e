"""File sources and sinks: CSV, JSON Lines, text and Parquet.

Readers take a declared schema wherever one is known, so no inference pass
runs over the data; inference is opt-in. Writers fail on an existing target
unless overwriting is asked for.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Declared layout of the flights table as delivered in files.
FLIGHTS_SCHEMA = (
    "mon INT, dom INT, dow INT, carrier STRING, flight INT, org STRING, "
    "mile INT, depart DOUBLE, duration INT, delay INT"
)

# CSV dialect used for round trips: RFC 4180 quoting (quotes doubled), no
# trimming, NULL as an unquoted empty field and the empty string as "".
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: the parser hands back ``nullValue`` for an unquoted empty field and
# "" for a quoted one. A NUL-character null token keeps the two apart, so an
# empty field reads as NULL and "" as the empty string.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV. With ``schema`` no inference pass runs, and a value that
    does not parse or a surplus field fails the read instead of turning into
    NULL or vanishing. Without one, every column is a string unless ``infer``
    asks for a typing pass."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", header).option("sep", sep)
    reader = reader.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", overwrite: bool = False) -> None:
    """Write CSV that :func:`read_csv` reads back unchanged (quotes, separators
    and line breaks inside values are quoted)."""
    (df.write.options(**CSV_WRITE_OPTIONS).option("header", header).option("sep", sep)
     .mode(_mode(overwrite)).csv(path))


def csv_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType | str,
    sep: str = ",",
    multiline: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Convert headed CSV to Parquet under a declared schema and check that the
    written table holds as many rows as the source. Returns the written table."""
    src = read_csv(spark, source, schema=schema, sep=sep, multiline=multiline)
    src.write.mode(_mode(overwrite)).parquet(target)
    out = spark.read.parquet(target)
    n_src, n_out = src.count(), out.count()
    if n_src != n_out:
        raise RuntimeError(f"row count changed in conversion: {n_src} read, {n_out} written")
    log.info("converted %s rows from %s to %s", n_out, source, target)
    return out


def csv_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headed CSV into the new ``folder`` and read it back with
    the header and no typing: every column comes back as text.

    Large files are read in splits, unless some value holds a line break: then
    each file has to be read as a whole."""
    write_csv(df, folder)
    texts = [F.col(f"`{name}`").rlike("[\r\n]") for name, kind in df.dtypes if kind == "string"]
    broken = bool(texts) and not df.where(reduce(or_, texts)).isEmpty()
    back = read_csv(df.sparkSession, folder, multiline=broken)
    log.info("csv round trip: %s rows written, %s read back", df.count(), back.count())
    return back


def export_delimited_lines(df: DataFrame, folder: str, sep: str = ",", null_token: str = "") -> DataFrame:
    """Write each row as one line of its values joined by ``sep`` (no header,
    no quoting), NULL written as ``null_token``; returns the lines read back.

    Doubles print as the shortest decimal that reads back to the same value.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_token)) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(folder)
    return df.sparkSession.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line-feed-terminated line, blank lines included, the line
    feed removed; carriage returns, tabs and spaces are kept."""
    return spark.read.option("lineSep", "\n").text(path)


@dataclass
class IngestResult:
    table: DataFrame
    rows_written: int
    rows_quarantined: int


def ingest_json_lines(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    schema: StructType | str,
    overwrite: bool = False,
) -> IngestResult:
    """Load JSON Lines under a declared schema into Parquet, setting malformed
    lines aside unchanged.

    Lines are read as text and parsed with ``from_json`` in permissive mode,
    so the raw line stays at hand for the quarantine; a line that does not
    hold exactly one JSON object (blank lines, trailing text or a second
    object included) goes to ``quarantine`` as
    text. Field names match exactly; missing fields are NULL and unknown ones
    ignored. The parsed lines are stored compressed in the shared folder, so each
    line is parsed once although it feeds two outputs; only malformed lines
    keep their text there.
    """
    from strata.session import stored

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    probe = StructType(schema.fields + StructType.fromDDL("__corrupt STRING").fields)
    lines = spark.read.option("lineSep", "\n").text(source)
    parsed = lines.select(
        "value",
        F.from_json("value", probe, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__corrupt"}).alias("r"),
    )
    # ``from_json`` reads the first value of a line only. Wrapped in an object, a
    # line with anything after that value no longer parses to the one key.
    wrapped = F.concat(F.lit('{"r":'), F.col("value"), F.lit("}"))
    # A surplus brace could close that object early; in an array nothing may follow the value either.
    single = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]"))) == 1
    whole = F.coalesce((F.json_object_keys(wrapped) == F.array(F.lit("r"))) & single, F.lit(False))
    bad = F.col("r").isNull() | F.col("r.__corrupt").isNotNull() | ~whole
    parsed = stored(parsed.select("r", bad.alias("__bad"), F.when(bad, F.col("value")).alias("value")), "parsed_lines")
    good = parsed.where(~F.col("__bad")).select(*[F.col(f"r.`{f.name}`").alias(f.name) for f in schema.fields])
    good.write.mode(_mode(overwrite)).parquet(target)
    parsed.where(F.col("__bad")).select("value").write.mode(_mode(overwrite)).text(quarantine)
    table = spark.read.parquet(target)
    n_ok, n_bad = table.count(), spark.read.option("lineSep", "\n").text(quarantine).count()
    log.info("ingested %s rows into %s, quarantined %s lines", n_ok, target, n_bad)
    return IngestResult(table, n_ok, n_bad)


def compact(df: DataFrame, target: str, files: int) -> tuple[int, int, DataFrame]:
    """Rewrite ``df`` into at most ``files`` Parquet files.

    A round-robin repartition keeps the read fully parallel and the output
    files even. Returns (partitions before, files written, table read back).
    """
    before = df.rdd.getNumPartitions()
    df.repartition(files).write.mode("errorifexists").parquet(target)
    out = df.sparkSession.read.parquet(target)
    after = len(out.inputFiles())
    log.info("compacted %s partitions into %s files at %s", before, after, target)
    return before, after, out


def collect_capped(df: DataFrame, cap: int, order: list[str] | None = None) -> list:
    """Deliver a small, already reduced result as local rows.

    At most ``cap + 1`` rows ever leave the cluster: if there are more than
    ``cap`` the call fails instead of returning a partial answer.
    """
    rows = df.limit(cap + 1).collect()
    if len(rows) > cap:
        raise ValueError(f"result has more than {cap} rows; refusing to deliver it")
    if order:
        rows.sort(key=lambda r: tuple(r[c] for c in order))
    return rows
