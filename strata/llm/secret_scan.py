"""Find credentials in texts: fixed patterns, and strings that look random.

Patterns give assignments of passwords and the like, access keys and long hexadecimal
strings. Other long strings are candidates: a window slides over their characters, counts
are updated for the character that enters and the one that leaves, and a string is reported
where the Shannon entropy of some window reaches what its character class has when random.
Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
# Entropy in bits from which a window of 20 characters counts as random, by character class.
LEAST_ENTROPY = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9]+$": 3.8, r"^.+$": 3.9}
# Long strings that are no secrets: words or numbers alone, UUIDs, paths and names made of words.
# Groups repeat without going back (++), so a long string takes no more stack than a short one.
ALLOWED = (r"^[A-Za-z/_=+-]+$", r"^[0-9/_=+-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^[A-Za-z]*(?:[/_-](?:[0-9]{1,4}(?![0-9])|[A-Za-z]*))++$", r"(?i)example|0123456789|abcdefgh")


def pattern_spans(text: Column, pattern: str, kind: int, least_value: int = 0) -> Column:
    """Matches of a pattern, leftmost first and without overlap, as structs (start, kind, end, match).

    Positions count characters. With ``least_value`` matches whose first group is shorter are
    dropped, after they have taken their place in the text.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if least_value else 0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, match: string>>")

    def place(found: Column, step: Column) -> Column:
        start = found["at"] + F.length(step["gap"])
        end = start + F.length(step["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["hit"].alias("match"))
        keeps = F.length(step["value"]) >= max(1, least_value)
        return F.struct(end.alias("at"), F.when(keeps, F.array_append(found["spans"], span))
                        .otherwise(found["spans"]).alias("spans"))

    # The text after the last match is a gap without a hit.
    placed = F.aggregate(F.slice(steps, 1, F.size(hits)), F.struct(F.lit(0).alias("at"), none.alias("spans")),
                         place, lambda found: found["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def highest_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits, of any WINDOW characters in a row of an ASCII string.

    A window's entropy is log(WINDOW) less the mean of n * log(n) over its character counts n. As the
    window slides, only the counts of the character that enters and of the one that leaves change.
    """
    weights = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]
    gains = F.array(*[F.lit(b - a) for a, b in pairwise(weights)])

    def best(codes: Column) -> Column:
        def count(code: Column, start: Column, length: Column) -> Column:
            window = F.slice(codes, start + 1, length)
            return F.size(window) - F.size(F.array_remove(window, code))

        def change(code: Column, i: Column) -> Column:
            first = F.greatest(i - (WINDOW - 1), F.lit(0))
            held = count(code, first, i - first)
            gone = F.get(codes, i - WINDOW)
            left = count(gone, i - WINDOW, F.lit(WINDOW))
            return F.get(gains, held) - F.when(i >= WINDOW, F.get(gains, left - 1)).otherwise(0.0)

        def step(seen: Column, change: Column) -> Column:
            total, at = seen["total"] + change, seen["at"] + 1
            return F.struct(total.alias("total"), at.alias("at"),
                            F.when(at >= WINDOW, F.least(seen["least"], total)).otherwise(seen["least"]).alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("at"), F.lit(WINDOW * math.log2(WINDOW)).alias("least"))
        return F.aggregate(F.transform(codes, change), start, step, lambda seen: F.lit(math.log2(WINDOW)) - seen["least"] / WINDOW)

    # As an element of an array the codes are worked out once, not for every character.
    return F.get(F.transform(F.array(F.transform(F.split(string, ""), F.ascii)), best), F.lit(0))


def looks_random(string: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate is off the allow-list and reaches the entropy of its character class."""
    least = F.coalesce(*[F.when(string.rlike(c), F.lit(bits)) for c, bits in LEAST_ENTROPY.items()])
    free = ~string.rlike("|".join(f"(?:{a})" for a in allowed))
    return F.when(free, highest_entropy(string) >= least).otherwise(False)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(doc, spans) for every row: ``doc`` is the input row, ``spans`` an array of (start, kind, end, match).

    ``kind`` numbers KINDS; spans are sorted by start, then kind. Positions count characters,
    ends are exclusive. Random-looking strings are reported where no pattern matched. Texts
    are scanned whole; null or empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    fixed = F.concat(pattern_spans(F.col("__text"), ASSIGNMENT, 0, least_value=8),
                     pattern_spans(F.col("__text"), ACCESS_KEY, 1), pattern_spans(F.col("__text"), HEX_STRING, 2))
    base, others = F.col("fixed"), pattern_spans(F.col("__text"), CANDIDATE, 3)
    apart = F.filter(others, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (docs.select(F.struct(*docs.columns).alias("doc"), text.alias("__text"))
            .withColumn("fixed", fixed)
            .select("doc", F.array_sort(F.concat(base, F.filter(apart, lambda s: looks_random(s["match"], allowed))))
                    .alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
