"""Text expressions: clean-up, splitting, tokens and titles.

These are built from Spark SQL string, regex and higher-order array
functions, so they run in the JVM over whole columns rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters blanked by message clean-up: _ ( ) : ; , . ! ? - and ASCII digits.
CLEANUP_CHARACTERS_PATTERN = r"[_():;,.!?\-0-9]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_punctuation_and_digits(text: str | Column) -> Column:
    """Replace each listed punctuation mark and ASCII digit by a space, then
    collapse runs of two or more spaces into one. Nothing is trimmed; tabs,
    newlines, other symbols and non-ASCII digits are untouched."""
    blanked = F.regexp_replace(_col(text), CLEANUP_CHARACTERS_PATTERN, " ")
    return F.regexp_replace(blanked, " {2,}", " ")


def split_keep_empty(text: str | Column, separator_regex: str = " ") -> Column:
    """Split at every separator match keeping every empty piece.

    An empty string gives one empty piece; two adjacent separators give an
    empty piece between them.
    """
    return F.split(_col(text), separator_regex, -1)


def lower_words(text: str | Column) -> Column:
    """Lower-case and split at each single whitespace character.

    Leading and inner empty words are kept and trailing ones dropped, so white
    space alone gives no words. An empty text holds nothing to split: it is one
    empty word. NULL text gives NULL.
    """
    trimmed = F.rtrim(F.lower(_col(text)), F.lit(" \t\n\x0b\f\r"))
    blank = (trimmed == "") & (_col(text) != "")
    return F.when(blank, F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s", -1))


def first_title(name: str | Column) -> Column:
    """First run of ASCII letters immediately followed by a full stop, without
    the stop; the empty string when there is none; NULL stays NULL."""
    return F.regexp_extract(_col(name), r"([A-Za-z]+)\.", 1)


def recode_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others pass unchanged.

    Mappings apply once and do not chain.
    """
    if not mapping:
        return _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(lookup, _col(c)), _col(c))
