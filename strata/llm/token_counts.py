"""Exact token counts of every prefix of a text.

The count of a prefix is the count of the whole pieces in it plus that of the piece it ends in:
a dynamic programme over the pieces of a text, whose own prefixes are counted once and remembered. Only the places where the count changes are stored. They answer how many
tokens a truncated text has and where a text must end to stay within a budget.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import annotate
from strata.llm.pieces import Remembered, group_sizes, marked_pieces, piece_encoder, piece_parts

# Longer than special tokens, so that none reaches from before a window to the end of a text.
WINDOW = 64
# Prefixes of words that a worker remembers.
PREFIXES = 1_500_000


class PrefixCounter:
    """Tokens of every prefix of a text, as unsigned 32-bit integers, one for each character."""

    def __init__(self, path: str) -> None:
        self._encoder = piece_encoder(path)
        self._pieces = Remembered(self._piece_counts)
        self._parts = Remembered(self._part_counts)
        self._forget()

    def _forget(self) -> None:
        # Every known prefix with its tokens and the row of the prefix before it, which is known too.
        self._rows: dict[str, int] = {"": 0}
        self._sizes, self._before = np.zeros(1, np.uint32), np.zeros(1, np.int64)

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all prefixes of all texts in order, and the number of characters of each text."""
        cut = marked_pieces(texts)
        return _running(cut, *self._pieces.joined(cut))

    def _piece_counts(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        parts = piece_parts(pieces)
        return pieces, *_running(parts, *self._parts.joined(parts))

    def _part_counts(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Parts by falling length, so that those with an n-th last character always come first."""
        if len(self._rows) > PREFIXES:
            self._forget()
        long = [part for part in parts if len(part) > WINDOW]
        short = sorted((part for part in parts if len(part) <= WINDOW), key=len, reverse=True)
        self._learn(short)
        sizes = np.fromiter(map(len, short), np.int64, len(short))
        counts = np.zeros(int(sizes.sum()), np.uint32)
        at, rows = np.cumsum(sizes) - 1, np.fromiter(map(self._rows.__getitem__, short), np.int64, len(short))
        for back in range(int(sizes.max(initial=0))):
            left = int(np.count_nonzero(sizes > back))
            rows = rows[:left]
            counts[at[:left] - back] = self._sizes[rows]
            rows = self._before[rows]
        others = [np.array(self._long(part), np.uint32) for part in long]
        return short + long, np.concatenate([counts, *others]), np.concatenate([sizes, [*map(len, long)]]).astype(np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Count the tokens of every new prefix of the parts."""
        rows, new, before = self._rows, [], []
        for part in parts:
            while part not in rows:
                rows[part] = len(rows)
                new.append(part)
                part = part[:-1]
                before.append(rows.get(part, len(rows)))
        self._sizes = np.concatenate([self._sizes, self._encoder.sizes(new).astype(np.uint32)])
        self._before = np.concatenate([self._before, np.array(before, np.int64)])

    def _long(self, text: str) -> list[int]:
        """Tokens of every prefix of a long text, each encoded from a token shortly before its end.

        Pair merges that agree with an earlier encoding on that token agree on all before it;
        a prefix that does not is encoded from the start.
        """
        counts, at, before, opening = [], 0, 0, None
        for low in range(0, len(text), WINDOW):
            ends = range(low + 1, min(low + WINDOW, len(text)) + 1)
            agrees = True
            for end, found in zip(ends, self._encoder.encodings([text[at:end] for end in ends]), strict=True):
                agrees = opening is None or found.ids[:1] == [opening]
                counts.append(before + len(found) if agrees else len(self._encoder.encodings([text[:end]])[0]))
            if not agrees:
                continue
            whole = self._encoder.encoding(text[at : ends[-1]])
            spans, ids, limit = whole.offsets, whole.ids, ends[-1] - at - WINDOW
            if limit > 0 and (not spans or spans[-1][1] <= limit):
                # Only white space without tokens follows.
                at, before, opening = at + limit, before + len(ids), None
                continue
            for i in range(len(ids) - 1, 0, -1):
                if spans[i - 1][1] <= spans[i][0] <= limit:
                    at, before, opening = at + spans[i][0], before + i, ids[i]
                    break
        return counts


def _running(groups: list[list[str]], counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the strings of each group as those of one text, and the number of characters of each group."""
    strings = np.fromiter(map(len, groups), np.int64, len(groups))
    ends, lasts = np.cumsum(sizes), np.cumsum(strings)
    totals = np.zeros(len(sizes), np.int64)
    totals[sizes > 0] = counts[ends[sizes > 0] - 1]
    before = np.cumsum(totals) - totals
    before -= np.repeat(before[lasts - strings], strings)
    return counts + np.repeat(before.astype(np.uint32), sizes), group_sizes(groups, sizes)


@lru_cache(maxsize=2)
def _prefix_counter(path: str) -> PrefixCounter:
    """One counter for each worker process, so that pieces stay known between tasks."""
    return PrefixCounter(path)


def _prefix_counts(tokenizer_file: str):
    counter = _prefix_counter(tokenizer_file)

    def count(texts: pa.Array) -> pa.Array:
        counts, sizes = counter.counts([t or "" for t in texts.to_pylist()])
        ends = np.cumsum(sizes)
        filled = sizes > 0
        # A prefix is stored where the count changes or the text ends.
        changes = np.diff(counts, prepend=np.uint32(0)) != 0
        starts = (ends - sizes)[filled]
        changes[starts] = counts[starts] != 0
        changes[ends[filled] - 1] = True
        at = np.flatnonzero(changes)
        bounds = np.searchsorted(at, ends)
        chars = at + 1 - np.repeat(ends - sizes, np.diff(bounds, prepend=0))
        # An empty text has one prefix, itself.
        chars, tokens = (np.insert(x, bounds[~filled], 0) for x in (chars, counts[at]))
        offsets = pa.array(np.concatenate([[0], bounds + np.cumsum(~filled)]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (chars, tokens)], names=["chars", "tokens"])

    return count


def prefix_token_counts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """(doc, prefixes) for every row, with ``doc`` a struct of the kept columns.

    From ``prefixes.chars[i]`` characters on, up to the next entry, prefixes have exactly
    ``prefixes.tokens[i]`` tokens, as the tokenizers library gives them without added special
    tokens; shorter ones than the first entry have none. The last entry is the whole text. Special strings inside a
    text count as that library's default has them. A null text is read as empty: one prefix
    of no characters and no tokens. Texts are never cut short.
    """
    found = annotate(docs, text_col, lambda: _prefix_counts(tokenizer_file),
                     "struct<chars: array<int>, tokens: array<int>>", keep)
    return found.withColumnRenamed("result", "prefixes")


def token_total(prefixes: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefixes["tokens"], -1).cast("long")


def tokens_within(prefixes: Column, chars: Column) -> Column:
    """Tokens of the text cut after so many characters."""
    fits = F.size(F.filter(prefixes["chars"], lambda x: x <= chars))
    return F.when(fits > 0, F.get(prefixes["tokens"], fits - 1)).otherwise(0)


def chars_within_budget(prefixes: Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so the last entry within the budget counts.
    """
    last = F.coalesce(F.array_max(F.transform(prefixes["tokens"], lambda x, i: F.when(x <= budget, i))), F.lit(-1))
    return F.coalesce(F.get(prefixes["chars"], last + 1) - 1, F.element_at(prefixes["chars"], -1))
