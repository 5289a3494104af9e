"""Encode texts by pair merges without replaying the merges, and decode the ids again.

Every prefix of a word has one last token in its encoding. An automaton names the tokens that a
prefix ends in; the right one is the token that no merge would have broken up at its border with
the last token of the prefix before it. One walk over a word stores that token for every prefix,
and following the tokens back from the end gives the ids. The time is proportional to the length
of a word, however long it is.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import annotate
from strata.llm.pieces import space_pieces

# A letter that ends a word is a symbol of its own where the vocabulary marks word ends.
WORD_END = 0x1000
NEVER = 1 << 62
DECODED_TOKENS = 1 << 18
# How many pieces, words and neighbouring tokens a worker remembers.
PIECES, WORDS, PAIRS = 250_000, 50_000, 300_000


class PairMergeEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers, for one vocabulary file.

    The file's own rules normalise a text and split it into words.
    """

    def __init__(self, path: str) -> None:
        import ahocorasick
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only pair-merge vocabularies without word prefixes or byte fallback are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in settings["added_tokens"]):
            raise ValueError("added tokens must match as they stand")
        self._tokenizer = Tokenizer.from_file(path)
        self._suffix = model.get("end_of_word_suffix") or ""
        self._special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special_strings = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        ids = model["vocab"]
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[a], ids[b]), ids[a + b]
            if any(self._parts.get(part, (0, 0, -1))[2] >= rank for part in pair) or whole in self._parts:
                raise ValueError("merges must build each token once, from earlier ones")
            self._ranks[pair] = rank
            self._parts[whole] = (*pair, rank)
        self._sizes: dict[int, int] = {}
        self._letters: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        whole: set[int] = set()
        for token, number in sorted(ids.items(), key=lambda item: self._parts.get(item[1], (0, 0, -1))[2]):
            a, b, rank = self._parts.get(number, (None, None, -1))
            # Some tokens never come out of the merges, since others break them up first.
            if rank >= 0 and not (a in whole and b in whole and not self._breaks(a, b, rank)):
                continue
            whole.add(number)
            symbols = self._symbols(token)
            self._sizes[number] = len(symbols)
            if len(symbols) > 1:
                self._automaton.add_word(symbols, (len(symbols), number))
            else:
                self._letters[symbols] = number
        self._automaton.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        # How a word shows the space before it.
        self._opening = self._words(self._normal(" a"))[-1][0][:-1]
        self._remembered = lru_cache(maxsize=WORDS)(self.word_ids)

    def _symbols(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix) and token != self._suffix:
            body = token[: -len(self._suffix)]
            return body[:-1] + chr(ord(body[-1]) + WORD_END)
        return token

    def _edge(self, token: int, until: int, side: int) -> Iterator[tuple[int, int]]:
        """The parts that a token shows at one side while it is built, each with the merge that ends it."""
        while True:
            yield token, until
            if token not in self._parts:
                return
            until, token = self._parts[token][2], self._parts[token][side]

    def _breaks(self, left: int, right: int, until: int) -> bool:
        """Whether some merge before ``until`` joins parts of two neighbouring tokens.

        Of equal merges the leftmost goes first.
        """
        facing = list(self._edge(right, until, 0))
        for a, a_until in self._edge(left, until, 1):
            for b, b_until in facing:
                rank = self._ranks.get((a, b), NEVER)
                if rank < a_until and rank <= b_until and rank < NEVER:
                    return True
        return False

    def word_ids(self, word: str) -> bytes:
        """Ids of one word, given in the vocabulary's letters."""
        if self._suffix:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        # Where no longer token fits, a prefix ends in a token of one letter.
        last = [*map(self._letters.__getitem__, word)]
        found_at = -1
        fits, sizes = self._fits, self._sizes
        if len(fits) > PAIRS:
            fits.clear()
        for end, (size, token) in self._automaton.iter(word):
            if end == found_at:
                continue  # only one token fits
            if size <= end:
                pair = last[end - size] << 32 | token
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = not self._breaks(last[end - size], token, NEVER)
                if not good:
                    continue
            last[end], found_at = token, end
        found, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            found.append(token)
            at -= sizes[token]
        return array("I", reversed(found)).tobytes()

    def _words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """Words of a text in the vocabulary's letters, with their places in the normalised text."""
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def _normal(self, text: str) -> str:
        return self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text

    def _piece(self, piece: str) -> bytes:
        ids = []
        for i, part in enumerate(self._special_strings.split(piece) if self._special else [piece]):
            if i % 2:
                ids.append(array("I", [self._special[part]]).tobytes())
            elif part:
                ids += [self._word(word) for word, _ in self._words(self._normal(part))]
        return b"".join(ids)

    def _letter_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces of ASCII letters, each after a space: a single word, whatever the vocabulary."""
        return [self.word_ids(self._opening + word) for word in self._normal(" ".join(pieces)).split(" ")]

    def _word(self, word: str) -> bytes:
        """Ids of a word, which may be known as a piece of its own."""
        piece = word.removeprefix(self._opening)
        known = self._known.get(piece) if piece.isascii() and len(piece) + len(self._opening) == len(word) else None
        return self._remembered(word) if known is None else known

    def _joined_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without white space, each after a space, split into words all at once."""
        text = " " + " ".join(pieces)
        normal = self._normal(text)
        if normal.count(" ") != len(pieces) or (self._special and self._special_strings.search(text)):
            # Some piece is special or brings white space of its own: halves close in on it.
            half = len(pieces) // 2
            return [*self._joined_pieces(pieces[:half]), *self._joined_pieces(pieces[half:])] if half else [self._piece(text)]
        ends = [*(found.start() for found in re.finditer(" ", normal)), len(normal)][1:]
        ids: list[list[bytes]] = [[] for _ in pieces]
        at = 0
        for word, (start, _) in self._words(normal):
            while start >= ends[at]:
                at += 1
            ids[at].append(self._word(word))
        return [b"".join(found) for found in ids]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts. Pieces between single spaces are encoded once and remembered."""
        cut = space_pieces(texts)
        used = set(chain.from_iterable(parts[1:] for parts in cut))
        if len(self._known) + len(used) > PIECES:
            self._known, self._earlier = {}, self._known
        wanted = used.difference(self._known)
        # What was used lately moves on; the rest is forgotten when this generation is full.
        again = wanted.intersection(self._earlier)
        self._known.update((piece, self._earlier[piece]) for piece in again)
        wanted -= again
        letters = [p for p in wanted if p.isalpha() and p.isascii()]
        plain = [p for p in wanted.difference(letters) if p.split() == [p]]
        for found, encode in ((letters, self._letter_pieces), (plain, self._joined_pieces)):
            for some in batched(found, 500):
                self._known.update(zip(some, encode(list(some)), strict=True))
        self._known.update((p, self._piece(" " + p)) for p in wanted.difference(letters, plain))
        known = self._known.__getitem__
        return [b"".join((self._piece(parts[0]), *map(known, parts[1:]))) for parts in cut]


@lru_cache(maxsize=2)
def pair_merge_encoder(path: str) -> PairMergeEncoder:
    """One encoder for each worker process, so that pieces stay known between tasks."""
    return PairMergeEncoder(path)


@lru_cache(maxsize=2)
def _id_decoder(path: str) -> Callable[[pa.ListArray], pa.Array]:
    """Gives the texts of lists of ids, by the vocabulary file's own rule; without one, tokens are joined by spaces."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    names = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])

    def decode(ids: pa.ListArray) -> pa.Array:
        flat, ends = ids.flatten(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        known = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(names))), False)
        if not pc.all(known).as_py():
            ends = np.concatenate([[0], np.cumsum(known.to_numpy(zero_copy_only=False))])[ends]
            flat = flat.filter(known)
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(flat))
        if tokenizer.decoder:
            return pa.array([tokenizer.decoder.decode(row) for row in tokens.to_pylist()], pa.string())
        return pc.binary_join(tokens, " ")

    return decode


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """(doc, ids) for every row, with ``doc`` a struct of the kept columns and ``ids`` an array of ints.

    Ids are those of the tokenizers library without added special tokens; special strings inside
    a text become their own ids, as that library's default has it. Null and empty texts have no
    ids. Texts are encoded whole.
    """
    def make():
        encoder = pair_merge_encoder(tokenizer_file)

        def encode(texts: pa.Array) -> pa.Array:
            found = encoder.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, found)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

        return encode

    return annotate(docs, text_col, make, "array<int>", keep).withColumnRenamed("result", "ids")


def decode_ids(rows: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """(doc, text) for every row: ``doc`` is the whole input row, ``text`` what its ids stand for.

    Special tokens stay in the text. A null or empty array gives an empty text; an id outside the vocabulary, or null, adds nothing.
    """
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc"),
                       F.coalesce(F.col(f"`{ids_col}`").cast("array<int>"), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _id_decoder(tokenizer_file)
        for batch in batches:
            ids = batch.column(1)
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            # Rows are decoded in runs of about DECODED_TOKENS, or one longer row.
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // DECODED_TOKENS)) + 1).tolist(), len(batch)]
            for a, b in pairwise(cuts):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), decode(ids.slice(a, b - a))], names=["doc", "text"])

    return held.mapInArrow(run, f"doc {held.schema['doc'].dataType.simpleString()}, text string")
