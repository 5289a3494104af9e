"""Training-data operators against brute-force versions, exact round trips and held-out accuracy.

All texts, ids and credentials here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from math import log2
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.archive import derived_records, outlinks, page_responses, plain_text, write_warc_files
from strata.llm.components import connected_components
from strata.llm.contamination import benchmark_matches
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.mixing import mix_sources
from strata.llm.near_copies import Similarity, block_links, near_copy_components, one_of_each
from strata.llm.pieces import PieceEncoder
from strata.llm.quality import fit_quality_model, score_quality
from strata.llm.records import frames, read_token_records, unframed, with_corpus_starts, write_token_records
from strata.llm.secret_scan import find_secrets, highest_entropy, span_list
from strata.llm.token_counts import chars_within_budget, prefix_token_counts, token_total, tokens_within
from strata.session import fresh_dir

# "doc", "result" and "id" clash with names that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string, result int, id long"
WORD = r"[^\x20\x09-\x0D]+"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def odd_texts():
    rng = random.Random(4)
    base = words(rng, 60)
    near = base.split()
    near[30] = "changed"
    return [base, base, " ".join(near), base.upper(), words(rng, 50), "", None, "  \n\t ", "one two", "one  two",
            words(rng, 40_000), "café   \U0001f600 x", "a\n\nb \n c  d"]


def table(spark, texts, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, None, f"s{k % 3}" if k % 4 else None, None, "x", 1, 5)
                                  for k, (i, t) in enumerate(zip(ids, texts, strict=True))], DOCS)


def shingles(text, n):
    found = re.findall(WORD, (text or "").lower())
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(9)
    base = words(rng, 80).split()
    family = []
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randrange(5)):
            own[rng.randrange(80)] = words(rng, 1)
        family.append(" ".join(own))
    texts = odd_texts() + family
    sets = [shingles(t, 4) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = min(least[i], least[j])
    found = near_copy_components(table(spark, texts), like=Similarity(4, 85, 100)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least, strict=True))]


@pytest.mark.parametrize("two_sided", [False, True])
def test_a_block_of_long_texts_needs_little_memory_beside_its_sets(two_sided):
    rng = np.random.default_rng(5)
    own = [np.sort(rng.integers(0, 2**64, 6000, dtype=np.uint64)) for _ in range(100)]
    near = [np.sort(np.concatenate([s[300:], rng.integers(0, 2**64, 300, dtype=np.uint64)])) for s in own]
    sides = np.repeat([1, 2] if two_sided else [0, 0], 100)
    tracemalloc.start()
    try:
        links = block_links(np.arange(200), sides, own + near, Similarity())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(links) == [(i, i + 100) for i in range(100)]
    assert peak < 3 * 200 * 6000 * 8


def test_one_of_each_keeps_a_single_repeated_row(spark):
    texts, ids = ["a b c d e f", "a b c d e f", "a b c d e f", "", None], [3, 3, None, 4, 5]
    kept = one_of_each(table(spark, texts, ids))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_benchmark_items_are_found_in_texts_of_any_length(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in (6, 15, 33, 90)] + ["", None, "one two"]
    long = words(rng, 30_000).split()
    texts = odd_texts() + [" ".join([*long[:k], items[i].upper(), *long[k:]]) for i, k in enumerate((0, 7, 15_000, 30_000))]
    expected = {(i, j) for i, t in enumerate(texts) for j, q in enumerate(items)
                if shingles(q, 5) and len(shingles(t, 5) & shingles(q, 5)) >= 0.8 * len(shingles(q, 5))}
    found = benchmark_matches(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc.doc_id, m.item_id) for r in found.collect() for m in r.matches} == expected
    assert len(expected) == 6


def test_no_short_item_is_missed(spark):
    rng = random.Random(12)
    items = [words(rng, 5 + i % 2) for i in range(2000)]
    texts = [f"{words(rng, rng.randrange(5, 60))} {item} {words(rng, 30)}" for item in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_matches(table(spark, texts), benchmark, keep=["doc_id"]).collect()
    assert all([m.item_id for m in r.matches] == [r.doc.doc_id] for r in found) and len(found) == 2000


def test_mix_meets_targets_within_a_document(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randrange(1, 40)), f"s{min(i % 7, 3)}" if i % 11 else None) for i in range(900)]
    docs = spark.createDataFrame(rows + rows[:40] + [(None, None, "s1"), (1, "", None)], "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    sums = mixed.groupBy("doc.source", "source_size", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(sums) == 5 and abs(sum(r.target for r in sums) - sum(r.source_size for r in sums)) < 1e-6
    assert all(abs(r.taken - r.target) <= 120 and r.most <= 3 for r in sums)
    again = mix_sources(docs).select("doc.doc_id", "copies").collect()
    assert sorted(map(str, mixed.select("doc.doc_id", "copies").collect())) == sorted(map(str, again))


def test_quality_model_tells_shouting_from_prose(spark):
    rng = random.Random(6)
    texts = [words(rng, 30) if i % 3 else " ".join(w + "!!" for w in words(rng, 30).split()) for i in range(300)]
    docs = table(spark, texts + ["", None])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc.doc_id: r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    # A model of about half of the labels, each given twice, still tells them apart.
    few = fit_quality_model(docs, labels.unionAll(labels), taught_rows=100)
    right = [(r.score >= 0.3) == (r.doc.doc_id % 3 > 0) for r in score_quality(docs.where("doc_id between 200 and 299"), few).collect()]
    assert len(right) == 100 and sum(right) >= 95
    untaught = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.5}


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def direct_ids(path, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


TRICKY = ["a <|endoftext|> b", " lead", "trail ", "x　 y", "don't  stop", "ΣΣ ΑΣ", "e ́x", "<|endoftext|>"]


def test_prefix_counts_equal_fresh_encodings(spark, tokenizer_dir):
    path, texts = os.path.join(tokenizer_dir, "word_bpe_49k.json"), odd_texts() + TRICKY
    found = prefix_token_counts(table(spark, texts), path)
    rows = found.select("doc.doc_id", "doc.text", "prefixes", token_total(F.col("prefixes")).alias("n"),
                        chars_within_budget(F.col("prefixes"), 20).alias("cut"),
                        tokens_within(F.col("prefixes"), F.lit(90)).alias("early")).collect()
    assert {r.doc_id: r.n for r in rows} == {i: len(x) for i, x in enumerate(direct_ids(path, texts))}
    for r in rows:
        some = list(zip(r.prefixes.chars, r.prefixes.tokens, strict=True))[:50]
        assert [n for _, n in some] == [len(x) for x in direct_ids(path, [(r.text or "")[:c] for c, _ in some])]
        assert len(direct_ids(path, [(r.text or "")[: r.cut]])[0]) <= 20 and r.early <= r.n


def test_every_prefix_has_its_exact_count(spark, tokenizer_dir):
    rng = random.Random(2)
    texts = ["".join(rng.choices("的一是不了人我在有他这为之大来以个中上们，。", k=200)), "function(a,b){return a+b;}" * 8,
             "".join(rng.choices("abcdefgh", k=180)), "x" + " " * 150 + "y", *odd_texts()[11:], *TRICKY]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(tokenizer_dir, name)
        prefixes = F.col("prefixes")
        found = prefix_token_counts(table(spark, texts), path).select(
            F.transform(F.sequence(F.lit(0), F.length("doc.text")), lambda c: tokens_within(prefixes, c)).alias("counts"),
            chars_within_budget(prefixes, 20).alias("cut")).orderBy("doc.doc_id").collect()
        for text, row in zip(texts, found, strict=True):
            counts = [len(x) for x in direct_ids(path, [text[:c] for c in range(len(text) + 1)])]
            assert row.counts == counts and row.cut == max(c for c, n in enumerate(counts) if n <= 20)


def test_words_are_encoded_once_whatever_stands_around_them(tokenizer_dir, monkeypatch):
    encoder, encoded = PieceEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), []
    library = encoder.encodings
    monkeypatch.setattr(encoder, "encodings", lambda texts: encoded.extend(texts) or library(texts))
    encoder.text_ids(pa.array(["so it begins and, in time, ends."]))
    encoder.text_ids(pa.array(["x and begins, time; it in ends!"]))
    assert [sum(text.count(word) for text in encoded) for word in (" begins", " and", " time", " ends")] == [1] * 4
    rng = random.Random(5)
    signs = [*" \n\t\r\u00a0\u2003\u2028\u3000\u0085\x1cabé×Жж中1٣½²_,.!(-…—'\u0301\U0001f600\x00", "  ", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20_000)]
    ids, sizes = encoder.text_ids(pa.array([*texts, None]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [*[x.ids for x in library(texts)], []]


def test_token_records_round_trip_in_any_order(spark, tokenizer_dir):
    path, texts = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), odd_texts() + TRICKY
    docs, folder = table(spark, texts), fresh_dir(spark, "record_test")
    index = write_token_records(docs, path, folder)
    read = with_corpus_starts(read_token_records(index.orderBy(F.rand(1)), folder), index).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(read, direct_ids(path, texts), strict=True):
        assert [int.from_bytes(row.ids[i : i + 4], "little") for i in range(0, len(row.ids), 4)] == [*ids, 0]
        assert row.start == start
        start += row.n_tokens


def test_damaged_record_is_refused():
    good = frames([b"123456789", b"ab", b""])
    assert unframed(good) == [b"123456789", b"ab", b""]
    with pytest.raises(ValueError):
        unframed([good[0][:14] + b"!" + good[0][15:]])


def test_secrets_by_pattern_and_by_entropy(spark):
    texts = ["café \U0001f600 Password = 'hunter2hunter2' end", "token: token: abcdefghij", "AKIA" + "Q7" * 8, "0f" * 20,
             "key q9Zx7Lm2Vb4Nc8Rt1Yp5 here", "see internationalization_of_documents/and_their_parts", None, ""]
    found = find_secrets(table(spark, texts)).select("doc.doc_id", span_list(F.col("spans")).alias("s")).orderBy("doc_id")
    assert [r.s for r in found.collect()] == ["assign:7:33", "", "access:0:20", "hex:0:40", "entropy:4:24", "", "", ""]


def fixed_spans(text):
    """Spans of the three fixed patterns, found one after the other."""
    found = []
    for m in re.finditer(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] if len(m[1]) >= 8 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_fixed_patterns_equal_direct_search_also_in_long_texts(spark):
    rng = random.Random(15)
    parts = ["token=", "Secret: ", "api_key = '", "abcdefgh", "short", "AKIA", "Q7Z9" * 4, "0f" * 17, " ", "é", "\n", ", ", "passwd:"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)] + ["".join(rng.choices(parts, k=20_000))]
    texts += ["a-" + "-".join(map(str, range(100_000))), "".join(rng.choices("ghijkLMNOP2345", k=300_000))]
    rows = find_secrets(table(spark, texts + texts[:3])).select("doc.doc_id", F.expr("filter(spans, s -> s.kind < 3)").alias("s")).collect()
    assert len(rows) == len(texts) + 3
    assert all([(s.start, s.kind, s.end) for s in r.s] == fixed_spans((texts + texts[:3])[r.doc_id]) for r in rows)


def test_entropy_is_the_highest_of_all_windows(spark):
    rng = random.Random(16)
    strings = ["".join(rng.choices("abcdefghijkl"[: rng.randrange(1, 13)], k=rng.randrange(20, 70))) for _ in range(200)] + ["short"]
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", highest_entropy(F.col("s")).alias("bits")).collect()
    for s, bits in rows:
        windows = [s[i : i + 20] for i in range(len(s) - 19)]
        assert bits == pytest.approx(max((-sum(w.count(c) / 20 * log2(w.count(c) / 20) for c in set(w)) for w in windows), default=0), abs=1e-9)


def test_recurring_lines_go_and_others_stay(spark):
    rng = random.Random(3)
    own = [words(rng, 12) for _ in range(8)]
    texts = [f"{own[i]}\nposted by the editors on day {i} of May\nshort" for i in range(6)] + [own[6], own[6], own[6], None, ""]
    found = {r.doc.doc_id: r for r in drop_recurring_lines(table(spark, texts)).collect()}
    assert found[0].text == texts[0]
    assert all(found[i].text == own[i] and found[i].n_dropped == 2 for i in range(1, 6))
    assert [found[i].text for i in range(6, 11)] == texts[6:]


def test_short_lines_go_when_they_recur_and_numbers_only_when_equal(spark):
    texts = [f"All rights reserved.\nPage {i}\n{i} {i + 1}\n7 7\nnote {'abcd'[i]}" for i in range(4)]
    found = drop_recurring_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.text for r in found] == [texts[0], *[f"{i} {i + 1}\nnote {'abcd'[i]}" for i in range(1, 4)]]


def test_lines_that_only_begin_alike_stay(spark):
    ends = ["Red.", "Green.", "Blue.", "Grey."]
    texts = [f"It was the {e}\nIt was the {e} {e}\nIt was the {e} Fin {e}\nIt was the same {i}" for i, e in enumerate(ends)]
    found = drop_recurring_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.text for r in found] == [texts[0], *[t.rsplit("\n", 1)[0] for t in texts[1:]]]


def test_long_line_recurs_from_two_texts_on(spark):
    rng = random.Random(6)
    passage, pair = words(rng, 60), words(rng, 20)
    texts = [f"{words(rng, 9)}\n{passage}\n{pair}" for _ in range(2)]
    found = drop_recurring_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.text for r in found] == [texts[0], texts[1].replace(f"{passage}\n", "")]


def test_stored_lines_are_small_beside_their_texts(spark, monkeypatch):
    folders = []
    monkeypatch.setattr("strata.llm.line_templates.fresh_dir",
                        lambda *args: folders.append(fresh_dir(*args)) or folders[-1])
    rng = random.Random(8)
    texts = ["\n".join(words(rng, 40) for _ in range(40)) for _ in range(60)]
    assert {r.n_dropped for r in drop_recurring_lines(table(spark, texts)).collect()} == {0}
    stored = sum(f.stat().st_size for f in Path(folders[0].removeprefix("file:")).rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 3


def test_archive_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>x<y</script><p>Hello<br>w&ouml;rld <a href='/n'>next</a><!-- no --><style>open"
    assert plain_text(page) == "A & B\nHello\nwörld next"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None), (None, "u", "")], "page_id long, url string, html string")
    responses = page_responses(pages)
    records = derived_records(responses)
    ids = {r.record_id for r in responses.collect()}
    assert len(ids) == 3 and {r.refers_to for r in records.collect()} == ids and records.count() == 6
    index = write_warc_files(records, fresh_dir(spark, "warc_test"))
    assert {r.record_id for r in index.collect()} == {r.record_id for r in records.collect()}


def test_broken_pages_are_read_in_time():
    page = "<a href='/x'>one</a> 1 < 2 <b>two</b> three <a href='/y' four"
    assert plain_text(page) == "one 1 < 2 two three" and outlinks(page) == ["/x"]
    for tag in ("<a ", "<script ", "<p ", "<title "):
        assert plain_text("text " + tag * 300_000) == "text"
        assert outlinks(tag * 300_000 + ">") == []
