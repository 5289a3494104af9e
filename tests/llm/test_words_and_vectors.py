"""Spelling variants, pair-merge encoding and whitening against direct computation on made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import queries, spelling
from strata.llm.pair_merges import decode_ids, encode_texts
from strata.llm.spelling import near_words, spelling_forms
from strata.llm.whitening import fit_whitening, in_steps, usable, whiten


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def forms_by_comparing_all(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, n, len(near[w]), form[w], counts.get(form[w]), root))
    return sorted(rows)


def small_vocabulary():
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 6))): rng.choice([2, 3, 25, 30, 300, 4000]) for _ in range(400)}
    long = "".join(rng.choices("ab", k=3000))
    return words | {long: 500, long[:1500] + long[1501:]: 2, "c" + long[1:]: 7, "a" * 64: 90, "a" * 65: 3, "a" * 63 + "\U0001f600": 4}


def test_spelling_forms_match_all_pairs(spark):
    counts = small_vocabulary()
    rows = [*counts.items(), (None, 5), ("", 9), (None, None)]
    found = spelling_forms(spark.createDataFrame([(*r, "x") for r in rows], "word string, n long, form string"))
    assert sorted(map(tuple, found.select("word", "n", "n_near", "form", "form_n", "root").collect())) == forms_by_comparing_all(counts)
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_filters_in_many_rounds_find_the_same_words(spark, monkeypatch):
    words = spark.createDataFrame(list(small_vocabulary().items()), "word string, n long")
    at_once = sorted(map(tuple, near_words(words).collect()))
    monkeypatch.setattr(spelling, "SEGMENT_BLOCKS", 8)
    monkeypatch.setattr(spelling, "ROUND_SEGMENTS", 2)
    monkeypatch.setattr(spelling, "PROBED_LETTERS", 50)
    assert len(at_once) > 500 and sorted(map(tuple, near_words(words).collect())) == at_once


def test_words_of_documents_lose_one_letter_in_thirty_one_runs(spark, tmp_path):
    rng = random.Random(8)
    names = ["Österreich", "grandmother", "grandmothers", "grandfather", "Elephants", "éléphants", "sevenly", "short"]
    texts = [" ".join(rng.choices(names, weights=[9, 90, 4, 50, 60, 5, 9, 9], k=40)) + ("1_" if i % 2 else "") for i in range(200)] + [None, "", "ABCDEFGH" * 900]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    expected = forms_by_comparing_all({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    found = queries.spelling_variants(spark, str(tmp_path)).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, found.collect())) == expected and any(r[3] for r in expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pair_merges_equal_the_library(spark, name):
    from tokenizers import Tokenizer

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(4)
    texts = ["", None, " ", "a  b", " lead", "trail ", "x　 y", "don't  stop", "ΣΣ ΑΣ", "e ́x", "<|endoftext|>", "a<|endoftext|> B c",
             "\U0001f600 naïve", "a" * 5000, "word " * 3000, "x\n\ny \n z"]
    texts += ["".join(rng.choices("aeinth ab.'s1é", k=rng.randrange(80))) for _ in range(300)] + ["".join(rng.choices("abn", k=9_000))]
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>, doc string")
    encoded = encode_texts(docs, path)
    rows = decode_ids(encoded, path).select("doc.doc.doc_id", "doc.ids", "text").collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)
    odd = spark.createDataFrame([(None,), ([],), ([None, 10**6],)], "ids array<int>")
    assert [r.text for r in decode_ids(odd, path).collect()] == ["", "", ""]
    assert encode_texts(docs.limit(0), path).count() == 0


def test_whitening_is_exact_and_gives_unit_covariance(spark):
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6))).tolist()
    values += [values[0]] * 500 + [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    rows = spark.createDataFrame([(i, v, "y") for i, v in enumerate(values)], "vec_id long, embedding array<double>, doc string")
    kept = rows.where(usable(F.col("embedding"))).withColumn("x", in_steps(F.col("embedding")))
    model = fit_whitening(kept, "x", 4)
    x = np.floor(256 * np.array(values[:900])).astype(np.int64)
    assert model.rows == 900 and list(model.sums) == x.sum(axis=0).tolist() and model.identity_error < 1e-9
    found = {r.doc.vec_id: (int(r.deviation), r.whitened) for r in whiten(kept, model, "x").collect()}
    assert found.keys() == set(range(1400)) and found[0] == found[1000]
    assert [found[i][0] for i in range(900)] == ((900 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.array([found[i][1] for i in range(900)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:4])
    assert fit_whitening(kept.limit(0), "x", 4) is None
    one = fit_whitening(kept.where("vec_id >= 900"), "x", 4)
    assert one.rows == 1 and len(one.variances) == 0


def test_whitening_large_numbers(spark):
    values = [[2**40 + 3, -5], [-(2**41), 7], [1, 1]]
    rows = spark.createDataFrame([(v,) for v in values], "x array<bigint>")
    model = fit_whitening(rows, "x", 2)
    sums = [sum(v[i] for v in values) for i in range(2)]
    assert list(model.sums) == sums
    assert [int(r.deviation) for r in whiten(rows, model, "x").collect()] == [sum((3 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in values]
