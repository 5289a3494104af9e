import logging
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.text import lower_words
from strata.ml import recommendations as R
from strata.operators.text import english_stop_words
from strata.plans import search as S
from strata.session import fresh_dir

# Messages made up for the test.
MESSAGES = ["Free prize! Call 0800 now", "free FREE lunch", "prize,free", "late again: dinner's at 8", "I am late for dinner", "the and of",
            "", None, "party at my place", "Birthday party?  birthday", "nothing to see", "free prize! Call 0800 now"]


def test_search_equals_direct_cosines(spark):
    df = spark.createDataFrame(list(enumerate(MESSAGES)), "msg_id long, text string")
    folder = fresh_dir(spark, "search_test")
    S.write_term_index(df, folder)
    stops, cut = set(english_stop_words()), str.maketrans(dict.fromkeys("_():;,.!?-0123456789", " "))
    phrases = [*S.PHRASES, "unknownword free", "the", ""]

    def terms(text):
        return Counter(w for w in text.translate(cut).lower().split() if w not in stops)

    texts = {i: terms(t) for i, t in enumerate(MESSAGES) if t is not None}
    held = Counter(w for t in texts.values() for w in t)

    def weights(counts):
        return {w: n * math.log((len(texts) + 1) / (held[w] + 1)) for w, n in counts.items()}

    expected = []
    for phrase in phrases:
        asked, scored = weights(terms(phrase)), []
        for i, t in texts.items():
            own = weights(t)
            size = math.hypot(*asked.values()) * math.hypot(*own.values())
            score = round(sum(asked[w] * own.get(w, 0) for w in asked) / size, 6) if size else 0
            scored += [(-score, i)] if score > 0 else []
        expected += [(phrase, at, i, -score) for at, (score, i) in enumerate(sorted(scored)[:3], 1)]
    found = sorted(map(tuple, S.search(spark, folder, phrases, k=3).collect()))
    assert [f[:3] for f in found] == [e[:3] for e in sorted(expected)] and len(found) > 8
    assert [f[3] for f in found] == pytest.approx([e[3] for e in sorted(expected)], abs=2e-6)


def test_lists_are_new_to_their_listeners_and_meet_later_plays(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, logger=R.__name__):
        rows = R.artist_recommendations(spark, odd_dir).collect()
    ours, most_played = next(r.args for r in caplog.records if r.name == R.__name__)
    assert ours >= 0.7 * most_played > 0
    log = R.known_user_events(R.read_log(spark, odd_dir)).where((F.col("page") == "NextSong") & (F.col("ts") < R.TRAINED_UNTIL))
    played = {tuple(r) for r in log.select("userId", "artist").distinct().collect()}
    assert not played & {(r.userId, r.artist) for r in rows}
    lists = {}
    for r in sorted(rows, key=lambda r: r.position):
        lists.setdefault(r.userId, []).append(r)
    assert lists.keys() == {u for u, a in played if a is not None}
    assert all([r.position for r in own] == list(range(1, len(own) + 1)) and
               all(a.score >= b.score for a, b in zip(own, own[1:])) for own in lists.values())


def test_words_of_empty_and_blank_texts(spark):
    rows = spark.createDataFrame([("",), (" \t",), (" a",), (None,)], "t string").select(lower_words("t").alias("w")).collect()
    assert [r.w for r in rows] == [[""], [], ["", "a"], None]
