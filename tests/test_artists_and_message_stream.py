import pytest

from strata.ml.evaluation import positive_score
from strata.plans import artists as A
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["tables", "odd"])
def test_spellings_match_reference_sql(spark, tables_dir, odd_dir, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(A.artist_spelling_merge(spark, folder), duck_rows(folder, A.ARTIST_SPELLINGS_SQL))


def test_ties_go_to_the_smallest_spelling(spark):
    log = spark.createDataFrame([("NextSong", a) for a in ["abba ", "ABBA", "Abba", "Ab ba", None]] + [("Home", "abba")],
                                "page string, artist string")
    found = {r.spelling: (r.artist, r.artist_plays) for r in A.merge_spellings(log).collect()}
    assert found == {"abba ": ("ABBA", 3), "ABBA": ("ABBA", 3), "Abba": ("ABBA", 3), "Ab ba": ("Ab ba", 1)}
