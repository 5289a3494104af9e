import pytest
from pyspark.sql import functions as F

from strata.plans import flights as FL
from strata.plans import passengers as PS
from tests.helpers import assert_same_rows, duck_rows

SQL_CASES = [
    (FL.flights_describe, FL.FLIGHTS_PROFILE_SQL),
    (FL.flight_range_filters, FL.RANGE_FILTER_SQL),
    (FL.carrier_dow_delay_pivot, FL.DOW_DELAY_PIVOT_SQL),
    (FL.origin_delay_summary, FL.ORIGIN_SUMMARY_SQL),
    (FL.flight_category_index, FL.CATEGORY_INDEX_SQL),
    (FL.carrier_one_hot, FL.CARRIER_ONE_HOT_SQL),
    (FL.flights_delay_enrich, FL.DELAY_ENRICH_SQL),
    (FL.flights_parquet_to_text, FL.FLIGHT_TEXT_LINES_SQL),
    (FL.flights_csv_round_trip, FL.FLIGHTS_AS_TEXT_SQL),
    (FL.compact_flight_files, "SELECT * FROM flights"),
    (PS.passenger_null_profile, PS.NULL_PROFILE_SQL),
    (PS.survival_counts, PS.SURVIVAL_COUNTS_SQL),
    (PS.passenger_title_recode, PS.TITLE_RECODE_SQL),
    (PS.age_impute_by_title, PS.AGE_BY_TITLE_SQL),
    (PS.embarked_mode_fill, PS.EMBARKED_MODE_SQL),
    (PS.passenger_features, PS.PASSENGER_FEATURES_SQL),
    (PS.sex_rule_confusion_matrix, PS.SEX_RULE_CONFUSION_SQL),
    (PS.sex_rule_accuracy, PS.SEX_RULE_ACCURACY_SQL),
    (PS.fare_survival_auc, PS.FARE_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_matches_reference_sql(spark, tables_dir, odd_dir, job, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_compaction_writes_at_most_n_files(spark, tables_dir, tmp_path):
    from strata.sources.files import compact
    df = FL.read_flights(spark, tables_dir).repartition(7)
    before, after, out = compact(df, str(tmp_path / "c"), 3)
    assert before == 7 and after <= 3 and out.count() == df.count()


def test_keyed_split_is_stable_and_near_share(spark, tables_dir):
    root = tables_dir.rsplit("/", 1)[0]
    for sf in ["sf0.01", "sf0.1"]:
        split = PS.keyed_train_test_split(spark, f"{root}/{sf}")
        share = split.agg(F.avg((F.col("side") == "test").cast("double"))).first()[0]
        assert abs(share - 0.2) <= 0.02
    a = PS.keyed_train_test_split(spark, tables_dir)
    b = a.where(F.col("PassengerId") % 3 == 0).repartition(5)
    joined = a.join(b.withColumnRenamed("side", "side2"), "PassengerId")
    assert joined.where(F.col("side") != F.col("side2")).count() == 0


# made-up messages covering empty text, stop words only, spaces, tabs and accents
MESSAGES = [
    (1, " Hello  WORLD, it's 2 me!", 1), (2, "", 0), (3, None, 0), (4, "the and of", 0),
    (5, "Café\tnaïve   end  ", 1), (6, "a-b_c(d)e:f;g,h.i!j?k", 0), (7, "x\ny ", 1), (8, "12 \t", 0),
]
