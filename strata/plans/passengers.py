"""Jobs over ship ``passengers``: profiling, recoding, imputation and the
feature table the survival models train on.

Group statistics (title means, the port mode, category frequencies) are
DataFrames joined back or scalar subqueries; none is read onto the driver and
typed back in as a constant. They are stored first, so that their known small
size lets Spark broadcast them and leave the passengers where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import indicator
from strata.functions.text import first_title, recode_values
from strata.ml.evaluation import roc_auc
from strata.operators.cleaning import fill_with_mode, group_means, impute_by_group_mean, mode_value
from strata.operators.profiling import null_profile
from strata.operators.relational import attach_index, frequency_index
from strata.session import fresh_dir, load_table, stored

# Rare titles folded into the four common ones (whole values, case-sensitive).
TITLE_RECODING = {
    "Mlle": "Miss", "Mme": "Miss", "Ms": "Miss",
    "Dr": "Mr", "Major": "Mr", "Capt": "Mr", "Sir": "Mr", "Don": "Mr",
    "Lady": "Mrs", "Countess": "Mrs",
    "Jonkheer": "Other", "Col": "Other", "Rev": "Other",
}

PASSENGER_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin",
    "Embarked",
]
FEATURE_NAMES = [
    "Pclass", "Age", "SibSp", "Parch", "Fare", "Family_Size", "Alone", "Sex_index", "Embarked_index", "Initial_index",
]


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "passengers")


NULL_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM passengers"
    for c in PASSENGER_COLUMNS
) + ") AS t WHERE nulls > 0"


def passenger_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per column that has any, from one pass."""
    return null_profile(read_passengers(spark, tables_dir))


SURVIVAL_COUNTS_SQL = """
SELECT Pclass, Sex, Survived, count(*) AS passengers FROM passengers GROUP BY Pclass, Sex, Survived
"""


def survival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of class, sex and survival (NULL is a value)."""
    return read_passengers(spark, tables_dir).groupBy("Pclass", "Sex", "Survived").agg(
        F.count(F.lit(1)).alias("passengers")
    )


# --------------------------------------------------------------------------
# Titles, ages and ports

_TITLE_CASE = "CASE t " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_RECODING.items()) + " ELSE t END"

TITLE_RECODE_SQL = f"""
SELECT PassengerId, {_TITLE_CASE} AS Initial
FROM (SELECT PassengerId, regexp_extract(Name, '([A-Za-z]+)\\.', 1) AS t FROM passengers) AS x
"""

AGE_BY_TITLE_SQL = f"""
WITH t AS ({TITLE_RECODE_SQL}),
p AS (SELECT t.PassengerId, t.Initial, p.Age FROM passengers p JOIN t ON p.PassengerId = t.PassengerId),
m AS (SELECT Initial, round(avg(Age)) AS mean_age FROM p GROUP BY Initial)
SELECT p.PassengerId, p.Initial, coalesce(p.Age, m.mean_age) AS Age
FROM p LEFT JOIN m ON p.Initial IS NOT DISTINCT FROM m.Initial
"""

EMBARKED_MODE_SQL = """
WITH m AS (SELECT Embarked FROM passengers WHERE Embarked IS NOT NULL
           GROUP BY Embarked ORDER BY count(*) DESC, Embarked ASC LIMIT 1)
SELECT PassengerId, coalesce(p.Embarked, (SELECT Embarked FROM m)) AS Embarked FROM passengers p
"""


def with_initial(df: DataFrame) -> DataFrame:
    """Add ``Initial``: the name's title with rare titles folded."""
    return df.withColumn("Initial", recode_values(first_title("Name"), TITLE_RECODING))


def passenger_title_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger's title from the name, rare titles folded into four groups."""
    return with_initial(read_passengers(spark, tables_dir)).select("PassengerId", "Initial")


def age_impute_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ages filled with the rounded mean age of the same recoded title."""
    df = with_initial(read_passengers(spark, tables_dir))
    means = stored(group_means(df, "Initial", "Age", decimals=0), "title_mean_ages")
    return impute_by_group_mean(df, "Initial", "Age", means=means).select("PassengerId", "Initial", "Age")


def embarked_mode_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a missing port with the most common one (ties to the smallest)."""
    return fill_with_mode(read_passengers(spark, tables_dir), "Embarked").select("PassengerId", "Embarked")


# --------------------------------------------------------------------------
# Feature table

PASSENGER_FEATURES_SQL = f"""
WITH a AS ({AGE_BY_TITLE_SQL}),
e AS ({EMBARKED_MODE_SQL}),
b AS (
    SELECT p.PassengerId, p.Survived, p.Pclass, a.Age, p.SibSp, p.Parch, p.Fare,
           p.SibSp + p.Parch AS Family_Size,
           CASE WHEN p.SibSp + p.Parch = 0 THEN 1 ELSE 0 END AS Alone,
           p.Sex, e.Embarked, a.Initial
    FROM passengers p JOIN a ON p.PassengerId = a.PassengerId JOIN e ON p.PassengerId = e.PassengerId
),
ix AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS DOUBLE) AS idx
    FROM (SELECT column_name, value, count(*) AS n FROM (
            SELECT 'Sex' AS column_name, Sex AS value FROM b
            UNION ALL SELECT 'Embarked', Embarked FROM b
            UNION ALL SELECT 'Initial', Initial FROM b) AS s
          WHERE value IS NOT NULL GROUP BY 1, 2) AS c
),
f AS (
    SELECT b.*, sx.idx AS Sex_index, em.idx AS Embarked_index, it.idx AS Initial_index
    FROM b
    LEFT JOIN ix sx ON sx.column_name = 'Sex' AND sx.value = b.Sex
    LEFT JOIN ix em ON em.column_name = 'Embarked' AND em.value = b.Embarked
    LEFT JOIN ix it ON it.column_name = 'Initial' AND it.value = b.Initial
)
SELECT PassengerId, Survived, Pclass, Age, SibSp, Parch, Fare, Family_Size, Alone,
       Sex_index, Embarked_index, Initial_index,
       CASE WHEN Pclass IS NULL OR Age IS NULL OR SibSp IS NULL OR Parch IS NULL OR Fare IS NULL
                 OR Sex_index IS NULL OR Embarked_index IS NULL OR Initial_index IS NULL THEN NULL
            ELSE [CAST(Pclass AS DOUBLE), Age, CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE), Fare,
                  CAST(Family_Size AS DOUBLE), CAST(Alone AS DOUBLE), Sex_index, Embarked_index, Initial_index]
       END AS features
FROM f
"""


def passenger_groups(df: DataFrame) -> DataFrame:
    """Passengers, present ages and their sum per (Initial, Embarked, Sex): all that filling and indexing need to know."""
    age = F.col("Age").cast("double")
    return df.groupBy("Initial", "Embarked", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"), F.count(age).alias("aged"), F.sum(age).alias("ages")
    )


def build_features(df: DataFrame) -> DataFrame:
    """The survival feature table, in two passes over the passengers.

    ``features`` lists the ten model inputs as doubles, NULL when any is
    missing. Category indexes number values by falling frequency over all
    rows after filling, ties by value.
    """
    named = with_initial(df)
    groups = stored(passenger_groups(named), "passenger_groups")
    mean_age = F.round(F.try_divide(F.sum("ages"), F.sum("aged")), 0)
    means = groups.groupBy("Initial").agg(mean_age.alias("__group_mean"))
    port = mode_value(groups, "Embarked", F.col("passengers"))
    categories = ["Sex", "Embarked", "Initial"]
    index = stored(frequency_index(fill_with_mode(groups, "Embarked", port), categories, F.col("passengers")),
                   "passenger_category_index")
    base = fill_with_mode(impute_by_group_mean(named, "Initial", "Age", means=means), "Embarked", port)
    base = base.withColumns({
        "Family_Size": F.col("SibSp") + F.col("Parch"),
        "Alone": indicator((F.col("SibSp") + F.col("Parch")) == 0),
    })
    for c in categories:
        base = attach_index(base, c, index, f"{c}_index")
    parts = [F.col(c).cast("double") for c in FEATURE_NAMES]
    any_null = F.lit(False)
    for c in FEATURE_NAMES:
        any_null = any_null | F.col(c).isNull()
    features = F.when(~any_null, F.array(*parts))
    return base.select(
        "PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare", "Family_Size", "Alone",
        "Sex_index", "Embarked_index", "Initial_index", features.alias("features"),
    )


def write_features(df: DataFrame, target: str) -> DataFrame:
    """Persist the feature table for the model jobs and return it."""
    build_features(df).write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def passenger_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survival feature table, persisted for the model jobs and read back."""
    return write_features(read_passengers(spark, tables_dir), fresh_dir(spark, "passenger_features"))


# --------------------------------------------------------------------------
# Splits and simple rules

SPLIT_SEED = 42


def keyed_side(key: str, seed: int = SPLIT_SEED, test_percent: int = 20) -> F.Column:
    """'test' or 'train' from a hash of the key and a fixed seed alone, so the
    side never depends on other rows, ordering or partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of passengers by key."""
    return read_passengers(spark, tables_dir).select("PassengerId", keyed_side("PassengerId").alias("side"))


SEX_RULE_CONFUSION_SQL = """
SELECT Survived AS label, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS prediction, count(*) AS passengers
FROM passengers GROUP BY 1, 2
"""

SEX_RULE_ACCURACY_SQL = """
SELECT avg(CASE WHEN Survived = (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN Survived = (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) THEN 1.0 ELSE 0.0 END) AS error,
       count(*) AS rows
FROM passengers
"""


def sex_rule(df: DataFrame) -> DataFrame:
    return df.select(F.col("Survived").alias("label"), indicator(F.col("Sex") == "female").alias("prediction"))


def sex_rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per (label, prediction) for the women-survive rule."""
    return sex_rule(read_passengers(spark, tables_dir)).groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("passengers")
    )


def sex_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and error rate of the women-survive rule."""
    hit = F.when(F.col("label") == F.col("prediction"), F.lit(1.0)).otherwise(F.lit(0.0))
    out = sex_rule(read_passengers(spark, tables_dir)).agg(
        F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows")
    )
    return out.select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"), "rows")


FARE_AUC_SQL = """
WITH r AS (
    SELECT Survived, rank() OVER (ORDER BY Fare) + (count(*) OVER (PARTITION BY Fare) - 1) / 2.0 AS rk
    FROM passengers WHERE Fare IS NOT NULL
), s AS (
    SELECT count(*) FILTER (WHERE Survived = 1) AS pos, count(*) FILTER (WHERE Survived = 0) AS neg,
           sum(rk) FILTER (WHERE Survived = 1) AS rs
    FROM r
)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       pos AS positives, neg AS negatives
FROM s
"""


def fare_survival_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of fare as a survival score, with class counts."""
    rows = read_passengers(spark, tables_dir).where(F.col("Fare").isNotNull())
    counts = rows.agg(
        F.count(F.when(F.col("Survived") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("Survived") == 0, 1)).alias("negatives"),
    )
    first = counts.first()
    auc = roc_auc(rows, "Fare", "Survived") if first["positives"] and first["negatives"] else None
    return counts.select(F.lit(auc).cast("double").alias("auc"), "positives", "negatives")
