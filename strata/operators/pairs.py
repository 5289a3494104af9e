"""Items that occur together: in one session, in one basket.

A group of n items holds n * (n - 1) / 2 pairs, so long groups are cut into parts and each two
parts meet in a row of their own. No task has to hold a long group, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def pairs_within(rows: DataFrame, group: list[str], item: str, part_size: int = 200) -> DataFrame:
    """(group columns, first, second): every two different items of a group once, ``first`` being the smaller.

    Repeated items count once; rows with a NULL item or group column are left out.
    """
    members = stored(rows.select(*group, F.col(item).alias("item")).dropna().distinct(), "members")
    parts = F.ceil(F.count(F.lit(1)) / part_size).cast("int")
    long = members.groupBy(*group).agg(parts.alias("parts")).where("parts > 1")
    placed = members.join(long, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cut = placed.groupBy(*group, "parts", F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part")).agg(
        F.sort_array(F.collect_list("item")).alias("items"))

    later = F.slice("items", F.col("at") + 2, F.size("items"))
    inside = (cut.select(*group, "items", F.posexplode("items").alias("at", "first"))
              .select(*group, "first", F.explode(later).alias("second")))
    split = cut.where("parts > 1")
    left = split.where("part < parts - 1").select(
        *group, "items", F.explode(F.sequence(F.col("part") + 1, F.col("parts") - 1)).alias("part"))
    across = (left.join(split.select(*group, "part", F.col("items").alias("others")), [*group, "part"])
              .select(*group, "others", F.explode("items").alias("one"))
              .select(*group, "one", F.explode("others").alias("other"))
              .select(*group, F.least("one", "other").alias("first"), F.greatest("one", "other").alias("second")))
    return inside.unionByName(across)
