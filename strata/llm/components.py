"""Connected components of an edge table, computed by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpointed


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them.

    ``edges`` holds (u, v). With ``larger_only`` each node hands its minimum to its
    larger neighbours, otherwise to its smaller ones and itself. Both keep the
    components as they are and bring the edges closer to one star per component.
    """
    if larger_only:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    near = both.join(least, "u")
    if larger_only:
        out = near.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        out = near.select(F.col("v").alias("u"), F.col("root").alias("v")).unionAll(
            least.select("u", F.col("root").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; a component is named by its smallest node.

    ``edges`` has two long columns, one edge a row, in any direction; null ends and loops
    are ignored. Hubs of any degree are safe: minima combine before the shuffle and the
    joins can be split. Each round is checkpointed into the shared folder.
    """
    a, b = edges.columns[:2]
    current = checkpointed(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("u <> v").distinct())
    seen = None
    while True:
        current = checkpointed(_toward_minimum(_toward_minimum(current, True), False))
        # The edge set has settled once its size and the sum of its (hashed) edges stay the same.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.unionAll(roots.select(F.col("component").alias("node"), "component").distinct())
