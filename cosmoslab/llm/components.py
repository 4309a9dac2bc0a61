"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoslab.llm.common import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One round on (u, v) rows with u > v: hang neighbours on the least one, first the larger, then the smaller."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    larger = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
              .distinct())
    least = larger.groupBy("u").agg(F.min("v").alias("least"))
    joined = larger.join(least, "u")
    hung = joined.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return hung.unionByName(least.withColumnRenamed("least", "v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (u, v); root is the component's least node.

    Repeated edges, loops and either direction are fine; nulls are left out. An
    edge table without rows gives no rows. Each round is written to the shared
    checkpoint folder; rounds grow with the logarithm of the longest chain.
    """
    now = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        now = stored(now, "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before or not state[0]:
            break
        before, now = state, _stars(now)
    roots = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
