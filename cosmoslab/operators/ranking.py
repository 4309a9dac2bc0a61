"""Global ranks over a unique integer key, without a single-partition window.

``row_number().over(Window.orderBy(k))`` moves every row into one task. For a
unique non-negative integer key the rank can be built in bounded pieces
instead: rows are grouped into blocks of ``2^bits`` consecutive key values (so
a block never holds more than ``2^bits`` rows), ranked inside their block, and
shifted by the number of rows in all earlier blocks. The block-count table has
one row per non-empty block, so its running sum is small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_BITS = 16


def global_rank(df: DataFrame, key: str, name: str = "rank",
                block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``key`` order.

    ``key`` must be unique; ranks have no gaps.
    """
    blocked = df.withColumn("_blk", F.shiftright(F.col(key).cast("long"), block_bits))
    counts = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # At most one row per block of 2^bits key values: bounded by the key range.
    inner = Window.partitionBy("_blk").orderBy(key)
    return (blocked.join(F.broadcast(offsets), "_blk")
            .withColumn(name, F.col("_off") + F.row_number().over(inner) - 1)
            .drop("_blk", "_off"))
