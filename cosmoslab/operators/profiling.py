"""File profiling: per-file extents and sizes, gaps in the file sequence, and
file status for quarantine.

Per-file results have one row per snapshot file, a table orders of magnitude
smaller than the particles, so joining it to other per-file tables is cheap.
The per-file aggregates themselves are partial aggregations: each input
partition contributes a min, max and count per file before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.functions.quantize import to_int32
from cosmoslab.operators.histograms import histogram1d

EXTENT_COLS = ("x_min", "x_max", "y_min", "y_max", "z_min", "z_max")


def file_extents(points: DataFrame, value=lambda c: F.col(c), key: str = "file_id") -> DataFrame:
    """Bounding box and row count per file: ``(file_id, x_min .. z_max, len)``.

    ``points`` holds one row per particle; NULL coordinates (NaN after
    scaling) are ignored by min and max, and a column of only NULLs gives NULL.
    """
    aggs = []
    for a in ("x", "y", "z"):
        aggs += [F.min(value(a)).alias(f"{a}_min"), F.max(value(a)).alias(f"{a}_max")]
    return points.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias("len"))


def file_extents_int32(points: DataFrame, key: str = "file_id") -> DataFrame:
    """As ``file_extents`` on coordinates truncated toward zero to 32-bit integers."""
    return file_extents(points, lambda c: to_int32(c), key)


def expected_files(spark: SparkSession, num_files: int, *found: DataFrame, key: str = "file_id") -> DataFrame:
    """File ids ``0 .. num_files - 1`` plus every id present in ``found`` tables."""
    ids = spark.range(int(num_files)).select(F.col("id").cast("int").alias(key))
    for f in found:
        ids = ids.unionByName(f.select(F.col(key).cast("int").alias(key)))
    return ids.distinct()


def extents_with_gaps(spark: SparkSession, extents: DataFrame, num_files: int, key: str = "file_id") -> DataFrame:
    """One row per expected file; files without particles get NULL in every measure."""
    ids = expected_files(spark, num_files, extents, key=key)
    return ids.join(extents, key, "left").select(key, *EXTENT_COLS, "len")


def file_size_histogram(extents: DataFrame, bins: int = 10) -> DataFrame:
    """Files per bin of particle count, ``bins`` equal bins from the smallest to the largest."""
    return (histogram1d(extents, "len", bins)
            .select("bin", "bin_lo", "bin_hi", F.col("count").alias("n_files")))


def summary(values: DataFrame, col: str) -> DataFrame:
    """Mean, exact median (mean of the middle two for an even count) and mode (ties to the lowest)."""
    return values.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                      F.median(col).alias("median"), F.mode(col, deterministic=True).alias("mode"))


def file_size_summary(extents: DataFrame) -> DataFrame:
    s = summary(extents, "len")
    return s.select(F.col("n").alias("n_files"), "mean", "median", F.col("mode").cast("long").alias("mode"))


def file_size_summary_edges(extents: DataFrame, bins: int = 10) -> DataFrame:
    """The older summary, taken over the ``bins + 1`` histogram edges instead of the sizes."""
    h = file_size_histogram(extents, bins)
    edges = h.select(F.col("bin_lo").alias("e")).unionByName(
        h.where(F.col("bin") == bins - 1).select(F.col("bin_hi").alias("e")))
    return summary(edges, "e").select("mean", "median", F.col("mode").cast("double").alias("mode"))


def file_status(listing_latest: DataFrame, found: DataFrame, expected: DataFrame) -> DataFrame:
    """Status of every expected file: ``ok``, ``absent``, ``unreadable`` or ``truncated``.

    ``listing_latest`` holds one row per file id (path, declared counts);
    ``found`` holds ``(file_id, n_dm_found, n_gas_found)``.
    """
    j = (expected.join(listing_latest, "file_id", "left").join(found, "file_id", "left")
         .withColumn("n_dm_found", F.coalesce("n_dm_found", F.lit(0)))
         .withColumn("n_gas_found", F.coalesce("n_gas_found", F.lit(0))))
    status: Column = (F.when(F.col("path").isNull(), "absent")
                      .when(F.col("n_dm_declared").isNull() | F.col("n_gas_declared").isNull(), "unreadable")
                      .when((F.col("n_dm_found") < F.col("n_dm_declared"))
                            | (F.col("n_gas_found") < F.col("n_gas_declared")), "truncated")
                      .otherwise("ok"))
    return j.select("file_id", "path", status.alias("status"), "n_dm_declared", "n_dm_found",
                    "n_gas_declared", "n_gas_found")
