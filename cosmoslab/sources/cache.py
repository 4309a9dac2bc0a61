"""Incremental coordinate cache: convert each snapshot file once into scaled
coordinates, and again only when the file changes.

The cache holds the latest rows of each file under ``data/run=<id>/file_id=<n>``
and a manifest of ``(path, n_bytes, modified_at, file_id, run)``. A file needs
work when its current listing entry is readable and either has no manifest entry
(``convert``) or differs from it in size or modification time (``reconvert``).
Files are converted in groups, and each group enters the manifest when its data
are complete, so a stopped run redoes one group at most. A converted file is
replaced as a whole, even by no rows, because its manifest entry names the run to
read. Particles that several files hold are settled on reading.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cosmoslab.operators.deliveries import latest_rows
from cosmoslab.operators.points import scale_coordinates
from cosmoslab.session import scratch_path
from cosmoslab.sources.tables import read_table

MANIFEST_SCHEMA = "path STRING, n_bytes BIGINT, modified_at TIMESTAMP, file_id INT, run STRING"
ROW_SCHEMA = "particle_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE, written_at TIMESTAMP, run STRING, file_id INT"
GROUP_FILES = 50  # files converted between two manifest entries


def current_listing_by_path(listing: DataFrame) -> DataFrame:
    """Latest listing entry per path (repeated identical lines count once)."""
    return latest_rows(listing, "path", ["file_id", "n_bytes", "n_dm_declared", "n_gas_declared"],
                       ts="modified_at")


def plan_cache_work(listing: DataFrame, cached: DataFrame) -> DataFrame:
    """``(path, file_id, action)`` for every readable listed file that needs converting.

    ``cached`` holds the manifest ``(path, n_bytes, modified_at)``; with more
    than one entry for a path the latest counts.
    """
    cur = current_listing_by_path(listing).where(F.col("n_dm_declared").isNotNull())
    state = latest_rows(cached.select("path", "n_bytes", "modified_at"), "path", ["n_bytes"],
                        ts="modified_at").select("path", F.col("n_bytes").alias("_cb"),
                                                 F.col("modified_at").alias("_cm"))
    j = cur.join(state, "path", "left")
    action = (F.when(F.col("_cb").isNull() & F.col("_cm").isNull(), F.lit("convert"))
              .when((F.col("_cb") != F.col("n_bytes")) | (F.col("_cm") != F.col("modified_at")),
                    F.lit("reconvert")))
    return j.select("path", "file_id", action.alias("action")).where(F.col("action").isNotNull())


def read_manifest(spark: SparkSession, cache_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(os.path.join(cache_dir, "manifest"))
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def refresh_cache(spark: SparkSession, listing: DataFrame, raw_particles: DataFrame, cache_dir: str,
                  group_files: int = GROUP_FILES) -> DataFrame:
    """Convert the files that need it, in groups; returns the plan that was carried out.

    The plan has one row per file. It is written once, so that later groups do
    not depend on the manifest that earlier ones extend.
    """
    plan_dir = os.path.join(cache_dir, "plans", uuid.uuid4().hex)
    (plan_cache_work(listing, read_manifest(spark, cache_dir))
     .join(current_listing_by_path(listing).select("path", "n_bytes", "modified_at"), "path")
     .write.parquet(plan_dir))
    plan = spark.read.parquet(plan_dir)
    n_groups = -(-plan.count() // group_files)
    for group in range(n_groups):
        convert_files(plan.where(F.pmod(F.xxhash64("path"), F.lit(n_groups)) == group), raw_particles, cache_dir)
    return plan.select("path", "file_id", "action")


def convert_files(files: DataFrame, raw_particles: DataFrame, cache_dir: str) -> None:
    """Write the latest rows of each planned file, then record the files in the manifest."""
    run = uuid.uuid4().hex
    rows = raw_particles.join(files.select("file_id").distinct(), "file_id", "left_semi")
    latest = rows.groupBy("file_id", "particle_id").agg(
        *(F.max_by(c, "written_at").alias(c) for c in "xyz"), F.max("written_at").alias("written_at"))
    (scale_coordinates(latest).withColumn("run", F.lit(run)).repartitionByRange("file_id", "z")
     .sortWithinPartitions("file_id", "z")
     .write.mode("append").partitionBy("run", "file_id").parquet(os.path.join(cache_dir, "data")))
    (files.select("path", "n_bytes", "modified_at", "file_id", F.lit(run).alias("run"))
     .write.mode("append").parquet(os.path.join(cache_dir, "manifest")))


def cached_coordinates(spark: SparkSession, root: str, cache_dir: str | None = None) -> DataFrame:
    """Bring the cache of all snapshot files up to date and read the scaled coordinates from it.

    Without ``cache_dir`` a new cache is made below the shared checkpoint folder.
    """
    cache_dir = cache_dir or scratch_path(spark, f"coordinates-{uuid.uuid4().hex}")
    refresh_cache(spark, read_table(spark, root, "snap_files"), read_table(spark, root, "dm_particles"), cache_dir)
    return read_cache(spark, cache_dir).select("file_id", "particle_id", "x", "y", "z")


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The cached scaled coordinates ``(particle_id, x, y, z, written_at, file_id)``, one row per particle."""
    runs = latest_rows(read_manifest(spark, cache_dir), "path", ["file_id", "run"], ts="modified_at")
    data = spark.read.schema(ROW_SCHEMA).parquet(os.path.join(cache_dir, "data"))
    current = data.join(runs.select("run", "file_id"), ["run", "file_id"], "left_semi").drop("run")
    return latest_rows(current, "particle_id", ["x", "y", "z", "file_id"]).select(
        "particle_id", "x", "y", "z", "written_at", "file_id")
