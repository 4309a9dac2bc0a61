"""Ingest of raw particle and gas-cell deliveries into clean current tables.

A delivery row is usable when its position is finite and inside the box
``[0, L)`` on every axis. Ingest keeps the current (latest) row of every id,
and splits those rows into the clean table and a quarantine of unusable rows
with a reason; an older valid row never stands in for an invalid current one.

Both outputs come from one scan: a shuffle for the latest-row aggregate, a second
one that orders the rows, and one write, partitioned by ``status`` and ``file_id``.
Rows are range-partitioned on ``(status, file_id, z)`` before writing, so a very large
file is split across many tasks and every output file covers a narrow z range:
Parquet statistics then let slab queries on the clean table skip whole files
and row groups. Each run writes a new version and names it in ``versions`` when
its rows are complete. Readers take the newest version named there, so a stopped
run leaves the previous table in use, and is simply run again. Older versions stay
until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.operators.deliveries import latest_rows
from cosmoslab.sources.tables import SCHEMAS, require_columns
from cosmoslab.sources.versions import current_version, new_version, publish

CLEAN, QUARANTINE = "clean", "quarantine"


def invalid_reason(box: float, axes: Sequence[str] = ("x", "y", "z")) -> Column:
    """Why a row's position is unusable, or NULL when it is usable."""
    reason = F.lit(None).cast("string")
    for a in reversed(axes):
        c = F.col(a)
        reason = (F.when(c.isNull(), F.lit(f"{a} is null"))
                  .when(F.isnan(c), F.lit(f"{a} is NaN"))
                  .when((c < 0) | (c >= F.lit(float(box))), F.lit(f"{a} outside [0, box)"))
                  .otherwise(reason))
    return reason


def current_with_status(raw: DataFrame, key: str, box: float, table: str | None = None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Current row per ``key`` with ``status`` (clean or quarantine) and ``reason``.

    The schema is checked first (from the Parquet footers), before any row is read.
    """
    if table is not None:
        require_columns(raw, SCHEMAS[table], table)
    cols = [c for c in (columns or raw.columns) if c not in (key, "written_at")]
    return with_status(latest_rows(raw, key, cols), box)


def with_status(rows: DataFrame, box: float) -> DataFrame:
    """``rows`` with ``status`` (clean or quarantine) and the ``reason`` for a quarantine."""
    return (rows.withColumn("reason", invalid_reason(box))
            .withColumn("status", F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)))


def clean_rows(with_status: DataFrame) -> DataFrame:
    return with_status.where(F.col("status") == CLEAN).drop("status", "reason")


def quarantined_rows(with_status: DataFrame) -> DataFrame:
    return with_status.where(F.col("status") == QUARANTINE).drop("status")


def write_ingested(with_status: DataFrame, out_dir: str, sort_col: str = "z") -> None:
    """Write clean and quarantined rows as the new version of the table in ``out_dir``."""
    version = new_version(out_dir)
    (with_status.repartitionByRange("status", "file_id", sort_col)
     .sortWithinPartitions("status", "file_id", sort_col)
     .write.partitionBy("status", "file_id").parquet(version))
    publish(with_status.sparkSession, out_dir, version)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All current rows of the newest version in ``out_dir``, with ``status`` and ``reason``.

    :func:`clean_rows` and :func:`quarantined_rows` tell them apart; either reads only its own files.
    """
    return spark.read.parquet(current_version(spark, out_dir))
