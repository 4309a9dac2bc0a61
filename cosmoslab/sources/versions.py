"""Result tables that a stopped or failed run leaves as they were.

Each run writes its tables under a new version and names it in ``versions`` when all of
them are complete. Readers take the newest version named there. Older versions stay
until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(out_dir: str) -> str:
    """The folder of a version that is not in use yet; write its tables there."""
    return f"{out_dir}/data/{uuid.uuid4().hex}"


def publish(spark: SparkSession, out_dir: str, version: str) -> None:
    """Put the version with the folder ``version`` into use."""
    name = version.rsplit("/", 1)[-1]
    (spark.range(1).select(F.lit(name).alias("version"), F.current_timestamp().alias("finished_at"))
     .write.mode("append").parquet(f"{out_dir}/versions"))


def current_version(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest complete version in ``out_dir``."""
    return f"{out_dir}/data/" + spark.read.parquet(f"{out_dir}/versions").agg(F.max_by("version", "finished_at")).first()[0]


def saved(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the only table, ``name``, of a new version, and return it as read back."""
    version = new_version(out_dir)
    df.write.parquet(f"{version}/{name}")
    publish(df.sparkSession, out_dir, version)
    return df.sparkSession.read.parquet(f"{version}/{name}")
