"""Tables kept in buckets, of which new deliveries rewrite only those they touch.

Every row lies in the bucket that its values name. An update writes the touched buckets
anew and then a list that names, for each bucket, the version that holds it. Readers follow
the newest list, so a stopped update leaves the table as it was, and running it again
gives the same rows. The list has one row for each bucket and is read by the driver:
choose buckets whose number does not grow with the data. Old versions are not removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cosmoslab.operators.deliveries import latest_rows
from cosmoslab.sources.versions import current_version, new_version, publish


def versions_in_use(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """The version that holds each bucket of the table in ``out_dir``; empty before the first update."""
    try:
        newest = current_version(spark, out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.bucket: r.version for r in spark.read.parquet(f"{newest}/buckets").collect()}


def read_buckets(spark: SparkSession, out_dir: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """Rows of the given buckets, or of all, with their ``bucket``; files of other buckets are not touched."""
    held = versions_in_use(spark, out_dir)
    wanted = held.keys() if buckets is None else held.keys() & set(buckets)
    if not wanted:
        return spark.createDataFrame([], schema).withColumn("bucket", F.lit(0))
    paths = [f"{out_dir}/rows/version={held[b]}/bucket={b}" for b in sorted(wanted)]
    return (spark.read.option("basePath", f"{out_dir}/rows").schema(StructType([*schema]).add("bucket", "integer").add("version", "string"))
            .parquet(*paths).drop("version"))


def upsert(rows: DataFrame, out_dir: str, key: str, bucket: Column, moves: bool = True,
           order: Column | None = None) -> set[int]:
    """Bring the table in ``out_dir`` up to date with delivered ``rows``; returns the buckets written anew.

    For each ``key`` the row with the latest ``written_at`` stays, in whatever order rows arrive.
    ``bucket`` gives an integer from a row's values. A row may change its bucket from one delivery
    to the next; the keys of all stored rows are then searched for the old one. Pass
    ``moves=False`` if the bucket depends on the key alone, which spares that search. Rows of a
    bucket are sorted by ``order``, or else by key, so that readers can skip parts of its files.
    """
    spark, schema = rows.sparkSession, rows.schema
    held, version = versions_in_use(spark, out_dir), new_version(out_dir)
    current, touched = latest_rows(rows, key), set()
    if held:
        current.withColumn("bucket", bucket.cast("int")).write.parquet(f"{version}/arrived")
        arrived = spark.read.parquet(f"{version}/arrived")
        places = arrived.select("bucket")
        if moves:
            stored = read_buckets(spark, out_dir, schema).select(key, "bucket")
            places = places.union(stored.join(arrived.select(key), key, "left_semi").select("bucket"))
        touched = {r.bucket for r in places.distinct().collect()}
        current = latest_rows(read_buckets(spark, out_dir, schema, touched).unionByName(arrived).drop("bucket"), key)
    name = version.rsplit("/", 1)[-1]
    written = f"{out_dir}/rows/version={name}"
    order = F.col(key) if order is None else order
    # A crowded bucket is cut along its order, so no task has to write it alone.
    (current.select(*schema.names, bucket.cast("int").alias("bucket")).repartitionByRange("bucket", order, key)
     .sortWithinPartitions("bucket", order).write.partitionBy("bucket").parquet(written))
    found = spark.read.schema(StructType().add(schema[key]).add("bucket", "integer")).parquet(written).select("bucket").distinct()
    new = {r.bucket for r in found.collect()}
    listed = [(b, v) for b, v in held.items() if b not in touched] + [(b, name) for b in new]
    spark.createDataFrame(listed, "bucket int, version string").coalesce(1).write.parquet(f"{version}/buckets")
    publish(spark, out_dir, version)
    return touched | new
