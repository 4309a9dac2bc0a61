"""Shuffled shards of a corpus by a two-pass external shuffle.

The first pass scatters the records over buckets that fit into memory, by a
seeded hash. The second shuffles each bucket (Fisher-Yates). All buckets in a row
are then one random order of all records, and it is dealt out to the shards in
turn, so that their row counts differ by one at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 32 << 20
OFFSET_BLOCK = 4096  # buckets whose offsets one task adds up


def _offsets(counts: DataFrame) -> DataFrame:
    """(of_bucket, offset): rows in all buckets before each one, added up by blocks of buckets."""
    block = (F.col("bucket") / OFFSET_BLOCK).cast("long")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("block").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("block", block)
    blocks = counts.groupBy("block").agg(F.sum("n").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (counts.withColumn("inner", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(blocks, "block")
            .select(F.col("bucket").alias("of_bucket"), (F.col("base") + F.col("inner")).alias("offset")))


def shuffled_shards(df: DataFrame, shards: int, record: Sequence[str], size: str, seed: int = 0) -> DataFrame:
    """All rows of ``df`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard).

    ``record`` names columns that tell rows apart, such as a file and a row
    number: they alone, with ``seed``, decide the order, so a repeated run or a
    repeated task gives the same shards. Rows with equal values there share a
    bucket and should be few. ``size`` is a column of bytes; it sets how many
    buckets there are. Nulls are values like others; no rows give no rows.
    """
    spark = df.sparkSession
    total = df.agg(F.sum(size)).first()[0] or 0
    buckets = max(math.ceil(total / BUCKET_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    place = F.xxhash64(F.lit(seed), *record)
    scattered = df.withColumn("_place", place).withColumn("bucket", F.pmod("_place", F.lit(buckets)))
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    schema = T.StructType([*df.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffle(rows: pa.Table, offsets: pa.Table) -> pa.Table:
        bucket, offset = offsets.column("of_bucket")[0].as_py(), offsets.column("offset")[0].as_py()
        order = [("_place", "ascending"), *((c, "ascending") for c in record)]
        rows = rows.take(pc.sort_indices(rows, order))
        at = np.arange(len(rows))
        np.random.default_rng([seed, bucket]).shuffle(at)
        rank = offset + np.arange(len(rows))
        return (rows.take(pa.array(at)).drop_columns(["_place", "bucket"])
                .append_column("shard", pa.array((rank % shards).astype(np.int32)))
                .append_column("slot", pa.array(rank // shards)))

    return (scattered.groupBy("bucket").cogroup(_offsets(counts).groupBy("of_bucket")).applyInArrow(shuffle, schema))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`shuffled_shards` as Parquet, one folder for each shard, in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deal all documents to ``shards`` shuffled shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has none.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text", "_metadata.file_name", F.col("_metadata.row_index").alias("row_index"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"))
    return shuffled_shards(docs, shards, ["file_name", "row_index"], "size").select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
