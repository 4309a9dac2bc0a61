"""Helpers that the corpus jobs share: reading tables, word patterns, stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cosmoslab.session import scratch_path

# Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"

# Makes Spark remove a query's shuffle files when the query ends, not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``, as it is now."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then read files that survive lost executors, instead of
    computing ``df`` again for each use. Its shuffle files, which nothing reads
    again, are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{scratch_path(spark, name)}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def blocks(texts: Sequence[str], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with at most ``most`` characters each, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > most:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def whole_groups(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of whole groups, where each group begins and its size, from rows sorted by their first ``columns``."""
    rest = None
    for batch in _with_end(batches):
        found = [x for x in (rest, batch) if x is not None and len(x)]
        if not found:
            continue
        rows = pa.concat_batches(found)
        new = np.zeros(len(rows), dtype=bool)
        new[0] = True
        for i in range(columns):
            values = rows.column(i).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(new)
        if batch is not None:  # the last group may go on in the next batch
            rest, rows, starts = rows.slice(starts[-1]), rows.slice(0, starts[-1]), starts[:-1]
        if len(starts):
            yield rows, starts, np.diff(starts, append=len(rows))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
