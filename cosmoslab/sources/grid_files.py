"""Projection grids as headerless CSV text: line ``i`` holds the ``n`` values of
row ``i``, comma-separated, zeros included.

Parsing keeps every line (the first line is data, never a header). Writing
turns a sparse grid into dense lines without a cross join: each line is
assembled from that line's non-empty cells, and the line numbers come from
the grid's parameters, so an empty grid still writes ``n`` lines of zeros.
One grid is bounded by ``n * n`` values whatever the input size, so a grid is
written by one task into its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Saved grid names: hist2d_{axis}_{lo}_{hi}_{bins}_log.csv (the counts are raw).
GRID_NAME = r"hist2d_([xyz])_(-?[0-9]+)_(-?[0-9]+)_([0-9]+)_log\.csv$"
# Folders of grids that this library saves.
GRID_FOLDER = r"/axis=([xyz])/lo=(-?[0-9]+)(?:\.0)?/hi=(-?[0-9]+)(?:\.0)?/bins=([0-9]+)/"
# Number format of saved grids (18 digits after the point, exponent form).
NUMBER_FORMAT = "%.18e"


def _named(path: str, part: int) -> Column:
    """A part of the grid's name, from the file name or else from its folders."""
    return F.when(F.col(path).rlike(GRID_FOLDER), F.regexp_extract(path, GRID_FOLDER, part)).otherwise(
        F.regexp_extract(path, GRID_NAME, part))


def parse_grid_texts(texts: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per number: ``(path, axis, lo, hi, bins, i, j, value)``.

    Lines are split on LF with a preceding CR removed; the empty piece after a
    final line end is not a line. ``i`` is the line number and ``j`` the
    position in the line, both from 0.
    """
    lines = F.split(F.regexp_replace(F.col(content), "\r\n", "\n"), "\n", -1)
    n = F.size(lines)
    lines = F.when((n > 0) & (F.element_at(lines, -1) == F.lit("")), F.slice(lines, 1, n - 1)).otherwise(lines)
    named = texts.select(
        F.col(path).alias("path"),
        _named(path, 1).alias("axis"), _named(path, 2).try_cast("int").alias("lo"),
        _named(path, 3).try_cast("int").alias("hi"), _named(path, 4).try_cast("int").alias("bins"),
        lines.alias("_lines"))
    per_line = named.select("path", "axis", "lo", "hi", "bins", F.posexplode("_lines").alias("i", "_line"))
    # A grid text arrives as one row; spreading its lines over tasks lets many
    # tasks split numbers instead of one task per file.
    spark = texts.sparkSession
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_line = per_line.repartition(n_tasks)
    per_value = per_line.select("path", "axis", "lo", "hi", "bins", "i",
                                F.posexplode(F.split("_line", ",", -1)).alias("j", "_tok"))
    return (per_value.where(F.trim("_tok") != "")
            .select("path", "axis", "lo", "hi", "bins", F.col("i").cast("int").alias("i"),
                    F.col("j").cast("int").alias("j"), F.trim("_tok").try_cast("double").alias("value")))


def read_grid_files(spark: SparkSession, location: str) -> DataFrame:
    """Read saved grid files (a file, folder or glob) as ``(path, content)``, one row per file."""
    return (spark.read.text(location, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("content")))


def dense_lines(cells: DataFrame, grids: DataFrame, keys: Sequence[str], bins: int,
                value: str = "count") -> DataFrame:
    """Dense text lines of sparse grids: ``(keys..., i, line)`` with ``bins`` lines per grid.

    ``cells`` holds ``(keys..., i, j, value)`` for non-empty cells; ``grids``
    holds one row per grid to write (its key values), so grids without any
    cell still get all-zero lines.
    """
    n = int(bins)
    per_line = (cells.groupBy(*keys, "i")
                .agg(F.map_from_entries(F.collect_list(F.struct(F.col("j"), F.col(value).cast("double"))))
                     .alias("_m")))
    all_lines = grids.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    text = F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda j: F.format_string(NUMBER_FORMAT, F.coalesce(F.try_element_at(F.col("_m"), j), F.lit(0.0)))), ",")
    return all_lines.join(per_line, [*keys, "i"], "left").select(*keys, "i", text.alias("line"))


def write_grid_csv(lines: DataFrame, out_dir: str, keys: Sequence[str]) -> None:
    """Write each grid's lines, in line order, to its own folder ``key=value/...`` under ``out_dir``.

    All lines of a grid go to one task (a grid is at most ``n`` lines), sorted
    by line number, so each grid folder holds one ordered text file. A grid
    replaces the one saved earlier under the same keys; others stay.
    """
    (lines.repartition(*keys).sortWithinPartitions(*keys, "i")
     .select(*keys, "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).text(out_dir))
