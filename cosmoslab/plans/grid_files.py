"""Jobs over saved projection grids: import, merge, normalize, recolour, and
saving the flagship grid as dense CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.operators import grids
from cosmoslab.plans import projections
from cosmoslab.sources import grid_files as gf
from cosmoslab.sources.tables import read_table


def import_saved_grids(spark: SparkSession, root: str) -> DataFrame:
    """Saved headerless CSV count grids read back as cells, keeping every line."""
    return gf.parse_grid_texts(read_table(spark, root, "grid_texts"))


def merge_grids(spark: SparkSession, root: str) -> DataFrame:
    """Saved grids of equal shape added cell by cell."""
    cells = import_saved_grids(spark, root)
    return grids.merge_grids(cells, "bins", "value").select("bins", "i", "j", "value", "n_grids")


def normalize_grid(spark: SparkSession, root: str) -> DataFrame:
    """Saved grid cells mapped to [0, 1] by fixed log limits, linear and log min-max."""
    return grids.normalize_grid(import_saved_grids(spark, root))


def recolor_saved_grids(spark: SparkSession, root: str) -> DataFrame:
    """Every saved grid turned into coloured pixels through every palette."""
    return grids.colorize_grid(import_saved_grids(spark, root), read_table(spark, root, "palettes"))


def save_slab_projection(spark: SparkSession, root: str, out_dir: str, axis: str = "z",
                         lo: float = 0.0, hi: float = 10.0, bins: int = 500) -> DataFrame:
    """Compute the flagship grid and write it as dense CSV (``bins`` lines of ``bins``
    raw counts) under ``out_dir/axis=../lo=../hi=../bins=..``; returns the sparse grid."""
    cells = projections.slab_projection(spark, root, axis, lo, hi, bins)
    keys = ["axis", "lo", "hi", "bins"]
    grid_keys = spark.range(1).select(F.lit(axis).alias("axis"), F.lit(float(lo)).alias("lo"),
                                      F.lit(float(hi)).alias("hi"), F.lit(bins).alias("bins"))
    gf.write_grid_csv(gf.dense_lines(cells.withColumn("bins", F.lit(bins)), grid_keys, keys, bins), out_dir, keys)
    return cells


def save_slab_projection_all_axes(spark: SparkSession, root: str, out_dir: str, lo: float = 0.0,
                                  hi: float = 10.0, bins: int = 500) -> DataFrame:
    """Compute the slab projections along x, y and z in one pass and write each as
    dense CSV under ``out_dir/axis=../lo=../hi=../bins=..`` (empty slabs write zeros)."""
    cells = projections.slab_projection_all_axes(spark, root, lo, hi, bins)
    keys = ["axis", "lo", "hi", "bins"]
    grid_keys = spark.createDataFrame([(a, float(lo), float(hi), bins) for a in "xyz"],
                                      "axis string, lo double, hi double, bins int")
    gf.write_grid_csv(gf.dense_lines(cells.withColumn("bins", F.lit(bins)), grid_keys, keys, bins), out_dir, keys)
    return cells


# ---------------------------------------------------------------- reference SQL

IMPORT_SAVED_GRIDS_SQL = (
    "WITH g0 AS (SELECT path, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS ls "
    "FROM grid_texts), g AS (SELECT path, CASE WHEN ls[len(ls)] = '' THEN ls[1:len(ls) - 1] ELSE ls END AS ls "
    "FROM g0), l AS (SELECT path, unnest(ls) AS line, generate_subscripts(ls, 1) - 1 AS i FROM g), "
    "c AS (SELECT path, i, unnest(string_split(line, ',')) AS tok, "
    "generate_subscripts(string_split(line, ','), 1) - 1 AS j FROM l) "
    "SELECT path, regexp_extract(path, 'hist2d_([xyz])_', 1) AS axis, "
    "CAST(regexp_extract(path, 'hist2d_[xyz]_(-?[0-9]+)_', 1) AS INTEGER) AS lo, "
    "CAST(regexp_extract(path, 'hist2d_[xyz]_-?[0-9]+_(-?[0-9]+)_', 1) AS INTEGER) AS hi, "
    "CAST(regexp_extract(path, '_([0-9]+)_log\\.csv$', 1) AS INTEGER) AS bins, "
    "CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, CAST(trim(tok) AS DOUBLE) AS value FROM c WHERE trim(tok) <> ''")

MERGE_GRIDS_SQL = (
    f"SELECT bins, i, j, sum(value) AS value, CAST(count(*) AS INTEGER) AS n_grids FROM ({IMPORT_SAVED_GRIDS_SQL}) "
    "GROUP BY bins, i, j")

NORMALIZE_GRID_SQL = (
    f"WITH c AS ({IMPORT_SAVED_GRIDS_SQL}), s AS (SELECT path, min(value) s_lo, max(value) s_hi, "
    "min(value) FILTER (WHERE value > 0) plo, max(value) FILTER (WHERE value > 0) phi FROM c GROUP BY path) "
    "SELECT c.path, c.i, c.j, least(greatest((ln(1 + value) - 5.0) / 8.0, 0.0), 1.0) AS fixed_norm, "
    "CASE WHEN s_hi <> s_lo THEN (value - s_lo) / (s_hi - s_lo) END AS linear_norm, "
    "CASE WHEN value > 0 AND phi <> plo THEN (log10(value) - log10(plo)) / (log10(phi) - log10(plo)) END AS log_norm "
    "FROM c JOIN s USING (path)")

RECOLOR_SAVED_GRIDS_SQL = (
    f"WITH c AS ({IMPORT_SAVED_GRIDS_SQL}), lv AS (SELECT path, i, j, CAST(least(floor(least(greatest("
    "(ln(1 + value) - 5.0) / 8.0, 0.0), 1.0) * 256), 255) AS INTEGER) AS level FROM c), "
    "p AS (SELECT DISTINCT palette, level, r, g, b FROM palettes) "
    "SELECT lv.path, p.palette, lv.i, lv.j, lv.level, p.r, p.g, p.b FROM lv JOIN p USING (level)")
