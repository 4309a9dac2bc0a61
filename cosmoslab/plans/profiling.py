"""File profiling and listing jobs: per-file extents and sizes, file status,
file selection, sampling and snapshot selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.operators import profiling as prof
from cosmoslab.operators.deliveries import current_particles
from cosmoslab.operators.points import scale_coordinates
from cosmoslab.plans import sqltext as q
from cosmoslab.sources import listing as lst
from cosmoslab.sources.tables import DEFAULT_SNAP, read_table, snapshot_header


def _scaled(spark: SparkSession, root: str) -> DataFrame:
    cur = current_particles(read_table(spark, root, "dm_particles"), ["file_id", "x", "y", "z"])
    return scale_coordinates(cur)


def file_extents(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box in cMpc/h and particle count of each file that has particles."""
    return prof.file_extents(_scaled(spark, root))


def file_extents_int32(spark: SparkSession, root: str) -> DataFrame:
    """Per-file bounding boxes of positions truncated to 32-bit integers (cMpc/h)."""
    return prof.file_extents_int32(_scaled(spark, root))


def file_extents_report(spark: SparkSession, root: str, snap: int = DEFAULT_SNAP) -> DataFrame:
    """Extents of every expected file, NULL rows for files without particles."""
    num_files = snapshot_header(spark, root, snap).num_files
    return prof.extents_with_gaps(spark, prof.file_extents(_scaled(spark, root)), num_files)


def file_size_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Files per equal bin of particle count."""
    return prof.file_size_histogram(prof.file_extents(_scaled(spark, root)), bins)


def file_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and mode of particles per file."""
    return prof.file_size_summary(prof.file_extents(_scaled(spark, root)))


def file_size_summary_edges(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """The older summary taken over the histogram's bin edges."""
    return prof.file_size_summary_edges(prof.file_extents(_scaled(spark, root)), bins)


def snapshot_file_status(spark: SparkSession, root: str, snap: int = DEFAULT_SNAP) -> DataFrame:
    """Status of every expected snapshot file from the listing and the delivered rows.

    Distinct ids per file are counted over all delivered rows (a two-level
    aggregate keyed by file and id, so no file is gathered into one task).
    """
    num_files = snapshot_header(spark, root, snap).num_files
    listing = lst.latest_listing(read_table(spark, root, "snap_files"))
    dm = (read_table(spark, root, "dm_particles").groupBy("file_id")
          .agg(F.count_distinct("particle_id").alias("n_dm_found")))
    gas = (read_table(spark, root, "gas_cells").groupBy("file_id")
           .agg(F.count_distinct("cell_id").alias("n_gas_found")))
    found = dm.join(gas, "file_id", "full")
    expected = prof.expected_files(spark, num_files, listing)
    return prof.file_status(listing.select("file_id", "path", "n_dm_declared", "n_gas_declared"),
                            found, expected)


def select_files(spark: SparkSession, root: str, id_range: tuple[int, int] | None = (0, 600),
                 ids: Sequence[int] | None = None, pattern: str | None = None) -> DataFrame:
    """Latest listing of the files in an id range, an id list or matching a path glob."""
    return lst.select_files(read_table(spark, root, "snap_files"), id_range, ids, pattern)


def sample_files(spark: SparkSession, root: str, k: int = 100, seed: int = 7) -> DataFrame:
    """``k`` readable snapshot files drawn at random, repeatably for ``seed``."""
    return lst.sample_files(read_table(spark, root, "snap_files"), k, seed)


def select_snapshot(spark: SparkSession, root: str, redshift: float | None = 0.0,
                    snap: int | None = None) -> DataFrame:
    """Header of the snapshot nearest ``redshift`` (ties to the lower number), or of ``snap``."""
    headers = read_table(spark, root, "snap_headers")
    if snap is not None:
        return headers.where(F.col("snap") == F.lit(int(snap)))
    dist = F.abs(F.col("redshift") - F.lit(float(redshift)))
    return headers.orderBy(dist, "snap").limit(1)


# ---------------------------------------------------------------- reference SQL

CURRENT_DM = q.latest("dm_particles", "particle_id")
SCALED_SQL = f"SELECT file_id, {q.mpc('x')} AS x, {q.mpc('y')} AS y, {q.mpc('z')} AS z FROM ({CURRENT_DM})"

FILE_EXTENTS_SQL = (
    f"SELECT file_id, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max, "
    f"min(z) AS z_min, max(z) AS z_max, count(*) AS len FROM ({SCALED_SQL}) GROUP BY file_id")


def _trunc(c: str) -> str:
    return f"CAST(trunc({c}) AS INTEGER)"


FILE_EXTENTS_INT32_SQL = (
    f"SELECT file_id, min({_trunc('x')}) AS x_min, max({_trunc('x')}) AS x_max, min({_trunc('y')}) AS y_min, "
    f"max({_trunc('y')}) AS y_max, min({_trunc('z')}) AS z_min, max({_trunc('z')}) AS z_max, count(*) AS len "
    f"FROM ({SCALED_SQL}) GROUP BY file_id")

FILE_EXTENTS_REPORT_SQL = (
    f"WITH e AS ({FILE_EXTENTS_SQL}), ids AS (SELECT range::INTEGER AS file_id FROM range(0, "
    "(SELECT num_files FROM snap_headers WHERE snap = 99)) UNION SELECT file_id FROM e) "
    "SELECT ids.file_id, x_min, x_max, y_min, y_max, z_min, z_max, len FROM ids LEFT JOIN e USING (file_id)")

FILE_SIZE_HISTOGRAM_SQL = (
    f"WITH e AS ({FILE_EXTENTS_SQL}), r0 AS (SELECT min(len)::DOUBLE a, max(len)::DOUBLE b FROM e), "
    "r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r0), "
    f"c AS (SELECT {q.bin_expr('len::DOUBLE', 'lo', 'hi', 10)} AS bin FROM e, r), "
    "k AS (SELECT range::INTEGER AS bin FROM range(0, 10)) "
    "SELECT k.bin, lo + k.bin * ((hi - lo) / 10.0) AS bin_lo, CASE WHEN k.bin = 9 THEN hi ELSE "
    "lo + (k.bin + 1) * ((hi - lo) / 10.0) END AS bin_hi, (SELECT count(*) FROM c WHERE c.bin = k.bin) AS n_files "
    "FROM k, r")

FILE_SIZE_SUMMARY_SQL = (
    f"WITH e AS ({FILE_EXTENTS_SQL}) SELECT count(*) AS n_files, avg(len) AS mean, median(len)::DOUBLE AS median, "
    "(SELECT len FROM e GROUP BY len ORDER BY count(*) DESC, len LIMIT 1) AS mode FROM e")

FILE_SIZE_SUMMARY_EDGES_SQL = (
    f"WITH h AS ({FILE_SIZE_HISTOGRAM_SQL}), e AS (SELECT bin_lo AS v FROM h UNION ALL "
    "SELECT bin_hi FROM h WHERE bin = 9) SELECT avg(v) AS mean, median(v) AS median, "
    "(SELECT v FROM e GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS mode FROM e")

LATEST_LISTING_SQL = q.latest("snap_files", "file_id", "modified_at")

SNAPSHOT_FILE_STATUS_SQL = (
    f"WITH l AS ({LATEST_LISTING_SQL}), "
    "ids AS (SELECT range::INTEGER AS file_id FROM range(0, (SELECT num_files FROM snap_headers WHERE snap = 99)) "
    "UNION SELECT file_id FROM l), "
    "d AS (SELECT file_id, count(DISTINCT particle_id) AS n FROM dm_particles GROUP BY file_id), "
    "g AS (SELECT file_id, count(DISTINCT cell_id) AS n FROM gas_cells GROUP BY file_id) "
    "SELECT ids.file_id, l.path, CASE WHEN l.path IS NULL THEN 'absent' WHEN l.n_dm_declared IS NULL OR "
    "l.n_gas_declared IS NULL THEN 'unreadable' WHEN coalesce(d.n, 0) < l.n_dm_declared OR "
    "coalesce(g.n, 0) < l.n_gas_declared THEN 'truncated' ELSE 'ok' END AS status, l.n_dm_declared, "
    "coalesce(d.n, 0) AS n_dm_found, l.n_gas_declared, coalesce(g.n, 0) AS n_gas_found "
    "FROM ids LEFT JOIN l USING (file_id) LEFT JOIN d USING (file_id) LEFT JOIN g USING (file_id)")

SELECT_FILES_SQL = (
    f"SELECT file_id, path, n_bytes, modified_at FROM ({LATEST_LISTING_SQL}) WHERE file_id >= 0 AND file_id < 600")

SELECT_SNAPSHOT_SQL = "SELECT * FROM snap_headers ORDER BY abs(redshift - 0.0), snap LIMIT 1"


def save_file_extents_report(spark: SparkSession, root: str, out_dir: str, snap: int = DEFAULT_SNAP) -> DataFrame:
    """Write the extents report as one tab-separated file with a header, ordered by file id.

    The report has one row per expected file, so it is small enough for one
    writer; the global sort keeps file order inside that file.
    """
    report = file_extents_report(spark, root, snap)
    (report.orderBy("file_id").coalesce(1).write.mode("overwrite")
     .option("sep", "\t").option("header", True).csv(out_dir))
    return report


def save_quarantine_list(spark: SparkSession, root: str, out_dir: str, snap: int = DEFAULT_SNAP) -> DataFrame:
    """Write the files whose status is not ``ok`` (inputs are left untouched)."""
    status = snapshot_file_status(spark, root, snap)
    status.where(F.col("status") != "ok").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
