"""Projection jobs over the dark-matter particles of a snapshot.

Each job reads ``dm_particles`` under ``root``, keeps the current row of every
particle (latest delivery), converts positions to cMpc/h and projects them.
Only the id, ``written_at`` and the coordinates a job needs are read.

At scale the latest-row aggregate is the one full shuffle of a job (it
carries 40 bytes per particle, less after map-side collapsing of copies); the
grid aggregate after it shuffles partial cell counts only. Slab jobs shuffle
less: the latest delivery time of every particle (16 bytes a row) plus the
rows of the slab, which the Parquet scan already narrows. A production
pipeline runs ``ingest_dm_particles`` once and points these operators at the
clean table, where the slab filter reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.functions.binning import Axis
from cosmoslab.functions.quantize import to_half, to_int32
from cosmoslab.operators import grids, points
from cosmoslab.functions.units import to_mpc
from cosmoslab.operators.deliveries import DM_KEY, current_particles, latest_rows_where
from cosmoslab.plans import sqltext as q
from cosmoslab.sources.ingest import read_ingested
from cosmoslab.sources.listing import sample_files as draw_files
from cosmoslab.sources.tables import read_table

BOX_KPC = Axis(0.0, 205000.0, 500)


def scaled_particles(spark: SparkSession, root: str, cols: Sequence[str] = ("x", "y", "z"),
                     extra: Sequence[str] = ()) -> DataFrame:
    """Current particles with positions in cMpc/h: ``(particle_id, extra..., cols...)``."""
    raw = read_table(spark, root, "dm_particles")
    cur = current_particles(raw, [*extra, *cols])
    return points.scale_coordinates(cur, cols)


def slab_particles(spark: SparkSession, root: str, axis: str = "z", lo: float = 0.0, hi: float = 10.0,
                   closed: str = "left", extra: Sequence[str] = ()) -> DataFrame:
    """Current particles whose scaled coordinate on ``axis`` lies in the slab,
    with positions in cMpc/h: ``(particle_id, extra..., x, y, z)``.

    The slab test runs on the raw rows before deduplication
    (see ``latest_rows_where``): only the ids and delivery times of all rows
    are shuffled, plus the slab's candidate rows. A wider test in raw ckpc/h on
    the bare column reaches the Parquet scan, so row groups whose range on
    ``axis`` misses the slab are skipped; the exact test is on ``c * 0.001``.
    """
    return current_in_slabs(read_table(spark, root, "dm_particles"), [axis], lo, hi, closed, extra)


def _in_slab(axis: str, lo: float, hi: float, closed: str) -> Column:
    c = F.col(points.check_axis(axis))
    return points.raw_slab_prefilter(c, lo, hi) & points.slab_condition(to_mpc(c), lo, hi, closed)


def current_in_slabs(deliveries: DataFrame, axes: Sequence[str], lo: float, hi: float,
                     closed: str = "left", extra: Sequence[str] = ()) -> DataFrame:
    """Current particles of ``deliveries`` lying in the slab along any of ``axes``, scaled to cMpc/h."""
    # Each exact test implies its raw pre-filter, so AND-ing the OR of the bare
    # pre-filters changes nothing but lets the Parquet scan evaluate it.
    near = reduce(lambda a, b: a | b, [points.raw_slab_prefilter(F.col(a), lo, hi) for a in axes])
    cond = near & reduce(lambda a, b: a | b, [_in_slab(a, lo, hi, closed) for a in axes])
    cur = latest_rows_where(deliveries, DM_KEY, [*extra, "x", "y", "z"], cond)
    return points.scale_coordinates(cur, ("x", "y", "z")).select(DM_KEY, *extra, "x", "y", "z")


def slab_projection_all_axes(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 10.0,
                             bins: int = 500) -> DataFrame:
    """The flagship slab projected along x, y and z from one scan.

    Equal to the union of ``slab_projection`` for the three axes, but the
    particles are read and deduplicated once: the Parquet scan keeps rows in
    any of the three slabs (the OR of three range filters reaches it), and
    the grid aggregation is keyed by axis and cell.
    """
    pts = current_in_slabs(read_table(spark, root, "dm_particles"), ("x", "y", "z"), lo, hi)
    return grids.slab_projections(pts, ("x", "y", "z"), lo, hi, Axis(0.0, 205.0, bins))


def slab_projection(spark: SparkSession, root: str, axis: str = "z", lo: float = 0.0,
                    hi: float = 10.0, bins: int = 500) -> DataFrame:
    """Flagship: particles of the slab ``lo <= c < hi`` (cMpc/h) counted on a
    ``bins`` x ``bins`` grid over [0, 205] of the other two axes."""
    pts = slab_particles(spark, root, axis, lo, hi)
    return grids.slab_projection(pts, axis, lo, hi, Axis(0.0, 205.0, bins))


def histogram2d(spark: SparkSession, root: str, u: str = "x", v: str = "y", bins: int = 500,
                lo: float = 0.0, hi: float = 205000.0) -> DataFrame:
    """Particles counted on a fixed grid in raw ckpc/h: ``(i, j, count)``."""
    cur = current_particles(read_table(spark, root, "dm_particles"), [u, v])
    ax = Axis(lo, hi, bins)
    return grids.histogram2d(cur, u, v, ax, ax)


def histogram2d_auto(spark: SparkSession, root: str, u: str = "x", v: str = "y",
                     bins: int = 500) -> DataFrame:
    """Particles counted on a grid spanning their own min and max on ``u`` and ``v``."""
    cur = current_particles(read_table(spark, root, "dm_particles"), [u, v])
    return grids.histogram2d_auto(cur, u, v, bins)


def per_file_projections(spark: SparkSession, root: str, bins: int = 500) -> DataFrame:
    """xy, yz and xz histograms of every file, each on the file's own range."""
    cur = current_particles(read_table(spark, root, "dm_particles"), ["file_id", "x", "y", "z"])
    return grids.per_file_projections(cur, bins)


def stacked_histogram(spark: SparkSession, root: str, bins: int = 500, lo: float | None = 100.0,
                      hi: float | None = 105.0) -> DataFrame:
    """Legacy per-file-range grid of the closed slab ``lo <= z <= hi`` (cMpc/h), or of the whole box without limits."""
    if lo is None or hi is None:
        return grids.stacked_histogram(scaled_particles(spark, root, extra=["file_id"]), bins, "z", None, None)
    pts = slab_particles(spark, root, "z", lo, hi, "both", extra=["file_id"])
    return grids.stacked_histogram(pts, bins, "z", lo, hi, "both")


def stacked_histogram_whole_box(spark: SparkSession, root: str, bins: int = 200) -> DataFrame:
    """Legacy grid of all particles, each file on its own range."""
    return stacked_histogram(spark, root, bins, None, None)


def slab_sweep(spark: SparkSession, root: str, axis: str = "z", start: float = 0.0,
               stop: float = 205.0, width: float = 10.0, bins: int = 500) -> DataFrame:
    """One grid per consecutive half-open slab along ``axis``, in one pass."""
    pts = scaled_particles(spark, root)
    return grids.slab_sweep(pts, axis, start, stop, width, Axis(0.0, 205.0, bins))


def slab_sweep_all_axes(spark: SparkSession, root: str, start: float = 0.0, stop: float = 205.0,
                        width: float = 10.0, bins: int = 500) -> DataFrame:
    """One grid per consecutive half-open slab along each of x, y and z, from
    one scan and one deduplication: ``(axis, slab_lo, slab_hi, i, j, count)``."""
    pts = scaled_particles(spark, root)
    return grids.slab_sweeps(pts, ("x", "y", "z"), start, stop, width, Axis(0.0, 205.0, bins))


def resolution_sweep(spark: SparkSession, root: str, bins: Sequence[int] = (250, 125, 100, 50),
                     lo: float = 100.0, hi: float = 105.0) -> DataFrame:
    """The closed slab ``lo <= z <= hi`` at several resolutions, in one pass."""
    pts = slab_particles(spark, root, "z", lo, hi, "both")
    return grids.resolution_sweep(pts, bins, "z", lo, hi, "both")


def crop_viewport(spark: SparkSession, root: str, u_lo: float = 0.0, u_hi: float = 50.0,
                  v_lo: float = 0.0, v_hi: float = 50.0, axis: str = "z", lo: float = 0.0,
                  hi: float = 10.0, bins: int = 500) -> DataFrame:
    """Cells of the flagship grid whose bins touch a rectangle (cMpc/h)."""
    ax = Axis(0.0, 205.0, bins)
    cells = slab_projection(spark, root, axis, lo, hi, bins)
    return grids.crop_viewport(cells, ax, ax, u_lo, u_hi, v_lo, v_hi).select("i", "j", "count")


def project_points(spark: SparkSession, root: str, axis: str = "z") -> DataFrame:
    """Each particle's in-plane coordinates and depth (cMpc/h)."""
    return points.project_points(scaled_particles(spark, root), axis)


def scale_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each particle's position in cMpc/h."""
    return scaled_particles(spark, root).select("particle_id", "x", "y", "z")


def slab_filter(spark: SparkSession, root: str, axis: str = "z", lo: float = 0.0,
                hi: float = 10.0, closed: str = "left") -> DataFrame:
    """Particles whose scaled coordinate on ``axis`` lies in the slab."""
    return slab_particles(spark, root, axis, lo, hi, closed)


def quantize_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Scaled positions truncated to int32 and rounded to half precision."""
    pts = scaled_particles(spark, root)
    return pts.select("particle_id",
                      *[to_int32(c).alias(f"{c}_int") for c in ("x", "y", "z")],
                      *[to_half(c).alias(f"{c}_half") for c in ("x", "y", "z")])


def sampled_slab_projection(spark: SparkSession, root: str, k: int = 100, seed: int = 7,
                            axis: str = "z", lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Preview of the flagship grid from ``k`` randomly drawn whole files.

    The drawn file list holds at most ``k`` ids, so it is broadcast to a
    semi-join on the particles' current file.
    """
    drawn = F.broadcast(draw_files(read_table(spark, root, "snap_files"), k, seed))
    pts = slab_particles(spark, root, axis, lo, hi, extra=["file_id"]).join(drawn, "file_id", "left_semi")
    return grids.slab_projection(pts, axis, lo, hi).select("i", "j", "count")


def slab_projection_from_ingested(spark: SparkSession, ingest_dir: str, axis: str = "z", lo: float = 0.0,
                                  hi: float = 10.0, bins: int = 500) -> DataFrame:
    """Flagship grid over the output of the particle ingest (one current row per particle).

    No deduplication is needed, and a slightly wider filter in raw units sits
    beside the exact scaled test: it reaches the Parquet scan, so files and row
    groups whose z range misses the slab are skipped. Clean and quarantined
    rows are both read: a particle exactly on the box's upper face is
    quarantined, yet the closed last bin counts it.
    """
    current = read_ingested(spark, ingest_dir).select("particle_id", "x", "y", "z")
    near = current.where(points.raw_slab_prefilter(F.col(axis), lo, hi))
    return grids.slab_projection(points.scale_coordinates(near), axis, lo, hi, Axis(0.0, 205.0, bins))


# ---------------------------------------------------------------- reference SQL

CURRENT_DM = q.latest("dm_particles", "particle_id")


def _slab_sql(axis: str, lo: float, hi: float, n: int, closed: str = "left",
              source: str = "cur") -> str:
    u, v = points.PLANES[axis]
    upper = "<" if closed == "left" else "<="
    return (f"SELECT {q.bin_expr(q.mpc(u), 0.0, 205.0, n)} AS i, "
            f"{q.bin_expr(q.mpc(v), 0.0, 205.0, n)} AS j FROM {source} "
            f"WHERE {q.mpc(axis)} >= {q.dbl(lo)} AND {q.mpc(axis)} {upper} {q.dbl(hi)}")


SLAB_PROJECTION_SQL = (
    f"WITH cur AS ({CURRENT_DM}), b AS ({_slab_sql('z', 0.0, 10.0, 500)}) "
    "SELECT 'z' AS axis, 0.0::DOUBLE AS lo, 10.0::DOUBLE AS hi, i, j, count(*) AS count "
    "FROM b WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j")

SLAB_PROJECTION_ALL_AXES_SQL = (
    f"WITH cur AS ({CURRENT_DM}) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS axis, 0.0::DOUBLE AS lo, 10.0::DOUBLE AS hi, i, j, count(*) AS count "
        f"FROM ({_slab_sql(a, 0.0, 10.0, 500)}) WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j"
        for a in "xyz"))

HISTOGRAM2D_SQL = (
    f"WITH cur AS ({CURRENT_DM}), b AS (SELECT {q.bin_expr('x', 0.0, 205000.0, 500)} AS i, "
    f"{q.bin_expr('y', 0.0, 205000.0, 500)} AS j FROM cur) "
    "SELECT i, j, count(*) AS count FROM b WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j")

HISTOGRAM2D_AUTO_SQL = (
    f"WITH cur AS ({CURRENT_DM}), c AS (SELECT x, y FROM cur WHERE {q.notnan('x')} AND {q.notnan('y')}), "
    "r0 AS (SELECT min(x) a, max(x) b, min(y) c, max(y) d FROM c), "
    "r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS ulo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS uhi, "
    "CASE WHEN c = d THEN c - 0.5 ELSE c END AS vlo, CASE WHEN c = d THEN d + 0.5 ELSE d END AS vhi FROM r0), "
    f"bb AS (SELECT {q.bin_expr('x', 'ulo', 'uhi', 500)} AS i, {q.bin_expr('y', 'vlo', 'vhi', 500)} AS j, "
    "ulo, uhi, vlo, vhi FROM c, r) "
    "SELECT i, j, count(*) AS count, any_value(ulo) AS u_min, any_value(uhi) AS u_max, "
    "any_value(vlo) AS v_min, any_value(vhi) AS v_max FROM bb "
    "WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j")

PER_FILE_PROJECTIONS_SQL = (
    f"WITH cur AS ({CURRENT_DM}), c AS (SELECT file_id, x, y, z FROM cur WHERE {q.notnan('x')} "
    f"AND {q.notnan('y')} AND {q.notnan('z')}), "
    "r0 AS (SELECT file_id, min(x) x0, max(x) x1, min(y) y0, max(y) y1, min(z) z0, max(z) z1 "
    "FROM c GROUP BY file_id), "
    "r AS (SELECT file_id, "
    + ", ".join(f"CASE WHEN {a}0 = {a}1 THEN {a}0 - 0.5 ELSE {a}0 END AS {a}lo, "
                f"CASE WHEN {a}0 = {a}1 THEN {a}1 + 0.5 ELSE {a}1 END AS {a}hi" for a in "xyz")
    + " FROM r0), j AS (SELECT * FROM c JOIN r USING (file_id)), b AS ("
    + " UNION ALL ".join(
        f"SELECT file_id, '{p}' AS plane, {q.bin_expr(a, a + 'lo', a + 'hi', 500)} AS i, "
        f"{q.bin_expr(b, b + 'lo', b + 'hi', 500)} AS j FROM j"
        for p, (a, b) in points.PLANE_AXES.items())
    + ") SELECT file_id, plane, i, j, count(*) AS count FROM b "
    "WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY file_id, plane, i, j")

def _stacked_sql(bins: int, slab: str) -> str:
    return (
        f"WITH cur AS ({CURRENT_DM}), c AS (SELECT file_id, {q.mpc('x')} AS x, {q.mpc('y')} AS y, "
        f"{q.mpc('z')} AS z FROM cur), s AS (SELECT * FROM c WHERE x IS NOT NULL AND y IS NOT NULL "
        f"AND z IS NOT NULL AND {slab}), "
        "r0 AS (SELECT file_id, min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM s GROUP BY file_id), "
        "r AS (SELECT file_id, CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END xlo, "
        "CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END xhi, CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END ylo, "
        "CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END yhi FROM r0), "
        f"b AS (SELECT {q.bin_expr('x', 'xlo', 'xhi', bins)} AS i, {q.bin_expr('y', 'ylo', 'yhi', bins)} AS j "
        "FROM s JOIN r USING (file_id)) "
        "SELECT i, j, count(*) AS count FROM b WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j")


STACKED_HISTOGRAM_SQL = _stacked_sql(500, "z >= 100.0 AND z <= 105.0")
STACKED_HISTOGRAM_WHOLE_BOX_SQL = _stacked_sql(200, "true")

SLAB_SWEEP_SQL = (
    f"WITH cur AS ({CURRENT_DM}), c AS (SELECT {q.mpc('x')} AS x, {q.mpc('y')} AS y, "
    f"{q.mpc('z')} AS z FROM cur), s AS (SELECT range AS k, k * 10.0 AS slab_lo, "
    "least((k + 1) * 10.0, 205.0) AS slab_hi FROM range(0, 21)), "
    f"b AS (SELECT slab_lo, slab_hi, {q.bin_expr('x', 0.0, 205.0, 500)} AS i, "
    f"{q.bin_expr('y', 0.0, 205.0, 500)} AS j FROM c JOIN s ON c.z >= s.slab_lo AND c.z < s.slab_hi) "
    "SELECT slab_lo, slab_hi, i, j, count(*) AS count FROM b "
    "WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY slab_lo, slab_hi, i, j")

SLAB_SWEEP_ALL_AXES_SQL = (
    f"WITH cur AS ({CURRENT_DM}), c AS (SELECT {q.mpc('x')} AS x, {q.mpc('y')} AS y, "
    f"{q.mpc('z')} AS z FROM cur), s AS (SELECT range AS k, k * 10.0 AS slab_lo, "
    "least((k + 1) * 10.0, 205.0) AS slab_hi FROM range(0, 21)), b AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS axis, slab_lo, slab_hi, {q.bin_expr(u, 0.0, 205.0, 500)} AS i, "
        f"{q.bin_expr(v, 0.0, 205.0, 500)} AS j FROM c JOIN s ON c.{a} >= s.slab_lo AND c.{a} < s.slab_hi"
        for a, (u, v) in points.PLANES.items())
    + ") SELECT axis, slab_lo, slab_hi, i, j, count(*) AS count FROM b "
    "WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY axis, slab_lo, slab_hi, i, j")

RESOLUTION_SWEEP_SQL = (
    f"WITH cur AS ({CURRENT_DM}), b AS ("
    + " UNION ALL ".join(
        f"SELECT {n} AS bins, i, j FROM ({_slab_sql('z', 100.0, 105.0, n, 'both')})"
        for n in (250, 125, 100, 50))
    + ") SELECT bins, i, j, count(*) AS count FROM b WHERE i IS NOT NULL AND j IS NOT NULL "
    "GROUP BY bins, i, j")

CROP_VIEWPORT_SQL = (
    f"SELECT i, j, count FROM ({SLAB_PROJECTION_SQL}) WHERE "
    "i * (205.0 / 500) <= 50.0 AND (CASE WHEN i + 1 = 500 THEN 205.0 ELSE (i + 1) * (205.0 / 500) END) >= 0.0 "
    "AND j * (205.0 / 500) <= 50.0 AND (CASE WHEN j + 1 = 500 THEN 205.0 ELSE (j + 1) * (205.0 / 500) END) >= 0.0")

PROJECT_POINTS_SQL = (
    f"WITH cur AS ({CURRENT_DM}) SELECT particle_id, {q.mpc('x')} AS u, {q.mpc('y')} AS v, "
    f"{q.mpc('z')} AS depth FROM cur")

SCALE_COORDINATES_SQL = (
    f"WITH cur AS ({CURRENT_DM}) SELECT particle_id, {q.mpc('x')} AS x, {q.mpc('y')} AS y, "
    f"{q.mpc('z')} AS z FROM cur")

SLAB_FILTER_SQL = (
    f"SELECT * FROM ({SCALE_COORDINATES_SQL}) WHERE z >= 0.0 AND z < 10.0")


def save_sampled_slab_projection(spark: SparkSession, root: str, out_dir: str, k: int = 100, seed: int = 7,
                                 axis: str = "z", lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Write the preview grid and the drawn file ids next to it (``grid/`` and ``drawn_files/``)."""
    draw_files(read_table(spark, root, "snap_files"), k, seed).write.mode("overwrite").parquet(f"{out_dir}/drawn_files")
    drawn = F.broadcast(spark.read.parquet(f"{out_dir}/drawn_files"))
    pts = slab_particles(spark, root, axis, lo, hi, extra=["file_id"]).join(drawn, "file_id", "left_semi")
    grids.slab_projection(pts, axis, lo, hi).select("i", "j", "count").write.mode("overwrite").parquet(f"{out_dir}/grid")
    return spark.read.parquet(f"{out_dir}/grid")
