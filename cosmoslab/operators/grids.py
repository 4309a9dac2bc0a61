"""Projection grids: counts, sums and means of points on fixed 2-D bins.

A grid is kept sparse, as ``(keys..., i, j, value)`` rows for non-empty
cells. Every operator here is one aggregation: bin expressions are computed
inside the scan's whole-stage code, partial aggregates combine per input
partition, and the shuffle carries partial cell values, never points. Sweeps
over slabs, resolutions or projection planes make the parameter a grouping key
so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoslab.functions.binning import Axis, auto_range, bin_index, bin_of_in_range, in_range
from cosmoslab.functions.units import finite
from cosmoslab.operators.points import PLANE_AXES, PLANES, check_axis, slab_condition, slab_filter

# The box in cMpc/h and the flagship resolution.
BOX_MPC = Axis(0.0, 205.0, 500)


def _binned(df: DataFrame, u: str, v: str, u_axis: Axis, v_axis: Axis,
            keep: Sequence[str | Column] = ()) -> DataFrame:
    inside = in_range(u, u_axis.lo, u_axis.hi) & in_range(v, v_axis.lo, v_axis.hi)
    i = bin_of_in_range(F.col(u), u_axis.lo, u_axis.hi, u_axis.bins).alias("i")
    j = bin_of_in_range(F.col(v), v_axis.lo, v_axis.hi, v_axis.bins).alias("j")
    return df.where(inside).select(*keep, i, j)


def histogram2d(df: DataFrame, u: str, v: str, u_axis: Axis, v_axis: Axis,
                by: Sequence[str] = ()) -> DataFrame:
    """Count rows per cell: ``(by..., i, j, count)``; rows outside either range drop."""
    return (_binned(df, u, v, u_axis, v_axis, by)
            .groupBy(*by, "i", "j").agg(F.count(F.lit(1)).alias("count")))


def weighted_grid(df: DataFrame, u: str, v: str, weight: str, u_axis: Axis, v_axis: Axis,
                  by: Sequence[str] = (), name: str = "mass_sum") -> DataFrame:
    """Sum ``weight`` per cell: ``(by..., i, j, name)``."""
    return (_binned(df, u, v, u_axis, v_axis, [*by, F.col(weight).cast("double").alias("_w")])
            .groupBy(*by, "i", "j").agg(F.sum("_w").alias(name)))


def mean_grid(df: DataFrame, u: str, v: str, value: str, u_axis: Axis, v_axis: Axis,
              by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of non-NULL ``value`` per cell, with the number of values averaged."""
    return (_binned(df.where(F.col(value).isNotNull()), u, v, u_axis, v_axis,
                    [*by, F.col(value).cast("double").alias("_v")])
            .groupBy(*by, "i", "j")
            .agg(F.avg("_v").alias(f"mean_{value}"), F.count(F.lit(1)).alias("n_cells")))


def slab_projection(points: DataFrame, axis: str = "z", lo: float = 0.0, hi: float = 10.0,
                    grid: Axis = BOX_MPC, closed: str = "left") -> DataFrame:
    """Count scaled points of one slab on the plane perpendicular to ``axis``.

    ``points`` holds positions in cMpc/h. Returns ``(axis, lo, hi, i, j, count)``
    with ``i`` on the first in-plane axis and ``j`` on the second.
    """
    u, v = PLANES[check_axis(axis)]
    cells = histogram2d(slab_filter(points, axis, lo, hi, closed), u, v, grid, grid)
    return cells.select(F.lit(axis).alias("axis"), F.lit(float(lo)).alias("lo"),
                        F.lit(float(hi)).alias("hi"), "i", "j", "count")


def slab_projections(points: DataFrame, axes: Sequence[str] = ("x", "y", "z"), lo: float = 0.0,
                     hi: float = 10.0, grid: Axis = BOX_MPC, closed: str = "left") -> DataFrame:
    """The slab projection along several axes in one scan and one aggregation.

    A point yields one ``(axis, u, v)`` entry per axis whose slab holds it
    (at most three, usually none or one), and the grid aggregation is keyed by
    the axis as well as the cell. Returns the rows of ``slab_projection`` for
    every axis: ``(axis, lo, hi, i, j, count)``.
    """
    entries = []
    for a in axes:
        u, v = PLANES[check_axis(a)]
        entries.append(F.when(slab_condition(F.col(a), lo, hi, closed),
                              F.struct(F.lit(a).alias("axis"), F.col(u).alias("u"), F.col(v).alias("v"))))
    planar = points.select(F.explode(F.array_compact(F.array(*entries))).alias("_p")).select("_p.*")
    cells = histogram2d(planar, "u", "v", grid, grid, by=["axis"])
    return cells.select("axis", F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"), "i", "j", "count")


def slab_edges(start: float, stop: float, width: float) -> list[tuple[float, float]]:
    """Slabs ``[start + k w, min(start + (k + 1) w, stop))`` for every k with a start below stop."""
    if width <= 0:
        raise ValueError("slab width must be positive")
    out, k = [], 0
    while start + k * width < stop:
        out.append((start + k * width, min(start + (k + 1) * width, stop)))
        k += 1
    return out


def slab_index(c: Column, start: float, stop: float, width: float) -> Column:
    """Index of the half-open slab holding ``c``, NULL outside ``[start, stop)``.

    Like ``bin_index``, the quotient's floor is corrected against the slab
    starts so a value on a boundary lands in the slab that starts there.
    """
    w = F.lit(float(width))
    s = F.lit(float(start))
    guess = F.floor((c - s) / w)
    k = (F.when(c < s + guess * w, guess - 1)
         .when(c >= s + (guess + 1) * w, guess + 1).otherwise(guess))
    ok = c.isNotNull() & ~F.isnan(c) & (c >= s) & (c < F.lit(float(stop)))
    return F.when(ok, k)


def slab_sweep(points: DataFrame, axis: str = "z", start: float = 0.0, stop: float = 205.0,
               width: float = 10.0, grid: Axis = BOX_MPC) -> DataFrame:
    """One grid per consecutive slab along ``axis``, in one scan and one aggregation.

    Returns ``(slab_lo, slab_hi, i, j, count)``; empty slabs give no rows.
    """
    u, v = PLANES[check_axis(axis)]
    k = slab_index(F.col(axis), start, stop, width)
    with_slab = points.select(k.alias("_k"), u, v).where(F.col("_k").isNotNull())
    counts = histogram2d(with_slab, u, v, grid, grid, by=["_k"])
    s, w = F.lit(float(start)), F.lit(float(width))
    return counts.select((s + F.col("_k") * w).alias("slab_lo"),
                         F.least(s + (F.col("_k") + 1) * w, F.lit(float(stop))).alias("slab_hi"),
                         "i", "j", "count")


def slab_sweeps(points: DataFrame, axes: Sequence[str] = ("x", "y", "z"), start: float = 0.0,
                stop: float = 205.0, width: float = 10.0, grid: Axis = BOX_MPC) -> DataFrame:
    """The slab sweep along several axes in one scan and one aggregation.

    Each point yields one ``(axis, slab, u, v)`` entry per axis on which it
    lies inside ``[start, stop)``, so the aggregation input is at most
    ``len(axes)`` rows per point and the shuffle carries partial cell counts.
    Returns ``(axis, slab_lo, slab_hi, i, j, count)``; empty slabs give no rows.
    """
    entries = []
    for a in axes:
        u, v = PLANES[check_axis(a)]
        k = slab_index(F.col(a), start, stop, width)
        entries.append(F.when(k.isNotNull(), F.struct(F.lit(a).alias("axis"), k.alias("_k"),
                                                      F.col(u).alias("u"), F.col(v).alias("v"))))
    planar = points.select(F.explode(F.array_compact(F.array(*entries))).alias("_p")).select("_p.*")
    counts = histogram2d(planar, "u", "v", grid, grid, by=["axis", "_k"])
    s, w = F.lit(float(start)), F.lit(float(width))
    return counts.select("axis", (s + F.col("_k") * w).alias("slab_lo"),
                         F.least(s + (F.col("_k") + 1) * w, F.lit(float(stop))).alias("slab_hi"),
                         "i", "j", "count")


def resolution_sweep(points: DataFrame, bins: Sequence[int] = (250, 125, 100, 50),
                     axis: str = "z", lo: float = 100.0, hi: float = 105.0,
                     closed: str = "both", box: tuple[float, float] = (0.0, 205.0)) -> DataFrame:
    """The same slab at several bin counts, in one scan: ``(bins, i, j, count)``.

    Each point carries one ``(bins, i, j)`` struct per resolution; exploding it
    and grouping on all three keeps one pass over the input.
    """
    u, v = PLANES[check_axis(axis)]
    per_res = F.array(*[
        F.struct(F.lit(int(n)).alias("bins"),
                 bin_index(F.col(u), box[0], box[1], int(n)).alias("i"),
                 bin_index(F.col(v), box[0], box[1], int(n)).alias("j"))
        for n in bins])
    return (slab_filter(points, axis, lo, hi, closed)
            .select(F.explode(per_res).alias("c")).select("c.*")
            .where(F.col("i").isNotNull() & F.col("j").isNotNull())
            .groupBy("bins", "i", "j").agg(F.count(F.lit(1)).alias("count")))


def histogram2d_auto(df: DataFrame, u: str, v: str, bins: int = 500) -> DataFrame:
    """Count on a grid spanning the data's own min and max on ``u`` and ``v``.

    The range is one global aggregate, attached once as a scalar subquery; it
    shares the scan (and any shuffle below it) with the binning pass, so the
    input is read once.
    """
    clean = df.where(finite(u) & finite(v)).select(u, v)
    rng = clean.select(F.struct(F.min(u).alias("a"), F.max(u).alias("b"),
                                F.min(v).alias("c"), F.max(v).alias("d")).alias("r")).scalar()
    u_lo, u_hi = auto_range(F.col("_r.a"), F.col("_r.b"))
    v_lo, v_hi = auto_range(F.col("_r.c"), F.col("_r.d"))
    ranged = clean.withColumn("_r", rng).select(
        u, v, u_lo.alias("u_min"), u_hi.alias("u_max"), v_lo.alias("v_min"), v_hi.alias("v_max"))
    inside = in_range(u, F.col("u_min"), F.col("u_max")) & in_range(v, F.col("v_min"), F.col("v_max"))
    binned = ranged.where(inside).select(
        bin_of_in_range(F.col(u), F.col("u_min"), F.col("u_max"), bins).alias("i"),
        bin_of_in_range(F.col(v), F.col("v_min"), F.col("v_max"), bins).alias("j"),
        "u_min", "u_max", "v_min", "v_max")
    return (binned
            .groupBy("i", "j", "u_min", "u_max", "v_min", "v_max")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("i", "j", "count", "u_min", "u_max", "v_min", "v_max"))


def _per_file_ranges(clean: DataFrame, axes: Sequence[str], key: str = "file_id") -> DataFrame:
    aggs = []
    for a in axes:
        aggs += [F.min(a).alias(f"_{a}_min"), F.max(a).alias(f"_{a}_max")]
    ranges = clean.groupBy(key).agg(*aggs)
    widened = [key]
    for a in axes:
        lo, hi = auto_range(F.col(f"_{a}_min"), F.col(f"_{a}_max"))
        widened += [lo.alias(f"_{a}_lo"), hi.alias(f"_{a}_hi")]
    # One row per file: the table is as small as the file listing, far smaller
    # than the points, so it is broadcast and the points are never shuffled by file.
    return F.broadcast(ranges.select(*widened))


def per_file_projections(points: DataFrame, bins: int = 500, key: str = "file_id") -> DataFrame:
    """xy, yz and xz histograms of every file on that file's own coordinate ranges.

    Returns ``(file_id, plane, i, j, count)``. One scan and one aggregation give
    all three planes, keyed by plane name.
    """
    clean = points.where(finite("x") & finite("y") & finite("z")).select(key, "x", "y", "z")
    joined = clean.join(_per_file_ranges(clean, ("x", "y", "z"), key), key)
    planes = F.array(*[
        F.struct(F.lit(name).alias("plane"),
                 bin_index(F.col(a), F.col(f"_{a}_lo"), F.col(f"_{a}_hi"), bins).alias("i"),
                 bin_index(F.col(b), F.col(f"_{b}_lo"), F.col(f"_{b}_hi"), bins).alias("j"))
        for name, (a, b) in PLANE_AXES.items()])
    return (joined.select(key, F.explode(planes).alias("c")).select(key, "c.*")
            .where(F.col("i").isNotNull() & F.col("j").isNotNull())
            .groupBy(key, "plane", "i", "j").agg(F.count(F.lit(1)).alias("count")))


def stacked_histogram(points: DataFrame, bins: int = 500, axis: str = "z", lo: float | None = 100.0,
                      hi: float | None = 105.0, closed: str = "both", key: str = "file_id") -> DataFrame:
    """Legacy grid: bin each file's slab on the file's own range, add cells by index.

    Without ``lo`` and ``hi`` whole files are binned.

    Cells of different files with equal ``(i, j)`` cover different regions of
    space, so the sum is not a map; it reproduces the older scripts' output.
    """
    u, v = PLANES[check_axis(axis)]
    clean = points.where(finite("x") & finite("y") & finite("z"))
    if lo is not None and hi is not None:
        clean = slab_filter(clean, axis, lo, hi, closed)
    in_slab = clean.select(key, u, v)
    joined = in_slab.join(_per_file_ranges(in_slab, (u, v), key), key)
    inside = (in_range(u, F.col(f"_{u}_lo"), F.col(f"_{u}_hi"))
              & in_range(v, F.col(f"_{v}_lo"), F.col(f"_{v}_hi")))
    return (joined.where(inside)
            .select(bin_of_in_range(F.col(u), F.col(f"_{u}_lo"), F.col(f"_{u}_hi"), bins).alias("i"),
                    bin_of_in_range(F.col(v), F.col(f"_{v}_lo"), F.col(f"_{v}_hi"), bins).alias("j"))
            .groupBy("i", "j").agg(F.count(F.lit(1)).alias("count")))


def crop_viewport(cells: DataFrame, u_axis: Axis, v_axis: Axis, u_lo: float, u_hi: float,
                  v_lo: float, v_hi: float) -> DataFrame:
    """Keep cells whose closed bin rectangle touches ``[u_lo, u_hi] x [v_lo, v_hi]``.

    Bins are unchanged; a cell is kept when its interval ``[e_i, e_(i+1)]``
    overlaps the requested one, touching edges included.
    """
    def overlaps(idx: Column, ax: Axis, lo: float, hi: float) -> Column:
        left = F.lit(ax.lo) + idx * F.lit(ax.step)
        right = F.when(idx + 1 == ax.bins, F.lit(ax.hi)).otherwise(F.lit(ax.lo) + (idx + 1) * F.lit(ax.step))
        return (left <= F.lit(float(hi))) & (right >= F.lit(float(lo)))
    return cells.where(overlaps(F.col("i"), u_axis, u_lo, u_hi) & overlaps(F.col("j"), v_axis, v_lo, v_hi))


def merge_grids(cells: DataFrame, shape: str = "bins", value: str = "value") -> DataFrame:
    """Add grids of equal shape cell by cell: ``(shape, i, j, value, n_grids)``.

    Grids of different shapes never meet because the shape is a grouping key; a
    grid whose shape is not known is an error.
    Each grid has at most one value per cell, so the row count is the number
    of grids added.
    """
    known = F.coalesce(F.col(shape), F.raise_error(F.lit("a grid without a known shape")).cast(cells.schema[shape].dataType))
    return (cells.withColumn(shape, known).groupBy(shape, "i", "j")
            .agg(F.sum(F.col(value).cast("double")).alias(value),
                 F.count(F.lit(1)).cast("int").alias("n_grids")))


# Display limits of log counts used for the saved projection images.
LOG_DISPLAY_MIN, LOG_DISPLAY_MAX = 5.0, 13.0
PALETTE_LEVELS = 256


def fixed_log_norm(value: Column, vmin: float = LOG_DISPLAY_MIN, vmax: float = LOG_DISPLAY_MAX) -> Column:
    """``ln(1 + value)`` mapped linearly from ``[vmin, vmax]`` to ``[0, 1]`` and clamped."""
    n = (F.log1p(value) - F.lit(vmin)) / F.lit(vmax - vmin)
    return F.least(F.greatest(n, F.lit(0.0)), F.lit(1.0))


def normalize_grid(cells: DataFrame, grid: str = "path", value: str = "value") -> DataFrame:
    """Each cell mapped to [0, 1] three ways: fixed log limits, linear min-max, and
    log min-max over the grid's positive values (non-positive cells NULL).

    Per-grid statistics are one row per grid; adaptive execution broadcasts them
    while they are small and splits a large grid otherwise.
    """
    v = F.col(value)
    stats = cells.groupBy(grid).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"),
        F.min(F.when(v > 0, v)).alias("_plo"), F.max(F.when(v > 0, v)).alias("_phi"))
    j = cells.join(stats, grid)
    linear = F.when(F.col("_hi") != F.col("_lo"), (v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    log = F.when((v > 0) & (F.col("_phi") != F.col("_plo")),
                 (F.log10(v) - F.log10("_plo")) / (F.log10("_phi") - F.log10("_plo")))
    return j.select(grid, "i", "j", fixed_log_norm(v).alias("fixed_norm"), linear.alias("linear_norm"),
                    log.alias("log_norm"))


def palette_level(norm: Column, levels: int = PALETTE_LEVELS) -> Column:
    """Palette level of a value in [0, 1]: ``min(levels - 1, floor(norm * levels))``."""
    return F.least(F.floor(norm * F.lit(levels)), F.lit(levels - 1)).cast("int")


# Parts that the cells of one level are dealt to when they meet the palettes.
LEVEL_PARTS = 32


def colorize_grid(cells: DataFrame, palettes: DataFrame, grid: str = "path", value: str = "value") -> DataFrame:
    """Colour every cell through every palette: ``(grid, palette, i, j, level, r, g, b)``.

    Most cells of a count grid are empty and share level 0. The join is
    therefore on the level and a part that the cell's place decides; the small
    palette table is repeated for each part.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(LEVEL_PARTS - 1)))
    pal = palettes.select("palette", "level", "r", "g", "b").distinct().withColumn("part", parts)
    lv = cells.select(grid, "i", "j", palette_level(fixed_log_norm(F.col(value))).alias("level"),
                      F.pmod(F.hash("i", "j"), F.lit(LEVEL_PARTS)).alias("part"))
    return lv.join(pal, ["level", "part"]).select(grid, "palette", "i", "j", "level", "r", "g", "b")
