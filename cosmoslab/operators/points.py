"""Per-particle projections and filters: scaling, slab cuts, projection planes.

All are narrow transformations (no shuffle) built from native expressions,
so they fuse into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoslab.functions.units import KPC_TO_MPC, to_mpc

AXES = ("x", "y", "z")

# Projection along an axis keeps the other two as the plane (u, v) and the
# projected axis as depth: along z the plane is (x, y), along x it is (y, z),
# along y it is (x, z).
PLANES = {"z": ("x", "y"), "x": ("y", "z"), "y": ("x", "z")}

# Names of the three coordinate planes used by per-file projections, with the
# axis binned as i and the axis binned as j.
PLANE_AXES = {"xy": ("x", "y"), "yz": ("y", "z"), "xz": ("x", "z")}


def check_axis(axis: str) -> str:
    if axis not in PLANES:
        raise ValueError(f"axis must be one of x, y, z, not {axis!r}")
    return axis


def scale_coordinates(df: DataFrame, cols=AXES) -> DataFrame:
    """Convert positions from ckpc/h to cMpc/h in place (``c * 0.001``; NaN -> NULL)."""
    return df.withColumns({c: to_mpc(c) for c in cols})


def project_points(df: DataFrame, axis: str = "z", key: str = "particle_id") -> DataFrame:
    """``(key, u, v, depth)``: the in-plane coordinates and depth of each point."""
    u, v = PLANES[check_axis(axis)]
    return df.select(key, F.col(u).alias("u"), F.col(v).alias("v"), F.col(axis).alias("depth"))


def slab_condition(c: Column, lo: float, hi: float, closed: str = "left") -> Column:
    """``lo <= c < hi`` (closed='left') or ``lo <= c <= hi`` (closed='both').

    NULL and NaN fail: NaN compares above every number, so ``c < hi`` and
    ``c <= hi`` are false for it.
    """
    if closed == "left":
        upper = c < F.lit(float(hi))
    elif closed == "both":
        upper = c <= F.lit(float(hi))
    else:
        raise ValueError("closed must be 'left' or 'both'")
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(lo))) & upper


def raw_slab_prefilter(raw: Column, lo: float, hi: float) -> Column:
    """A filter in raw ckpc/h units that keeps every row the exact scaled test keeps.

    ``raw * 0.001`` can round across ``lo`` or ``hi`` by one unit in the last
    place; the margin is far wider than that. On a bare column this filter
    reaches the Parquet scan and skips row groups, while the exact test stays
    on the scaled value.
    """
    lo_raw, hi_raw = lo / KPC_TO_MPC, hi / KPC_TO_MPC
    margin = 1e-9 * max(abs(lo_raw), abs(hi_raw), 1.0)
    return (raw >= F.lit(lo_raw - margin)) & (raw <= F.lit(hi_raw + margin))


def slab_filter(df: DataFrame, axis: str = "z", lo: float = 0.0, hi: float = 10.0,
                closed: str = "left") -> DataFrame:
    """Keep rows whose (already scaled) coordinate on ``axis`` lies in the slab."""
    return df.where(slab_condition(F.col(check_axis(axis)), lo, hi, closed))


def crop_rectangle(df: DataFrame, u: str, v: str, u_lo: float, u_hi: float,
                   v_lo: float, v_hi: float) -> DataFrame:
    """Keep points inside the closed rectangle ``[u_lo, u_hi] x [v_lo, v_hi]``."""
    return df.where(F.col(u).between(u_lo, u_hi) & F.col(v).between(v_lo, v_hi))
