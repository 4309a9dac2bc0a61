"""Particles stored by region of space, so that slabs and cut-outs read only what they overlap.

Regions are cubes of ``SIDE`` cMpc/h. Blocks of ``BLOCK`` regions a side share files, since a
file for each region would mean thousands of small ones; rows in them are sorted by region, from
slab to slab along z, so readers skip the rest. Current rows without a usable position are kept
apart, in a block of their own: an older delivery must not bring such a particle back.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cosmoslab.functions.binning import bin_of_in_range
from cosmoslab.sources.buckets import read_buckets, upsert
from cosmoslab.sources.ingest import invalid_reason

SIDE = 10.0
BLOCK = 5
KPC_TO_MPC = 0.001
UNUSABLE = -1


def _per_side(box: float) -> int:
    return math.ceil(box * KPC_TO_MPC / SIDE)


def _place(box: float) -> list[Column]:
    """Numbers i, j and k of the region that holds a row's x, y and z in ckpc/h."""
    n = _per_side(box)
    return [bin_of_in_range(F.col(c) * KPC_TO_MPC, 0.0, n * SIDE, n).cast("int") for c in "xyz"]


def block_number(box: float) -> Column:
    """The block of regions that holds a row; ``UNUSABLE`` for positions outside the box."""
    n = math.ceil(_per_side(box) / BLOCK)
    i, j, k = (F.floor(c / BLOCK) for c in _place(box))
    return F.when(invalid_reason(box).isNull(), (i * n + j) * n + k).otherwise(UNUSABLE).cast("int")


def add_deliveries(particles: DataFrame, out_dir: str, box: float) -> set[int]:
    """Put delivered particles into their regions; returns the numbers of the blocks written anew."""
    i, j, k = _place(box)
    return upsert(particles, out_dir, "particle_id", block_number(box), order=F.struct(k, i, j))


def particles_within(spark: SparkSession, out_dir: str, schema: StructType, box: float,
                     x: tuple[float, float] | None = None, y: tuple[float, float] | None = None,
                     z: tuple[float, float] | None = None) -> DataFrame:
    """Stored particles with ``lo <= coordinate < hi`` in cMpc/h on each axis that has limits."""
    n, sides, inside = math.ceil(_per_side(box) / BLOCK), [], F.lit(True)
    for name, limits in zip("xyz", (x, y, z)):
        lo, hi = limits or (0.0, n * BLOCK * SIDE)
        sides.append(range(max(0, math.floor(lo / SIDE / BLOCK)), min(n, math.ceil(hi / SIDE / BLOCK))))
        if limits:  # the wider limits on the stored column let Parquet skip row groups
            inside &= F.col(name).between(lo / KPC_TO_MPC - 1, hi / KPC_TO_MPC + 1)
            inside &= (F.col(name) * KPC_TO_MPC >= lo) & (F.col(name) * KPC_TO_MPC < hi)
    wanted = [(i * n + j) * n + k for i, j, k in itertools.product(*sides)]
    return read_buckets(spark, out_dir, schema, wanted).where(inside)


def region_summary(stored: DataFrame, box: float) -> DataFrame:
    """Counts and extent of each region: ``(i, j, k, n_dm, n_bound, x_min, x_max, ..., z_max)``, in cMpc/h."""
    extent = [f(F.col(c) * KPC_TO_MPC).alias(f"{c}_{name}") for c in "xyz" for name, f in (("min", F.min), ("max", F.max))]
    return stored.groupBy(*(c.alias(name) for c, name in zip(_place(box), "ijk"))).agg(
        F.count(F.lit(1)).alias("n_dm"), F.count("halo_id").alias("n_bound"), *extent)
