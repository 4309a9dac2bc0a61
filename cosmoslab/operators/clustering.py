"""Pairs of objects by separation in a periodic box."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KPC_TO_MPC = 0.001
PART = 2048  # objects of a cell that one task compares with the rest at a time


def separation_bins(first: int, last: int, per_dex: int = 10) -> list[float]:
    """Edges 10^(b / per_dex) of the bins ``first`` to ``last``."""
    return [10.0 ** (b / per_dex) for b in range(first, last + 2)]


def pair_counts(points: DataFrame, box: float, edges: list[float]) -> DataFrame:
    """Unordered pairs of different points by separation: ``(bin, n_pairs)``, bins from 0, empty ones left out.

    ``points`` have a unique ``id`` and finite x, y and z; bin b holds ``edges[b] <= r < edges[b + 1]``, where r
    is the shortest distance in the periodic box times 0.001. Points meet in cells at least as wide as
    the last edge: each one goes to its own cell and to those around it. Crowded cells are cut into parts,
    and distances are counted where they are computed, so no list of pairs exists.
    """
    side = max(1, int(box * KPC_TO_MPC // edges[-1]))
    at = [F.least(F.floor(F.pmod(F.col(c), F.lit(box)) / F.lit(box / side)), F.lit(side - 1)).cast("int") for c in "xyz"]
    placed = points.select("id", "x", "y", "z", F.array(*at).alias("at"))

    def number(i, j, k):
        return ((i * side + j) * side + k).cast("long")

    own = number(*(F.col("at")[i] for i in range(3)))
    near = F.array(*(number(*(F.pmod(F.col("at")[i] + d, F.lit(side)) for i, d in enumerate((a, b, c))))
                     for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)))
    placed = placed.select("id", "x", "y", "z", own.alias("own"), near.alias("near"))
    parts = placed.groupBy(F.col("own").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    home = placed.withColumn("cell", F.col("own")).join(parts, "cell").select(
        "cell", F.pmod(F.hash("id"), F.col("parts")).alias("part"), "id", "own", "x", "y", "z")
    # Each pair of cells is compared in the one with the lower number.
    guests = (placed.withColumn("cell", F.explode(F.array_distinct("near"))).where(F.col("cell") <= F.col("own")).join(parts, "cell")
              .select(F.col("cell").alias("at_cell"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("at_part"),
                      *(F.col(c).alias(f"guest_{c}") for c in ("id", "own", "x", "y", "z"))))

    def count(a: pa.Table, b: pa.Table) -> pa.Table:
        pairs = np.zeros(len(edges) + 1, dtype=np.int64)
        if len(a) and len(b):
            left, right = ([t.column(i).to_numpy() for i in range(2, 7)] for t in (a, b))  # id, own, x, y, z
            for s in range(0, len(b), PART):
                ids, cells, *where = (v[s:s + PART] for v in right)
                square = np.zeros((len(a), len(ids)))
                for u, v in zip(left[2:], where):
                    d = u[:, None] - v[None]
                    d -= box * np.floor(d / box + 0.5)
                    square += d * d
                once = (left[1][:, None] != cells[None]) | (left[0][:, None] < ids[None])
                r = np.sqrt(square[once]) * KPC_TO_MPC
                pairs += np.bincount(np.searchsorted(edges, r, side="right"), minlength=len(pairs))
        return pa.table({"bin": pa.array(range(len(edges) - 1), pa.int32()), "n_pairs": pairs[1:-1]})

    found = home.groupBy("cell", "part").cogroup(guests.groupBy("at_cell", "at_part")).applyInArrow(count, "bin int, n_pairs long")
    return found.groupBy("bin").agg(F.sum("n_pairs").alias("n_pairs")).where(F.col("n_pairs") > 0)


def correlation_function(points: DataFrame, box: float, first: int = -10, last: int = 9) -> DataFrame:
    """Pairs per bin beside those of as many random points: ``(bin, r_lo, r_hi, n_pairs, expected, xi)``, every bin a row."""
    edges = separation_bins(first, last)
    bins = points.sparkSession.createDataFrame(
        [(i, first + i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)], "at int, bin int, r_lo double, r_hi double")
    counts = pair_counts(points, box, edges).withColumnRenamed("bin", "at")
    n = points.select("id").select(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    shell = F.lit(4 / 3 * np.pi) * (F.pow("r_hi", F.lit(3)) - F.pow("r_lo", F.lit(3)))
    expected = F.col("n") * (F.col("n") - 1) / 2 * shell / F.lit((box / 1000) ** 3)
    n_pairs = F.coalesce("n_pairs", F.lit(0))
    return (bins.join(counts, "at", "left").withColumn("n", n)
            .select("bin", "r_lo", "r_hi", n_pairs.alias("n_pairs"), expected.alias("expected"),
                    F.when(expected > 0, n_pairs / expected - 1).alias("xi")))
