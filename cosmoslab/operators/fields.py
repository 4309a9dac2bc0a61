"""The density field on a periodic three-dimensional grid, and its power spectrum.

Grids stay sparse until they are transformed. The Fourier transform goes plane by
plane and then along the remaining axis, so a task holds one plane of the grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoslab.functions.binning import Axis, bin_of_in_range, in_range


def cube_histogram(points: DataFrame, axis: Axis) -> DataFrame:
    """Count points per cell of a cube with ``axis`` on x, y and z: ``(i, j, k, count)``; points outside drop."""
    inside = in_range("x", axis.lo, axis.hi) & in_range("y", axis.lo, axis.hi) & in_range("z", axis.lo, axis.hi)
    cell = [bin_of_in_range(F.col(c), axis.lo, axis.hi, axis.bins).alias(name) for c, name in zip("xyz", "ijk")]
    return points.where(inside).select(*cell).groupBy("i", "j", "k").agg(F.count(F.lit(1)).alias("count"))


def density_field(points: DataFrame, box: float, n: int) -> DataFrame:
    """Density of equal points on ``n`` cells a side, in units of the mean: ``(i, j, k, density)``.

    Each point is a cube as large as a cell, and each cell receives the share that lies
    in it, up to eight cells over the periodic edge. ``points`` have x, y and z in
    ``[0, box)``. Cells without a share give no row, so no points give none.
    """
    sides = []
    for c in "xyz":
        edge = F.col(c) / F.lit(box / n) - 0.5  # where the cube begins, in cells
        first = F.floor(edge)
        part = edge - first
        sides.append([(F.pmod(first + step, F.lit(n)).cast("int"), share) for step, share in ((0, 1 - part), (1, part))])
    shares = F.array(*(F.struct(i.alias("i"), j.alias("j"), k.alias("k"), (u * v * w).alias("share"))
                       for i, u in sides[0] for j, v in sides[1] for k, w in sides[2]))
    cells = (points.select(F.explode(shares).alias("s")).select("s.*").where(F.col("share") > 0)
             .groupBy("i", "j", "k").agg(F.sum("share").alias("share")))
    total = points.select("x", "y", "z").select(F.count(F.lit(1)).alias("n")).scalar()
    return cells.select("i", "j", "k", (F.col("share") * F.lit(float(n) ** 3) / total).alias("density"))


def power_spectrum(density: DataFrame, box_mpc: float, n: int) -> DataFrame:
    """Mean power of the waves in each shell of wave numbers 1 to n / 2: ``(shell, n_modes, k, power)``.

    ``density`` has cells ``(i, j, k, density)`` of an even number ``n`` a side; missing cells are empty.
    Planes of equal k are transformed first, then the lines across all planes.
    """
    def plane(rows: pa.Table) -> pa.Table:
        grid = np.zeros((n, n))
        grid[rows.column("i").to_numpy(), rows.column("j").to_numpy()] = rows.column("density").to_numpy()
        waves = np.fft.fft2(grid)
        k = rows.column("k")[0].as_py()
        return pa.table({"a": pa.array(range(n), pa.int32()), "k": pa.array([k] * n, pa.int32()),
                         "line": pa.array([row.tobytes() for row in waves], pa.binary())})

    number = np.fft.fftfreq(n, 1 / n)

    def lines(rows: pa.Table) -> pa.Table:
        a, grid = rows.column("a")[0].as_py(), np.zeros((n, n), dtype=complex)
        for k, line in zip(rows.column("k").to_pylist(), rows.column("line").to_pylist()):
            if line is not None:
                grid[k] = np.frombuffer(line, dtype=complex)
        power = np.abs(np.fft.fft(grid, axis=0)) ** 2 * (box_mpc ** 3 / float(n) ** 6)
        length = np.sqrt(number[a] ** 2 + number[:, None] ** 2 + number[None] ** 2)
        shell = np.rint(length).astype(np.int64)
        count = np.bincount(shell.ravel())
        return pa.table({"shell": pa.array(range(len(count)), pa.int32()), "n_modes": pa.array(count, pa.int64()),
                         "length": np.bincount(shell.ravel(), length.ravel()), "power": np.bincount(shell.ravel(), power.ravel())})

    waves = density.groupBy("k").applyInArrow(plane, "a int, k int, line binary")
    every = density.sparkSession.range(n).select(F.col("id").cast("int").alias("a"), F.lit(0).alias("k"),
                                                 F.lit(None).cast("binary").alias("line"))
    sums = (waves.unionByName(every).groupBy("a")
            .applyInArrow(lines, "shell int, n_modes long, length double, power double").groupBy("shell")
            .agg(*(F.sum(c).alias(c) for c in ("n_modes", "length", "power"))))
    return sums.where(F.col("shell").between(1, n // 2)).select(
        "shell", "n_modes", (F.lit(2 * np.pi / box_mpc) * F.col("length") / F.col("n_modes")).alias("k"),
        (F.col("power") / F.col("n_modes")).alias("power"))
