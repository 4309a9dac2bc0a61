"""One-dimensional histograms: equal bins over the data range, running histograms,
and number densities per dex.

Ranges that come from the data are one global aggregate attached as a scalar
subquery, so the values are read once and binned in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoslab.functions.binning import auto_range, bin_of_in_range, in_range
from cosmoslab.functions.units import finite

# Narrow cells in a running bin, of which one or two hold its median.
CELLS = 1024


def histogram1d(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins between the min and max of non-NULL, non-NaN ``col``.

    A range with min = max is widened by 0.5 each way. All bins are returned,
    empty ones with count 0: ``(bin, bin_lo, bin_hi, count)``.
    """
    clean = values.where(finite(col)).select(F.col(col).cast("double").alias("v"))
    rng = clean.select(F.struct(F.min("v").alias("a"), F.max("v").alias("b")).alias("r")).scalar()
    lo, hi = auto_range(F.col("_r.a"), F.col("_r.b"))
    counts = (clean.withColumn("_r", rng).where(in_range("v", lo, hi))
              .select(bin_of_in_range(F.col("v"), lo, hi, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spark: SparkSession = values.sparkSession
    step = (hi - lo) / F.lit(float(bins))
    all_bins = (spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("_r", rng)
                .select("bin", (lo + F.col("bin") * step).alias("bin_lo"),
                        F.when(F.col("bin") == bins - 1, hi)
                        .otherwise(lo + (F.col("bin") + 1) * step).alias("bin_hi")))
    # Both sides hold at most ``bins`` rows.
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).alias("count")))


def running_bins(values: DataFrame, col: str, bin_size: float,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Assign each value a running-histogram bin: ``(bin, v, keep...)``.

    The minimum ignores zeros and NaN, the maximum ignores NaN.
    ``nBins = floor((max - min) / bin_size)`` bin starts are spread from min to
    max inclusive, ``delta = (max - min) / (nBins - 1)``. Bin k holds
    ``[min + k delta, min + (k + 1) delta)``; the last bin holds only values
    equal to the maximum; each value goes to exactly one bin. Fewer than two
    starts raises an error.
    """
    v = F.col(col).cast("double")
    vals = values.select(v.alias("v"), *keep).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.select(F.struct(
        F.min(F.when(F.col("v") != 0, F.col("v"))).alias("lo"),
        F.max("v").alias("hi")).alias("s")).scalar()
    ranged = vals.withColumn("_s", stats)
    lo, hi = F.col("_s.lo"), F.col("_s.hi")
    n = F.floor((hi - lo) / F.lit(float(bin_size)))
    n_checked = F.when(n < 2, F.raise_error(F.lit(
        "running histogram needs at least two bin starts; use a smaller bin size"))).otherwise(n)
    delta = (hi - lo) / (n_checked - 1)
    guess = F.least(F.floor((F.col("v") - lo) / delta), n_checked - 2)
    k = (F.when(F.col("v") < lo + guess * delta, guess - 1)
         .when((guess < n_checked - 2) & (F.col("v") >= lo + (guess + 1) * delta), guess + 1)
         .otherwise(guess))
    bin_col = F.when(F.col("v") == hi, n_checked - 1).otherwise(k)
    # Values below the minimum (zeros, which the minimum ignores) have no bin;
    # the cheap range test is applied before the bin arithmetic.
    return (ranged.where((F.col("v") >= lo) & (F.col("v") <= hi))
            .select(bin_col.cast("int").alias("bin"), "v", *keep))


def running_histogram(values: DataFrame, col: str, bin_size: float) -> DataFrame:
    """Per non-empty running bin: ``(bin, median, count)``; the median is exact."""
    return exact_medians(running_bins(values, col, bin_size), "bin", "v", F.floor(F.col("v") * F.lit(CELLS / float(bin_size))))


def exact_medians(values: DataFrame, by: str, col: str, cell: Column) -> DataFrame:
    """``(by, median, count)`` of the values of each group, exact for groups of any size.

    Equal values are counted first. ``cell`` numbers narrow ranges of values in
    their order. Counts by cell then tell which one holds a group's middle ranks, and
    only that cell's values are put in order, so a group with most of the rows needs
    no large task.
    """
    counted = values.groupBy(by, F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("cell", cell)
    in_group = Window.partitionBy(by)
    upto = in_group.orderBy("cell")
    cells = (counted.groupBy(by, "cell").agg(F.sum("n").alias("n"))
             .select(by, "cell", F.sum("n").over(in_group).alias("count"),
                     (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(upto).alias("until")))
    low, high = F.floor((F.col("count") - 1) / 2), F.floor(F.col("count") / 2)
    middle = cells.where((F.col("before") <= high) & (F.col("until") > low)).drop("until")
    last = F.col("before") + F.sum("n").over(Window.partitionBy(by, "cell").orderBy("v"))
    ranked = counted.join(middle, [by, "cell"]).withColumn("last", last)
    # The value at a rank is the least one whose last rank lies beyond it.
    return (ranked.groupBy(by, "count")
            .agg(F.min(F.when(F.col("last") > low, F.col("v"))).alias("a"),
                 F.min(F.when(F.col("last") > high, F.col("v"))).alias("b"))
            .select(by, (F.col("a") * 0.5 + F.col("b") * 0.5).alias("median"), "count"))


def per_dex_density(counts: DataFrame, box_kpc: float, dex: float, count: str = "count") -> DataFrame:
    """Add ``phi = count / ((L / 1000)^3 * dex)``: number per comoving Mpc^3 per dex."""
    volume = (box_kpc / 1000.0) ** 3
    return counts.withColumn("phi", F.col(count) / F.lit(volume * dex))


def fixed_log_bins(values: DataFrame, col: str, width: float) -> DataFrame:
    """Counts per ``floor(v / width)`` bin: ``(bin, bin_lo, count)``."""
    b = F.floor(F.col(col) / F.lit(float(width))).cast("int")
    return (values.where(F.col(col).isNotNull()).select(b.alias("bin")).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("bin", (F.col("bin") * F.lit(float(width))).alias("bin_lo"), "count"))
