"""Stellar masses of central galaxies, learned from the masses of their halos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoslab.functions import physics
from cosmoslab.functions.units import finite

FOLDS = 5


def halo_star_masses(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """``(halo_id, fold, log_halo_mass, log_star_mass)`` of halos with a usable mass; the last is NULL without stars."""
    mass = physics.stellar_mass_msun("mass_in_rad_type")
    centrals = subhalos.select(F.col("subhalo_id").alias("first_sub"), F.when(finite(mass) & (mass > 0), F.log10(mass)).alias("log_star_mass"))
    known = halos.where(finite("m_crit200") & (F.col("m_crit200") > 0)).select(
        "halo_id", F.pmod("halo_id", F.lit(FOLDS)).cast("int").alias("fold"),
        F.log10(F.col("m_crit200").cast("double")).alias("log_halo_mass"), F.when(F.col("first_sub") >= 0, F.col("first_sub")).alias("first_sub"))
    return known.join(centrals, "first_sub", "left").drop("first_sub")


def fit_star_masses(known: DataFrame) -> DataFrame:
    """Least-squares lines ``(left_out, slope, intercept)`` of stellar on halo mass, both as logarithms.

    Each of the ``FOLDS`` folds is left out once. The line with ``left_out`` = ``FOLDS`` is learned from all
    halos, for use on other catalogs. Fewer than two different halo masses give no line.
    """
    left_out = F.explode(F.sequence(F.lit(0), F.lit(FOLDS))).alias("left_out")
    training = known.where(F.col("log_star_mass").isNotNull()).select("*", left_out).where("left_out <> fold")
    return (training.groupBy("left_out").agg(
        F.regr_slope("log_star_mass", "log_halo_mass").alias("slope"), F.regr_intercept("log_star_mass", "log_halo_mass").alias("intercept"),
        (F.min("log_halo_mass") < F.max("log_halo_mass")).alias("differ")).where("differ").drop("differ"))


def predict_star_masses(halos: DataFrame, lines: DataFrame, left_out: str | int = FOLDS) -> DataFrame:
    """``halos`` with ``predicted``, from the line that leaves out the fold in column ``left_out``, or the one numbered so."""
    number = F.col(left_out) if isinstance(left_out, str) else F.lit(left_out)
    few = F.broadcast(lines.withColumnRenamed("left_out", "_line"))  # one row for each fold and one for all
    return halos.join(few, number == F.col("_line"), "left").withColumn(
        "predicted", F.col("slope") * F.col("log_halo_mass") + F.col("intercept")).drop("_line", "slope", "intercept")
