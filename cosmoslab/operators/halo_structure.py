"""Halos measured from their member particles: profiles and dynamics of all halos at once.

All figures are counts and moments that add up across tasks, so the largest halo is
shared by many of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosmoslab.functions.physics import periodic_offset
from cosmoslab.functions.units import finite
from cosmoslab.operators.histograms import exact_medians

SHELLS_PER_DEX = 10
MEDIAN_CELLS_PER_DEX = 1000


def member_offsets(particles: DataFrame, halos: DataFrame, box: float, *fields: str) -> DataFrame:
    """Members of halos with a finite centre, as ``(halo_id, ox, oy, oz, r, fields...)``: wrapped offsets and their length.

    ``fields`` name further columns of either table.
    """
    centred = halos.where(finite("cx") & finite("cy") & finite("cz"))
    offsets = {f"o{a}": periodic_offset(F.col(a) - F.col(f"c{a}"), box) for a in "xyz"}
    r = F.sqrt(F.col("ox") * F.col("ox") + F.col("oy") * F.col("oy") + F.col("oz") * F.col("oz"))
    return (particles.where(F.col("halo_id").isNotNull()).join(centred, "halo_id").withColumns(offsets)
            .select("halo_id", "ox", "oy", "oz", r.alias("r"), *fields))


def density_profiles(particles: DataFrame, halos: DataFrame, box: float) -> DataFrame:
    """Members per spherical shell of each halo: ``(halo_id, shell, n_dm, n_enclosed, overdensity)``.

    Shell s covers ``10^(s / 10) <= r < 10^((s + 1) / 10)`` in units of ``r_crit200``; a member at the
    centre is in no shell but enclosed by all. ``overdensity`` is relative to all ``particles`` in the box.
    """
    sized = halos.where(finite("r_crit200") & (F.col("r_crit200") > 0)).select("halo_id", "cx", "cy", "cz", "r_crit200")
    r = F.col("r") / F.col("r_crit200").cast("double")
    members = member_offsets(particles, sized, box, "r_crit200").select("halo_id", "r_crit200", r.alias("r"))

    def edge(s):
        return F.pow(F.lit(10.0), s / F.lit(float(SHELLS_PER_DEX)))

    guess = F.floor(F.log10("r") * SHELLS_PER_DEX)
    shell = F.when(F.col("r") > 0, F.when(F.col("r") < edge(guess), guess - 1)
                   .when(F.col("r") >= edge(guess + 1), guess + 1).otherwise(guess)).cast("int")
    counts = members.groupBy("halo_id", "r_crit200", shell.alias("shell")).agg(F.count(F.lit(1)).alias("n_dm"))
    inner = Window.partitionBy("halo_id").orderBy(F.col("shell").asc_nulls_first())
    total = particles.select(F.count(F.lit(1)).alias("n")).scalar()
    size = F.pow(F.col("r_crit200").cast("double"), F.lit(3.0)) * F.lit(4 / 3 * math.pi)
    volume = size * (F.pow(edge(F.col("shell") + 1), F.lit(3.0)) - F.pow(edge(F.col("shell")), F.lit(3.0)))
    return (counts.withColumn("n_enclosed", F.sum("n_dm").over(inner)).where(F.col("shell").isNotNull())
            .select("halo_id", "shell", "n_dm", "n_enclosed", (F.col("n_dm") / volume / (total / F.lit(float(box) ** 3))).alias("overdensity")))


def dynamics(particles: DataFrame, halos: DataFrame, box: float) -> DataFrame:
    """Motion and extent of each halo from its members with finite velocities.

    Returns ``(halo_id, n_dm, mean_vx, mean_vy, mean_vz, dispersion, half_mass_radius, centre_offset, spin)``.
    The cross products of offsets and velocities follow from covariances, which merge without loss of precision.
    ``dispersion`` and ``spin`` are NULL for a single member; halos without members give no row.
    """
    moving = particles.where(finite("vx") & finite("vy") & finite("vz"))
    members = member_offsets(moving, halos.select("halo_id", "cx", "cy", "cz"), box,
                             *(F.col(c).cast("double").alias(c) for c in ("vx", "vy", "vz")))
    turns = {"sx": ("oy", "vz", "oz", "vy"), "sy": ("oz", "vx", "ox", "vz"), "sz": ("ox", "vy", "oy", "vx")}
    moments = members.groupBy("halo_id").agg(
        F.count(F.lit(1)).alias("n_dm"), *(F.avg(f"v{a}").alias(f"mean_v{a}") for a in "xyz"),
        (F.var_pop("vx") + F.var_pop("vy") + F.var_pop("vz")).alias("spread"), *(F.avg(f"o{a}").alias(f"o{a}") for a in "xyz"),
        *((F.covar_pop(a, b) - F.covar_pop(c, d)).alias(name) for name, (a, b, c, d) in turns.items()))
    cell = F.when(F.col("v") > 0, F.floor(F.log10("v") * MEDIAN_CELLS_PER_DEX)).otherwise(F.lit(-2**40))
    medians = exact_medians(members.select("halo_id", "r"), "halo_id", "r", cell).select("halo_id", F.col("median").alias("half_mass_radius"))

    def length(*names: str):
        return F.sqrt(sum((F.col(n) * F.col(n) for n in names[1:]), F.col(names[0]) * F.col(names[0])))

    several = F.col("n_dm") > 1
    return moments.join(medians, "halo_id").select(
        "halo_id", "n_dm", "mean_vx", "mean_vy", "mean_vz", F.when(several, F.sqrt(F.col("spread") / 3)).alias("dispersion"),
        "half_mass_radius", length("ox", "oy", "oz").alias("centre_offset"), F.when(several, length("sx", "sy", "sz")).alias("spin"))
