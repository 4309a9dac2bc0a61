"""Halo membership and gas analysis: members, recentred positions, temperatures,
per-halo summaries and gas maps.

Halo sizes are very uneven (the largest halo can hold a tenth of all rows and
unbound rows a third or more), so per-halo work is expressed as aggregations
keyed by halo: partial aggregates collapse each input partition's share of a
hot halo before the shuffle, and no halo's rows are ever gathered into one
task. Joins to the halo catalog happen after aggregation (one row per halo),
or against a single chosen halo's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoslab.functions import physics
from cosmoslab.functions.binning import Axis, bin_of_in_range, in_range
from cosmoslab.operators import grids
from cosmoslab.operators.histograms import histogram1d

# Gas fields the gas jobs read, besides the id and delivery time.
GAS_FIELDS = ("halo_id", "x", "y", "z", "mass", "internal_energy", "electron_abundance", "sfr")


def with_temperature(cells: DataFrame) -> DataFrame:
    """Add ``log_temp`` (log10 K) from internal energy and electron abundance."""
    return cells.withColumn("log_temp", physics.log_temperature("internal_energy", "electron_abundance"))


def members(df: DataFrame, halo: int, key: str) -> DataFrame:
    """Rows whose ``halo_id`` is ``halo`` (NULL never matches)."""
    return df.where(F.col("halo_id") == F.lit(int(halo))).withColumnRenamed(key, "member_id")


def halo_members(dm: DataFrame, gas: DataFrame, halo: int = 0) -> DataFrame:
    """``(kind, member_id, x, y, z)`` of the particles and cells of one halo."""
    d = members(dm, halo, "particle_id").select(F.lit("dm").alias("kind"), "member_id", "x", "y", "z")
    g = members(gas, halo, "cell_id").select(F.lit("gas").alias("kind"), "member_id", "x", "y", "z")
    return d.unionByName(g)


def recenter(cells: DataFrame, halos: DataFrame, halo: int = 0, box: float | None = None,
             key: str = "cell_id") -> DataFrame:
    """Offsets ``(dx, dy, dz)`` of one halo's members from its centre.

    With ``box`` given, offsets wrap into ``[-box/2, box/2)``. The halo's own
    row (halo ids are unique) is broadcast to the members.
    """
    centre = F.broadcast(halos.where(F.col("halo_id") == F.lit(int(halo)))
                         .select("halo_id", "cx", "cy", "cz"))
    m = cells.where(F.col("halo_id") == F.lit(int(halo)))
    j = m.join(centre, "halo_id")
    out = []
    for a in ("x", "y", "z"):
        d = F.col(a) - F.col(f"c{a}")
        if box is not None:
            d = physics.periodic_offset(d, box)
        out.append(d.alias(f"d{a}"))
    return j.select(key, *out, *[c for c in cells.columns if c not in (key, "x", "y", "z")])


def halo_gas_summary(cells: DataFrame, halos: DataFrame) -> DataFrame:
    """Per halo with member cells: count, gas mass, SFR, star-forming cells, mean log T."""
    t = with_temperature(cells).where(F.col("halo_id").isNotNull())
    agg = t.groupBy("halo_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.col("mass").cast("double")).alias("gas_mass"),
        F.sum(F.col("sfr").cast("double")).alias("total_sfr"),
        F.count_if(F.col("sfr") > 0).alias("star_forming"),
        F.avg("log_temp").alias("mean_log_temp"))
    return agg.join(halos.select("halo_id"), "halo_id", "left_semi")


def halo_particle_counts(dm: DataFrame, gas: DataFrame, halos: DataFrame) -> DataFrame:
    """Current dark-matter and gas members of every halo; 0 where none."""
    nd = dm.where(F.col("halo_id").isNotNull()).groupBy("halo_id").agg(F.count(F.lit(1)).alias("n_dm"))
    ng = gas.where(F.col("halo_id").isNotNull()).groupBy("halo_id").agg(F.count(F.lit(1)).alias("n_gas"))
    return (halos.select("halo_id").join(nd, "halo_id", "left").join(ng, "halo_id", "left")
            .select("halo_id", F.coalesce("n_dm", F.lit(0)).alias("n_dm"),
                    F.coalesce("n_gas", F.lit(0)).alias("n_gas")))


def temperature_map(recentred: DataFrame, half_width: float = 500.0, bins: int = 300) -> DataFrame:
    """Mean log temperature per pixel of ``dx, dy`` over ``[-w, w]``: ``(i, j, mean_log_temp, n_cells)``."""
    ax = Axis(-half_width, half_width, bins)
    return grids.mean_grid(recentred, "dx", "dy", "log_temp", ax, ax)


def temperature_histogram(cells: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of non-NULL log temperatures in equal bins from their min to max."""
    return histogram1d(cells.where(F.col("log_temp").isNotNull()), "log_temp", bins)


def gas_mass_map(cells: DataFrame, box: float, bins: int = 600) -> DataFrame:
    """Gas mass summed on ``bins`` x ``bins`` pixels over the whole box (x -> i, y -> j)."""
    ax = Axis(0.0, float(box), bins)
    return grids.weighted_grid(cells, "x", "y", "mass", ax, ax, name="mass_sum")


def complete_map(particles: DataFrame, cells: DataFrame, box: float, bins: int = 600) -> DataFrame:
    """Every pixel of the box with its matter: ``(i, j, n_dm, gas_mass, mean_log_temp)``.

    Pixels without particles or gas have 0 of them; a mean of no temperature is NULL.
    ``particles`` have x and y; ``cells`` also ``mass`` and ``log_temp``.
    """
    def placed(df: DataFrame, n_dm: int, mass: Column, log_temp: Column) -> DataFrame:
        i, j = (bin_of_in_range(F.col(c), 0.0, float(box), bins).cast("int") for c in "xy")
        return df.where(in_range("x", 0.0, float(box)) & in_range("y", 0.0, float(box))).select(
            i.alias("i"), j.alias("j"), F.lit(n_dm).alias("n_dm"), mass.cast("double").alias("mass"), log_temp.cast("double").alias("log_temp"))

    none = F.lit(None)
    number = F.col("id")
    pixels = cells.sparkSession.range(bins * bins).select(
        F.floor(number / bins).cast("int").alias("i"), (number % bins).cast("int").alias("j"), F.lit(0).alias("n_dm"),
        F.lit(0.0).alias("mass"), none.cast("double").alias("log_temp"))
    matter = placed(particles, 1, F.lit(0.0), none).unionByName(placed(cells, 0, F.col("mass"), F.col("log_temp")))
    return pixels.unionByName(matter).groupBy("i", "j").agg(
        F.sum("n_dm").alias("n_dm"), F.sum("mass").alias("gas_mass"), F.avg("log_temp").alias("mean_log_temp"))


def surface_density(mass_map: DataFrame, box: float, bins: int, scale_factor: float,
                    h: float) -> DataFrame:
    """log10 projected surface density in solar masses per kpc^2 of each pixel.

    The pixel side is ``(L / n) * a / h`` physical kpc and the pixel mass
    ``mass_sum * 1e10 / h`` solar masses; an empty pixel (mass 0) gives NULL.
    """
    side = (float(box) / bins) * scale_factor / h
    sigma = F.col("mass_sum") * F.lit(1e10 / h) / F.lit(side * side)
    return mass_map.select("i", "j", F.when(sigma > 0, F.log10(sigma)).alias("log_sigma"))
