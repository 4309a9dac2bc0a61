"""Halo and subhalo catalog operators.

A halo lists its subhalos as the contiguous id block
``[first_sub, first_sub + n_subs)``; ``first_sub`` is its central galaxy and
-1 means the halo has none. The catalogs are keyed tables, so lookups that the
original analysis did one object at a time become set-based joins here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cosmoslab.functions import physics
from cosmoslab.functions.units import HUBBLE, array_entry, finite, safe_log10, solar_mass
from cosmoslab.operators.ranking import global_rank
from cosmoslab.sources.listing import seeded_uniform

# Keys over which the subhalos of one halo are spread.
SPREAD = 32


def _centrals(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """Halos with the fields of their central subhalo; only the columns that a caller keeps are read."""
    h = halos.where(F.col("first_sub") >= 0).select("halo_id", "first_sub", "n_subs", "m_crit200")
    s = subhalos.select("subhalo_id", "mass", "mass_in_half_rad_type")
    return h.join(s, h["first_sub"] == s["subhalo_id"])


def central_subhalos(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """Each halo with a central, joined to that subhalo.

    Returns ``(halo_id, subhalo_id, n_subs, m_crit200, sub_mass)`` plus nothing
    else; halos whose ``first_sub`` is -1 or names no subhalo are left out.
    """
    return _centrals(halos, subhalos).select("halo_id", "subhalo_id", "n_subs", "m_crit200",
                                             F.col("mass").alias("sub_mass"))


def rank_centrals(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """Centrals numbered 0, 1, ... in halo id order: ``(rank, halo_id, subhalo_id)``."""
    c = central_subhalos(halos, subhalos).select("halo_id", "subhalo_id")
    return global_rank(c, "halo_id").select("rank", "halo_id", "subhalo_id")


def gas_fraction(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """Gas fraction within the stellar half-mass radius of every central."""
    return _centrals(halos, subhalos).select(
        "halo_id", "subhalo_id", physics.gas_fraction("mass_in_half_rad_type").alias("gas_fraction"))


def top_centrals(halos: DataFrame, subhalos: DataFrame, offset: int = 0, count: int = 10) -> DataFrame:
    """Centrals ranked ``offset`` to ``offset + count - 1`` with their gas fractions.

    Only the first ``offset + count`` centrals are kept and numbered.
    """
    first = gas_fraction(halos, subhalos).orderBy("halo_id").limit(offset + count)
    rank = F.row_number().over(Window.orderBy("halo_id")).cast("long") - 1
    return (first.withColumn("rank", rank).where(F.col("rank") >= offset)
            .select("rank", "halo_id", "subhalo_id", "gas_fraction"))


def satellite_gap_check(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """For each halo with subhalos: do its subhalos form exactly its id block?

    A halo's subhalos are spread over ``SPREAD`` keys, each with a copy of the
    halo's row, and their counts are added up, so the largest halo is shared by
    many tasks.
    """
    h = halos.where(F.col("n_subs") > 0).select("halo_id", "first_sub", "n_subs")
    copies = h.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    s = subhalos.select("subhalo_id", "halo_id", F.pmod(F.hash("subhalo_id"), F.lit(SPREAD)).alias("part"))
    in_block = ((F.col("subhalo_id") >= F.col("first_sub"))
                & (F.col("subhalo_id") < F.col("first_sub") + F.col("n_subs")))
    counted = (copies.join(s, ["halo_id", "part"], "left")
               .groupBy("halo_id", "part", "first_sub", "n_subs")
               .agg(F.count("subhalo_id").alias("n_found"), F.count_if(in_block).alias("n_in_block")))
    out = counted.groupBy("halo_id", "first_sub", "n_subs").agg(
        F.sum("n_found").alias("n_found"), F.sum("n_in_block").alias("n_in_block"))
    ok = (F.col("n_found") == F.col("n_subs")) & (F.col("n_in_block") == F.col("n_subs"))
    return out.withColumn("ok", ok)


def subhalo_membership(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """Check each subhalo against its halo's id block and mark centrals.

    Returns ``(subhalo_id, halo_id, in_range, is_central, rank_in_halo)``; a
    subhalo whose halo is missing is out of range and not central.
    """
    h = halos.select(F.col("halo_id").alias("_h"), "first_sub", "n_subs")
    s = subhalos.select("subhalo_id", "halo_id")
    j = s.join(h, s["halo_id"] == h["_h"], "left")
    in_range = (F.col("_h").isNotNull() & (F.col("first_sub") >= 0)
                & (F.col("subhalo_id") >= F.col("first_sub"))
                & (F.col("subhalo_id") < F.col("first_sub") + F.col("n_subs")))
    in_range = F.coalesce(in_range, F.lit(False))
    is_central = F.coalesce(F.col("_h").isNotNull() & (F.col("subhalo_id") == F.col("first_sub")),
                            F.lit(False))
    return j.select("subhalo_id", "halo_id", in_range.alias("in_range"), is_central.alias("is_central"),
                    F.when(in_range, F.col("subhalo_id") - F.col("first_sub")).alias("rank_in_halo"))


def lookup_halos(halos: DataFrame, subhalos: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Every field of the listed halos plus their central's mass, SFR and flag."""
    wanted = sorted({int(i) for i in ids})
    h = halos.where(F.col("halo_id").isin(wanted))
    c = subhalos.select(F.col("subhalo_id").alias("_c"), F.col("mass").alias("central_mass"),
                        F.col("sfr").alias("central_sfr"), F.col("flag").alias("central_flag"))
    # The listed halos are few, so the subhalos are cut down to their centrals
    # where they are read, and only those reach the join.
    c = c.join(F.broadcast(h.select(F.col("first_sub").alias("_c"))), "_c", "left_semi")
    return (h.join(c, (h["first_sub"] == c["_c"]) & (h["first_sub"] >= 0), "left")
            .select(*halos.columns, "central_mass", "central_sfr", "central_flag"))


def lookup_subhalos(subhalos: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Every field of the listed subhalos."""
    return subhalos.where(F.col("subhalo_id").isin(sorted({int(i) for i in ids})))


def stellar_properties(subhalos: DataFrame, h: float = HUBBLE) -> DataFrame:
    """``(subhalo_id, halo_id, star_mass_msun, ssfr, sfr_in_rad)`` within twice the half-mass radius."""
    sm = physics.stellar_mass_msun("mass_in_rad_type", h)
    return subhalos.select("subhalo_id", "halo_id", sm.alias("star_mass_msun"),
                           physics.specific_sfr("sfr_in_rad", sm).alias("ssfr"),
                           F.col("sfr_in_rad"))


def quenched_flag(star_mass_msun: Column, sfr_in_rad: Column) -> Column:
    """Stars present and zero star formation; NULL inputs are not quenched."""
    return F.coalesce((star_mass_msun > 0) & (sfr_in_rad == 0), F.lit(False))


def galaxy_properties(halos: DataFrame, subhalos: DataFrame) -> DataFrame:
    """One row per galaxy: stellar mass, sSFR, quenched, central, gas fraction of centrals.

    One join on the halos' central ids gives the last two.
    """
    h = halos.where(F.col("first_sub") >= 0).select(F.col("halo_id").alias("_h"), "first_sub")
    star_mass = physics.stellar_mass_msun("mass_in_rad_type")
    gas = F.when(F.col("first_sub").isNotNull(), physics.gas_fraction("mass_in_half_rad_type"))
    return (subhalos.join(h, subhalos["subhalo_id"] == h["first_sub"], "left")
            .select("subhalo_id", "halo_id", star_mass.alias("star_mass_msun"),
                    physics.specific_sfr("sfr_in_rad", star_mass).alias("ssfr"),
                    quenched_flag(star_mass, F.col("sfr_in_rad")).alias("quenched"),
                    F.coalesce(F.col("_h") == F.col("halo_id"), F.lit(False)).alias("is_central"),
                    gas.alias("gas_fraction")))


def select_quenched(subhalos: DataFrame) -> DataFrame:
    p = stellar_properties(subhalos)
    return (p.where(quenched_flag(F.col("star_mass_msun"), F.col("sfr_in_rad")))
            .select("subhalo_id", "halo_id", "star_mass_msun"))


def quenched_floor(subhalos: DataFrame, seed: int = 7, lo: float = 1e-13, hi: float = 3e-13) -> DataFrame:
    """Give zero-SFR galaxies a repeatable placeholder sSFR in ``[lo, hi)`` for log plots."""
    p = stellar_properties(subhalos).where(F.col("star_mass_msun") > 0)
    floored = F.coalesce(F.col("ssfr") == 0, F.lit(False))
    u = seeded_uniform(F.col("subhalo_id"), seed)
    placeholder = F.lit(lo) + u * F.lit(hi - lo)
    return p.select("subhalo_id", "star_mass_msun",
                    F.when(floored, placeholder).otherwise(F.col("ssfr")).alias("ssfr_plot"),
                    floored.alias("floored"))


def mass_components(subhalos: DataFrame) -> DataFrame:
    """Gas, dark-matter, stellar and black-hole entries of ``mass_type``."""
    slots = {"gas": physics.GAS, "dm": physics.DM, "stars": physics.STARS, "bh": physics.BLACK_HOLES}
    return subhalos.select("subhalo_id", *[array_entry("mass_type", i).alias(n) for n, i in slots.items()])


def scaling_relation(subhalos: DataFrame, h: float = HUBBLE) -> DataFrame:
    """SFR against total mass in solar masses, for pairs plottable on log axes."""
    return _log_pairs(subhalos.select("subhalo_id", solar_mass("mass", h).alias("mass_msun"),
                                      F.col("sfr").cast("double").alias("sfr")))


def stellar_scaling_relation(subhalos: DataFrame, h: float = HUBBLE) -> DataFrame:
    """SFR and specific SFR against stellar mass, all within twice the half-mass radius, as in :func:`scaling_relation`."""
    p = stellar_properties(subhalos, h).select("subhalo_id", F.col("star_mass_msun").alias("mass_msun"),
                                               F.col("sfr_in_rad").cast("double").alias("sfr"))
    return _log_pairs(p).withColumn("log_ssfr", F.col("log_sfr") - F.col("log_mass"))


def star_formation_relation(subhalos: DataFrame, h: float = HUBBLE) -> DataFrame:
    """log10 of total SFR and specific SFR beside that of stellar mass: ``(subhalo_id, log_star_mass, log_sfr, log_ssfr)``.

    Galaxies need a stellar mass and one of the two rates; the other may be NULL.
    """
    mass = physics.stellar_mass_msun("mass_in_rad_type", h)
    return subhalos.select("subhalo_id", safe_log10(mass).alias("log_star_mass"), safe_log10(F.col("sfr").cast("double")).alias("log_sfr"),
                           safe_log10(physics.specific_sfr("sfr_in_rad", mass)).alias("log_ssfr")).where(
        F.col("log_star_mass").isNotNull() & F.coalesce("log_sfr", "log_ssfr").isNotNull())


def _log_pairs(pairs: DataFrame) -> DataFrame:
    return (pairs.where(finite("mass_msun") & (F.col("mass_msun") > 0) & finite("sfr") & (F.col("sfr") > 0))
            .select("subhalo_id", "mass_msun", "sfr", F.log10("mass_msun").alias("log_mass"),
                    F.log10("sfr").alias("log_sfr")))


def halo_solar_mass(halos: DataFrame, h: float = HUBBLE) -> DataFrame:
    m = solar_mass("m_crit200", h)
    return halos.select("halo_id", m.alias("m_msun"), safe_log10(m).alias("log_m"))
