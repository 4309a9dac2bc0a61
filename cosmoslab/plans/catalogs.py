"""Catalog jobs: centrals, galaxy properties, quenching and mass functions.

Each job reads the halo and subhalo catalogs under ``root`` (and the snapshot
header where the box size matters). The catalogs are much smaller than the
particle tables; their joins are equi-joins on ids that adaptive execution
turns into broadcasts when one side is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.functions.units import HUBBLE
from cosmoslab.operators import catalogs as cat
from cosmoslab.operators import histograms as hist
from cosmoslab.operators import star_masses, trees
from cosmoslab.operators.deliveries import latest_rows_where
from cosmoslab.plans import sqltext as q
from cosmoslab.session import scratch_path
from cosmoslab.sources.tables import read_table, snapshot_header
from cosmoslab.sources.versions import saved

SMF_BIN_DEX = 0.15
HMF_BIN_DEX = 0.1


def _cats(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "halos"), read_table(spark, root, "subhalos")


def central_subhalos(spark: SparkSession, root: str) -> DataFrame:
    """Each halo's central subhalo, with halo and subhalo fields."""
    return cat.central_subhalos(*_cats(spark, root))


def rank_centrals(spark: SparkSession, root: str) -> DataFrame:
    """Centrals numbered from 0 in halo id order."""
    return cat.rank_centrals(*_cats(spark, root))


def top_centrals(spark: SparkSession, root: str, offset: int = 0, count: int = 10) -> DataFrame:
    """A window of ranked centrals with their gas fractions."""
    return cat.top_centrals(*_cats(spark, root), offset, count)


def satellite_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each halo's subhalos form exactly its contiguous id block."""
    return cat.satellite_gap_check(*_cats(spark, root))


def gas_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Each central's gas fraction within its stellar half-mass radius."""
    return cat.gas_fraction(*_cats(spark, root))


def lookup_object(spark: SparkSession, root: str, ids: Sequence[int] = (0,)) -> DataFrame:
    """Every field of the listed halos, with their central's mass, SFR and flag."""
    return cat.lookup_halos(*_cats(spark, root), ids)


def lookup_subhalos(spark: SparkSession, root: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Every field of the listed subhalos; by default the centrals of the first five halos that have one."""
    halos, subhalos = _cats(spark, root)
    if ids is not None:
        return cat.lookup_subhalos(subhalos, ids)
    first = cat.central_subhalos(halos, subhalos).orderBy("halo_id").limit(5).select("subhalo_id")
    return subhalos.join(F.broadcast(first), "subhalo_id", "left_semi")


def specific_sfr(spark: SparkSession, root: str) -> DataFrame:
    """Stellar mass (solar masses) and specific SFR of every subhalo."""
    return cat.stellar_properties(read_table(spark, root, "subhalos")).select(
        "subhalo_id", "star_mass_msun", "ssfr")


def scaling_relation(spark: SparkSession, root: str) -> DataFrame:
    """SFR against total mass for subhalos with both positive and finite."""
    return cat.scaling_relation(read_table(spark, root, "subhalos"))


def stellar_scaling_relation(spark: SparkSession, root: str) -> DataFrame:
    """SFR and specific SFR against stellar mass for subhalos with both positive and finite."""
    return cat.stellar_scaling_relation(read_table(spark, root, "subhalos"))


def star_formation_relation(spark: SparkSession, root: str) -> DataFrame:
    """Total SFR and specific SFR against stellar mass, on log axes."""
    return cat.star_formation_relation(read_table(spark, root, "subhalos"))


def select_quenched(spark: SparkSession, root: str) -> DataFrame:
    """Galaxies with stars but no star formation."""
    return cat.select_quenched(read_table(spark, root, "subhalos"))


def quenched_floor(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Placeholder sSFR for quenched galaxies so they stay on log plots."""
    return cat.quenched_floor(read_table(spark, root, "subhalos"), seed)


def mass_components(spark: SparkSession, root: str) -> DataFrame:
    """Gas, dark-matter, stellar and black-hole masses of every subhalo."""
    return cat.mass_components(read_table(spark, root, "subhalos"))


def solar_mass(spark: SparkSession, root: str) -> DataFrame:
    """Halo masses in solar masses, linear and log10."""
    return cat.halo_solar_mass(read_table(spark, root, "halos"))


def ingest_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Each subhalo checked against its halo's id block, with centrals marked."""
    return cat.subhalo_membership(*_cats(spark, root))


def catalog_counts(spark: SparkSession, root: str, halo: int = 0) -> DataFrame:
    """Numbers of subhalos, halos and centrals, and the current gas cells of one halo.

    Four global counts computed as scalar subqueries of one single-row select.
    """
    halos, subs = _cats(spark, root)
    cells = latest_rows_where(read_table(spark, root, "gas_cells"), "cell_id", ["halo_id"],
                               F.col("halo_id") == F.lit(int(halo)))
    n_gas = cells.select(F.count(F.lit(1))).scalar()
    return (halos.select(F.count(F.lit(1)).alias("n_halos"),
                         F.count_if(F.col("first_sub") != -1).alias("n_centrals"))
            .select(subs.select(F.count(F.lit(1))).scalar().alias("n_subhalos"),
                    "n_halos", "n_centrals", n_gas.alias("n_halo_gas")))


def _galaxies(subhalos: DataFrame) -> DataFrame:
    return (cat.stellar_properties(subhalos).where(F.col("star_mass_msun") > 0)
            .withColumn("log_mass", F.log10("star_mass_msun"))
            .withColumn("quenched", cat.quenched_flag(F.col("star_mass_msun"), F.col("sfr_in_rad"))))


def running_histogram(spark: SparkSession, root: str, bin_size: float = SMF_BIN_DEX) -> DataFrame:
    """Running histogram of log stellar mass: median and count per non-empty bin."""
    return hist.running_histogram(_galaxies(read_table(spark, root, "subhalos")), "log_mass", bin_size)


def stellar_mass_function(spark: SparkSession, root: str, bin_size: float = SMF_BIN_DEX) -> DataFrame:
    """Galaxy stellar mass function: number per cMpc^3 per dex of log stellar mass."""
    box = snapshot_header(spark, root).box_size
    rh = hist.running_histogram(_galaxies(read_table(spark, root, "subhalos")), "log_mass", bin_size)
    return hist.per_dex_density(rh.select("bin", F.col("median").alias("log_mass"), "count"),
                                box, bin_size)


def quenched_fraction_by_mass(spark: SparkSession, root: str, bin_size: float = SMF_BIN_DEX) -> DataFrame:
    """Fraction of quenched galaxies per running bin of log stellar mass."""
    g = _galaxies(read_table(spark, root, "subhalos")).select(
        "log_mass", F.col("quenched").cast("int").alias("q"))
    b = hist.running_bins(g, "log_mass", bin_size, keep=["q"])
    return (b.groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n_galaxies"), F.sum("q").cast("long").alias("n_quenched"))
            .withColumn("quenched_fraction", F.col("n_quenched") / F.col("n_galaxies")))


def halo_mass_function(spark: SparkSession, root: str, width: float = HMF_BIN_DEX) -> DataFrame:
    """Halos per 0.1 dex of log10 mass, as number per cMpc^3 per dex."""
    box = snapshot_header(spark, root).box_size
    counts = hist.fixed_log_bins(cat.halo_solar_mass(read_table(spark, root, "halos")), "log_m", width)
    return hist.per_dex_density(counts, box, width)


def galaxy_property_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per galaxy: stellar mass, sSFR, quenched, central, gas fraction, mergers."""
    halos, subs = _cats(spark, root)
    mergers = (trees.count_mergers(read_table(spark, root, "tree_nodes"))
               .select(F.col("root_subhalo_id").alias("subhalo_id"), "n_mergers"))
    return cat.galaxy_properties(halos, subs).join(mergers, "subhalo_id", "left")


def save_galaxy_property_table(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the galaxy table as a new version in ``out_dir`` and return it as read back."""
    return saved(galaxy_property_table(spark, root), out_dir, "galaxies")


def predict_stellar_mass(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stellar mass of every halo's central beside the one predicted from the halos of the other folds.

    The lines learned are saved; ``operators.star_masses.predict_star_masses`` applies them to other catalogs.
    """
    known = star_masses.halo_star_masses(read_table(spark, root, "halos"), read_table(spark, root, "subhalos"))
    lines = saved(star_masses.fit_star_masses(known), out_dir or scratch_path(spark, "stellar-mass-lines"), "lines")
    return star_masses.predict_star_masses(known, lines, "fold").select("halo_id", "fold", "log_star_mass", "predicted")


# ---------------------------------------------------------------- reference SQL

H = q.dbl(HUBBLE)
STAR_MSUN = f"(mass_in_rad_type[5] * 1e10 / {H})"

CENTRAL_SUBHALOS_SQL = (
    "SELECT h.halo_id, s.subhalo_id, h.n_subs, h.m_crit200, s.mass AS sub_mass "
    "FROM halos h JOIN subhalos s ON h.first_sub = s.subhalo_id WHERE h.first_sub <> -1")

RANK_CENTRALS_SQL = (
    f"SELECT row_number() OVER (ORDER BY halo_id) - 1 AS rank, halo_id, subhalo_id "
    f"FROM ({CENTRAL_SUBHALOS_SQL})")

GAS_FRACTION_EXPR = (
    "CASE WHEN mass_in_half_rad_type IS NOT NULL AND len(mass_in_half_rad_type) >= 5 "
    "AND mass_in_half_rad_type[1] + mass_in_half_rad_type[5] <> 0 THEN mass_in_half_rad_type[1] / "
    "(mass_in_half_rad_type[1] + mass_in_half_rad_type[5]) END")

GAS_FRACTION_SQL = (
    f"SELECT c.halo_id, c.subhalo_id, {GAS_FRACTION_EXPR} AS gas_fraction "
    f"FROM ({CENTRAL_SUBHALOS_SQL}) c JOIN subhalos USING (subhalo_id)")

TOP_CENTRALS_SQL = (
    f"SELECT r.rank, r.halo_id, r.subhalo_id, {GAS_FRACTION_EXPR} AS gas_fraction "
    f"FROM ({RANK_CENTRALS_SQL}) r JOIN subhalos USING (subhalo_id) WHERE r.rank >= 0 AND r.rank < 10")

SATELLITE_GAP_CHECK_SQL = (
    "SELECT h.halo_id, h.first_sub, h.n_subs, count(s.subhalo_id) AS n_found, "
    "count(s.subhalo_id) FILTER (WHERE s.subhalo_id >= h.first_sub AND s.subhalo_id < h.first_sub + h.n_subs) "
    "AS n_in_block, (count(s.subhalo_id) = h.n_subs AND count(s.subhalo_id) FILTER (WHERE s.subhalo_id >= "
    "h.first_sub AND s.subhalo_id < h.first_sub + h.n_subs) = h.n_subs) AS ok "
    "FROM halos h LEFT JOIN subhalos s ON s.halo_id = h.halo_id WHERE h.n_subs > 0 "
    "GROUP BY h.halo_id, h.first_sub, h.n_subs")

LOOKUP_OBJECT_SQL = (
    "SELECT h.*, s.mass AS central_mass, s.sfr AS central_sfr, s.flag AS central_flag "
    "FROM halos h LEFT JOIN subhalos s ON h.first_sub = s.subhalo_id AND h.first_sub >= 0 "
    "WHERE h.halo_id IN (0)")

SSFR_EXPR = (f"CASE WHEN {STAR_MSUN} <> 0 AND {q.notnan('sfr_in_rad')} AND {q.notnan(STAR_MSUN)} "
             f"THEN sfr_in_rad / {STAR_MSUN} END")

LOOKUP_SUBHALOS_SQL = (
    "SELECT * FROM subhalos WHERE subhalo_id IN (SELECT s.subhalo_id FROM halos h JOIN subhalos s "
    "ON h.first_sub = s.subhalo_id WHERE h.first_sub <> -1 ORDER BY h.halo_id LIMIT 5)")

SPECIFIC_SFR_SQL = f"SELECT subhalo_id, {STAR_MSUN} AS star_mass_msun, {SSFR_EXPR} AS ssfr FROM subhalos"

STAR_FORMATION_RELATION_SQL = (
    "WITH t AS (SELECT subhalo_id, " + ", ".join(
        f"CASE WHEN {q.notnan(v)} AND {v} > 0 AND {v} < 'inf'::DOUBLE THEN log10({v}) END AS {name}" for v, name in (
            (STAR_MSUN, "log_star_mass"), ("sfr::DOUBLE", "log_sfr"), (SSFR_EXPR, "log_ssfr")))
    + " FROM subhalos) SELECT * FROM t WHERE log_star_mass IS NOT NULL AND coalesce(log_sfr, log_ssfr) IS NOT NULL")

SCALING_RELATION_SQL = (
    f"WITH t AS (SELECT subhalo_id, mass * 1e10 / {H} AS mass_msun, sfr::DOUBLE AS sfr FROM subhalos) "
    "SELECT subhalo_id, mass_msun, sfr, log10(mass_msun) AS log_mass, log10(sfr) AS log_sfr FROM t "
    f"WHERE {q.notnan('mass_msun')} AND mass_msun > 0 AND {q.notnan('sfr')} AND sfr > 0 "
    "AND mass_msun < 'inf'::DOUBLE AND sfr < 'inf'::DOUBLE")

STELLAR_SCALING_RELATION_SQL = (
    f"WITH t AS (SELECT subhalo_id, {STAR_MSUN} AS mass_msun, sfr_in_rad::DOUBLE AS sfr FROM subhalos) "
    "SELECT subhalo_id, mass_msun, sfr, log10(mass_msun) AS log_mass, log10(sfr) AS log_sfr, "
    "log10(sfr) - log10(mass_msun) AS log_ssfr FROM t "
    f"WHERE {q.notnan('mass_msun')} AND mass_msun > 0 AND {q.notnan('sfr')} AND sfr > 0 "
    "AND mass_msun < 'inf'::DOUBLE AND sfr < 'inf'::DOUBLE")

QUENCHED_EXPR = f"coalesce({STAR_MSUN} > 0 AND sfr_in_rad = 0, false)"

SELECT_QUENCHED_SQL = (
    f"SELECT subhalo_id, halo_id, {STAR_MSUN} AS star_mass_msun FROM subhalos WHERE {QUENCHED_EXPR}")

MASS_COMPONENTS_SQL = (
    "SELECT subhalo_id, mass_type[1] AS gas, mass_type[2] AS dm, mass_type[5] AS stars, "
    "mass_type[6] AS bh FROM subhalos")

SOLAR_MASS_SQL = (
    f"SELECT halo_id, m_crit200 * 1e10 / {H} AS m_msun, CASE WHEN m_crit200 * 1e10 / {H} > 0 "
    f"AND {q.notnan('m_crit200')} AND m_crit200 < 'inf'::FLOAT THEN log10(m_crit200 * 1e10 / {H}) END AS log_m FROM halos")

INGEST_CATALOGS_SQL = (
    "SELECT s.subhalo_id, s.halo_id, coalesce(h.halo_id IS NOT NULL AND h.first_sub >= 0 AND "
    "s.subhalo_id >= h.first_sub AND s.subhalo_id < h.first_sub + h.n_subs, false) AS in_range, "
    "coalesce(h.halo_id IS NOT NULL AND s.subhalo_id = h.first_sub, false) AS is_central, "
    "CASE WHEN coalesce(h.halo_id IS NOT NULL AND h.first_sub >= 0 AND s.subhalo_id >= h.first_sub AND "
    "s.subhalo_id < h.first_sub + h.n_subs, false) THEN s.subhalo_id - h.first_sub END AS rank_in_halo "
    "FROM subhalos s LEFT JOIN halos h ON s.halo_id = h.halo_id")

CATALOG_COUNTS_SQL = (
    "SELECT (SELECT count(*) FROM subhalos) AS n_subhalos, (SELECT count(*) FROM halos) AS n_halos, "
    "(SELECT count(*) FROM halos WHERE first_sub <> -1) AS n_centrals, "
    f"(SELECT count(*) FROM ({q.latest('gas_cells', 'cell_id')}) WHERE halo_id = 0) AS n_halo_gas")


def _running_bins_sql(values: str, bin_size: float) -> str:
    bs = q.dbl(bin_size)
    return (
        f"WITH v AS ({values}), s AS (SELECT min(v) FILTER (WHERE v <> 0) AS lo, max(v) AS hi FROM v), "
        f"p AS (SELECT lo, hi, floor((hi - lo) / {bs}) AS n FROM s), "
        "d AS (SELECT lo, hi, n, (hi - lo) / (n - 1) AS delta FROM p), "
        "g AS (SELECT v.*, lo, hi, n, delta, least(floor((v - lo) / delta), n - 2) AS g FROM v, d), "
        "b AS (SELECT g.*, CAST(CASE WHEN v = hi THEN n - 1 WHEN v >= lo AND v < hi THEN "
        "(CASE WHEN v < lo + g * delta THEN g - 1 WHEN g < n - 2 AND v >= lo + (g + 1) * delta THEN g + 1 "
        "ELSE g END) END AS INTEGER) AS bin FROM g) ")


GALAXIES_SQL = (
    f"SELECT log10({STAR_MSUN}) AS v, {QUENCHED_EXPR}::INTEGER AS q FROM subhalos WHERE {STAR_MSUN} > 0")

RUNNING_HISTOGRAM_SQL = (
    _running_bins_sql(GALAXIES_SQL, SMF_BIN_DEX)
    + "SELECT bin, median(v) AS median, count(*) AS count FROM b WHERE bin IS NOT NULL GROUP BY bin")

STELLAR_MASS_FUNCTION_SQL = (
    _running_bins_sql(GALAXIES_SQL, SMF_BIN_DEX)
    + "SELECT bin, median(v) AS log_mass, count(*) AS count, count(*) / ((SELECT power(box_size / 1000.0, 3) "
    f"FROM snap_headers WHERE snap = 99) * {q.dbl(SMF_BIN_DEX)}) AS phi FROM b WHERE bin IS NOT NULL GROUP BY bin")

QUENCHED_FRACTION_BY_MASS_SQL = (
    _running_bins_sql(GALAXIES_SQL, SMF_BIN_DEX)
    + "SELECT bin, count(*) AS n_galaxies, sum(q)::BIGINT AS n_quenched, sum(q) / count(*) AS quenched_fraction "
    "FROM b WHERE bin IS NOT NULL GROUP BY bin")

HALO_MASS_FUNCTION_SQL = (
    f"WITH m AS ({SOLAR_MASS_SQL}), b AS (SELECT CAST(floor(log_m / {q.dbl(HMF_BIN_DEX)}) AS INTEGER) AS bin "
    "FROM m WHERE log_m IS NOT NULL) "
    f"SELECT bin, bin * {q.dbl(HMF_BIN_DEX)} AS bin_lo, count(*) AS count, count(*) / ((SELECT power(box_size / 1000.0, 3) "
    f"FROM snap_headers WHERE snap = 99) * {q.dbl(HMF_BIN_DEX)}) AS phi FROM b GROUP BY bin")


def _galaxy_property_table_sql() -> str:
    from cosmoslab.plans.trees import COUNT_MERGERS_SQL
    return (
        f"WITH mc AS ({COUNT_MERGERS_SQL}), memb AS ({INGEST_CATALOGS_SQL}), gf AS ({GAS_FRACTION_SQL}) "
        f"SELECT s.subhalo_id, s.halo_id, {STAR_MSUN} AS star_mass_msun, {SSFR_EXPR} AS ssfr, "
        f"{QUENCHED_EXPR} AS quenched, coalesce(memb.is_central, false) AS is_central, gf.gas_fraction, "
        "mc.n_mergers FROM subhalos s LEFT JOIN memb ON memb.subhalo_id = s.subhalo_id "
        "LEFT JOIN gf ON gf.subhalo_id = s.subhalo_id LEFT JOIN mc ON mc.root_subhalo_id = s.subhalo_id")


GALAXY_PROPERTY_TABLE_SQL = _galaxy_property_table_sql()

PREDICT_STELLAR_MASS_SQL = (
    f"WITH h AS (SELECT halos.halo_id, (halos.halo_id % 5)::INT AS fold, log10(m_crit200::DOUBLE) AS x, CASE WHEN {q.notnan(STAR_MSUN)} AND {STAR_MSUN} > 0 "
    f"THEN log10({STAR_MSUN}) END AS y FROM halos LEFT JOIN subhalos ON first_sub = subhalo_id WHERE {q.notnan('m_crit200')} AND m_crit200 > 0), "
    "l AS (SELECT range AS fold, regr_slope(y, x) AS a, regr_intercept(y, x) AS b FROM h JOIN range(5) ON h.fold <> range "
    "WHERE y IS NOT NULL GROUP BY 1 HAVING count(DISTINCT x) > 1) "
    "SELECT halo_id, fold, y AS log_star_mass, a * x + b AS predicted FROM h LEFT JOIN l USING (fold)")
