"""Gas and halo-membership jobs over the current rows of ``gas_cells`` and
``dm_particles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.operators import gas as G
from cosmoslab.operators.deliveries import current_cells, current_particles, latest_rows_where
from cosmoslab.plans import sqltext as q
from cosmoslab.sources.tables import read_table, snapshot_header

# log2 of the HyperLogLog sketch's bucket count: relative standard error is
# about 1.04 / 2^(k/2), 0.4 percent at k = 16, so a 2 percent bound is five
# standard errors.
DISTINCT_LG_K = 16
# Quantile sketch accuracy: rank error about 1 / accuracy of the count.
MEDIAN_ACCURACY = 10000


def cells(spark: SparkSession, root: str, cols=G.GAS_FIELDS) -> DataFrame:
    return current_cells(read_table(spark, root, "gas_cells"), list(cols))


def halo_cells(spark: SparkSession, root: str, halo: int, cols=G.GAS_FIELDS) -> DataFrame:
    """Current gas cells of one halo, deduplicating only cells ever delivered in it."""
    return latest_rows_where(read_table(spark, root, "gas_cells"), "cell_id", list(cols),
                              F.col("halo_id") == F.lit(int(halo)))


def halo_particles(spark: SparkSession, root: str, halo: int, cols) -> DataFrame:
    """Current dark-matter particles of one halo, deduplicating only candidates."""
    return latest_rows_where(read_table(spark, root, "dm_particles"), "particle_id", list(cols),
                              F.col("halo_id") == F.lit(int(halo)))


def gas_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each current gas cell's temperature as log10 kelvin."""
    return G.with_temperature(cells(spark, root, ["internal_energy", "electron_abundance"])).select(
        "cell_id", "log_temp")


def halo_members(spark: SparkSession, root: str, halo: int = 0) -> DataFrame:
    """Current dark-matter particles and gas cells of one halo, with raw positions."""
    dm = halo_particles(spark, root, halo, ["halo_id", "x", "y", "z"])
    return G.halo_members(dm, halo_cells(spark, root, halo, ["halo_id", "x", "y", "z"]), halo)


def recenter_on_halo(spark: SparkSession, root: str, halo: int = 0) -> DataFrame:
    """Gas member offsets from the halo centre, without wrap-around."""
    c = halo_cells(spark, root, halo, ["halo_id", "x", "y", "z"])
    return G.recenter(c, read_table(spark, root, "halos"), halo).select("cell_id", "dx", "dy", "dz")


def recenter_on_halo_periodic(spark: SparkSession, root: str, halo: int = 0) -> DataFrame:
    """Gas member offsets from the halo centre, wrapped into the periodic box."""
    box = snapshot_header(spark, root).box_size
    c = halo_cells(spark, root, halo, ["halo_id", "x", "y", "z"])
    return G.recenter(c, read_table(spark, root, "halos"), halo, box).select("cell_id", "dx", "dy", "dz")


def halo_gas_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per halo: gas cell count, mass, SFR, star-forming cells and mean log temperature."""
    return G.halo_gas_summary(cells(spark, root), read_table(spark, root, "halos"))


def halo_particle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current dark-matter and gas members of every halo."""
    dm = current_particles(read_table(spark, root, "dm_particles"), ["halo_id"])
    return G.halo_particle_counts(dm, cells(spark, root, ["halo_id"]), read_table(spark, root, "halos"))


def halo_temperature_map(spark: SparkSession, root: str, halo: int = 0, half_width: float = 500.0,
                         bins: int = 300) -> DataFrame:
    """Mean log temperature of a halo's gas on pixels around its centre."""
    c = G.with_temperature(halo_cells(spark, root, halo))
    rec = G.recenter(c, read_table(spark, root, "halos"), halo)
    return G.temperature_map(rec, half_width, bins)


def halo_temperature_histogram(spark: SparkSession, root: str, halo: int = 0, bins: int = 50) -> DataFrame:
    """Histogram of a halo's gas log temperatures in equal bins."""
    c = G.with_temperature(halo_cells(spark, root, halo))
    return G.temperature_histogram(c, bins)


def gas_mass_map(spark: SparkSession, root: str, bins: int = 600) -> DataFrame:
    """Gas mass per pixel over the whole box, projected through its depth."""
    box = snapshot_header(spark, root).box_size
    return G.gas_mass_map(cells(spark, root, ["x", "y", "mass"]), box, bins)


def densify_grid(spark: SparkSession, root: str, bins: int = 600) -> DataFrame:
    """Dark matter, gas mass and gas temperature on one map of the box with a row for every pixel."""
    dm = current_particles(read_table(spark, root, "dm_particles"), ["x", "y"])
    gas = G.with_temperature(cells(spark, root, ["x", "y", "mass", "internal_energy", "electron_abundance"]))
    return G.complete_map(dm, gas, snapshot_header(spark, root).box_size, bins)


def surface_density_map(spark: SparkSession, root: str, bins: int = 600) -> DataFrame:
    """Projected gas surface density per pixel, log10 solar masses per kpc^2."""
    hdr = snapshot_header(spark, root)
    m = G.gas_mass_map(cells(spark, root, ["x", "y", "mass"]), hdr.box_size, bins)
    return G.surface_density(m, hdr.box_size, bins, hdr.scale_factor, hdr.hubble_param)


def approx_distinct_particles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct particles and gas cells delivered (HyperLogLog sketches).

    Each partition builds a sketch of the ids it holds; sketches merge in the
    final aggregate, so neither table is shuffled by id and the state is a few
    tens of kilobytes whatever the number of rows.
    """
    def estimate(key: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(key, DISTINCT_LG_K)).cast("long")
    n_gas = read_table(spark, root, "gas_cells").select(estimate("cell_id")).scalar()
    return (read_table(spark, root, "dm_particles")
            .select(estimate("particle_id").alias("n_particles"))
            .select("n_particles", n_gas.alias("n_cells")))


def approx_halo_temperature_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median gas log temperature per halo, with exact member counts.

    ``percentile_approx`` merges per-partition quantile sketches, so a halo
    holding a large share of all cells is summarised without gathering it.
    """
    t = G.with_temperature(cells(spark, root, ["halo_id", "internal_energy", "electron_abundance"]))
    agg = (t.where(F.col("halo_id").isNotNull() & F.col("log_temp").isNotNull()).groupBy("halo_id")
           .agg(F.percentile_approx("log_temp", 0.5, MEDIAN_ACCURACY).alias("median_log_temp"),
                F.count(F.lit(1)).alias("n_cells")))
    return agg.join(read_table(spark, root, "halos").select("halo_id"), "halo_id", "left_semi")


# ---------------------------------------------------------------- reference SQL

CURRENT_GAS = q.latest("gas_cells", "cell_id")
CURRENT_DM = q.latest("dm_particles", "particle_id")
BOX = "(SELECT box_size FROM snap_headers WHERE snap = 99)"


def log_temp_sql(u: str = "internal_energy", ne: str = "electron_abundance") -> str:
    mu = f"(4.0 / (1 + 3 * 0.76 + 4 * 0.76 * {ne}) * 1.672622e-24)"
    t = f"({u} * (5.0 / 3 - 1) * 1e10 * {mu} / 1.380650e-16)"
    return f"(CASE WHEN {q.notnan(u)} AND {q.notnan(ne)} AND {u} > 0 THEN log10({t}) END)"


GAS_TEMPERATURE_SQL = f"SELECT cell_id, {log_temp_sql()} AS log_temp FROM ({CURRENT_GAS})"

HALO_MEMBERS_SQL = (
    f"SELECT 'dm' AS kind, particle_id AS member_id, x, y, z FROM ({CURRENT_DM}) WHERE halo_id = 0 "
    f"UNION ALL SELECT 'gas' AS kind, cell_id AS member_id, x, y, z FROM ({CURRENT_GAS}) WHERE halo_id = 0")

RECENTER_ON_HALO_SQL = (
    f"SELECT c.cell_id, c.x - h.cx AS dx, c.y - h.cy AS dy, c.z - h.cz AS dz FROM ({CURRENT_GAS}) c "
    "JOIN halos h ON h.halo_id = c.halo_id WHERE c.halo_id = 0")

RECENTER_ON_HALO_PERIODIC_SQL = (
    f"WITH r AS ({RECENTER_ON_HALO_SQL}), b AS (SELECT box_size AS L FROM snap_headers WHERE snap = 99) "
    "SELECT cell_id, dx - L * floor(dx / L + 0.5) AS dx, dy - L * floor(dy / L + 0.5) AS dy, "
    "dz - L * floor(dz / L + 0.5) AS dz FROM r, b")

HALO_GAS_SUMMARY_SQL = (
    f"SELECT halo_id, count(*) AS n_cells, sum(mass::DOUBLE) AS gas_mass, sum(sfr::DOUBLE) AS total_sfr, "
    f"count(*) FILTER (WHERE sfr > 0) AS star_forming, avg({log_temp_sql()}) AS mean_log_temp "
    f"FROM ({CURRENT_GAS}) WHERE halo_id IN (SELECT halo_id FROM halos) GROUP BY halo_id")

HALO_PARTICLE_COUNTS_SQL = (
    f"SELECT h.halo_id, (SELECT count(*) FROM ({CURRENT_DM}) d WHERE d.halo_id = h.halo_id) AS n_dm, "
    f"(SELECT count(*) FROM ({CURRENT_GAS}) g WHERE g.halo_id = h.halo_id) AS n_gas FROM halos h")

HALO_TEMPERATURE_MAP_SQL = (
    f"WITH r AS (SELECT c.x - h.cx AS dx, c.y - h.cy AS dy, {log_temp_sql('c.internal_energy', 'c.electron_abundance')} "
    f"AS t FROM ({CURRENT_GAS}) c JOIN halos h ON h.halo_id = c.halo_id WHERE c.halo_id = 0), "
    f"b AS (SELECT {q.bin_expr('dx', -500.0, 500.0, 300)} AS i, {q.bin_expr('dy', -500.0, 500.0, 300)} AS j, t "
    "FROM r WHERE t IS NOT NULL) SELECT i, j, avg(t) AS mean_log_temp, count(*) AS n_cells FROM b "
    "WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j")

HALO_TEMPERATURE_HISTOGRAM_SQL = (
    f"WITH v AS (SELECT {log_temp_sql()} AS t FROM ({CURRENT_GAS}) WHERE halo_id = 0), "
    "w AS (SELECT t FROM v WHERE t IS NOT NULL), r0 AS (SELECT min(t) a, max(t) b FROM w), "
    "r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r0), "
    f"c AS (SELECT {q.bin_expr('t', 'lo', 'hi', 50)} AS bin FROM w, r), "
    "k AS (SELECT range::INTEGER AS bin FROM range(0, 50)) "
    "SELECT k.bin, lo + k.bin * ((hi - lo) / 50.0) AS bin_lo, CASE WHEN k.bin = 49 THEN hi ELSE "
    "lo + (k.bin + 1) * ((hi - lo) / 50.0) END AS bin_hi, (SELECT count(*) FROM c WHERE c.bin = k.bin) AS count "
    "FROM k, r")

PIXEL_SQL = f"{q.bin_expr('x', 0.0, 'L', 600)} AS i, {q.bin_expr('y', 0.0, 'L', 600)} AS j"

DENSIFY_GRID_SQL = (
    f"WITH l AS (SELECT box_size AS L FROM snap_headers WHERE snap = 99), d AS (SELECT i, j, count(*) AS n FROM (SELECT {PIXEL_SQL} "
    f"FROM ({CURRENT_DM}), l) GROUP BY i, j), g AS (SELECT i, j, sum(mass::DOUBLE) AS mass, avg(t) AS t FROM (SELECT {PIXEL_SQL}, mass, "
    f"{log_temp_sql()} AS t FROM ({CURRENT_GAS}), l) GROUP BY i, j), p AS (SELECT a.range::INT AS i, b.range::INT AS j FROM range(600) a, range(600) b) "
    "SELECT i, j, coalesce(n, 0) AS n_dm, coalesce(mass, 0) AS gas_mass, t AS mean_log_temp FROM p LEFT JOIN d USING (i, j) LEFT JOIN g USING (i, j)")

GAS_MASS_MAP_SQL = (
    f"WITH c AS ({CURRENT_GAS}), b AS (SELECT {q.bin_expr('x', 0.0, 'L', 600)} AS i, "
    f"{q.bin_expr('y', 0.0, 'L', 600)} AS j, mass FROM c, (SELECT box_size AS L FROM snap_headers WHERE snap = 99)) "
    "SELECT i, j, sum(mass::DOUBLE) AS mass_sum FROM b WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j")

SURFACE_DENSITY_MAP_SQL = (
    f"WITH m AS ({GAS_MASS_MAP_SQL}), hd AS (SELECT box_size AS L, scale_factor AS a, hubble_param AS h "
    "FROM snap_headers WHERE snap = 99) SELECT i, j, CASE WHEN mass_sum > 0 THEN "
    "log10(mass_sum * (1e10 / h) / (((L / 600) * a / h) * ((L / 600) * a / h))) END AS log_sigma FROM m, hd")
