"""Large-scale structure and halo structure: density, clustering, profiles and dynamics.

The jobs work on the clean current particles of the ingest. Catalogs for later use are
saved in ``out_dir``, or else below the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.functions import physics
from cosmoslab.functions.binning import Axis
from cosmoslab.functions.units import finite
from cosmoslab.operators import clustering, fields, halo_structure
from cosmoslab.plans import sqltext as q
from cosmoslab.plans.catalogs import STAR_MSUN
from cosmoslab.plans.ingest import DM_COLUMNS, INGEST_DM_PARTICLES_SQL, ingest_dm_particles
from cosmoslab.plans.projections import CURRENT_DM, scaled_particles
from cosmoslab.session import scratch_path
from cosmoslab.sources import regions
from cosmoslab.sources.tables import read_table, snapshot_header
from cosmoslab.sources.versions import saved

FIELD_CELLS = 128


def cube_histogram(spark: SparkSession, root: str, bins: int = 500) -> DataFrame:
    """Particles per cell of a cube over the whole box: ``(i, j, k, count)``."""
    return fields.cube_histogram(scaled_particles(spark, root), Axis(0.0, 205.0, bins))


def density_field(spark: SparkSession, root: str, n: int = FIELD_CELLS) -> DataFrame:
    """Dark-matter density on ``n`` cells a side, in units of the mean."""
    return fields.density_field(ingest_dm_particles(spark, root), snapshot_header(spark, root).box_size, n)


def matter_power_spectrum(spark: SparkSession, root: str, n: int = FIELD_CELLS) -> DataFrame:
    """How strongly matter clusters at each scale, from the density field."""
    return fields.power_spectrum(density_field(spark, root, n), snapshot_header(spark, root).box_size * 0.001, n)


def galaxy_correlation_function(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of galaxies with stars by separation, compared with a random distribution."""
    mass = physics.stellar_mass_msun("mass_in_rad_type")
    galaxies = read_table(spark, root, "subhalos").where(finite(mass) & (mass > 0) & finite("px") & finite("py") & finite("pz")).select(
        F.col("subhalo_id").alias("id"), *(F.col(f"p{a}").alias(a) for a in "xyz"))
    return clustering.correlation_function(galaxies, snapshot_header(spark, root).box_size)


def halo_density_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Spherical dark-matter profile of every halo, in shells scaled to its radius."""
    return halo_structure.density_profiles(ingest_dm_particles(spark, root), read_table(spark, root, "halos"),
                                           snapshot_header(spark, root).box_size)


def halo_dynamics_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bulk velocity, dispersion, half-mass radius, centre offset and spin of every halo with members."""
    found = halo_structure.dynamics(ingest_dm_particles(spark, root), read_table(spark, root, "halos"),
                                    snapshot_header(spark, root).box_size)
    return saved(found, out_dir or scratch_path(spark, "halo-dynamics"), "halo_dynamics")


def particles_by_region(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store all particles by region of space and count them: one row per region of 10 cMpc/h a side.

    ``sources.regions.particles_within`` reads a slab or cut-out of the store, and
    ``add_deliveries`` there puts later deliveries into it.
    """
    box, out_dir = snapshot_header(spark, root).box_size, out_dir or scratch_path(spark, f"regions-{uuid.uuid4().hex}")
    delivered = read_table(spark, root, "dm_particles").select("particle_id", *DM_COLUMNS, "written_at")
    regions.add_deliveries(delivered, out_dir, box)
    return regions.region_summary(regions.particles_within(spark, out_dir, delivered.schema, box), box)


# ---------------------------------------------------------------- reference SQL

BOX = "(SELECT box_size FROM snap_headers WHERE snap = 99)"


def _wrapped(d: str) -> str:
    return f"({d} - {BOX} * floor({d} / {BOX} + 0.5))"


CUBE_HISTOGRAM_SQL = (
    f"WITH cur AS ({CURRENT_DM}), c AS (SELECT " + ", ".join(f"{q.mpc(a)} AS {a}" for a in "xyz") + " FROM cur), b AS (SELECT "
    + ", ".join(f"{q.bin_expr(a, 0.0, 205.0, 500)} AS {name}" for a, name in zip("xyz", "ijk")) + " FROM c) "
    "SELECT i, j, k, count(*) AS count FROM b WHERE i IS NOT NULL AND j IS NOT NULL AND k IS NOT NULL GROUP BY i, j, k")

DENSITY_FIELD_SQL = (
    f"WITH p AS (SELECT " + ", ".join(f"{a} / ({BOX} / 128) - 0.5 AS {a}" for a in "xyz") + f" FROM ({INGEST_DM_PARTICLES_SQL})), "
    "s AS (SELECT " + ", ".join(f"((floor({a})::INT + d{a}.range + 128) % 128)::INT AS {name}" for a, name in zip("xyz", "ijk"))
    + ", " + " * ".join(f"abs(1 - d{a}.range - ({a} - floor({a})))" for a in "xyz")
    + " AS w FROM p, range(2) dx, range(2) dy, range(2) dz) SELECT i, j, k, sum(w) * 128.0 * 128 * 128 / (SELECT count(*) FROM p) "
    "AS density FROM s WHERE w > 0 GROUP BY i, j, k")

GALAXY_CORRELATION_FUNCTION_SQL = (
    f"WITH g AS (SELECT subhalo_id AS id, px, py, pz FROM subhalos WHERE {q.notnan(STAR_MSUN)} AND {STAR_MSUN} > 0 AND "
    + " AND ".join(q.notnan(f"p{a}") for a in "xyz") + "), d AS (SELECT sqrt("
    + " + ".join(f"pow({_wrapped(f'(a.p{a} - b.p{a})')}, 2)" for a in "xyz") + ") * 1e-3 AS r FROM g a JOIN g b ON a.id < b.id), "
    "e AS (SELECT range::INT - 10 AS bin, pow(10, (range - 10) / 10.0) AS r_lo, pow(10, (range - 9) / 10.0) AS r_hi FROM range(20)), "
    "n AS (SELECT bin, count(*) AS n FROM e JOIN d ON r >= r_lo AND r < r_hi GROUP BY bin), "
    f"x AS (SELECT e.*, coalesce(n, 0) AS n_pairs, (SELECT count(*)::DOUBLE * (count(*) - 1) / 2 FROM g) * 4 / 3 * pi() "
    f"* (pow(r_hi, 3) - pow(r_lo, 3)) / pow({BOX} / 1000, 3) AS expected FROM e LEFT JOIN n USING (bin)) "
    "SELECT bin, r_lo, r_hi, n_pairs, expected, CASE WHEN expected > 0 THEN n_pairs / expected - 1 END AS xi FROM x")

PARTICLES_BY_REGION_SQL = (
    "WITH p AS (SELECT halo_id, " + ", ".join(f"{a} * 1e-3 AS {a}" for a in "xyz") + f" FROM ({INGEST_DM_PARTICLES_SQL})) SELECT "
    + ", ".join(f"{q.bin_expr(a, 0.0, 210.0, 21)} AS {name}" for a, name in zip("xyz", "ijk")) + ", count(*) AS n_dm, count(halo_id) AS n_bound, "
    + ", ".join(f"min({a}) AS {a}_min, max({a}) AS {a}_max" for a in "xyz") + " FROM p GROUP BY 1, 2, 3")

MEMBERS_SQL = (
    f"SELECT h.*, p.vx::DOUBLE AS vx, p.vy::DOUBLE AS vy, p.vz::DOUBLE AS vz, "
    + ", ".join(f"{_wrapped(f'(p.{a} - h.c{a})')} AS o{a}" for a in "xyz")
    + f" FROM ({INGEST_DM_PARTICLES_SQL}) p JOIN halos h USING (halo_id) WHERE " + " AND ".join(q.notnan(f"h.c{a}") for a in "xyz"))

HALO_DENSITY_PROFILES_SQL = (
    f"WITH m AS (SELECT halo_id, r_crit200::DOUBLE AS s, sqrt(ox * ox + oy * oy + oz * oz) / r_crit200::DOUBLE AS r FROM ({MEMBERS_SQL}) "
    f"WHERE {q.notnan('r_crit200')} AND r_crit200 > 0), c AS (SELECT halo_id, s, CASE WHEN r > 0 THEN floor(10 * log10(r))::INT END AS shell, "
    "count(*) AS n FROM m GROUP BY ALL), e AS (SELECT *, sum(n) OVER (PARTITION BY halo_id ORDER BY shell NULLS FIRST) AS upto FROM c) "
    "SELECT halo_id, shell, n AS n_dm, upto::BIGINT AS n_enclosed, n / (4 / 3.0 * pi() * pow(s, 3) * (pow(10, (shell + 1) / 10.0 * 3) "
    f"- pow(10, shell / 10.0 * 3))) / ((SELECT count(*) FROM ({INGEST_DM_PARTICLES_SQL})) / pow({BOX}, 3)) AS overdensity "
    "FROM e WHERE shell IS NOT NULL")

HALO_DYNAMICS_CATALOG_SQL = (
    f"WITH m AS (SELECT * FROM ({MEMBERS_SQL}) WHERE " + " AND ".join(q.notnan(f"v{a}") for a in "xyz") + "), "
    "a AS (SELECT halo_id, count(*) AS n_dm, " + ", ".join(f"avg(v{a}) AS mean_v{a}" for a in "xyz") + " FROM m GROUP BY halo_id), "
    "w AS (SELECT m.*, n_dm, mean_vx, mean_vy, mean_vz, vx - mean_vx AS wx, vy - mean_vy AS wy, vz - mean_vz AS wz FROM m JOIN a USING (halo_id)) "
    "SELECT halo_id, n_dm, mean_vx, mean_vy, mean_vz, CASE WHEN n_dm > 1 THEN sqrt(avg(wx * wx + wy * wy + wz * wz) / 3) END AS dispersion, "
    "median(sqrt(ox * ox + oy * oy + oz * oz)) AS half_mass_radius, sqrt(pow(avg(ox), 2) + pow(avg(oy), 2) + pow(avg(oz), 2)) AS centre_offset, "
    "CASE WHEN n_dm > 1 THEN sqrt(pow(avg(oy * wz - oz * wy), 2) + pow(avg(oz * wx - ox * wz), 2) + pow(avg(ox * wy - oy * wx), 2)) END AS spin "
    "FROM w GROUP BY halo_id, n_dm, mean_vx, mean_vy, mean_vz")
