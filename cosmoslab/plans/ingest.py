"""Ingest jobs: raw deliveries to clean current tables, and catalog loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cosmoslab.operators import catalogs as cat
from cosmoslab.operators import trees
from cosmoslab.sources import ingest as ing
from cosmoslab.sources.tables import DEFAULT_SNAP, read_table, snapshot_header
from cosmoslab.sources.versions import new_version, publish

DM_COLUMNS = ["file_id", "x", "y", "z", "vx", "vy", "vz", "potential", "subfind_density",
              "subfind_hsml", "subfind_veldisp", "halo_id"]
GAS_COLUMNS = ["file_id", "halo_id", "x", "y", "z", "mass", "internal_energy", "electron_abundance", "sfr"]


def _dm_status(spark: SparkSession, root: str, snap: int) -> DataFrame:
    box = snapshot_header(spark, root, snap).box_size
    return ing.current_with_status(read_table(spark, root, "dm_particles", check=False), "particle_id",
                                   box, "dm_particles", DM_COLUMNS)


def _gas_status(spark: SparkSession, root: str, snap: int) -> DataFrame:
    box = snapshot_header(spark, root, snap).box_size
    return ing.current_with_status(read_table(spark, root, "gas_cells", check=False), "cell_id",
                                   box, "gas_cells", GAS_COLUMNS)


def ingest_dm_particles(spark: SparkSession, root: str, snap: int = DEFAULT_SNAP) -> DataFrame:
    """One clean current row per particle whose latest delivery has a usable position."""
    return ing.clean_rows(_dm_status(spark, root, snap)).select("particle_id", *DM_COLUMNS, "written_at")


def ingest_gas_cells(spark: SparkSession, root: str, snap: int = DEFAULT_SNAP) -> DataFrame:
    """One clean current row per gas cell whose latest delivery has a usable position."""
    return ing.clean_rows(_gas_status(spark, root, snap)).select(
        "cell_id", "file_id", "halo_id", "x", "y", "z", "mass", "internal_energy",
        "electron_abundance", "sfr", "written_at")


def run_ingest_dm_particles(spark: SparkSession, root: str, out_dir: str, snap: int = DEFAULT_SNAP) -> None:
    """Write clean and quarantined particle rows under ``out_dir`` (one job, rerunnable)."""
    ing.write_ingested(_dm_status(spark, root, snap), out_dir)


def run_ingest_gas_cells(spark: SparkSession, root: str, out_dir: str, snap: int = DEFAULT_SNAP) -> None:
    """Write clean and quarantined gas rows under ``out_dir`` (one job, rerunnable)."""
    ing.write_ingested(_gas_status(spark, root, snap), out_dir)


def run_ingest_catalogs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the halo and subhalo tables (ids are explicit columns) and the subhalos
    outside their halo's id block as a new version; returns the membership check."""
    version = new_version(out_dir)
    halos, subs = read_table(spark, root, "halos"), read_table(spark, root, "subhalos")
    halos.write.parquet(f"{version}/halos")
    member = cat.subhalo_membership(halos, subs).select("subhalo_id", "in_range", "is_central", "rank_in_halo")
    subs.join(member, "subhalo_id").write.parquet(f"{version}/subhalos")
    written = spark.read.parquet(f"{version}/subhalos")
    written.where("NOT in_range").select("subhalo_id", "halo_id").write.parquet(f"{version}/subhalos_out_of_range")
    publish(spark, out_dir, version)
    return written.select("subhalo_id", "halo_id", "in_range", "is_central", "rank_in_halo")


def run_ingest_merger_trees(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write tree nodes clustered by tree (range-partitioned and sorted on
    ``tree_id, node_id``) and the list of invalid trees as a new version; returns the tree check."""
    version = new_version(out_dir)
    nodes = read_table(spark, root, "tree_nodes")
    (nodes.repartitionByRange("tree_id", "node_id").sortWithinPartitions("tree_id", "node_id")
     .write.parquet(f"{version}/tree_nodes"))
    trees.validate_trees(spark.read.parquet(f"{version}/tree_nodes")).write.parquet(f"{version}/tree_checks")
    checked = spark.read.parquet(f"{version}/tree_checks")
    checked.where("NOT valid").write.parquet(f"{version}/invalid_trees")
    publish(spark, out_dir, version)
    return checked


# ---------------------------------------------------------------- reference SQL

def _valid_sql(box: str = "(SELECT box_size FROM snap_headers WHERE snap = 99)") -> str:
    from cosmoslab.plans import sqltext as q
    return " AND ".join(f"{q.notnan(a)} AND {a} >= 0 AND {a} < {box}" for a in ("x", "y", "z"))


def _latest_sql(table: str, key: str) -> str:
    from cosmoslab.plans import sqltext as q
    return q.latest(table, key)


INGEST_DM_PARTICLES_SQL = (
    f"SELECT particle_id, {', '.join(DM_COLUMNS)}, written_at FROM ({_latest_sql('dm_particles', 'particle_id')}) "
    f"WHERE {_valid_sql()}")

INGEST_GAS_CELLS_SQL = (
    "SELECT cell_id, file_id, halo_id, x, y, z, mass, internal_energy, electron_abundance, sfr, written_at "
    f"FROM ({_latest_sql('gas_cells', 'cell_id')}) WHERE {_valid_sql()}")
