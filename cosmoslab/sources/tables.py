"""Access to the snapshot tables: one Parquet dataset per table under a root.

Reading goes through ``spark.read.parquet`` so column pruning and predicate
pushdown reach the scan. Schemas are checked against the Parquet footers
before any row is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Column types each table must provide (Spark simple type names).
SCHEMAS: dict[str, dict[str, str]] = {
    "dm_particles": {
        "particle_id": "bigint", "file_id": "int", "x": "double", "y": "double", "z": "double",
        "vx": "float", "vy": "float", "vz": "float", "potential": "float",
        "subfind_density": "float", "subfind_hsml": "float", "subfind_veldisp": "float",
        "halo_id": "bigint", "written_at": "timestamp",
    },
    "gas_cells": {
        "cell_id": "bigint", "file_id": "int", "halo_id": "bigint",
        "x": "double", "y": "double", "z": "double", "mass": "float",
        "internal_energy": "float", "electron_abundance": "float", "sfr": "float",
        "written_at": "timestamp",
    },
    "halos": {
        "halo_id": "bigint", "first_sub": "bigint", "n_subs": "int", "m_crit200": "float",
        "r_crit200": "float", "cx": "double", "cy": "double", "cz": "double",
    },
    "subhalos": {
        "subhalo_id": "bigint", "halo_id": "bigint", "mass": "float",
        "mass_type": "array<double>", "mass_in_rad_type": "array<double>",
        "mass_in_half_rad_type": "array<double>", "sfr": "float", "sfr_in_rad": "float",
        "px": "double", "py": "double", "pz": "double", "half_mass_rad": "float", "flag": "boolean",
    },
    "tree_nodes": {
        "node_id": "bigint", "tree_id": "bigint", "subhalo_id": "bigint", "snap": "int",
        "first_prog": "bigint", "next_prog": "bigint", "descendant": "bigint",
        "main_leaf": "bigint", "last_prog": "bigint", "mass": "float",
        "mass_type": "array<double>", "sfr": "float",
    },
    "snap_files": {
        "path": "string", "file_id": "int", "n_bytes": "bigint", "modified_at": "timestamp",
        "n_dm_declared": "bigint", "n_gas_declared": "bigint",
    },
    "snap_headers": {
        "snap": "int", "redshift": "double", "scale_factor": "double", "box_size": "double",
        "hubble_param": "double", "omega0": "double", "omega_lambda": "double", "num_files": "int",
    },
    "grid_texts": {"path": "string", "modified_at": "timestamp", "content": "string"},
    "palettes": {"palette": "string", "level": "int", "r": "double", "g": "double", "b": "double"},
}

# The snapshot the catalogs describe (redshift 0).
DEFAULT_SNAP = 99


class SchemaError(ValueError):
    """A table lacks a required column or has it with the wrong type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def require_columns(df: DataFrame, required: dict[str, str], table: str = "input") -> DataFrame:
    """Fail fast when ``df`` lacks a required column or has the wrong type.

    Uses only the schema (Parquet footers), so no row is read.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    wrong = [f"{c}: {actual[c]} (want {t})" for c, t in required.items()
             if c in actual and actual[c] != t]
    if missing or wrong:
        raise SchemaError(f"{table}: missing {missing}, wrong types {wrong}")
    return df


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root``, checking its schema when it is a known table.

    The files are listed on every call, so deliveries that arrive during a
    session are in the next job's input.
    """
    df = spark.read.parquet(table_path(root, name))
    if check and name in SCHEMAS:
        require_columns(df, SCHEMAS[name], name)
    return df


def snapshot_header(spark: SparkSession, root: str, snap: int = DEFAULT_SNAP) -> Row:
    """Return the header row of one snapshot (box size, scale factor, h, file count).

    The header table holds one row per snapshot, so this brings back a single
    row of scalars that the jobs use as literals.
    """
    rows = read_table(spark, root, "snap_headers").where(F.col("snap") == F.lit(snap)).limit(1).collect()
    if not rows:
        raise ValueError(f"snapshot {snap} has no header")
    return rows[0]
