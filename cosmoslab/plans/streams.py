"""Streaming jobs over particle deliveries: current rows, file arrivals and the
flagship projection kept up to date as files arrive.

Each job reads the deliveries that arrived since its last run and returns the
current result. Its log, checkpoint and tables lie in ``work_dir``: run a job again
with the same folder to go on where it stopped. Without one, it starts anew below
the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.functions.binning import Axis
from cosmoslab.operators import grids
from cosmoslab.plans.ingest import DM_COLUMNS
from cosmoslab.plans.projections import current_in_slabs
from cosmoslab.session import scratch_path
from cosmoslab.sources import ingest
from cosmoslab.sources.buckets import read_buckets
from cosmoslab.sources.tables import DEFAULT_SNAP, read_table, snapshot_header, table_path
from cosmoslab.streaming.deliveries import append_to_log, stream_source, upsert_stream

ID_BUCKETS = 64  # of the streamed table; it stays the same for as long as a folder is in use


def table_stream_location(root: str, name: str) -> str:
    """A glob matching exactly the table's Parquet file or folder (the file
    stream source needs a folder or a glob)."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def _work_dir(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or scratch_path(spark, f"streams/{name}-{uuid.uuid4().hex}")


def particle_stream(spark: SparkSession, root: str, columns: Sequence[str],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Particle deliveries with ``columns`` as a stream of files."""
    stream = stream_source(spark, table_stream_location(root, "dm_particles"),
                           read_table(spark, root, "dm_particles").schema, max_files_per_trigger)
    return stream.select("particle_id", *columns, "written_at")


def logged_particles(spark: SparkSession, root: str, columns: Sequence[str], work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the log of particle deliveries in ``work_dir`` up to date and read it."""
    return append_to_log(particle_stream(spark, root, columns, max_files_per_trigger), f"{work_dir}/log",
                         f"{work_dir}/checkpoint")


def stream_ingest_dm_particles(spark: SparkSession, root: str, work_dir: str | None = None,
                               snap: int = DEFAULT_SNAP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current valid row per particle after streaming every delivery.

    Each batch is merged into the table of current rows, clean and quarantined, that
    :func:`streamed_particles` reads; only buckets with ids of the batch are written anew.
    """
    work_dir = _work_dir(spark, work_dir, "ingest")
    box = snapshot_header(spark, root, snap).box_size
    rows = ingest.with_status(particle_stream(spark, root, DM_COLUMNS, max_files_per_trigger), box)
    upsert_stream(rows, f"{work_dir}/current", f"{work_dir}/merged", "particle_id", F.pmod(F.hash("particle_id"), F.lit(ID_BUCKETS)))
    return ingest.clean_rows(streamed_particles(spark, root, work_dir)).select("particle_id", *DM_COLUMNS, "written_at")


def streamed_particles(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """Current rows that the ingest stream keeps in ``work_dir``, with ``status`` and ``reason``."""
    schema = ingest.with_status(read_table(spark, root, "dm_particles").select("particle_id", *DM_COLUMNS, "written_at"), 1.0).schema
    return read_buckets(spark, f"{work_dir}/current", schema).drop("bucket")


def stream_slab_projection(spark: SparkSession, root: str, work_dir: str | None = None, axis: str = "z",
                           lo: float = 0.0, hi: float = 10.0, bins: int = 500,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Flagship grid over the current particle rows of a delivery stream."""
    log = logged_particles(spark, root, ["x", "y", "z"], _work_dir(spark, work_dir, "projection"),
                           max_files_per_trigger)
    return grids.slab_projection(current_in_slabs(log, [axis], lo, hi), axis, lo, hi, Axis(0.0, 205.0, bins))


def stream_file_arrivals(spark: SparkSession, root: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """When each snapshot file's rows arrived, how many, and whether it was delivered again."""
    log = logged_particles(spark, root, ["file_id"], _work_dir(spark, work_dir, "arrivals"), max_files_per_trigger)
    particles = log.groupBy("file_id", "particle_id").agg(
        F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written"),
        F.size(F.collect_set("written_at")).alias("deliveries"))
    return particles.groupBy("file_id").agg(
        F.min("first_written").alias("first_written"), F.max("last_written").alias("last_written"),
        F.sum("deliveries").cast("long").alias("n_rows"), F.count("*").alias("n_particles"),
        (F.max("deliveries") >= 2).alias("redelivered"))


STREAM_FILE_ARRIVALS_SQL = (
    "SELECT file_id, min(written_at) AS first_written, max(written_at) AS last_written, "
    "count(DISTINCT (particle_id, written_at)) AS n_rows, count(DISTINCT particle_id) AS n_particles, "
    "bool_or(k > 1) AS redelivered FROM dm_particles JOIN (SELECT file_id, particle_id, "
    "count(DISTINCT written_at) AS k FROM dm_particles GROUP BY ALL) USING (file_id, particle_id) GROUP BY file_id")
