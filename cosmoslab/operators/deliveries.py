"""Current rows of delivered particle data.

Snapshot files are delivered more than once: a row can be repeated exactly,
and a file can be delivered again later. The current row of a particle (or
gas cell) is its row with the latest ``written_at``; rows equal in id and
``written_at`` are copies of one row.

``latest_rows`` is one hash aggregate keyed on the id. Each input partition
collapses its own copies first (partial aggregation), so the shuffle carries
at most one row per id and partition, and no id is hot (an id has only a few
deliveries), so no task is skewed. Pass only the columns the job needs: the
scan then reads just those Parquet columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DM_KEY = "particle_id"
GAS_KEY = "cell_id"
TS = "written_at"


def latest_rows(df: DataFrame, key: str, columns: Sequence[str] | None = None,
                ts: str = TS) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``ts``.

    ``max_by`` keeps NULL values of that row (a NULL halo id stays NULL) and,
    with only numeric buffers, runs as a partial ``HashAggregate``.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in (key, ts)]
    columns = [c for c in columns if c not in (key, ts)]
    aggs = [F.max(ts).alias(ts)] + [F.max_by(c, ts).alias(c) for c in columns]
    return df.select(key, ts, *columns).groupBy(key).agg(*aggs).select(key, *columns, ts)


def current_particles(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current row of every dark-matter particle."""
    return latest_rows(raw, DM_KEY, columns)


def current_cells(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current row of every gas cell."""
    return latest_rows(raw, GAS_KEY, columns)


def latest_rows_where(df: DataFrame, key: str, columns: Sequence[str], condition: Column,
                      ts: str = TS) -> DataFrame:
    """Current rows that satisfy ``condition`` (a test of the row's own values).

    Two phases keep the one full shuffle narrow. The latest ``ts`` of every id
    is a hash aggregate over ``(key, ts)`` alone: 16 bytes a row, with copies
    and re-deliveries collapsed map-side before the shuffle. The rows that
    satisfy the condition are the candidates: a current row that satisfies it
    is among them, and a candidate is current exactly when its ``ts`` is its
    id's latest. Candidates join the latest times on the id only, so the join
    reuses the aggregate's hash partitioning and only candidate rows cross the
    network; copies of one current row then collapse in a grouping on that
    same partitioning. The condition on raw columns reaches the Parquet scan.
    The result is exact, and the wide columns of rows that fail the condition
    are never shuffled (a slab keeps a few percent of the rows, one halo
    fewer still).
    """
    columns = [c for c in columns if c not in (key, ts)]
    latest = df.select(key, ts).groupBy(key).agg(F.max(ts).alias("_latest"))
    candidates = df.where(condition).select(key, ts, *columns)
    # ``>=`` against the maximum means equality; unlike ``==`` it does not
    # become a second join key, which would break the reuse of the id
    # partitioning and re-shuffle every id.
    current = (candidates.join(latest, key)
               .where(F.col(ts) >= F.col("_latest"))
               .drop("_latest"))
    # Rows equal in id and ts are copies, so any one of them is the row.
    return (current.groupBy(key)
            .agg(*[F.first(c).alias(c) for c in columns], F.max(ts).alias(ts))
            .select(key, *columns, ts))
