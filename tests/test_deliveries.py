"""Current rows of re-delivered data: the filtered two-phase form agrees with
deduplicating everything first and filtering afterwards."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cosmoslab.operators.deliveries import latest_rows, latest_rows_where
from cosmoslab.plans import projections
from cosmoslab.sources.tables import read_table
from conftest import data_dir

T0 = dt.datetime(2024, 1, 1)
T1 = T0 + dt.timedelta(hours=36)

# Made-up deliveries: (particle_id, written_at, z, halo_id).
ROWS = [
    (1, T0, 5.0, 0),          # delivered once, in the slab
    (2, T0, 5.0, 0),          # older row in the slab ...
    (2, T1, 50.0, None),      # ... current row outside it: must not count
    (3, T0, 50.0, None),      # older row outside ...
    (3, T1, 6.0, 7),          # ... current row inside: counts once
    (4, T0, 7.0, 7),          # exact copies of one current row
    (4, T0, 7.0, 7),
    (5, T0, float("nan"), 0), # NaN position never lies in a slab
    (6, T1, 9.999, 7),        # copies of a late re-delivery
    (6, T1, 9.999, 7),
    (6, T0, 9.999, 7),
    (7, T0, 10.0, 0),         # on the open upper edge
]


def _df(spark):
    return spark.createDataFrame(ROWS, "particle_id long, written_at timestamp, z double, halo_id long")


def _as_set(df):
    return {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()}


def test_slab_condition_matches_dedupe_then_filter(spark):
    cond = (F.col("z") >= 0.0) & (F.col("z") < 10.0)
    fast = latest_rows_where(_df(spark), "particle_id", ["z", "halo_id"], cond)
    brute = latest_rows(_df(spark), "particle_id", ["z", "halo_id"]).where(cond)
    assert _as_set(fast) == _as_set(brute)
    assert sorted(r.particle_id for r in fast.collect()) == [1, 3, 4, 6]


def test_halo_condition_keeps_null_semantics(spark):
    cond = F.col("halo_id") == F.lit(7)
    fast = latest_rows_where(_df(spark), "particle_id", ["halo_id"], cond)
    brute = latest_rows(_df(spark), "particle_id", ["halo_id"]).where(cond)
    assert _as_set(fast) == _as_set(brute)
    assert fast.count() == 3


def test_one_row_per_id_with_latest_time(spark):
    out = latest_rows_where(_df(spark), "particle_id", ["z"], F.col("z").isNotNull())
    got = {r.particle_id: r.written_at for r in out.collect()}
    assert len(got) == out.count()
    assert got[6] == T1 and got[3] == T1 and got[4] == T0


def test_filter_first_plan_shuffles_each_side_once(spark):
    # With broadcasts off, as for two large sides, the join back must reuse the
    # id partitioning of the latest-time aggregate: one exchange of all ids
    # and times, one of the candidates, none between the join and the dedupe.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = projections.slab_projection(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(particle_id") == 2
    assert plan.count("Exchange hashpartitioning(written_at") == 0
    assert "SortMergeJoin [particle_id" in plan


def test_deliveries_during_a_session_are_read(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "dm_particles")
    folder = str(tmp_path / "dm_particles.parquet")
    rows.where("particle_id % 2 = 0").write.parquet(folder)
    first = projections.scale_coordinates(spark, str(tmp_path)).count()
    rows.where("particle_id % 2 = 1").write.mode("append").parquet(folder)
    assert first < projections.scale_coordinates(spark, str(tmp_path)).count() == rows.select("particle_id").distinct().count()
