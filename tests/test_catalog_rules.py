"""Rules of the catalog, physics and histogram operators on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from cosmoslab.functions.physics import log_temperature, periodic_offset
from cosmoslab.operators import profiling
from cosmoslab.operators.catalogs import satellite_gap_check
from cosmoslab.operators.grids import stacked_histogram
from cosmoslab.operators.histograms import running_bins, running_histogram
from cosmoslab.operators.trees import main_branch_history
from cosmoslab.plans import catalogs, trees


def test_running_histogram_bins_and_medians(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1.25, 2, 2.5, 3, 4]], "v double")
    got = sorted((r.bin, r["count"], r.median) for r in running_histogram(df, "v", 1.0).collect())
    assert got == [(0, 3, 1.25), (1, 2, 2.75), (2, 1, 4.0)]


def test_running_histogram_needs_two_starts(spark):
    df = spark.createDataFrame([(1.0,), (1.5,)], "v double")
    with pytest.raises(Exception):
        running_histogram(df, "v", 1.0).collect()


def test_temperature_examples(spark):
    df = spark.createDataFrame([(1e4, 1.0), (100.0, 0.0), (5e4, 1.16), (0.0, 1.0), (float("nan"), 1.0)],
                               "u double, ne double")
    got = [r[0] for r in df.select(log_temperature("u", "ne")).collect()]
    for g, want in zip(got[:3], [5.708566, 3.993409, 6.375335]):
        assert abs(g - want) < 1e-5
    assert got[3] is None and got[4] is None


def test_periodic_offset(spark):
    df = spark.createDataFrame([(204900.0 - 100.0,)], "d double")
    assert df.select(periodic_offset(F.col("d"), 205000.0)).first()[0] == -200.0


def test_file_size_summary_over_sizes_and_edges(spark):
    ext = spark.createDataFrame([(0, 10), (1, 10), (2, 40)], "file_id int, len long")
    s = profiling.file_size_summary(ext).first()
    assert (s.n_files, s.mean, s.median, s["mode"]) == (3, 20.0, 10.0, 10)
    e = profiling.file_size_summary_edges(ext).first()
    assert math.isclose(e.mean, 25.0) and math.isclose(e.median, 25.0) and e["mode"] == 10.0


def test_running_histogram_medians_of_a_full_bin(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(5, 0.01, 4001), np.full(1500, 5.0), [1.0, 2.5, 9.0, 9.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    bins = running_bins(df, "v", 0.5).toPandas()
    want = bins.groupby("bin")["v"].agg(["median", "size"])
    got = running_histogram(df, "v", 0.5).toPandas().set_index("bin").sort_index()
    assert len(got) == len(want)
    np.testing.assert_allclose(got["median"], want["median"], rtol=1e-15)
    assert (got["count"] == want["size"]).all()


def test_a_halo_with_most_subhalos(spark):
    halos = spark.createDataFrame([(0, 0, 3000), (1, 3000, 2), (2, 3002, 2), (3, -1, 0)],
                                  "halo_id long, first_sub long, n_subs int")
    subhalos = spark.createDataFrame([(i, 0) for i in range(3000)] + [(3000, 1), (3001, 1), (3002, 2), (9000, 2)],
                                     "subhalo_id long, halo_id long")
    rows = {r.halo_id: (r.n_found, r.n_in_block, r.ok) for r in satellite_gap_check(halos, subhalos).collect()}
    assert rows == {0: (3000, 3000, True), 1: (2, 2, True), 2: (2, 1, False)}


def test_chosen_main_branches(spark):
    # Root 0 with branch 0, 1 and a merged node 2; root 10 with branch 10, 11.
    nodes = spark.createDataFrame(
        [(0, 0, 7, 99, -1, 1, 2), (1, 0, 5, 98, 0, 1, 1), (2, 0, 6, 98, 0, 2, 2), (10, 10, 8, 99, -1, 11, 11),
         (11, 10, 9, 98, 10, 11, 11)],
        "node_id long, tree_id long, subhalo_id long, snap int, descendant long, main_leaf long, last_prog long"
    ).withColumns({"mass": F.lit(1.0), "mass_type": F.array(*[F.lit(1.0)] * 6)})
    found = main_branch_history(nodes, subhalo_ids=[7]).collect()
    assert {(r.root_subhalo_id, r.node_id) for r in found} == {(7, 0), (7, 1)}


def test_plans_read_each_catalog_as_often_as_needed(spark):
    root = data_dir("sf0.001")

    def scans(df, column):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return sum("Relation" in line and column in line for line in plan.splitlines())

    assert scans(trees.count_mergers(spark, root), "main_leaf") <= 3
    assert scans(trees.merger_pairs(spark, root), "main_leaf") <= 3
    for job in (catalogs.gas_fraction, catalogs.top_centrals):
        assert scans(job(spark, root), "half_mass_rad") == 1


def test_stacked_histogram_of_whole_files(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0, 5.0), (1, 2.0, 2.0, 200.0), (2, 7.0, 7.0, 50.0), (2, 9.0, 9.0, 60.0)],
                                   "file_id int, x double, y double, z double")
    cells = {(r.i, r.j): r["count"] for r in stacked_histogram(points, 2, lo=None, hi=None).collect()}
    assert cells == {(0, 0): 2, (1, 1): 2}
