"""Exact binning, slabs, scaling and reduced precision against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cosmoslab.functions.binning import bin_index
from cosmoslab.functions.quantize import to_half, to_int32
from cosmoslab.functions.units import to_mpc
from cosmoslab.operators.grids import histogram2d, slab_index
from cosmoslab.functions.binning import Axis
from cosmoslab.operators.points import slab_filter


def numpy_bins(values, lo, hi, n):
    edges = np.linspace(lo, hi, n + 1)
    out = []
    for v in values:
        if v is None or math.isnan(v) or v < lo or v > hi:
            out.append(None)
        elif v == hi:
            out.append(n - 1)
        else:
            out.append(int(np.searchsorted(edges, v, side="right") - 1))
    return out


def edge_neighbours(lo, hi, n):
    vals = []
    for e in np.linspace(lo, hi, n + 1):
        vals += [float(e), float(np.nextafter(e, -np.inf)), float(np.nextafter(e, np.inf))]
    return vals


@pytest.mark.parametrize("lo,hi,n", [(0.0, 205.0, 500), (-500.0, 500.0, 300), (3.7, 11.1, 37)])
def test_bins_match_numpy_on_every_edge(spark, lo, hi, n):
    vals = edge_neighbours(lo, hi, n) + [None, float("nan"), lo - 1e-3, hi + 1e-3]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(bin_index(F.col("v"), lo, hi, n)).collect()]
    assert got == numpy_bins(vals, lo, hi, n)


def test_edge_cases_of_the_flagship_axis(spark):
    vals = [0.0, 205.0, -0.001, 205.001, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(bin_index(F.col("v"), 0.0, 205.0, 500)).collect()]
    assert got == [0, 499, None, None, None, None]


def test_histogram2d_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xy = rng.uniform(-10, 215, size=(5000, 2))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in xy], "x double, y double")
    ax = Axis(0.0, 205.0, 50)
    got = {(r.i, r.j): r["count"] for r in histogram2d(df, "x", "y", ax, ax).collect()}
    h, _, _ = np.histogram2d(xy[:, 0], xy[:, 1], bins=50, range=[[0, 205], [0, 205]])
    want = {(i, j): int(h[i, j]) for i in range(50) for j in range(50) if h[i, j] > 0}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=250, allow_nan=False), min_size=1, max_size=60))
def test_counts_sum_to_in_range_rows(spark, xs):
    df = spark.createDataFrame([(x, x) for x in xs], "x double, y double")
    ax = Axis(0.0, 205.0, 500)
    total = histogram2d(df, "x", "y", ax, ax).agg(F.sum("count")).first()[0] or 0
    assert total == sum(1 for x in xs if 0 <= x <= 205)


def test_slab_half_open_and_closed(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 105.0), (3, float("nan"))], "id int, z double")
    assert slab_filter(df, "z", 100, 105, "left").count() == 1
    assert slab_filter(df, "z", 100, 105, "both").count() == 2


def test_slab_index_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (9.999999999,), (204.99,), (205.0,), (-1e-9,)], "z double")
    got = [r[0] for r in df.select(slab_index(F.col("z"), 0.0, 205.0, 10.0)).collect()]
    assert got == [0, 1, 0, 20, None, None]


def test_scaling_is_the_double_product(spark):
    vals = list(range(0, 205001, 7))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = [r[0] for r in df.select(to_mpc("v")).collect()]
    assert got == [v * 0.001 for v in vals]


def test_int32_and_half_precision(spark):
    vals = [-1.9, 128.0625, 128.1875, 0.0, 1e-6, 65519.0, 65520.0, 3.14159, 204.99, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = df.select(to_int32("v").alias("i"), to_half("v").alias("h")).collect()
    assert rows[0].i == -1 and rows[1].h == 128.0 and rows[2].h == 128.25
    for v, r in zip(vals, rows):
        if v is None or math.isnan(v):
            assert r.i is None and r.h is None
        else:
            assert r.h == float(np.float16(v))
