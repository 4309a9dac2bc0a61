"""Stores that later deliveries change in part, and what is learned and mapped from whole tables."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cosmoslab.operators import gas, star_masses
from cosmoslab.plans import gas as gas_plans
from cosmoslab.sources import buckets, regions
from conftest import assert_frames_match, data_dir, duck

BOX = 150_000.0  # three blocks a side
T = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]
SCHEMA = "particle_id long, x double, y double, z double, halo_id long, written_at timestamp"


def _rows(spark, *rows):
    return spark.createDataFrame([(i, x, 5.0, 5.0, None, T[t]) for i, x, t in rows], SCHEMA)


def _stored(spark, out, **limits):
    found = regions.particles_within(spark, out, _rows(spark).schema, BOX, **limits)
    return sorted((r.particle_id, r.x, r.bucket) for r in found.collect())


def test_later_deliveries_rewrite_only_blocks_that_change(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="cosmoslab-test-")
    nan = float("nan")
    assert regions.add_deliveries(_rows(spark, (1, 1.0, 1), (1, 1.0, 1), (2, 50_000.0, 1), (3, 125_000.0, 1), (4, nan, 1)), out, BOX) == {0, 9, 18, -1}
    assert _stored(spark, out) == [(1, 1.0, 0), (2, 50_000.0, 9), (3, 125_000.0, 18)]
    before = buckets.versions_in_use(spark, out)
    # One particle moves, and an old valid row arrives for the particle without a usable position.
    with monkeypatch.context() as patch:  # an update that stops before it is put into use
        patch.setattr(buckets, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            regions.add_deliveries(_rows(spark, (1, 55_000.0, 2), (4, 60_000.0, 0)), out, BOX)
    assert buckets.versions_in_use(spark, out) == before
    assert regions.add_deliveries(_rows(spark, (1, 55_000.0, 2), (4, 60_000.0, 0)), out, BOX) == {0, 9, -1}
    assert _stored(spark, out) == [(1, 55_000.0, 9), (2, 50_000.0, 9), (3, 125_000.0, 18)]
    after = buckets.versions_in_use(spark, out)
    assert after[18] == before[18] and set(after) == {-1, 9, 18}
    assert _stored(spark, out, x=(52.0, 100.0)) == [(1, 55_000.0, 9)]
    files = regions.particles_within(spark, out, _rows(spark).schema, BOX, x=(50.0, 100.0)).inputFiles()
    assert files and all("bucket=9" in f for f in files)
    # A particle whose position is no longer usable leaves its region; nothing else is touched.
    assert regions.add_deliveries(_rows(spark, (3, -1.0, 2)), out, BOX) == {18, -1}
    assert [r[0] for r in _stored(spark, out)] == [1, 2]
    assert regions.add_deliveries(_rows(spark), out, BOX) == set() and len(_stored(spark, out)) == 2


def test_an_empty_store_has_no_rows(spark):
    out = tempfile.mkdtemp(prefix="cosmoslab-test-")
    assert regions.add_deliveries(_rows(spark), out, BOX) == set()
    assert regions.region_summary(regions.particles_within(spark, out, _rows(spark).schema, BOX), BOX).count() == 0


def test_star_masses_of_a_fold_do_not_teach_its_own_line(spark):
    rows = [(h, h % 5, float(h), 2.0 * h + 1 if h % 5 else 99.0) for h in range(1, 30)] + [(30, 0, 30.0, None)]
    known = spark.createDataFrame(rows, "halo_id long, fold int, log_halo_mass double, log_star_mass double")
    lines = star_masses.fit_star_masses(known)
    found = {r.halo_id: r.predicted for r in star_masses.predict_star_masses(known, lines, "fold").collect()}
    assert found[30] == pytest.approx(61) and found[5] == pytest.approx(11) and found[1] != pytest.approx(3)
    assert star_masses.predict_star_masses(known, lines).where("predicted IS NULL").count() == 0
    assert star_masses.fit_star_masses(known.where("halo_id = 1")).count() == 0


def test_complete_map_has_every_pixel(spark):
    dm = spark.createDataFrame([(0.0, 0.0), (4.0, 4.0), (5.0, 1.0), (float("nan"), 1.0)], "x double, y double")
    cells = spark.createDataFrame([(0.0, 0.0, 2.0, 4.0), (0.5, 0.0, 1.0, None), (3.0, 0.0, 1.0, None)],
                                  "x double, y double, mass float, log_temp double")
    found = {(r.i, r.j): tuple(r)[2:] for r in gas.complete_map(dm, cells, 4.0, 4).collect()}
    assert len(found) == 16 and found.pop((0, 0)) == (1, 3.0, 4.0) and found.pop((3, 3)) == (1, 0.0, None)
    assert found.pop((3, 0)) == (0, 1.0, None) and set(found.values()) == {(0, 0.0, None)}
    assert gas.complete_map(dm.limit(0), cells.limit(0), 4.0, 4).where("n_dm = 0 AND gas_mass = 0").count() == 16


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_complete_map_matches_reference_sql(spark, root_name):
    # Empty pixels are compared by number: there are 360,000 in all.
    filled = "n_dm > 0 OR gas_mass > 0"
    got = gas_plans.densify_grid(spark, data_dir(root_name))
    want = duck(data_dir(root_name)).execute(gas_plans.DENSIFY_GRID_SQL).df()
    assert got.count() == len(want) == 600 * 600
    assert_frames_match(got.where(F.expr(filled)).toPandas(), want[(want.n_dm > 0) | (want.gas_mass > 0)])
