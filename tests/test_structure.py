"""Density, clustering and halo structure on small made-up points, against NumPy and plain loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cosmoslab.operators import clustering, fields, halo_structure, trees


def _points(spark, xyz):
    return spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(xyz)], "id long, x double, y double, z double")


def test_density_is_shared_over_the_periodic_edge(spark):
    cells = {(r.i, r.j, r.k): r.density for r in fields.density_field(_points(spark, [(0.0, 2.5, 7.5)]), 8.0, 8).collect()}
    assert cells == {(i, 2, 7): 256.0 for i in (0, 7)}


def test_densities_add_up_to_the_number_of_cells(spark):
    found = fields.density_field(_points(spark, np.random.default_rng(1).uniform(0, 100, (500, 3))), 100.0, 16)
    assert found.agg(F.sum("density")).first()[0] == pytest.approx(16**3)


def test_power_spectrum_equals_the_direct_sum(spark):
    n, box = 8, 50.0
    density = fields.density_field(_points(spark, np.random.default_rng(2).uniform(0, box, (40, 3))), box, n)
    grid = -np.ones((n, n, n))
    for r in density.collect():
        grid[r.i, r.j, r.k] += r.density
    i, j, k = np.meshgrid(*[np.arange(n)] * 3, indexing="ij")
    want = {}
    for a, b, c in np.ndindex(n, n, n):
        wave = [v - n // 2 for v in (a, b, c)]
        t = 2 * np.pi * (wave[0] * i + wave[1] * j + wave[2] * k) / n
        power = box**3 * ((grid * np.cos(t)).sum() ** 2 + (grid * np.sin(t)).sum() ** 2) / n**6
        length = np.sqrt(sum(w * w for w in wave))
        want.setdefault(round(length), []).append((2 * np.pi * length / box, power))
    for r in fields.power_spectrum(density, box, n).collect():
        own = want[r.shell]
        assert (r.n_modes, r.k, r.power) == (len(own), pytest.approx(np.mean([w[0] for w in own])), pytest.approx(np.mean([w[1] for w in own])))
    assert fields.power_spectrum(density, box, n).count() == n // 2


@pytest.mark.parametrize("box,part", [(100_000.0, 2048), (100_000.0, 7), (25_000.0, 50), (8_000.0, 2048)])
def test_pairs_equal_a_count_of_all_pairs(spark, monkeypatch, box, part):
    monkeypatch.setattr(clustering, "PART", part)
    rng = np.random.default_rng(3)
    crowd = rng.normal(box - 10, 400, (120, 3))  # astride the edge, in few cells
    xyz = np.concatenate([rng.uniform(0, box, (150, 3)), crowd % box])
    edges = clustering.separation_bins(-10, 9)
    d = xyz[:, None] - xyz[None]
    d -= box * np.floor(d / box + 0.5)
    r = np.sqrt((d**2).sum(axis=2))[np.triu_indices(len(xyz), 1)] * 0.001
    want = {b: n for b, n in enumerate(np.histogram(r, edges)[0].tolist()) if n}
    assert {x.bin: x.n_pairs for x in clustering.pair_counts(_points(spark, xyz), box, edges).collect()} == want


def test_dynamics_of_a_single_member_and_of_a_turning_ring(spark):
    angle = np.arange(8) * np.pi / 4
    ring = [(1, 99.0 + 3 * np.cos(a), 5.0 + 3 * np.sin(a), 5.0, 10 - 2 * np.sin(a), 2 * np.cos(a), 0.0) for a in angle]
    rows = [(h, float(x % 100), float(y), z, float(u), float(v), w) for h, x, y, z, u, v, w in [*ring, (2, 5.0, 5.0, 9.0, 1.0, 2.0, 3.0)]]
    rows += [(2, 6.0, 6.0, 6.0, float("nan"), 0.0, 0.0), (None, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0)]
    dm = spark.createDataFrame(rows, "halo_id long, x double, y double, z double, vx double, vy double, vz double")
    halos = spark.createDataFrame([(1, 99.0, 5.0, 5.0), (2, 5.0, 5.0, 5.0), (3, 1.0, 1.0, 1.0)], "halo_id long, cx double, cy double, cz double")
    found = {r.halo_id: r for r in halo_structure.dynamics(dm, halos, 100.0).collect()}
    assert set(found) == {1, 2} and found[2].dispersion is None and found[2].spin is None and found[2].half_mass_radius == 4
    one = found[1]
    assert (one.n_dm, one.mean_vx, one.half_mass_radius, one.spin) == (8, pytest.approx(10), pytest.approx(3), pytest.approx(6))
    assert one.dispersion == pytest.approx((4 / 3) ** 0.5) and one.centre_offset == pytest.approx(0, abs=1e-9)


def test_profile_counts_members_at_the_centre(spark):
    rows = [(1, x, 5.0, 5.0) for x in (5.0, 6.0, 15.0, 95.0, 5.0)]
    dm = spark.createDataFrame(rows, "halo_id long, x double, y double, z double")
    halos = spark.createDataFrame([(1, 5.0, 5.0, 5.0, 10.0), (2, 5.0, 5.0, 5.0, 0.0)], "halo_id long, cx double, cy double, cz double, r_crit200 double")
    found = halo_structure.density_profiles(dm, halos, 100.0).orderBy("shell").collect()
    assert [(r.shell, r.n_dm, r.n_enclosed) for r in found] == [(-10, 1, 3), (0, 2, 5)]
    volume = 4 / 3 * np.pi * 1000 * (10**0.3 - 1)
    assert found[1].overdensity == pytest.approx(2 / volume / (5 / 1e6))


def test_dips_are_lighter_than_both_neighbours(spark):
    nan = float("nan")
    masses = [5.0, 3.0, 4.0, nan, 1.0, 2.0, 0.5, 0.6]
    rows = [(i, 0, 10 + i, 99 - i, -1 if i == 0 else i - 1, 7, 7, m) for i, m in enumerate(masses)]
    nodes = spark.createDataFrame(rows, "node_id long, tree_id long, subhalo_id long, snap int, descendant long, main_leaf long, last_prog long, mass float")
    chosen = spark.createDataFrame([(10,), (10,), (3,)], "subhalo_id long")
    found = trees.mass_histories(nodes, chosen).orderBy("node_id").collect()
    assert [r.is_dip for r in found] == [False, True, False, False, False, False, True, False]
