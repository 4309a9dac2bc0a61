"""Sketch-based and seeded jobs against exact results."""

import numpy as np

from cosmoslab.plans import catalogs, gas
from cosmoslab.sources.tables import read_table
from conftest import data_dir


def test_distinct_counts_are_within_two_per_cent(spark):
    root = data_dir("sf0.01")
    got = gas.approx_distinct_particles(spark, root).first()
    for estimate, table, key in ((got.n_particles, "dm_particles", "particle_id"), (got.n_cells, "gas_cells", "cell_id")):
        exact = read_table(spark, root, table).select(key).distinct().count()
        assert abs(estimate - exact) <= 0.02 * exact


def test_median_temperature_has_a_middle_rank(spark):
    root = data_dir("sf0.01")
    cells = gas.G.with_temperature(gas.cells(spark, root, ["halo_id", "internal_energy", "electron_abundance"])).select(
        "halo_id", "log_temp").dropna().toPandas()
    values = {halo: np.sort(v) for halo, v in cells.groupby("halo_id").log_temp}
    rows = gas.approx_halo_temperature_median(spark, root).collect()
    assert len(rows) > 1
    for r in rows:
        v = values[r.halo_id]
        assert r.n_cells == len(v)
        below, up_to = np.searchsorted(v, [r.median_log_temp - 1e-9, r.median_log_temp + 1e-9], side="right")
        assert below - 1 <= 0.51 * len(v) and up_to + 1 >= 0.49 * len(v)


def test_only_quenched_galaxies_get_a_placeholder(spark):
    root = data_dir("sf0.01")
    got = catalogs.quenched_floor(spark, root, seed=3).toPandas().set_index("subhalo_id")
    exact = catalogs.specific_sfr(spark, root).toPandas().set_index("subhalo_id").ssfr.reindex(got.index)
    assert (got.floored == (exact == 0)).all() and got.floored.any() and not got.floored.all()
    assert got.ssfr_plot[got.floored].between(1e-13, 3e-13, inclusive="left").all()
    np.testing.assert_allclose(got.ssfr_plot[~got.floored], exact[~got.floored])
    again = catalogs.quenched_floor(spark, root, seed=3).toPandas().set_index("subhalo_id").ssfr_plot
    assert again.reindex(got.index).equals(got.ssfr_plot)
