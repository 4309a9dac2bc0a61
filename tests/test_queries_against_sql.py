"""Every job with reference SQL gives the same rows as DuckDB over the same tables,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from cosmoslab.plans import catalogs, gas, grid_files, ingest, profiling, projections, streams, structure, trees
from conftest import assert_frames_match, data_dir, duck

JOBS = [
    ("slab_projection", projections.slab_projection, projections.SLAB_PROJECTION_SQL),
    ("slab_projection_all_axes", projections.slab_projection_all_axes, projections.SLAB_PROJECTION_ALL_AXES_SQL),
    ("histogram2d", projections.histogram2d, projections.HISTOGRAM2D_SQL),
    ("histogram2d_auto", projections.histogram2d_auto, projections.HISTOGRAM2D_AUTO_SQL),
    ("per_file_projections", projections.per_file_projections, projections.PER_FILE_PROJECTIONS_SQL),
    ("stacked_histogram", projections.stacked_histogram, projections.STACKED_HISTOGRAM_SQL),
    ("slab_sweep", projections.slab_sweep, projections.SLAB_SWEEP_SQL),
    ("slab_sweep_all_axes", projections.slab_sweep_all_axes, projections.SLAB_SWEEP_ALL_AXES_SQL),
    ("resolution_sweep", projections.resolution_sweep, projections.RESOLUTION_SWEEP_SQL),
    ("crop_viewport", projections.crop_viewport, projections.CROP_VIEWPORT_SQL),
    ("project_points", projections.project_points, projections.PROJECT_POINTS_SQL),
    ("scale_coordinates", projections.scale_coordinates, projections.SCALE_COORDINATES_SQL),
    ("slab_filter", projections.slab_filter, projections.SLAB_FILTER_SQL),
    ("central_subhalos", catalogs.central_subhalos, catalogs.CENTRAL_SUBHALOS_SQL),
    ("rank_centrals", catalogs.rank_centrals, catalogs.RANK_CENTRALS_SQL),
    ("top_centrals", catalogs.top_centrals, catalogs.TOP_CENTRALS_SQL),
    ("satellite_gap_check", catalogs.satellite_gap_check, catalogs.SATELLITE_GAP_CHECK_SQL),
    ("gas_fraction", catalogs.gas_fraction, catalogs.GAS_FRACTION_SQL),
    ("lookup_object", catalogs.lookup_object, catalogs.LOOKUP_OBJECT_SQL),
    ("lookup_subhalos", catalogs.lookup_subhalos, catalogs.LOOKUP_SUBHALOS_SQL),
    ("specific_sfr", catalogs.specific_sfr, catalogs.SPECIFIC_SFR_SQL),
    ("scaling_relation", catalogs.scaling_relation, catalogs.SCALING_RELATION_SQL),
    ("stellar_scaling_relation", catalogs.stellar_scaling_relation, catalogs.STELLAR_SCALING_RELATION_SQL),
    ("select_quenched", catalogs.select_quenched, catalogs.SELECT_QUENCHED_SQL),
    ("mass_components", catalogs.mass_components, catalogs.MASS_COMPONENTS_SQL),
    ("solar_mass", catalogs.solar_mass, catalogs.SOLAR_MASS_SQL),
    ("ingest_catalogs", catalogs.ingest_catalogs, catalogs.INGEST_CATALOGS_SQL),
    ("catalog_counts", catalogs.catalog_counts, catalogs.CATALOG_COUNTS_SQL),
    ("running_histogram", catalogs.running_histogram, catalogs.RUNNING_HISTOGRAM_SQL),
    ("stellar_mass_function", catalogs.stellar_mass_function, catalogs.STELLAR_MASS_FUNCTION_SQL),
    ("quenched_fraction_by_mass", catalogs.quenched_fraction_by_mass, catalogs.QUENCHED_FRACTION_BY_MASS_SQL),
    ("halo_mass_function", catalogs.halo_mass_function, catalogs.HALO_MASS_FUNCTION_SQL),
    ("galaxy_property_table", catalogs.galaxy_property_table, catalogs.GALAXY_PROPERTY_TABLE_SQL),
    ("main_branch_history", trees.main_branch_history, trees.MAIN_BRANCH_HISTORY_SQL),
    ("peak_past_mass", trees.peak_past_mass, trees.PEAK_PAST_MASS_SQL),
    ("merger_pairs", trees.merger_pairs, trees.MERGER_PAIRS_SQL),
    ("count_mergers", trees.count_mergers, trees.COUNT_MERGERS_SQL),
    ("count_mergers_strict", trees.count_mergers_strict, trees.COUNT_MERGERS_STRICT_SQL),
    ("progenitor_tree", trees.progenitor_tree, trees.PROGENITOR_TREE_SQL),
    ("ingest_merger_trees", trees.ingest_merger_trees, trees.INGEST_MERGER_TREES_SQL),
    ("gas_temperature", gas.gas_temperature, gas.GAS_TEMPERATURE_SQL),
    ("halo_members", gas.halo_members, gas.HALO_MEMBERS_SQL),
    ("recenter_on_halo", gas.recenter_on_halo, gas.RECENTER_ON_HALO_SQL),
    ("recenter_on_halo_periodic", gas.recenter_on_halo_periodic, gas.RECENTER_ON_HALO_PERIODIC_SQL),
    ("halo_gas_summary", gas.halo_gas_summary, gas.HALO_GAS_SUMMARY_SQL),
    ("halo_particle_counts", gas.halo_particle_counts, gas.HALO_PARTICLE_COUNTS_SQL),
    ("halo_temperature_map", gas.halo_temperature_map, gas.HALO_TEMPERATURE_MAP_SQL),
    ("halo_temperature_histogram", gas.halo_temperature_histogram, gas.HALO_TEMPERATURE_HISTOGRAM_SQL),
    ("gas_mass_map", gas.gas_mass_map, gas.GAS_MASS_MAP_SQL),
    ("surface_density_map", gas.surface_density_map, gas.SURFACE_DENSITY_MAP_SQL),
    ("file_extents", profiling.file_extents, profiling.FILE_EXTENTS_SQL),
    ("file_extents_int32", profiling.file_extents_int32, profiling.FILE_EXTENTS_INT32_SQL),
    ("file_extents_report", profiling.file_extents_report, profiling.FILE_EXTENTS_REPORT_SQL),
    ("file_size_histogram", profiling.file_size_histogram, profiling.FILE_SIZE_HISTOGRAM_SQL),
    ("file_size_summary", profiling.file_size_summary, profiling.FILE_SIZE_SUMMARY_SQL),
    ("file_size_summary_edges", profiling.file_size_summary_edges, profiling.FILE_SIZE_SUMMARY_EDGES_SQL),
    ("snapshot_file_status", profiling.snapshot_file_status, profiling.SNAPSHOT_FILE_STATUS_SQL),
    ("select_files", profiling.select_files, profiling.SELECT_FILES_SQL),
    ("select_snapshot", profiling.select_snapshot, profiling.SELECT_SNAPSHOT_SQL),
    ("import_saved_grids", grid_files.import_saved_grids, grid_files.IMPORT_SAVED_GRIDS_SQL),
    ("merge_grids", grid_files.merge_grids, grid_files.MERGE_GRIDS_SQL),
    ("normalize_grid", grid_files.normalize_grid, grid_files.NORMALIZE_GRID_SQL),
    ("recolor_saved_grids", grid_files.recolor_saved_grids, grid_files.RECOLOR_SAVED_GRIDS_SQL),
    ("ingest_dm_particles", ingest.ingest_dm_particles, ingest.INGEST_DM_PARTICLES_SQL),
    ("ingest_gas_cells", ingest.ingest_gas_cells, ingest.INGEST_GAS_CELLS_SQL),
    ("stacked_histogram_whole_box", projections.stacked_histogram_whole_box, projections.STACKED_HISTOGRAM_WHOLE_BOX_SQL),
    ("star_formation_relation", catalogs.star_formation_relation, catalogs.STAR_FORMATION_RELATION_SQL),
    ("central_mass_histories", trees.central_mass_histories, trees.CENTRAL_MASS_HISTORIES_SQL),
    ("galaxy_assembly_times", trees.galaxy_assembly_times, trees.GALAXY_ASSEMBLY_TIMES_SQL),
    ("stellar_origin_catalog", trees.stellar_origin_catalog, trees.STELLAR_ORIGIN_CATALOG_SQL),
    ("cube_histogram", structure.cube_histogram, structure.CUBE_HISTOGRAM_SQL),
    ("density_field", structure.density_field, structure.DENSITY_FIELD_SQL),
    ("galaxy_correlation_function", structure.galaxy_correlation_function, structure.GALAXY_CORRELATION_FUNCTION_SQL),
    ("halo_density_profiles", structure.halo_density_profiles, structure.HALO_DENSITY_PROFILES_SQL),
    ("halo_dynamics_catalog", structure.halo_dynamics_catalog, structure.HALO_DYNAMICS_CATALOG_SQL),
    ("particles_by_region", structure.particles_by_region, structure.PARTICLES_BY_REGION_SQL),
    ("predict_stellar_mass", catalogs.predict_stellar_mass, catalogs.PREDICT_STELLAR_MASS_SQL),
    ("stream_file_arrivals", streams.stream_file_arrivals, streams.STREAM_FILE_ARRIVALS_SQL),
    ("stream_ingest_dm_particles", streams.stream_ingest_dm_particles, ingest.INGEST_DM_PARTICLES_SQL),
]

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, root_name, name, job, sql):
    root = data_dir(root_name)
    if not os.path.isdir(root):
        pytest.skip(f"no {root_name} tables")
    got = job(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    assert_frames_match(got, want)
