"""Jobs that write: ingest with quarantine, streams over many files in any
order, the incremental cache, grid CSV files; plus sampling and plan shape."""

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cosmoslab.operators import grids, trees as T
from cosmoslab.plans import grid_files, ingest, projections, streams
from cosmoslab.sources import cache, grid_files as gf, ingest as ing
from cosmoslab.sources.listing import sample_files
from cosmoslab.sources.tables import read_table
from conftest import assert_frames_match, data_dir


def scratch():
    return tempfile.mkdtemp(prefix="cosmoslab-test-")


def test_ingest_writes_clean_and_quarantine_and_survives_a_stopped_rerun(spark, monkeypatch):
    root, out = data_dir("odd"), scratch()
    for run, job, key in ((ingest.run_ingest_dm_particles, ingest.ingest_dm_particles, "particle_id"),
                          (ingest.run_ingest_gas_cells, ingest.ingest_gas_cells, "cell_id")):
        folder = f"{out}/{key}"
        run(spark, root, folder)
        want = job(spark, root).toPandas()

        def clean():
            return ing.clean_rows(ing.read_ingested(spark, folder)).toPandas()[list(want.columns)]
        quarantine = ing.quarantined_rows(ing.read_ingested(spark, folder)).toPandas()
        assert quarantine.reason.notna().all() and not set(clean()[key]) & set(quarantine[key])
        assert_frames_match(clean(), want)
        # A rerun that stops after writing its rows, before it names the new version.
        with monkeypatch.context() as patch:
            patch.setattr(ing.F, "current_timestamp", lambda: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run(spark, data_dir("sf0.001"), folder)
        assert_frames_match(clean(), want)
        run(spark, root, folder)
        assert_frames_match(clean(), want)


def test_ingest_rejects_a_wrong_schema(spark):
    bad = spark.createDataFrame([(1, 0.0)], "particle_id long, x double")
    try:
        from cosmoslab.sources.ingest import current_with_status
        current_with_status(bad, "particle_id", 205000.0, "dm_particles")
    except ValueError as e:
        assert "missing" in str(e)
    else:
        raise AssertionError("schema check did not fail")


def test_streams_go_on_where_they_stopped_and_equal_the_batch_jobs(spark):
    # Deliveries in six files of mixed rows; half of them arrive after the first run.
    source, root, work = data_dir("sf0.001"), scratch(), scratch()
    rows = read_table(spark, source, "dm_particles")
    shutil.copytree(f"{source}/snap_headers.parquet", f"{root}/snap_headers.parquet") if os.path.isdir(
        f"{source}/snap_headers.parquet") else shutil.copy(f"{source}/snap_headers.parquet", root)

    def deliver(parts):
        for part in parts:
            (rows.where(F.pmod(F.hash("particle_id", "written_at"), F.lit(6)) == part).coalesce(1)
             .write.mode("append").parquet(f"{root}/dm_particles.parquet"))

    jobs = [(streams.stream_ingest_dm_particles, ingest.ingest_dm_particles),
            (streams.stream_slab_projection, projections.slab_projection)]
    for parts in ((5, 1, 3), (0, 4, 2)):
        deliver(parts)
        for stream, batch in jobs:
            got = stream(spark, root, f"{work}/{stream.__name__}", max_files_per_trigger=1)
            assert_frames_match(got.toPandas(), batch(spark, root).toPandas())
    # Each delivered row was logged once.
    assert spark.read.parquet(f"{work}/stream_slab_projection/log").count() == rows.count()
    stored = streams.streamed_particles(spark, root, f"{work}/stream_ingest_dm_particles")
    assert ing.quarantined_rows(stored).count() + ing.clean_rows(stored).count() == rows.select("particle_id").distinct().count()


def test_stream_repeats_an_unfinished_batch_once(spark):
    root, work = data_dir("odd"), scratch()
    streams.stream_slab_projection(spark, root, work)
    n = spark.read.parquet(f"{work}/log").count()
    # A stop between the log's own commit and the checkpoint's leaves the batch open.
    for name in os.listdir(f"{work}/checkpoint/commits"):
        os.remove(f"{work}/checkpoint/commits/{name}")
    got = streams.stream_slab_projection(spark, root, work)
    assert spark.read.parquet(f"{work}/log").count() == n
    assert_frames_match(got.toPandas(), projections.slab_projection(spark, root).toPandas())


def test_cache_converts_once_and_reconverts_a_changed_file(spark):
    root, out = data_dir("sf0.001"), scratch()
    listing = read_table(spark, root, "snap_files")
    raw = read_table(spark, root, "dm_particles")
    first = cache.refresh_cache(spark, listing, raw, out).toPandas()
    assert set(first.action) == {"convert"}
    assert cache.refresh_cache(spark, listing, raw, out).count() == 0
    changed_path = sorted(first.path)[0]
    touched = listing.withColumn("modified_at", F.when(F.col("path") == changed_path,
                                                       F.col("modified_at") + F.expr("INTERVAL 1 DAY"))
                                 .otherwise(F.col("modified_at")))
    again = cache.refresh_cache(spark, touched, raw, out).toPandas()
    assert list(again.path) == [changed_path] and list(again.action) == ["reconvert"]
    n_cached = cache.read_cache(spark, out).count()
    assert n_cached == raw.join(listing.where("n_dm_declared IS NOT NULL").select("file_id").distinct(),
                                "file_id", "left_semi").select("particle_id").distinct().count()


def test_cache_follows_moved_particles_and_resumes_by_groups(spark, monkeypatch):
    # Made-up files: particle 1 moves from file 0 to file 1, and file 2 becomes empty.
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    out = scratch()

    def listing(at):
        return spark.createDataFrame([(f"f{i}", i, 10, at, 1, 1) for i in range(3)],
                                     "path string, file_id int, n_bytes long, modified_at timestamp, "
                                     "n_dm_declared long, n_gas_declared long")

    def rows(*data):
        return spark.createDataFrame([(i, f, 1.0, 1.0, 1.0, at) for i, f, at in data],
                                     "particle_id long, file_id int, x double, y double, z double, written_at timestamp")
    before = rows((1, 0, t0), (2, 0, t0), (3, 1, t0), (4, 2, t0))
    convert, done = cache.convert_files, []

    def stops_after_one(*args):
        if done:
            raise RuntimeError("stopped")
        done.append(convert(*args))
    monkeypatch.setattr(cache, "convert_files", stops_after_one)
    with pytest.raises(RuntimeError):
        cache.refresh_cache(spark, listing(t0), before, out, group_files=1)
    monkeypatch.setattr(cache, "convert_files", convert)
    finished = cache.read_manifest(spark, out).count()
    assert cache.refresh_cache(spark, listing(t0), before, out).count() == 3 - finished
    assert sorted(r.particle_id for r in cache.read_cache(spark, out).collect()) == [1, 2, 3, 4]
    cache.refresh_cache(spark, listing(t1), rows((2, 0, t1), (1, 1, t1), (3, 1, t1)), out)
    assert sorted((r.particle_id, r.file_id) for r in cache.read_cache(spark, out).collect()) == [(1, 1), (2, 0), (3, 1)]


def test_saved_grids_stay_apart_and_keep_their_shape(spark):
    root, out = data_dir("sf0.001"), scratch()
    for axis, bins in (("z", 50), ("x", 50), ("z", 20)):
        grid_files.save_slab_projection(spark, root, out, axis=axis, bins=bins)
    back = gf.parse_grid_texts(gf.read_grid_files(spark, f"{out}/*/*/*/*/*.txt"))
    found = {(r.axis, r.lo, r.hi, r.bins): r["count"] for r in back.groupBy("axis", "lo", "hi", "bins").count().collect()}
    assert found == {("z", 0, 10, 50): 2500, ("x", 0, 10, 50): 2500, ("z", 0, 10, 20): 400}
    merged = grids.merge_grids(back)
    assert {(r.bins, r.n_grids) for r in merged.select("bins", "n_grids").distinct().collect()} == {(50, 2), (20, 1)}
    with pytest.raises(Exception, match="without a known shape"):
        grids.merge_grids(back.withColumn("bins", F.lit(None).cast("int"))).collect()


def test_sampling_is_repeatable_across_partitionings(spark):
    listing = read_table(spark, data_dir("sf0.01"), "snap_files")
    a = sorted(r.file_id for r in sample_files(listing.repartition(1), 2, seed=11).collect())
    b = sorted(r.file_id for r in sample_files(listing.repartition(7), 2, seed=11).collect())
    assert a == b and len(a) == 2
    n = listing.where("n_dm_declared IS NOT NULL").select("file_id").distinct().count()
    assert sample_files(listing, 100, seed=1).count() == n


def test_grid_csv_round_trip_keeps_orientation(spark):
    # A made-up asymmetric 3 x 3 grid.
    cells = spark.createDataFrame([("g", 0, 1, 5), ("g", 2, 0, 7), ("g", 1, 2, 1)],
                                  "name string, i int, j int, count long")
    out = scratch() + "/grids"
    keys = spark.createDataFrame([("g",), ("empty",)], "name string")
    gf.write_grid_csv(gf.dense_lines(cells, keys, ["name"], 3), out, ["name"])
    back = gf.parse_grid_texts(gf.read_grid_files(spark, out + "/name=g/*.txt")).toPandas()
    dense = np.zeros((3, 3))
    for r in back.itertuples():
        dense[r.i, r.j] = r.value
    assert dense.tolist() == [[0, 5, 0], [0, 0, 1], [7, 0, 0]]
    empty = gf.parse_grid_texts(gf.read_grid_files(spark, out + "/name=empty/*.txt")).toPandas()
    assert len(empty) == 9 and (empty.value == 0).all()


def test_grid_text_line_ends(spark):
    # Made-up grid texts: CRLF line ends, and no final newline.
    texts = spark.createDataFrame([("grids/hist2d_z_0_10_2_log.csv", "1,2\r\n3,4\r\n"),
                                   ("grids/hist2d_x_5_15_2_log.csv", "5,6\n7,8")], "path string, content string")
    got = sorted((r.path[13], r.i, r.j, r.value, r.lo, r.bins) for r in gf.parse_grid_texts(texts).collect())
    assert got == [("x", 0, 0, 5.0, 5, 2), ("x", 0, 1, 6.0, 5, 2), ("x", 1, 0, 7.0, 5, 2), ("x", 1, 1, 8.0, 5, 2),
                   ("z", 0, 0, 1.0, 0, 2), ("z", 0, 1, 2.0, 0, 2), ("z", 1, 0, 3.0, 0, 2), ("z", 1, 1, 4.0, 0, 2)]


def test_merger_pairs_match_a_pointer_walk(spark):
    nodes = read_table(spark, data_dir("sf0.01"), "tree_nodes").toPandas().set_index("node_id")
    pairs = set()
    for root_id, n in nodes[(nodes.snap == 99) & (nodes.descendant == -1)].iterrows():
        d = root_id
        while d != -1:
            f = nodes.at[d, "first_prog"]
            if f == -1:
                break
            s = nodes.at[f, "next_prog"]
            while s != -1:
                pairs.add((d, f, s))
                s = nodes.at[s, "next_prog"]
            d = f
    got = {(r.desc_node_id, r.first_prog_id, r.sibling_id)
           for r in T.merger_pairs(read_table(spark, data_dir("sf0.01"), "tree_nodes")).collect()}
    assert got == pairs


def test_merger_ratio_inclusive_and_strict(spark):
    # A made-up tree: root 0 <- first progenitor 1 (peak 4) and sibling 2 (peak 1).
    rows = [(0, 0, 7, 99, 1, -1, -1, 1, 2, [0.0, 0.0, 0.0, 0.0, 5.0, 0.0]),
            (1, 0, 8, 98, -1, 2, 0, 1, 1, [0.0, 0.0, 0.0, 0.0, 4.0, 0.0]),
            (2, 0, 9, 98, -1, -1, 0, 2, 2, [0.0, 0.0, 0.0, 0.0, 1.0, 0.0])]
    nodes = spark.createDataFrame(rows, "node_id long, tree_id long, subhalo_id long, snap int, first_prog long, "
                                        "next_prog long, descendant long, main_leaf long, last_prog long, "
                                        "mass_type array<double>").withColumn("mass", F.lit(1.0).cast("float"))
    assert T.count_mergers(nodes, 0.25, True).first().n_mergers == 1
    assert T.count_mergers(nodes, 0.25, False).first().n_mergers == 0


def test_plans_stay_in_the_jvm_and_sweeps_scan_once(spark):
    root = data_dir("sf0.001")
    for df in (projections.slab_sweep(spark, root), projections.resolution_sweep(spark, root),
               grid_files.recolor_saved_grids(spark, root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for sweep_job in (projections.slab_sweep, projections.slab_sweep_all_axes):
        sweep = sweep_job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert sweep.count("FileScan parquet") == 1
    clean_dir = scratch()
    ingest.run_ingest_dm_particles(spark, root, clean_dir)
    clean = ing.clean_rows(ing.read_ingested(spark, clean_dir))
    from cosmoslab.operators.points import raw_slab_prefilter
    q = clean.where(raw_slab_prefilter(F.col("z"), 0.0, 10.0))
    assert "PushedFilters: [IsNotNull(z), GreaterThanOrEqual(z" in q._jdf.queryExecution().executedPlan().toString()


def test_extents_report_is_one_ordered_tsv_with_header(spark):
    from cosmoslab.plans import profiling
    root, out = data_dir("sf0.001"), scratch() + "/report"
    report = profiling.save_file_extents_report(spark, root, out).toPandas().sort_values("file_id")
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    text = pd.read_csv(os.path.join(out, files[0]), sep="\t")
    assert list(text.columns) == list(report.columns)
    assert list(text.file_id) == sorted(text.file_id) == list(report.file_id)
    assert text.len.isna().sum() == report.len.isna().sum()


def test_quarantine_list_and_sampled_grid_record_their_inputs(spark):
    from cosmoslab.plans import profiling
    root, out = data_dir("sf0.01"), scratch()
    q = profiling.save_quarantine_list(spark, root, out + "/quarantine").toPandas()
    assert len(q) and (q.status != "ok").all()
    grid = projections.save_sampled_slab_projection(spark, root, out + "/sample", k=2, seed=3)
    drawn = spark.read.parquet(out + "/sample/drawn_files").count()
    assert drawn == 2 and grid.count() > 0


def test_projection_from_the_clean_table_equals_the_flagship(spark):
    root, out = data_dir("sf0.001"), scratch()
    ingest.run_ingest_dm_particles(spark, root, out)
    got = projections.slab_projection_from_ingested(spark, out, axis="x")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(x" in plan
    assert_frames_match(got.toPandas(), projections.slab_projection(spark, root, axis="x").toPandas())


def test_all_axes_projection_equals_three_single_axis_jobs_and_saves_three_grids(spark):
    root, out = data_dir("odd"), scratch()
    got = projections.slab_projection_all_axes(spark, root)
    plan = projections.slab_projection_all_axes(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan and "ArrowEvalPython" not in plan
    union = None
    for axis in "xyz":
        one = projections.slab_projection(spark, root, axis=axis)
        union = one if union is None else union.unionByName(one)
    assert_frames_match(got.toPandas(), union.toPandas())
    grid_files.save_slab_projection_all_axes(spark, root, out)
    for axis in "xyz":
        back = gf.parse_grid_texts(gf.read_grid_files(spark, f"{out}/axis={axis}/lo=0.0/hi=10.0/bins=500/*")).toPandas()
        assert len(back) == 500 * 500
        expected = got.where(F.col("axis") == axis).toPandas()
        assert back.value.sum() == expected["count"].sum()
