"""Late deliveries, restarts and unusual metadata, on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from lakediff.operators import documents, ingest, manifests
from lakediff.operators.merge import sync_snapshot
from lakediff.operators.sequence import completed_states, next_states, sync_by_partition_rewrite, sync_sequence
from lakediff.plans import patients
from lakediff.session import list_subfolders, shared_dir
from lakediff.sources.metadata import MANIFEST_ENTRIES_SCHEMA
from lakediff.sources.patients import EXTRACT_SCHEMA, KEY, TARGET_SCHEMA, TRACKED, read_extracts, read_target
from lakediff.streaming.extracts import run_extract_stream


def _row(extract_no, patient, age, day, gender=1, ethnicity=2):
    return (extract_no, patient, age, gender, ethnicity, "S1", f"file-{extract_no}-{day}", dt.datetime(2024, 1, 1) + dt.timedelta(days=day))


def _seed(spark):
    return spark.createDataFrame([(1, 30, 1, 2, "I", "2024-01-01"), (2, 40, 0, 1, "I", "2024-01-01")],
                                 "patientid long, age int, gender int, ethnicity int, action string, sat_end_dts string")


def test_rows_after_the_lateness_window_still_count(spark):
    """A file 30 days late, a repeated file and a wrong clock change nothing in the result."""
    run = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    files = [[_row(1, 1, 30, 1), _row(1, 2, 40, 1)], [_row(2, 1, 31, 900)], [_row(3, 1, 31, 3), _row(3, 3, 50, 3)],
             [_row(2, 2, 41, 32)], [_row(1, 1, 30, 33), _row(1, 2, 40, 33)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/files")
        got = run_extract_stream(spark, f"{run}/files", _seed(spark), f"{run}/sync", last=3, files_per_batch=1)
    keys = ingest.key_table(spark.createDataFrame([r for rows in files for r in rows], EXTRACT_SCHEMA))
    want = read_target(spark, sync_sequence(spark, ingest.seed_state(_seed(spark)), keys.where("not held"), keys.where("held"), [1, 2, 3], "2024-01-01", f"{run}/batch", KEY, TRACKED))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert set(completed_states(spark, f"{run}/sync")) == {0, 1, 2, 3}


def test_unfinished_extract_table_is_ignored_on_restart(spark, data_dir):
    run = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    half = f"{run}/extract_keys/half"
    os.makedirs(half.removeprefix("file:"))
    first = patients.ingested(spark, f"{data_dir}/sf0.001", run)
    assert first.path != half
    assert patients.ingested(spark, f"{data_dir}/sf0.001", run).path == first.path


def test_keys_are_held_when_any_value_differs(spark):
    rows = [_row(1, 1, 30, 1), _row(1, 1, 30, 2), _row(1, 2, 30, 1), _row(1, 2, 31, 1), _row(1, 3, None, 1), _row(1, 3, 5, 1), _row(1, 4, None, 1), _row(1, 4, None, 1)]
    got = ingest.key_table(spark.createDataFrame(rows, EXTRACT_SCHEMA))
    assert {r.patientid: (r.held, r.age) for r in got.collect()} == {1: (False, 30), 2: (True, None), 3: (True, None), 4: (False, None)}
    assert "SortAggregate" not in got._jdf.queryExecution().toString()


def test_clean_rows_and_held_keys_are_read_apart(spark):
    """Null keys, repeated rows and conflicting values are stored as before, but no file has both kinds."""
    rows = [_row(1, 1, 30, 1), _row(1, 1, 30, 2), _row(1, 2, 30, 1), _row(1, 2, None, 1), _row(1, None, 7, 1), _row(2, 3, None, 2), _row(3, 4, 5, 3), _row(3, 4, 6, 3)]
    for delivered in (rows, []):
        extracts = spark.createDataFrame(delivered, EXTRACT_SCHEMA).coalesce(1)
        stored = patients.Ingested(spark, ingest.write_key_table(extracts, f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"))
        columns = stored.table().columns
        assert sorted(map(str, stored.table().collect())) == sorted(map(str, ingest.key_table(extracts).select(*columns).collect()))
        assert len(stored.clean().collect()) == len(stored.held().collect()) == (2 if delivered else 0)
        files = [{r[0] for r in part.select(F.input_file_name()).collect()} for part in (stored.clean(), stored.held())]
        assert not files[0] & files[1]


def test_no_task_gathers_the_keys_of_a_whole_input_split(spark, data_dir):
    """Rows are dealt to small tasks before any of them aggregates, however few splits the input has."""
    raw = read_extracts(spark, f"{data_dir}/sf0.001")
    for found in (ingest.key_table(raw), patients.audit_extract_keys(spark, f"{data_dir}/sf0.001"), patients.extract_file_inventory(spark, f"{data_dir}/sf0.001")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")
    assert ingest.key_table(raw).rdd.getNumPartitions() == ingest.TASKS_PER_SPLIT * raw.rdd.getNumPartitions()


def test_extracts_of_one_pass_follow_each_other(spark):
    """However many extracts a pass applies, each meets the state that the one before it left."""
    rows = [_row(n, p, 30 + n * (p % 3 > 0), n) for n in (1, 2, 3, 5) for p in range(1, 9) if (n + p) % 4]
    rows += [_row(2, 1, None, 2), _row(3, 4, 99, 3), _row(5, 2, None, 5, gender=None)]
    keys = ingest.key_table(spark.createDataFrame(rows, EXTRACT_SCHEMA)).cache()
    clean, held, seed = keys.where("not held"), keys.where("held"), ingest.seed_state(_seed(spark))
    for mode in ("safe", "compat"):
        run, want = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}", seed
        sync_sequence(spark, seed, clean, held, [1, 2, 3, 4, 5], "2024-01-01", run, KEY, TRACKED, mode, per_pass=3)
        assert len({path.rsplit("/", 1)[0] for path in completed_states(spark, run).values()}) == 3
        for n in range(1, 6):
            batch, kept = (df.where(f"extract_no = {n}") for df in (clean, held))
            want = spark.createDataFrame(sync_snapshot(want, batch, [KEY], TRACKED, f"2024-01-0{n + 1}", mode, held=kept).collect(), TARGET_SCHEMA)
            assert sorted(map(str, read_target(spark, completed_states(spark, run)[n]).collect())) == sorted(map(str, want.collect())), (mode, n)


def test_streamed_extracts_are_reduced_to_keys_once(spark):
    run = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([_row(n, 1, 30 + n, n) for n in range(1, 12)], EXTRACT_SCHEMA).write.parquet(f"{run}/files")
    for _ in range(2):
        got = run_extract_stream(spark, f"{run}/files", _seed(spark), f"{run}/sync", last=11)
        assert [tuple(r) for r in got.collect()] == [(1, 41, 1, 2, "U", "2024-01-12")]
    tables = list_subfolders(spark, f"{run}/sync/pending/extract_keys")
    stored = [spark.read.parquet(f"{run}/sync/pending/extract_keys/{name}") for name in tables]
    assert sorted(r.extract_no for rows in stored for r in rows.collect()) == list(range(1, 12))


def test_rows_land_unsorted_as_they_come(spark):
    """A task writes what it reads to one file, however many extracts that has, and holds nothing."""
    run = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    rows = [_row(n, 1, 30 + n, n) for n in (3, 1, 2)] + [_row(3, 2, None, 3), _row(3, 2, None, 3), _row(2, None, 5, 3), _row(3, 3, 1, 3), _row(3, 3, 2, 3)]
    spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{run}/files")
    got = run_extract_stream(spark, f"{run}/files", _seed(spark), f"{run}/sync", last=3)
    assert sorted(map(tuple, got.collect())) == [(1, 33, 1, 2, "U", "2024-01-04"), (2, None, 1, 2, "I", "2024-01-04")]
    landed = spark.read.schema(EXTRACT_SCHEMA).parquet(f"{run}/sync/landing")
    assert sorted(map(str, landed.drop("batch_id").collect())) == sorted(map(str, spark.createDataFrame(rows, EXTRACT_SCHEMA).collect()))
    assert len(landed.inputFiles()) == 1


def _latest(spark, text):
    from lakediff.sources.metadata import DOCUMENT_SCHEMA

    rows = spark.createDataFrame([("t", "p", text)], "table_name string, metadata_path string, document string")
    return rows.select("table_name", "metadata_path", F.from_json("document", DOCUMENT_SCHEMA).alias("doc"))


def test_history_keeps_entries_whose_snapshot_is_gone(spark):
    text = '{"format-version": "two", "current-snapshot-id": 2, "snapshots": [{"snapshot-id": 2, "parent-snapshot-id": 1, "timestamp-ms": 2000}], "snapshot-log": [{"timestamp-ms": 1000, "snapshot-id": 1}, {"timestamp-ms": 2000, "snapshot-id": 2}]}'
    got = {r.snapshot_id: r.parent_id for r in documents.table_history(_latest(spark, text)).collect()}
    assert got == {1: None, 2: 1}


def test_instants_are_utc_in_any_session(spark):
    text = '{"current-snapshot-id": 2, "snapshot-log": [{"timestamp-ms": 3600000, "snapshot-id": 1}, {"timestamp-ms": 10800000, "snapshot-id": 2}]}'
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert documents.snapshot_as_of(_latest(spark, text), "1970-01-01 02:00:00").first().snapshot_id == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_states_follow_from_compiled_columns(spark):
    """Nothing folds over arrays row by row, and equal values are not digested."""
    keys = ingest.key_table(spark.createDataFrame([_row(n, 1, 30 + n, n) for n in (1, 2)], EXTRACT_SCHEMA))
    states = next_states(ingest.seed_state(_seed(spark)), keys.where("not held"), keys.where("held"), [1, 2], "2024-01-01", KEY, TRACKED, "compat")
    assert "lambda" not in states._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.extract_no, r.age, r.applied) for r in states.collect()) == [(1, 31, True), (2, 32, True)]


def test_partition_rewrites_share_a_pass(spark):
    """Extracts that leave partitions alone don't have them staged, and one pass finds what several touch."""
    run = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    rows = [_row(1, 1, 30, 1), _row(1, 2, 41, 1), _row(2, 1, 30, 2), _row(2, 2, 41, 2), _row(3, 2, 41, 3)]
    keys = ingest.key_table(spark.createDataFrame(rows, EXTRACT_SCHEMA)).cache()
    table, report = sync_by_partition_rewrite(spark, ingest.seed_state(_seed(spark)), keys.where("not held"), keys.where("held"), [1, 2, 3], "2024-01-01", run, KEY, TRACKED)
    assert sorted(map(tuple, report.collect())) == [(1, "2024-01-01", 2, 1), (1, "2024-01-02", 0, 1), (3, "2024-01-01", 1, 0)]
    assert [tuple(r) for r in read_target(spark, table).collect()] == [(2, 41, 1, 2, "U", "2024-01-02")]
    assert len(list_subfolders(spark, f"{run}/stage")) == 1


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    """However few splits hold the rows, no task is meant to get more than its share."""
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("id AS patientid", "1 AS extract_no").coalesce(1)
    tasks = lambda: ingest.spread_by(rows, ["extract_no", KEY], []).rdd.getNumPartitions()
    assert tasks() == 100
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 2)
    assert tasks() == 200  # 500 would be sorted in memory before the shuffle
    monkeypatch.setattr(ingest, "MOST_ROWS_PER_TASK", 4)
    assert tasks() == 250


def test_repair_writes_no_history_of_all_patients(spark, data_dir):
    runs = lambda: {name for name in list_subfolders(spark, f"{shared_dir(spark)}/lakediff") if name.startswith("history-")}
    patients.sync_state_history(spark, f"{data_dir}/sf0.001")
    before = runs()
    assert before and patients.repair_compat_target(spark, f"{data_dir}/sf0.001").count() > 0
    assert runs() == before


def test_shared_manifests_count_each_snapshot_once(spark):
    """File b lies in two manifests that snapshot 1 both names; snapshot 3 keeps file c."""
    named = [(1, "m1", True), (1, "m2", True), (2, "m2", True), (2, "m3", True), (3, "m3", False), (4, "m4", None)]
    reach = manifests.manifest_reach(spark.createDataFrame(
        [("t", s, m, e, 1, 1) for s, m, e in named],
        "table_name string, snapshot_id long, manifest_path string, expires boolean, added_snapshot_id long, manifest_sequence_number long"))
    assert reach.count() == 3
    files = [("m1", 1, "a"), ("m1", 1, "b"), ("m2", 0, "b"), ("m2", 0, "b"), ("m2", 0, "c"), ("m2", 2, "gone"), ("m3", 0, "c"), ("m4", 1, "d")]
    entries = spark.createDataFrame([(m, s, None, None, None, (0, f, "PARQUET", ("2024-01-01",), 5, 9)) for m, s, f in files], MANIFEST_ENTRIES_SCHEMA)
    got = manifests.reclaimable(manifests.file_entries(reach, entries)).collect()
    assert sorted(map(tuple, got)) == [("t", "a", "DATA", 5, 9, 1), ("t", "b", "DATA", 5, 9, 2)]
