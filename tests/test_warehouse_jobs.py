"""Warehouse reports over two small tables made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from lakediff.operators.documents import day_end_snapshots
from lakediff.operators.manifests import daily_storage, deletes_per_data_file
from lakediff.plans import warehouse as W
from lakediff.sources.metadata import DESCRIPTIONS_SCHEMA, DOCUMENT_SCHEMA, DOCUMENTS_TABLE_SCHEMA, MANIFEST_ENTRIES_SCHEMA, MANIFEST_LISTS_SCHEMA

DAY = 86_400_000
MB = 1 << 20


def _snapshot(i, parent, day, operation, **counters):
    return {"snapshot-id": i, "sequence-number": i, "timestamp-ms": day * DAY, "manifest-list": f"/a/snap-{i}", "summary": {"operation": operation} | {k.replace("_", "-"): str(v) for k, v in counters.items()}} | ({"parent-snapshot-id": parent} if parent else {})


def _time(day):
    return dt.datetime(1970, 1, 1) + dt.timedelta(days=day)


OLD = {"location": "/a", "last-updated-ms": 20 * DAY, "current-snapshot-id": 2, "snapshots": [_snapshot(1, None, 10, "append"), _snapshot(2, 1, 20, "append")]}
NEW = {
    "location": "/a", "last-updated-ms": 21 * DAY, "current-snapshot-id": 3,
    "properties": {"write.update.mode": "merge-on-read", "write.delete.mode": "copy-on-write", "write.merge.mode": "copy-on-write", "bucketing_version": "2"},
    "snapshots": [*OLD["snapshots"], _snapshot(3, 2, 21, "overwrite", total_data_files=2, added_records=7, total_records="many")],
    "snapshot-log": [{"timestamp-ms": d * DAY, "snapshot-id": i} for i, d in ((1, 10), (2, 20), (3, 21))],
    "metadata-log": [{"timestamp-ms": 10 * DAY, "metadata-file": "/a/0"}, {"timestamp-ms": 20 * DAY, "metadata-file": "/a/1"}],
}
EMPTY = {"location": "/b", "last-updated-ms": 5, "current-snapshot-id": -1, "properties": {"write.update.mode": "commit-on-write"}}


def _file(name, content=0, records=1, size=MB, day="d1"):
    return (content, f"/a/data/{name}", "PARQUET", (day,), records, size)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = [("/a/1", "x.a", 20, json.dumps(OLD)), ("/a/2", "x.a", 21, json.dumps(NEW)), ("/a/3", "x.a", 22, json.dumps(NEW)[:200]), ("/b/0", "y.b", 5, json.dumps(EMPTY))]
    lists = [(f"/a/snap-{s}", m, 10, 0, 0, n, n, n) for s, m, n in ((1, "m1", 1), (2, "m1", 1), (2, "m2", 2), (3, "m2", 2), (3, "m3", 3), (9, "m9", 9))]
    entries = [
        ("m1", 1, None, None, None, _file("one", records=5)), ("m2", 1, None, None, None, _file("two", size=9 * MB)), ("m2", 1, 2, 2, 2, _file("del", 1, 3)),
        ("m3", 0, 1, 1, 1, _file("one", records=5)), ("m3", 2, None, None, None, _file("two", size=9 * MB)), ("m3", 1, None, None, None, _file("new", records=None, day=None)), ("m9", 1, None, None, None, _file("gone")),
    ]
    described = [("x.a", 0, "id", "int", None), ("x.a", 1, "Location", "/a", None), ("x.a", 2, "Table Properties", "[current-snapshot-id=2,note=a=b, c]", None), ("y.b", 0, "Table Properties", "[current-snapshot-id=none]", None)]
    for name, rows, schema in (("metadata_documents", [(p, t, _time(d), x) for p, t, d, x in docs], DOCUMENTS_TABLE_SCHEMA), ("manifest_lists", lists, MANIFEST_LISTS_SCHEMA),
                               ("manifest_entries", entries, MANIFEST_ENTRIES_SCHEMA), ("table_descriptions", described, DESCRIPTIONS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _found(spark, tables, job, *columns):
    return as_bag(job(spark, tables).select(*columns).collect())


def test_documents_and_snapshots(spark, tables):
    found = lambda job, *columns: _found(spark, tables, job, *columns)
    assert found(W.parse_metadata_documents, "metadata_path", "current_snapshot_id", "snapshot_count", "bucketing_version", "write_merge_mode") == as_bag(
        [("/a/1", 2, 2, None, None), ("/a/2", 3, 3, "2", "copy-on-write"), ("/b/0", None, 0, None, None)])
    assert found(W.latest_documents, "table_name", "metadata_path", "current_snapshot_id") == as_bag([("x.a", "/a/2", 3), ("y.b", "/b/0", None)])
    assert found(W.table_snapshots, "snapshot_id", "parent_id", "operation", "is_current") == as_bag([(1, None, "append", False), (2, 1, "append", False), (3, 2, "overwrite", True)])
    assert found(W.snapshot_summary, "snapshot_id", "total_data_files", "added_records", "total_records") == as_bag([(1, None, None, None), (2, None, None, None), (3, 2, 7, None)])
    assert found(W.metadata_log, "metadata_path", "position", "metadata_file") == as_bag([("/a/2", 0, "/a/0"), ("/a/2", 1, "/a/1")])
    assert found(W.missing_logged_metadata, "table_name", "metadata_file") == as_bag([("x.a", "/a/0")])
    assert found(W.write_mode_audit, "table_name", "problem") == as_bag([("x.a", "mixed_modes"), ("y.b", "unknown_mode")])
    assert found(W.table_commit_cadence, "table_name", "snapshots", "appends", "mean_gap_hours") == as_bag([("x.a", 3, 2, 132.0), ("y.b", 0, 0, None)])
    assert found(W.daily_commit_activity, "commit_date", "commits", "added_records") == as_bag([(_time(10).date(), 1, 0), (_time(20).date(), 1, 0), (_time(21).date(), 1, 7)])
    assert found(W.expire_snapshots_plan, "snapshot_id", "age_days", "expires") == as_bag([(1, 11.0, True), (2, 1.0, False), (3, 0.0, False)])
    assert as_bag(W.snapshot_as_of_time(spark, tables, "1970-01-21 12:00:00").select("table_name", "snapshot_id").collect()) == as_bag([("x.a", 2)])


def test_descriptions(spark, tables):
    described = {r.table_name: r for r in W.describe_table_properties(spark, tables).collect()}
    assert described["x.a"].properties == {"current-snapshot-id": "2", "note": "a=b, c"} and described["x.a"].location == "/a"
    assert described["y.b"].current_snapshot_id is None and described["y.b"].location is None
    assert _found(spark, tables, W.documents_matching_description, "metadata_path") == as_bag([("/a/1",), ("/b/0",)])
    assert _found(spark, tables, W.description_drift, "table_name", "described_snapshot_id", "latest_snapshot_id") == as_bag([("x.a", 2, 3)])


def test_files_of_snapshots(spark, tables):
    found = lambda job, *columns: _found(spark, tables, job, *columns)
    report = [("m2", "two", "ADDED", "DATA", 2), ("m2", "del", "ADDED", "POSITION DELETES", 2), ("m3", "one", "EXISTING", "DATA", 1), ("m3", "two", "DELETED", "DATA", 3), ("m3", "new", "ADDED", "DATA", 3)]
    for job in (W.snapshot_report, W.snapshot_report_for_id):
        rows = job(spark, tables).collect()
        assert as_bag([(r.manifest_path, r.file_path[8:], r.status, r.content, r.entry_snapshot_id) for r in rows]) == as_bag(report)
        assert {(r.metadata_path, r.location, r.snapshot_id) for r in rows} == {("/a/2", "/a", 3)}
    assert W.report_for_snapshot(spark, tables, 1).count() == 0  # 1 is no document's current snapshot
    assert found(W.table_live_files, "file_path", "content", "added_snapshot_id") == as_bag([("/a/data/one", 0, 1), ("/a/data/two", 0, 2), ("/a/data/del", 1, 2), ("/a/data/new", 0, 3)])
    assert found(W.table_storage_summary, "table_name", "data_files", "delete_files", "records", "position_deletes", "total_bytes") == as_bag([("x.a", 3, 1, 6, 3, 12 * MB)])
    assert found(W.files_between_snapshots, "snapshot_id", "parent_id", "file_path", "change", "content") == as_bag([(2, 1, "/a/data/two", "added", 0), (2, 1, "/a/data/del", "added", 1), (3, 2, "/a/data/new", "added", 0)])
    assert found(W.snapshot_entry_counts, "snapshot_id", "manifests", "added", "existing", "deleted", "live_files") == as_bag([(1, 1, 1, 0, 0, 1), (2, 2, 3, 0, 0, 3), (3, 2, 3, 1, 1, 4)])
    assert (3, "total-data-files", 2, 3, False) in found(W.summary_counter_check, "snapshot_id", "counter", "reported", "computed", "matches")


def test_manifests_and_clean_up(spark, tables):
    found = lambda job, *columns: _found(spark, tables, job, *columns)
    assert found(W.unreferenced_manifest_lists, "manifest_list_path", "manifests") == as_bag([("/a/snap-9", 1)])
    assert found(W.expired_only_manifests, "manifest_path", "lists") == as_bag([("m9", 1)])
    assert found(W.manifest_reuse, "manifest_path", "lists", "entries") == as_bag([("m1", 2, 1), ("m2", 2, 2), ("m3", 1, 3), ("m9", 1, 1)])
    assert found(W.manifest_entry_status_counts, "manifest_path", "added", "existing", "deleted", "delete_entries") == as_bag([("m1", 1, 0, 0, 0), ("m2", 2, 0, 0, 1), ("m3", 1, 1, 1, 0), ("m9", 1, 0, 0, 0)])
    assert found(W.leaked_data_files, "file_path", "table_name", "record_count") == as_bag([("/a/data/gone", "x.a", 1)])
    assert W.reclaimable_files(spark, tables).count() == 0  # what snapshot 1 has, later ones still have
    assert found(W.small_files_report, "event_date", "files", "small_files") == as_bag([("d1", 2, 1), (None, 1, 1)])
    assert found(W.partition_file_stats, "event_date", "files", "records", "max_file_size") == as_bag([("d1", 2, 6, 9 * MB), (None, 1, None, MB)])
    assert found(W.delete_file_pressure, "table_name", "delete_files", "delete_ratio") == as_bag([("x.a", 1, 0.5)])
    assert found(W.warehouse_storage_rollup, "database", "tables", "data_files") == as_bag([("x", 1, 3)])
    assert W.compaction_plan(spark, tables).count() == 0  # one small file in each partition


def test_storage_by_day_and_deletes_by_file(spark, tables):
    found = lambda job, *columns: _found(spark, tables, job, *columns)
    days = [(_time(d).date(), 1, 1, 5, MB) for d in range(10, 20)] + [(_time(20).date(), 2, 3, 6, 11 * MB), (_time(21).date(), 3, 4, 6, 12 * MB)]
    assert found(W.daily_table_storage, "day", "snapshot_id", "live_files", "live_records", "live_bytes") == as_bag(days)
    per_file = [("/a/data/one", 1, 0, 3, MB), ("/a/data/two", 1, 0, 3, MB), ("/a/data/new", 0, 0, 0, 0)]
    assert found(W.delete_files_per_data_file, "file_path", "position_delete_files", "equality_delete_files", "delete_records", "delete_bytes") == as_bag(per_file)


def test_deletes_apply_by_sequence_number(spark):
    """Every data file against every delete file of its partition, one by one."""
    files = [("t", f"f{i}", i % 3, "d" if i % 2 else None, i, 10 + i if i % 5 else None, i * 7 % 11) for i in range(60)]
    frame = spark.createDataFrame(files, "table_name string, file_path string, content int, event_date string, record_count long, file_size_in_bytes long, data_sequence_number long")
    want = []
    for _, path, content, day, records, _, number in files:
        if content == 0:
            own = [f for f in files if f[3] == day and (f[2] == 1 and f[6] >= number or f[2] == 2 and f[6] > number)]
            want.append(("t", path, day, records, sum(f[2] == 1 for f in own), sum(f[2] == 2 for f in own), sum(f[4] for f in own), sum(f[5] or 0 for f in own)))
    assert as_bag(deletes_per_data_file(frame).collect()) == as_bag(want)


def test_day_ends_after_a_rollback_and_an_unlisted_snapshot(spark):
    log = [(10 * DAY + 5, 1), (10 * DAY + 9, 2), (10 * DAY + 9, 3), (12 * DAY, 1), (15 * DAY, 9)]
    document = json.dumps({"last-updated-ms": 13 * DAY, "snapshot-log": [{"timestamp-ms": t, "snapshot-id": i} for t, i in log]})
    latest = spark.createDataFrame([("t", document)], "table_name string, text string").select("table_name", F.from_json("text", DOCUMENT_SCHEMA).alias("doc"))
    days = day_end_snapshots(latest)
    assert [(r.day, r.snapshot_id) for r in days.orderBy("day").collect()] == [(_time(10).date(), 3), (_time(11).date(), 3), (_time(12).date(), 1), (_time(13).date(), 1)]
    files = spark.createDataFrame([], "table_name string, snapshot_id long, content int, record_count long, file_size_in_bytes long")
    stored = daily_storage(days, spark.createDataFrame([("t", 3)], "table_name string, snapshot_id long"), files)
    assert {(r.snapshot_id, r.live_files, r.live_bytes) for r in stored.collect()} == {(3, 0, 0), (1, None, None)}
