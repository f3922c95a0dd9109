"""Lineage, history and orphans of tables against a plain walk over their documents."""

from __future__ import annotations

import json
import time

import pytest

from lakediff.operators import documents as D
from lakediff.plans import warehouse as W
from lakediff.sources.metadata import DOCUMENTS_TABLE_SCHEMA, parse_documents, read_documents

#: Made up for the test: 4 was rolled back, 1 has expired but is still in the log.
ROLLED_BACK = {
    "location": "/t", "last-updated-ms": 50, "current-snapshot-id": 3,
    "snapshots": [
        {"snapshot-id": 2, "parent-snapshot-id": 1, "sequence-number": 2, "timestamp-ms": 20, "summary": {"operation": "append"}},
        {"snapshot-id": 3, "parent-snapshot-id": 2, "sequence-number": 3, "timestamp-ms": 30, "summary": {"operation": "append"}},
        {"snapshot-id": 4, "parent-snapshot-id": 3, "sequence-number": 4, "timestamp-ms": 40, "summary": {"operation": "delete"}},
    ],
    "snapshot-log": [{"snapshot-id": i, "timestamp-ms": t} for i, t in ((1, 10), (2, 20), (3, 30), (4, 40), (3, 50))],
}


def _walked(doc: dict) -> tuple[list, list, list]:
    """Lineage (id, depth, sequence), log (id, parent, on the current line) and ids of orphans."""
    listed = {s["snapshot-id"]: s for s in doc.get("snapshots") or []}
    line, at = [], doc.get("current-snapshot-id")
    while at in listed and at not in line:
        line.append(at)
        at = listed[at].get("parent-snapshot-id")
    log = [(e["snapshot-id"], listed.get(e["snapshot-id"], {}).get("parent-snapshot-id"), e["snapshot-id"] in line) for e in doc.get("snapshot-log") or []]
    return [(i, n, listed[i].get("sequence-number")) for n, i in enumerate(line)], log, [i for i in listed if i not in line]


def _check(latest, docs: dict[str, dict]) -> None:
    key = lambda r: tuple((x is not None, x) for x in r)
    ordered = lambda rows: sorted((tuple(r) for r in rows), key=key)
    want = {name: _walked(doc) for name, doc in docs.items()}
    lineage = D.snapshot_lineage(latest).select("table_name", "snapshot_id", "depth", "sequence_number").collect()
    assert ordered(lineage) == ordered((t, *r) for t, (line, _, _) in want.items() for r in line)
    history = D.table_history(latest).select("table_name", "snapshot_id", "parent_id", "is_current_ancestor").collect()
    assert ordered(history) == ordered((t, *r) for t, (_, log, _) in want.items() for r in log)
    orphans = D.orphaned_snapshots(latest).select("table_name", "snapshot_id").collect()
    assert ordered(orphans) == ordered((t, i) for t, (_, _, off) in want.items() for i in off)


def test_rolled_back_and_expired_snapshots(spark):
    empty = {"location": "/e", "last-updated-ms": 1, "current-snapshot-id": -1}
    docs = {"db.t": ROLLED_BACK, "db.e": empty}
    raw = spark.createDataFrame([(f"{t}.json", t, None, json.dumps(d)) for t, d in docs.items()], DOCUMENTS_TABLE_SCHEMA)
    _check(D.latest_documents(parse_documents(raw)), docs)
    assert _walked(ROLLED_BACK)[0] == [(3, 0, 3), (2, 1, 2)] and _walked(ROLLED_BACK)[2] == [4]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_tables(spark, data_dir, folder):
    newest = {}
    for r in read_documents(spark, f"{data_dir}/{folder}").collect():
        doc = json.loads(r.document)
        newest[r.table_name] = max(newest.get(r.table_name, (-1, "", None)), (doc["last-updated-ms"], r.metadata_path, doc), key=lambda x: x[:2])
    _check(D.latest_documents(parse_documents(read_documents(spark, f"{data_dir}/{folder}"))), {t: d for t, (_, _, d) in newest.items()})
    assert W.table_history(spark, f"{data_dir}/{folder}").columns == ["table_name", "made_current_at", "snapshot_id", "parent_id", "is_current_ancestor"]


def test_long_history(spark):
    """A long line of snapshots with a branch, whose parents go back past the oldest one listed."""
    n = 4000
    snaps = [{"snapshot-id": i, "parent-snapshot-id": i - 1, "sequence-number": i, "timestamp-ms": i} for i in range(1, n + 1)] + [{"snapshot-id": n + 1, "parent-snapshot-id": 5}]
    text = json.dumps({"current-snapshot-id": n, "snapshots": snaps, "snapshot-log": [{"timestamp-ms": s["snapshot-id"], "snapshot-id": s["snapshot-id"]} for s in snaps]})
    rows = spark.createDataFrame([("t", "p", text)], "table_name string, metadata_path string, document string")
    latest = parse_documents(rows)
    began = time.monotonic()
    lineage = D.snapshot_lineage(latest).orderBy("depth").collect()
    assert [(r.snapshot_id, r.depth) for r in lineage] == [(n - i, i) for i in range(n)]
    assert [r.snapshot_id for r in D.orphaned_snapshots(latest).collect()] == [n + 1]
    history = {r.snapshot_id: (r.parent_id, r.is_current_ancestor) for r in D.table_history(latest).collect()}
    assert history == {i: (i - 1, True) for i in range(1, n + 1)} | {n + 1: (5, False)}
    assert time.monotonic() - began < 60
