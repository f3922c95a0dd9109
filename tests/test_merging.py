"""Merging change rows into the target, and what its write modes would cost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakediff.operators import ingest
from lakediff.operators.merge import merge_changes, merge_delete, merge_insert, merge_update
from lakediff.plans import patients as P
from conftest import as_bag

KEY, COLS, STAMP = "patientid", ["age", "gender", "ethnicity"], "2024-01-02"
STATE = "patientid bigint, age int, gender int, ethnicity int, action string, sat_end_dts string"
CHANGES = "patientid bigint, action string, age int, gender int, ethnicity int"


def test_merge_follows_each_clause_and_repeats_safely(spark):
    state = spark.createDataFrame([(i, 30, 1, i, "I", "2024-01-01") for i in range(1, 6)], STATE)
    changes = spark.createDataFrame(
        [(1, "D", 30, 1, 1), (2, "U", None, 1, 9), (3, "I", 99, 9, 9), (4, None, 99, 9, 9), (7, "I", None, 2, 2), (8, "U", 1, 1, 1), (9, "D", 1, 1, 1)],
        CHANGES,
    )
    want = {(2, None, 1, 9, "U", STAMP), (3, 30, 1, 3, "I", "2024-01-01"), (4, 30, 1, 4, "I", "2024-01-01"),
            (5, 30, 1, 5, "I", "2024-01-01"), (7, None, 2, 2, "I", STAMP)}
    merged = merge_changes(state, changes, [KEY], COLS, STAMP)
    assert {tuple(r) for r in merged.collect()} == want
    assert as_bag(merge_changes(merged, changes, [KEY], COLS, STAMP).collect()) == as_bag(merged.collect())
    by_clause = merge_update(merge_delete(state, changes, [KEY]), changes, [KEY], COLS, STAMP)
    assert {tuple(r) for r in merge_insert(by_clause, changes, [KEY], COLS, STAMP).collect()} == want


@pytest.mark.parametrize("keys", [[1, 1], [None]])
def test_change_sets_with_bad_keys_are_refused(spark, keys):
    changes = spark.createDataFrame([(k, "U", 1, 1, 1) for k in keys], CHANGES)
    with pytest.raises(ValueError):
        ingest.assert_unique_keys(changes, [KEY], "change set")


def test_keys_of_a_stored_table_are_checked_in_small_tasks(spark, monkeypatch):
    dealt, spread_by = [], ingest.spread_by
    monkeypatch.setattr(ingest, "spread_by", lambda df, keys, columns: dealt.append(keys) or spread_by(df, keys, columns))
    rows = spark.createDataFrame([(k, "U", 1, 1, 1) for k in [1, 2, 3, 1]], CHANGES).repartition(4)
    ingest.assert_unique_keys(rows.where("patientid > 1"), [KEY], "change set", stored=True)
    with pytest.raises(ValueError):
        ingest.assert_unique_keys(rows, [KEY], "change set", stored=True)
    assert dealt == [[KEY], [KEY]]


def test_merged_copy_and_write_costs_agree_with_the_states(spark, data_dir):
    tables = f"{data_dir}/odd"
    states = {}
    for r in P.sync_state_history(spark, tables).collect():
        states.setdefault(r.extract_no, {})[r.patientid] = tuple(r)[1:]
    assert as_bag(P.merge_change_feed(spark, tables).collect()) == as_bag(states[31].values())

    pending, want = 0, []
    for n in range(1, 32):
        old, new = states[n - 1], states.get(n, {})
        gone = [k for k in old if k not in new]
        stamp = P.stamp_for(P.RUN_DATE, n)
        put = [k for k in new if new[k][-1] == stamp]
        updated = [k for k in put if k in old]
        touched = {old[k][-1] for k in gone + updated} | {new[k][-1] for k in put}
        pending += len(gone) + len(updated)
        want.append((n, sum(r[-1] in touched for r in new.values()), len(put), len(gone) + len(updated), pending))
    assert [tuple(r) for r in P.write_mode_comparison(spark, tables).orderBy("extract_no").collect()] == want


def test_stored_partitions_add_up_to_the_final_state(spark, data_dir):
    tables = f"{data_dir}/odd"
    last = P.sync_state_history(spark, tables).filter(F.col("extract_no") == 31)
    want = as_bag(last.groupBy("sat_end_dts").count().collect())
    assert as_bag(P.sync_all_extracts_partitions(spark, tables).collect()) == want
