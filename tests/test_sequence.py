"""The 31-extract sequence, computed three ways on the real tables, agrees:
the resumable fold, the one-pass timeline and the change log replayed on the seed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakediff.plans import patients as P
from lakediff.session import new_run_dir
from conftest import as_bag


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_dir):
    tables_dir = f"{data_dir}/{request.param}"
    history = P.sync_state_history(spark, tables_dir).cache()
    yield tables_dir, history
    history.unpersist()


def test_fold_final_state_equals_timeline_state_31(spark, tables):
    tables_dir, history = tables
    fold = as_bag(P.sync_all_extracts(spark, tables_dir).collect())
    last = as_bag(history.filter(F.col("extract_no") == 31).drop("extract_no").collect())
    assert fold == last and sum(fold.values()) > 0


def test_change_log_replay_rebuilds_a_state(spark, tables):
    tables_dir, history = tables
    got = as_bag(P.resolve_change_log(spark, tables_dir, 20).collect())
    want = as_bag(history.filter(F.col("extract_no") == 20).drop("extract_no").collect())
    assert got == want, [(n, got[n][-1], want[n][-1]) for n in want if got[n] != want[n]]


def test_fold_resumes_after_a_stop(spark, tables):
    tables_dir, history = tables
    run = new_run_dir(spark, "resume-test")
    # A first run that stops after extract 9, then a rerun in the same folder.
    partial = P.run_sync_sequence(spark, tables_dir, run, upto=9)
    nine = as_bag(history.filter(F.col("extract_no") == 9).drop("extract_no").collect())
    assert as_bag(partial.collect()) == nine
    final = P.run_sync_sequence(spark, tables_dir, run)
    last = as_bag(history.filter(F.col("extract_no") == 31).drop("extract_no").collect())
    assert as_bag(final.collect()) == last


def test_sync_log_matches_step_by_step_diffs(spark, tables):
    """Brute force: label each extract against the fold's previous state, one extract at a time."""
    from lakediff.operators import ingest
    from lakediff.operators.diff import diff_snapshots
    from lakediff.operators.sequence import completed_states
    from lakediff.sources.patients import read_extracts

    tables_dir, _ = tables
    if not tables_dir.endswith("odd"):
        pytest.skip("the brute force runs on the odd tables only")
    run = new_run_dir(spark, "sync-log-test")
    P.run_sync_sequence(spark, tables_dir, run)
    states = completed_states(spark, run)
    clean = P.ingest_extracts(spark, tables_dir).cache()
    held = ingest.held_keys(read_extracts(spark, tables_dir)).cache()
    want = {}
    for n in range(1, 32):
        prev = P.read_target(spark, states[n - 1])
        b = clean.filter(F.col("extract_no") == n).select("patientid", "age", "gender", "ethnicity")
        h = held.filter(F.col("extract_no") == n).select("patientid")
        lab = diff_snapshots(prev, b, ["patientid"], ["age", "gender", "ethnicity"], held=h)
        lab = lab.join(prev.select("patientid", "sat_end_dts"), "patientid", "left")
        counts = {r["action"]: r["n"] for r in lab.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
        left = {r[0] for r in lab.filter(F.col("action").isin("U", "D")).select("sat_end_dts").distinct().collect()}
        stamp = f"2024-{1 + (n >= 31):02d}-{(n + 1) if n < 31 else 1:02d}"
        entered = {stamp} if counts.get("I", 0) + counts.get("U", 0) else set()
        want[n] = (
            counts.get("I", 0), counts.get("U", 0), counts.get("D", 0), counts.get(None, 0), h.count(),
            P.read_target(spark, states[n]).count(), len(left | entered),
        )
    got = {r[0]: tuple(r[1:]) for r in P.sync_log(spark, tables_dir).collect()}
    assert got == want, [(n, got[n][-1], want[n][-1]) for n in want if got[n] != want[n]]


def test_partition_rewrite_reports_partitions_and_ends_at_the_final_state(spark, tables):
    from lakediff.operators.sequence import sync_by_partition_rewrite

    tables_dir, history = tables
    run = new_run_dir(spark, "rewrite-test")
    ing = P.ingest_to(spark, tables_dir, run)
    table, report = sync_by_partition_rewrite(
        spark, P.seed_state(spark, tables_dir), ing.clean(), ing.held(), P.EXTRACTS, P.RUN_DATE, run,
        "patientid", P.TRACKED,
    )
    last = as_bag(history.filter(F.col("extract_no") == 31).drop("extract_no").collect())
    assert as_bag(P.read_target(spark, table).collect()) == last
    sizes = {(r[0], r[1]): r[2] for r in history.groupBy("extract_no", "sat_end_dts").count().collect()}
    rows = report.collect()
    assert rows
    for n, part, before, after in rows:
        assert (before, after) == (sizes.get((n - 1, part), 0), sizes.get((n, part), 0)), (n, part)
