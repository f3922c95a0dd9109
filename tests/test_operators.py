"""Operator behaviour on small rows built here, odd rows included
(NULL attributes, digest collisions, held keys, repeated deliveries)."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakediff.functions.rows import batch_stamp, legacy_digest
from lakediff.operators import ingest
from lakediff.operators.diff import diff_snapshots
from lakediff.operators.merge import sync_snapshot
from lakediff.operators.sequence import resolve_changes
from lakediff.operators.timeline import change_log, states_of, sync_timeline

KEY = "patientid"
COLS = ["age", "gender", "ethnicity"]
STATE = "patientid bigint, age int, gender int, ethnicity int, action string, sat_end_dts string"
BATCH = "patientid bigint, age int, gender int, ethnicity int"


def _state(spark):
    return spark.createDataFrame(
        [
            (1, 30, 1, 2, "I", "2024-01-01"),  # unchanged
            (2, 7, 1, 10, "I", "2024-01-01"),  # becomes (71, 1, 0): same legacy text
            (3, None, 1, 2, "I", "2024-01-01"),  # NULL age filled in
            (4, 50, 2, 1, "I", "2024-01-01"),  # deleted
            (5, 60, 2, 1, "U", "2023-12-31"),  # held in the batch: kept
            (6, 40, 1, 1, "I", "2024-01-01"),  # plain update
        ],
        STATE,
    )


def _batch(spark):
    return spark.createDataFrame(
        [(1, 30, 1, 2), (2, 71, 1, 0), (3, 44, 1, 2), (6, 41, 1, 1), (7, None, None, None)], BATCH
    )


def test_diff_labels_safe_and_compat(spark):
    held = spark.createDataFrame([(5,)], "patientid bigint")
    safe = dict(diff_snapshots(_state(spark), _batch(spark), [KEY], COLS, "safe", held=held).collect())
    assert safe == {1: None, 2: "U", 3: "U", 4: "D", 6: "U", 7: "I"}
    compat = dict(diff_snapshots(_state(spark), _batch(spark), [KEY], COLS, "compat", held=held).collect())
    assert compat == {1: None, 2: None, 3: None, 4: "D", 6: "U", 7: "I"}


def test_sync_snapshot_laws(spark):
    held = spark.createDataFrame([(5,)], "patientid bigint")
    state, batch = _state(spark), _batch(spark)
    nxt = sync_snapshot(state, batch, [KEY], COLS, "2024-01-02", "safe", held=held)
    rows = {r[KEY]: tuple(r) for r in nxt.collect()}
    assert rows[1] == (1, 30, 1, 2, "I", "2024-01-01")
    assert rows[2] == (2, 71, 1, 0, "U", "2024-01-02")
    assert rows[5] == (5, 60, 2, 1, "U", "2023-12-31")
    assert rows[7] == (7, None, None, None, "I", "2024-01-02")
    assert 4 not in rows
    # rows after = rows before + inserts - deletes
    assert len(rows) == state.count() + 1 - 1
    # tracked values of non-held keys equal the batch
    assert {k: v[1:4] for k, v in rows.items() if k != 5} == {r[0]: tuple(r[1:]) for r in batch.collect()}
    # applying the same extract again changes nothing
    again = sync_snapshot(nxt, batch, [KEY], COLS, "2024-01-03", "safe", held=held)
    assert sorted(map(tuple, again.collect())) == sorted(rows.values())


def test_empty_batch_empties_the_table(spark):
    empty = spark.createDataFrame([], BATCH)
    assert sync_snapshot(_state(spark), empty, [KEY], COLS, "2024-01-02").count() == 0


def test_legacy_digest_text(spark):
    row = spark.createDataFrame([(-3, 7, None), (12, 3, 4)], "a int, b int, c int").select(
        legacy_digest("a", "b").alias("ab"), legacy_digest("a", "b", "c").alias("abc")
    ).collect()
    import hashlib

    assert row[0].ab == hashlib.md5(b"-37").hexdigest() and row[0].abc is None
    assert row[1].abc == hashlib.md5(b"1234").hexdigest()


def test_batch_stamp_crosses_month_and_year(spark):
    got = spark.range(1).select(batch_stamp("2024-01-01", 31).alias("a"), batch_stamp("2023-12-31", 1).alias("b"))
    assert tuple(got.first()) == ("2024-02-01", "2024-01-01")


def test_ingest_collapses_repeats_and_holds_conflicts(spark):
    # made-up delivered rows for the test
    rows = [
        (1, 10, 30, 1, 1, "A", "f1", None),
        (1, 10, 30, 1, 1, "B", "f2", None),  # same record from another file
        (1, 11, None, 1, 1, "A", "f1", None),
        (1, 11, None, 1, 1, "A", "f1", None),  # repeated with a NULL
        (1, 12, 40, 1, 1, "A", "f1", None),
        (1, 12, 41, 1, 1, "A", "f1", None),  # conflicting values: held
        (1, None, 5, 5, 5, "A", "f1", None),  # no key
        (2, 12, 41, 1, 1, "A", "f3", None),
    ]
    raw = spark.createDataFrame(
        rows,
        "extract_no int, patientid bigint, age int, gender int, ethnicity int, site_code string, "
        "source_file string, received_at timestamp",
    )
    clean = sorted(map(tuple, ingest.clean_extracts(raw).select("extract_no", KEY, *COLS).collect()))
    assert clean == [(1, 10, 30, 1, 1), (1, 11, None, 1, 1), (2, 12, 41, 1, 1)]
    reasons = sorted((r.reason, r.patientid or 0) for r in ingest.quarantined_rows(raw).collect())
    assert reasons == [("conflicting_key", 12), ("conflicting_key", 12), ("null_key", 0)]
    # the held rows of the written key table give the same quarantine
    written = ingest.key_table(raw).filter("held")
    again = sorted((r.reason, r.patientid or 0) for r in ingest.quarantined_rows(raw, written).collect())
    assert again == reasons


def _fold(spark, seed, extracts, held, last):
    state = seed
    states = {0: sorted(map(tuple, seed.collect()))}
    for n in range(1, last + 1):
        b = extracts.filter(F.col("extract_no") == n).select(KEY, *COLS)
        h = held.filter(F.col("extract_no") == n).select(KEY)
        state = spark.createDataFrame(
            sync_snapshot(state, b, [KEY], COLS, f"2024-01-{n + 1:02d}", "safe", held=h).collect(), STATE
        )
        states[n] = sorted(map(tuple, state.collect()))
    return states


def test_timeline_matches_fold_and_change_log_rebuilds_states(spark):
    seed = spark.createDataFrame(
        [(1, 30, 1, 1, "I", "2023-12-01"), (2, None, 2, 2, "U", "2023-12-02"), (3, 50, 1, 1, "I", "2023-12-03")],
        STATE,
    )
    extracts = spark.createDataFrame(
        [
            (1, 1, 30, 1, 1), (1, 2, 20, 2, 2), (1, 4, 1, 1, 1),  # 3 deleted, 2 filled, 4 new
            (2, 1, 31, 1, 1), (2, 4, 1, 1, 1),  # 2 held in extract 2, so kept
            (3, 2, 20, 2, 2), (3, 3, 50, 1, 1),  # 3 comes back; 1 and 4 deleted
            (4, 3, 50, 1, 1),  # 2 skipped, 2 held
        ],
        "extract_no int, patientid bigint, age int, gender int, ethnicity int",
    )
    held = spark.createDataFrame([(2, 2), (4, 4)], "extract_no int, patientid bigint")
    want = _fold(spark, seed, extracts, held, 4)
    tl = sync_timeline(seed, extracts, held, KEY, COLS, 4, "2024-01-01")
    st = states_of(tl, KEY, COLS)
    for n in range(5):
        got = sorted(tuple(r) for r in st.filter(F.col("extract_no") == n).drop("extract_no").collect())
        assert got == want[n], n
    log = change_log(tl, KEY, COLS, "2024-01-01")
    base = st.filter(F.col("extract_no") == 0).drop("extract_no")
    for n in range(5):
        got = sorted(map(tuple, resolve_changes(base, log, KEY, COLS, n).collect()))
        assert got == want[n], n
