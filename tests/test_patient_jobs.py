"""Patient jobs over a small seed and two extracts made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip
import uuid

import pytest

from conftest import as_bag
from lakediff.plans import patients as P
from lakediff.session import shared_dir
from lakediff.sources.patients import EXTRACT_SCHEMA, TARGET_SCHEMA
from lakediff.streaming.delivered_files import load_delivered_files, load_report, loaded_rows, rejected_lines

SEED = [(1, 30, 1, 2), (2, 40, 0, 1), (3, 50, 1, 1), (4, None, 1, 1), (5, 7, 1, 10), (5, 8, 1, 10), (None, 1, 1, 1), (9, 60, 0, 0), (9, 60, 0, 0)]


def _row(extract_no, patient, age, gender=1, ethnicity=2, day=None):
    return (extract_no, patient, age, gender, ethnicity, "S1", f"f{extract_no}", dt.datetime(2024, 1, 1) + dt.timedelta(days=day or extract_no))


EXTRACTS = [
    _row(1, 1, 30), _row(1, 2, 41, 0, 1, day=4), _row(1, 4, 20, 1, 1), _row(1, 6, 1), _row(1, 6, 1), _row(1, 9, 1), _row(1, 9, 2), _row(1, None, 3),
    _row(2, 1, None), _row(2, 2, 41, 0, 1), _row(2, 6, 1, day=3), _row(2, 9, 60, 0, 0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(*r, "I", "2024-01-01") for r in SEED], TARGET_SCHEMA).write.parquet(f"{folder}/patient_seed.parquet")
    spark.createDataFrame(EXTRACTS, EXTRACT_SCHEMA).write.parquet(f"{folder}/patient_extracts.parquet")
    return str(folder)


def test_previews_and_key_audits(spark, tables):
    assert {r.patientid for r in P.preview_target(spark, tables).collect()} == {1, 2, 3, 4, 9}
    assert as_bag(P.lowest_keys_per_extract(spark, tables).select("extract_no", "patientid").collect()) == as_bag([(1, 1), (1, 2), (1, 4), (1, 6), (2, 1), (2, 2), (2, 6), (2, 9)])
    top = sorted(P.audit_extract_keys(spark, tables).where("extract_no = 1").collect(), key=lambda r: r.rank)
    assert [(r.patientid, r.n, r.n_key) for r in top] == [(6, 2, 2), (9, 2, 2), (None, 1, 0), (1, 1, 1), (2, 1, 1)]
    assert as_bag(P.duplicate_keys_per_extract(spark, tables).select("patientid", "n_rows", "n_records").collect()) == as_bag([(6, 2, 1), (9, 2, 2)])


def test_change_details_in_both_modes(spark, tables):
    """9 is held in extract 1; the digest rule misses that 4 got an age."""
    safe = [(1, None, 30), (2, "U", 41), (3, "D", 50), (4, "U", 20), (6, "I", 1)]
    assert as_bag(P.change_details(spark, tables).select("patientid", "action", "age").collect()) == as_bag(safe)
    compat = [(k, None if k == 4 else a, age) for k, a, age in safe]
    assert as_bag(P.change_details_compat(spark, tables).select("patientid", "action", "age").collect()) == as_bag(compat)


def test_staged_comparison_follows_the_digest_rule(spark, tables):
    rows = {r.extract_no: r for r in P.staged_digest_comparison(spark, tables).collect()}
    assert sorted(rows) == list(range(1, 32))
    assert tuple(rows[1])[1:] == (5, 4, 1, 0, 1, 1, 1, 1, 1)
    assert tuple(rows[2])[1:] == (5, 4, 1, 1, 1, 0, 3, 0, 1)  # 1 lost its age
    assert tuple(rows[3])[1:] == (4, 0, 0, 0, 4, 0, 0, 0, 0) and tuple(rows[4])[1:] == (0,) * 9


def test_losses_of_applying_early(spark, tables):
    found = {(r.extract_no, r.wait_days): (r.missing_patients, r.wrong_deletes) for r in P.early_apply_losses(spark, tables).collect()}
    assert len(found) == 31 * 7
    assert {k: v for k, v in found.items() if v != (0, 0)} == {(1, 0): (1, 1), (1, 1): (1, 1), (1, 2): (1, 1), (2, 0): (1, 1)}


def test_repair_finds_what_the_digest_rule_missed(spark, tmp_path):
    """The rule misses values that were or become NULL. Patient 2 is right again in the end; 3 is wrong twice."""
    age = {1: lambda n: 30 if n < 5 else None, 2: lambda n: None if n == 7 else 40, 3: lambda n: None if n == 10 or n >= 20 else 50, 4: lambda n: 20}
    seed = [(k, None if k == 4 else of(0), 1, 1, "I", "2024-01-01") for k, of in age.items()]
    spark.createDataFrame(seed, TARGET_SCHEMA).write.parquet(f"{tmp_path}/patient_seed.parquet")
    spark.createDataFrame([_row(n, k, of(n), 1, 1) for n in range(1, 32) for k, of in age.items()], EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/patient_extracts.parquet")
    repaired = f"{shared_dir(spark)}/repaired-{uuid.uuid4().hex[:8]}"
    found = P.repair_compat_target(spark, str(tmp_path), repaired).select("patientid", "wrong_age", "age", "action", "sat_end_dts", "wrong_since")
    assert as_bag(found.collect()) == as_bag([(1, 30, None, "U", "2024-01-06", 5), (3, 50, None, "U", "2024-01-21", 20), (4, None, 20, "U", "2024-01-02", 1)])
    stored = as_bag(spark.read.schema(TARGET_SCHEMA).parquet(repaired).select("patientid", "age", "action").collect())
    assert stored == as_bag([(1, None, "U"), (2, 40, "I"), (3, None, "U"), (4, 20, "U")])


def test_repair_works_out_what_was_right_once(spark, tmp_path, monkeypatch):
    """The last extract holds patients 1 and 2 back, so only earlier ones tell that 1 is outdated. 3 comes back
    with a NULL, 4 left, 5 is delivered twice, and a row without a key counts for nobody."""
    age = {1: lambda n: 30 if n < 30 else None, 2: lambda n: 40, 3: lambda n: 50 if n < 31 else None, 4: lambda n: 60 if n < 9 else None, 5: lambda n: 70}
    seed = [(k, of(0), 1, 1, "I", None if k == 1 else "2024-01-01") for k, of in age.items()]
    rows = [_row(n, k, of(n), 1, 1) for n in range(1, 32) for k, of in age.items() if k != 4 or n < 20]
    rows += [_row(31, 1, 99, 1, 1), _row(31, 2, 99, 1, 1), _row(31, 5, 70, 1, 1), _row(31, None, 1, 1, 1)]
    spark.createDataFrame(seed, TARGET_SCHEMA).write.parquet(f"{tmp_path}/patient_seed.parquet")
    spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/patient_extracts.parquet")
    calls, real = [], P.sync_timeline
    monkeypatch.setattr(P, "sync_timeline", lambda *args: calls.append(args) or real(*args))
    found = P.repair_compat_target(spark, str(tmp_path)).select("patientid", "wrong_age", "age", "action", "sat_end_dts", "wrong_since")
    assert as_bag(found.collect()) == as_bag([(1, 30, None, "U", "2024-01-31", 30), (3, 50, None, "U", "2024-02-01", 31)])
    assert len(calls) == 1
    assert {r.patientid for r in calls[0][1].collect()} == {1, 2, 3}


def test_delivered_files_load_once(spark, tmp_path):
    run = f"{shared_dir(spark)}/load-{uuid.uuid4().hex[:8]}"

    def deliver(name, *lines):
        path = tmp_path / "landed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress("\n".join(["patientid,age,gender,ethnicity,site_code", *lines, ""]).encode()))

    report = lambda: as_bag(load_report(spark, run, "s3://").collect())
    deliver("extract_no=3/in/dt=1/a b+c.csv.gz", "1,2,3,4,S", "1,2,3,4,S", "null,null,3,4,S", "5,n/a,3,4,S", "6,2,3,4", "7,2,3,4,S,x", "8,2.5,3,4,S")
    load_delivered_files(spark, str(tmp_path / "landed"), run)
    first = [(3, "s3://in/dt=1/a b+c.csv.gz", 3, 1, 4)]
    assert report() == as_bag(first)
    assert {r.line for r in rejected_lines(spark, run).collect()} == {"5,n/a,3,4,S", "6,2,3,4", "7,2,3,4,S,x", "8,2.5,3,4,S"}
    deliver("extract_no=4/in/dt=1/a b+c.csv.gz", "9,2,3,4,null")
    for _ in range(2):
        load_delivered_files(spark, str(tmp_path / "landed"), run)
    assert report() == as_bag([*first, (4, "s3://in/dt=1/a b+c.csv.gz", 1, 0, 0)])
    assert (9, 2, 3, 4, None) in as_bag(loaded_rows(spark, run).drop("file").collect())
