"""Jobs that keep tables between runs: staging tables, change log, partition rewrite, compaction and
metadata folders, on small rows made up for the tests."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from conftest import as_bag
from lakediff.operators import sequence
from lakediff.operators.changelog import append_changes, read_log
from lakediff.operators.compaction import compaction_groups
from lakediff.operators.diff import compare_digests
from lakediff.operators.tables import reload_table, replace_view, stored_partitions
from lakediff.session import shared_dir
from lakediff.sources.patients import KEY, TARGET_SCHEMA, TRACKED, read_target

SEED = [(i, 20 + i, i % 2, 1, "I", "2024-01-01") for i in range(6)] + [(6, None, 0, 1, "I", None), (7, 5, 0, 1, "I", "a=b:c d+%")]
#: extract, patient, age, gender, ethnicity, held
KEYS = [
    *[(1, i, 20 + i + (i == 2), i % 2, 1, False) for i in range(5)], (1, 6, 9, 0, 1, False), (1, 7, 5, 0, 1, False),
    *[(2, i, 20 + i + (i == 2), i % 2, 1, False) for i in range(5)], (2, 6, None, None, None, True), (2, 7, 5, 0, 1, False), (2, 8, 1, 1, 1, False),
    *[(4, i, 21 + i, i % 2, 1, False) for i in range(3)], (4, 7, 6, 0, 1, False),
]


def _folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def extracts(spark):
    keys = spark.createDataFrame(KEYS, "extract_no int, patientid long, age int, gender int, ethnicity int, held boolean")
    return spark.createDataFrame(SEED, TARGET_SCHEMA), keys, keys.where("not held").drop("held"), keys.where("held").select("extract_no", KEY)


def _fold(spark, extracts, upto):
    seed, _, clean, held = extracts
    return read_target(spark, sequence.sync_sequence(spark, seed, clean, held, list(range(1, upto + 1)), "2024-01-01", _folder(spark, "fold"), KEY, TRACKED))


def test_staging_table_is_refilled_in_place(spark):
    name = f"staging_{uuid.uuid4().hex[:8]}"
    where = lambda: spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type
    reload_table(spark, name, spark.range(5).toDF("k"))
    first = where()
    assert sorted(r.k for r in reload_table(spark, name, spark.range(10, 12).toDF("k")).collect()) == [10, 11]
    assert where() == first
    assert reload_table(spark, name, spark.range(0).toDF("k")).count() == 0


def test_a_view_of_a_replaced_view_follows_it(spark):
    replace_view(spark, "shown_part", "SELECT 1 AS n")
    replace_view(spark, "reader_of_part", "SELECT n + 1 AS m FROM shown_part")
    replace_view(spark, "shown_part", "SELECT 5 AS n")
    assert spark.table("reader_of_part").first().m == 6


def test_digest_comparison_counts_every_key_once(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d"), (5, "e"), (6, None)], "k int, md5 string")
    extract = spark.createDataFrame([(1, "a"), (2, "x"), (3, "c"), (7, None), (8, "h")], "k int, md5 string")
    held = spark.createDataFrame([(5,), (6,), (9,)], "k int")
    assert compare_digests(target, extract, held, ["k"]).first().asDict() == {
        "target_rows": 6, "extract_rows": 5, "target_null_digests": 2, "extract_null_digests": 1, "only_target": 1, "only_extract": 2, "same": 1, "different": 1, "undecided": 1,
    }


def test_log_grows_by_new_extracts_only(spark, extracts):
    seed, keys, *_ = extracts
    log = _folder(spark, "log")
    append = lambda upto: as_bag(append_changes(spark, log, seed, keys, upto, "2024-01-01", KEY, TRACKED).collect())
    append(2)
    written = {p: p.stat().st_mtime_ns for p in Path(log.removeprefix("file:")).rglob("*.parquet")}
    assert written and append(2) == append(1) and set(Path(log.removeprefix("file:")).rglob("*.parquet")) == set(written)
    grown = append(4)
    assert all(p.stat().st_mtime_ns == t for p, t in written.items())
    assert grown == as_bag(append_changes(spark, _folder(spark, "log"), seed, keys, 4, "2024-01-01", KEY, TRACKED).collect())
    assert {r[:3] for r in grown} >= {(1, 5, "D"), (1, 6, "U"), (2, 8, "I"), (3, 8, "D"), (4, 0, "I")}
    state = sequence.resolve_changes(seed, read_log(spark, log), KEY, TRACKED, 4)
    assert as_bag(state.select(*TARGET_SCHEMA.names).collect()) == as_bag(_fold(spark, extracts, 4).collect())


@pytest.mark.parametrize("step, turn", [("touch", 2), ("remove_own_folder", 1), ("remove_own_folder", 3)])
def test_a_stopped_partition_rewrite_can_be_repeated(spark, extracts, monkeypatch, step, turn):
    """Stops before a rewrite is recorded, and between the overwrite and the removal of emptied partitions."""
    seed, _, clean, held = extracts
    run = lambda folder: sequence.sync_by_partition_rewrite(spark, seed, clean, held, [1, 2, 3, 4], "2024-01-01", folder, KEY, TRACKED)
    table, report = run(_folder(spark, "rewrite"))
    want = as_bag(_fold(spark, extracts, 4).collect())
    assert as_bag(read_target(spark, table).collect()) == want
    calls, real = [], getattr(sequence, step)

    def stops(*args):
        calls.append(args)
        if len(calls) == turn:
            raise InterruptedError
        return real(*args)

    folder = _folder(spark, "rewrite")
    monkeypatch.setattr(sequence, step, stops)
    with pytest.raises(InterruptedError):
        run(folder)
    again, found = run(folder)
    assert as_bag(read_target(spark, again).collect()) == want
    assert as_bag(found.collect()) == as_bag(report.collect())
    stored = stored_partitions(spark, again, "sat_end_dts")
    assert as_bag(stored.collect()) == as_bag(read_target(spark, again).groupBy("sat_end_dts").count().collect())


def test_stored_partitions_show_names_as_written(spark, extracts):
    path = _folder(spark, "stored")
    extracts[0].write.partitionBy("sat_end_dts").parquet(path)
    assert as_bag(stored_partitions(spark, path, "sat_end_dts").collect()) == as_bag([("2024-01-01", 6), (None, 1), ("a=b:c d+%", 1)])


def test_compaction_groups_are_full_and_few(spark):
    rng, small, limit = random.Random(2), 100, 1200
    sizes = {("t", "d1"): 400, ("t", None): 31, ("t", "d2"): 1, ("u", "d1"): 14, ("u", "zeros"): 3}
    files = [(t, d, f"{t}/{d}/{i}", 0, 0 if d == "zeros" else rng.choice([0, 99, rng.randrange(100)])) for (t, d), n in sizes.items() for i in range(n)]
    files += [("t", "d2", "large", 0, 100), ("t", "d2", "deletes", 1, 5), ("t", "d2", "unknown", 0, None)]
    rows = spark.createDataFrame(files, "table_name string, event_date string, file_path string, content int, file_size_in_bytes long")
    groups = defaultdict(lambda: defaultdict(list))
    for r in compaction_groups(rows, small, limit).collect():
        groups[r.table_name, r.event_date][r.group_no].append(r)
    assert set(groups) == {k for k, n in sizes.items() if n > 1}
    for partition, found in groups.items():
        assert sorted(found) == list(range(1, len(found) + 1)) and sum(map(len, found.values())) == sizes[partition]
        total = sorted(sum(r.file_size_in_bytes for r in g) for g in found.values())
        assert total[-1] <= limit and (len(total) == 1 or total[0] + total[1] > limit)
    with pytest.raises(ValueError):
        compaction_groups(rows, small, 1000)
