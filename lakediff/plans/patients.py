"""Patient snapshot-sync jobs: ingest, seed, diff, merge, sequences and audits.

The target holds one row per patient with three tracked attributes
(``age``, ``gender``, ``ethnicity``) and two audit columns: ``action`` (the
last change, ``I`` or ``U``) and ``sat_end_dts`` (that change's date, also the
partition column). Each of the 31 extracts is a *full* snapshot: a patient
missing from it is deleted. Extract *n* stamps ``2024-01-01`` plus *n* days.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from lakediff.functions.rows import any_differs, batch_start, legacy_digest
from lakediff.operators import audit, history, ingest
from lakediff.operators.diff import change_details as _change_details
from lakediff.operators.changelog import append_changes
from lakediff.operators.diff import compare_digests, diff_snapshots, row_checksums as _row_checksums
from lakediff.operators.merge import merge_changes, sync_snapshot
from lakediff.operators.repair import outdated_rows, repaired, unconfirmed_keys, wrong_since
from lakediff.operators.sequence import (
    completed_states,
    resolve_changes,
    stamp_for,
    stored_states,
    sync_by_partition_rewrite,
    sync_sequence,
)
from lakediff.operators.tables import create_partitioned_table, insert_select, reload_table, replace_view, stored_partitions
from lakediff.operators.timeline import change_log, states_of, sync_timeline
from lakediff.session import list_subfolders, new_run_dir, path_exists
from lakediff.sources.patients import (
    KEY,
    TARGET_SCHEMA,
    TRACKED,
    read_extracts,
    read_seed,
    read_target,
)

RUN_DATE = "2024-01-01"
LAST_EXTRACT = 31
EXTRACTS = list(range(1, LAST_EXTRACT + 1))
TARGET_TABLE = "patient_target"
TARGET_PROPERTIES = {
    "format-version": "2",
    "write.delete.mode": "copy-on-write",
    "write.update.mode": "copy-on-write",
    "write.merge.mode": "copy-on-write",
}


@dataclass
class Ingested:
    """Clean extracts and held keys written once, partitioned by ``extract_no`` and ``held``."""

    spark: SparkSession
    path: str

    def table(self) -> DataFrame:
        return self.spark.read.schema(ingest.KEY_TABLE_SCHEMA).parquet(self.path)

    def clean(self) -> DataFrame:
        return self.table().filter(~F.col("held")).select("extract_no", KEY, *TRACKED)

    def held(self) -> DataFrame:
        return self.table().filter(F.col("held")).select("extract_no", KEY)


def ingest_to(spark: SparkSession, tables_dir: str, run_dir: str) -> Ingested:
    """Writes the one-row-per-key extract table (clean rows and held keys)."""
    return Ingested(spark, ingest.write_key_table(read_extracts(spark, tables_dir), run_dir))


def ingested(spark: SparkSession, tables_dir: str, run_dir: str) -> Ingested:
    """The extract table of an earlier run in ``run_dir``, or a new one. A table that a
    stopped run left unfinished is ignored."""
    for name in sorted(list_subfolders(spark, f"{run_dir}/extract_keys")):
        if path_exists(spark, f"{run_dir}/extract_keys/{name}/_SUCCESS"):
            return Ingested(spark, f"{run_dir}/extract_keys/{name}")
    return ingest_to(spark, tables_dir, run_dir)


def lazy_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean extracts as a lazy plan, for jobs that read them once."""
    return ingest.clean_extracts(read_extracts(spark, tables_dir))


def seed_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.seed_state(read_seed(spark, tables_dir))


# ---------------------------------------------------------------- ingest / seed


def ingest_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean extracts: one row per (extract, patient) with agreeing values; held keys and
    NULL keys are written to the quarantine table beside them."""
    run = new_run_dir(spark, "ingest")
    ing = ingest_to(spark, tables_dir, run)
    ingest.quarantined_rows(read_extracts(spark, tables_dir), ing.held()).write.parquet(f"{run}/quarantine")
    return ing.clean()


def quarantined_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected delivered row with its reason (``null_key`` / ``conflicting_key``)."""
    run = new_run_dir(spark, "quarantine")
    raw = read_extracts(spark, tables_dir)
    ingest.quarantined_rows(raw).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def seed_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the date-partitioned target table and loads state 0 from the seed.

    Seed rows without a usable key are written to a rejected-rows table.
    """
    run = new_run_dir(spark, "seed")
    seed = read_seed(spark, tables_dir)
    ingest.rejected_seed_rows(seed).write.parquet(f"{run}/rejected_seed")
    create_partitioned_table(spark, TARGET_TABLE, TARGET_SCHEMA, ["sat_end_dts"], f"{run}/target", TARGET_PROPERTIES)
    insert_select(spark, TARGET_TABLE, ingest.seed_state(seed), [KEY])
    return read_target(spark, f"{run}/target")


def preview_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the seeded target, as a load check."""
    return audit.preview(seed_state(spark, tables_dir), 5)


def lowest_keys_per_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lowest patient keys of every clean extract."""
    top = audit.top_k_per_group(lazy_clean(spark, tables_dir), ["extract_no"], [F.col(KEY)], 5)
    return top.select("extract_no", KEY, *TRACKED)


# ---------------------------------------------------------------- extract 1


def _first(spark: SparkSession, tables_dir: str):
    raw = read_extracts(spark, tables_dir).filter(F.col("extract_no") == 1)
    status = ingest.key_table(raw)
    batch = status.filter(~F.col("held")).select(KEY, *TRACKED)
    held = status.filter(F.col("held")).select(KEY)
    return seed_state(spark, tables_dir), batch, held


def row_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy digests of state 0 (as extract 0) and of every clean extract row,
    in a staging table that each run empties and refills."""
    seed = seed_state(spark, tables_dir).withColumn("extract_no", F.lit(0))
    both = seed.select("extract_no", KEY, *TRACKED).unionByName(lazy_clean(spark, tables_dir))
    return reload_table(spark, "row_digests", _row_checksums(both, [KEY], TRACKED, extra=["extract_no"]))


def staged_digest_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the staged digests of target and extract compare before each merge of the digest-rule sync.

    The sync keeps the state before each merge. Each turn points one view at the next extract,
    refills both digest tables and counts. The queries behind the digest tables never change;
    only what the view shows does.
    """
    run = new_run_dir(spark, "staged-sync")
    ing = ingested(spark, tables_dir, run)
    ing.clean().createOrReplaceTempView("delivered_extracts")
    sync_sequence(spark, seed_state(spark, tables_dir), ing.clean(), ing.held(), EXTRACTS, RUN_DATE, run, KEY, TRACKED, "compat")
    states, found = completed_states(spark, run), []
    for n in EXTRACTS:
        replace_view(spark, "current_extract", f"SELECT * FROM delivered_extracts WHERE extract_no = {n}")
        target = reload_table(spark, "target_digests", _row_checksums(read_target(spark, states[n - 1]), [KEY], TRACKED))
        extract = reload_table(spark, "extract_digests", _row_checksums(spark.table("current_extract"), [KEY], TRACKED))
        held = ing.held().filter(F.col("extract_no") == n)
        found.append((n, *compare_digests(target, extract, held, [KEY]).first()))
    counts = ["target_rows", "extract_rows", "target_null_digests", "extract_null_digests", "only_target", "only_extract", "same", "different", "undecided"]
    return spark.createDataFrame(found, ", ".join(["extract_no int", *[f"{c} bigint" for c in counts]]))


def diff_first_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I / U / D / NULL for every key of state 0 and extract 1 (NULL-aware comparison)."""
    s, b, h = _first(spark, tables_dir)
    return diff_snapshots(s, b, [KEY], TRACKED, "safe", held=h)


def diff_first_extract_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same labels with the original digest rule, which misses some updates."""
    s, b, h = _first(spark, tables_dir)
    return diff_snapshots(s, b, [KEY], TRACKED, "compat", held=h)


def change_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract-1 change set with the values applied (I/U) or removed (D)."""
    s, b, h = _first(spark, tables_dir)
    return _change_details(s, b, [KEY], TRACKED, "safe", held=h)


def change_details_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original change view: digest labels, incoming values falling back to current ones."""
    s, b, h = _first(spark, tables_dir)
    return _change_details(s, b, [KEY], TRACKED, "compat", held=h)


def _sync_first(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    s, b, h = _first(spark, tables_dir)
    ingest.assert_unique_keys(s, [KEY], "seed state")
    ingest.assert_unique_keys(b, [KEY], "extract 1")
    out = f"{new_run_dir(spark, 'sync-first')}/state"
    sync_snapshot(s, b, [KEY], TRACKED, stamp_for(RUN_DATE, 1), mode, held=h).hint("rebalance", "sat_end_dts").write.partitionBy("sat_end_dts").parquet(out)
    return read_target(spark, out)


def sync_first_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State after applying extract 1 to the seeded target."""
    return _sync_first(spark, tables_dir, "safe")


def sync_first_extract_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State after extract 1 under the original digest rule."""
    return _sync_first(spark, tables_dir, "compat")


# ---------------------------------------------------------------- sequences


def _sequence(spark: SparkSession, tables_dir: str, mode: str, out_dir: str | None = None,
              upto: int = LAST_EXTRACT) -> str:
    run = out_dir or new_run_dir(spark, f"sync-{mode}")
    ing = ingested(spark, tables_dir, run)
    return sync_sequence(
        spark, seed_state(spark, tables_dir), ing.clean(), ing.held(), list(range(1, upto + 1)), RUN_DATE, run, KEY, TRACKED, mode
    )


def run_sync_sequence(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "safe",
                      upto: int = LAST_EXTRACT) -> DataFrame:
    """Runs (or resumes) the sequence in ``out_dir`` up to extract ``upto``; that state.

    Calling it again with the same ``out_dir`` after a stop continues after
    the last completed extract.
    """
    return read_target(spark, _sequence(spark, tables_dir, mode, out_dir, upto))


def sync_all_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state after applying extracts 1..31 in order (NULL-aware comparison)."""
    return read_target(spark, _sequence(spark, tables_dir, "safe"))


def sync_all_extracts_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state after the 31 extracts under the original digest rule."""
    return read_target(spark, _sequence(spark, tables_dir, "compat"))


def timeline(spark: SparkSession, tables_dir: str, extra: list[str] | None = None, upto: int = LAST_EXTRACT) -> DataFrame:
    """Every state and change of the safe sequence up to an extract, from one window pass.

    Later extracts can't change an earlier state, so they aren't read."""
    rows = read_extracts(spark, tables_dir).filter(F.col("extract_no") <= upto)
    keys = ingest.key_table(rows, with_site="site_code" in (extra or []))
    return sync_timeline(seed_state(spark, tables_dir), keys, None, KEY, TRACKED, upto, RUN_DATE, extra=extra)


def _history_table(spark: SparkSession, tables_dir: str, upto: int = LAST_EXTRACT) -> DataFrame:
    run = new_run_dir(spark, "history")
    states_of(timeline(spark, tables_dir, upto=upto), KEY, TRACKED).hint("rebalance", "extract_no").write.partitionBy("extract_no").parquet(f"{run}/states")
    return spark.read.schema(
        "patientid bigint, age int, gender int, ethnicity int, action string, sat_end_dts string, extract_no int"
    ).parquet(f"{run}/states")


def sync_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States 0..31 of the safe sequence, written once, partitioned by extract number."""
    return _history_table(spark, tables_dir).select("extract_no", KEY, *TRACKED, "action", "sat_end_dts")


def state_as_of_extract(spark: SparkSession, tables_dir: str, extract_no: int = 15) -> DataFrame:
    """The target as it stood after ``extract_no`` (a pinned version)."""
    states = states_of(timeline(spark, tables_dir, upto=extract_no), KEY, TRACKED)
    return states.filter(F.col("extract_no") == extract_no).select(KEY, *TRACKED, "action", "sat_end_dts")


def _written_log(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """The change log of the sequence as a table partitioned by extract."""
    log = change_log(timeline(spark, tables_dir), KEY, TRACKED, RUN_DATE).hint("rebalance", "extract_no")
    log.write.partitionBy("extract_no").parquet(f"{run_dir}/log")
    return spark.read.schema(
        "patientid bigint, action string, age int, gender int, ethnicity int, change_date string, extract_no int"
    ).parquet(f"{run_dir}/log").select("extract_no", KEY, "action", *TRACKED, "change_date")


def append_change_log(spark: SparkSession, tables_dir: str, log_dir: str, upto: int = LAST_EXTRACT) -> DataFrame:
    """Brings the change log in ``log_dir`` up to extract ``upto``; returns the whole log.

    Extracts that it has are neither read nor written again."""
    keys = ingest.key_table(read_extracts(spark, tables_dir))
    return append_changes(spark, log_dir, seed_state(spark, tables_dir), keys, upto, RUN_DATE, KEY, TRACKED)


def extract_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every I / U / D of the sequence with its values and change date, appended to a new log."""
    return append_change_log(spark, tables_dir, new_run_dir(spark, "change-log"))


def merge_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second copy of the target, kept current by merging each extract's change rows into it.

    A change set with a missing or repeated key is refused before anything is merged.
    Each merged state is a table of its own, partitioned by change date, so a step
    never overwrites what it reads.
    """
    run = new_run_dir(spark, "merge-feed")
    log = _written_log(spark, tables_dir, run)
    ingest.assert_unique_keys(log, ["extract_no", KEY], "change set", stored=True)
    copy = seed_state(spark, tables_dir)
    for n in EXTRACTS:
        merged = merge_changes(copy, log.filter(F.col("extract_no") == n), [KEY], TRACKED, stamp_for(RUN_DATE, n))
        merged.hint("rebalance", "sat_end_dts").write.partitionBy("sat_end_dts").parquet(f"{run}/copy/{n:02d}")
        copy = read_target(spark, f"{run}/copy/{n:02d}")
    return copy


def resolve_change_log(spark: SparkSession, tables_dir: str, upto: int = 20) -> DataFrame:
    """State as of ``upto`` rebuilt from the seed plus appended change rows (merge-on-read)."""
    log = change_log(timeline(spark, tables_dir, upto=upto), KEY, TRACKED, RUN_DATE)
    return resolve_changes(seed_state(spark, tables_dir), log, KEY, TRACKED, upto)


def sync_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract: keys inserted, updated, deleted, unchanged and held, rows after and partitions changed."""
    t = timeline(spark, tables_dir).filter(F.col("extract_no") > 0)
    ch = F.col("change")
    per = t.groupBy("extract_no").agg(
        F.count_if(ch == "I").alias("inserted"),
        F.count_if(ch == "U").alias("updated"),
        F.count_if(ch == "D").alias("deleted"),
        F.count_if(ch.isNull() & F.col("delivered")).alias("unchanged"),
        F.count_if(ch.isNull() | (ch != "D")).alias("rows_after"),
        # wrapped in a struct so a NULL change date (its own partition) is counted too
        F.count_distinct(F.when(ch.isin("U", "D"), F.struct("prev_stamp"))).alias("_left"),
    )
    held = ingest.held_keys(read_extracts(spark, tables_dir)).groupBy("extract_no").agg(F.count(F.lit(1)).alias("held"))
    grid = spark.range(1, LAST_EXTRACT + 1).select(F.col("id").cast("int").alias("extract_no"))
    j = grid.join(per, "extract_no", "left").join(held, "extract_no", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return j.select(
        "extract_no", z("inserted"), z("updated"), z("deleted"), z("unchanged"), z("held"), z("rows_after"),
        (
            F.coalesce(F.col("_left"), F.lit(0))
            + F.when(F.coalesce(F.col("inserted"), F.lit(0)) + F.coalesce(F.col("updated"), F.lit(0)) > 0, 1).otherwise(0)
        ).cast("long").alias("partitions_changed"),
    )


def rewrite_changed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy-on-write sequence: per extract, the partitions rewritten with rows before and after."""
    run = new_run_dir(spark, "rewrite")
    ing = ingest_to(spark, tables_dir, run)
    _, report = sync_by_partition_rewrite(
        spark, seed_state(spark, tables_dir), ing.clean(), ing.held(), EXTRACTS, RUN_DATE, run, KEY, TRACKED
    )
    return report


def write_mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract, the rows that copy-on-write and merge-on-read would write.

    Copy-on-write writes every date partition that rows leave or enter as a whole;
    merge-on-read appends new values and deletes, which pile up until compaction.
    One aggregate by (extract, partition) gives both; a NULL date is a partition too.
    """
    change = F.col("change")
    put, left = F.coalesce(change.isin("I", "U"), F.lit(False)), F.coalesce(change.isin("U", "D"), F.lit(False))
    stays = F.coalesce(change != "D", F.lit(True))

    def seen(partition: str, rows, puts, lefts):
        return F.struct(F.col(partition).alias("partition"), rows.cast("long").alias("rows"),
                        puts.cast("long").alias("put"), lefts.cast("long").alias("left"))

    after = F.when(stays, seen("sat_end_dts", F.lit(1), put, F.lit(0)))
    before = F.when(left, seen("prev_stamp", F.lit(0), F.lit(0), F.lit(1)))
    moves = timeline(spark, tables_dir).filter(F.col("extract_no") > 0).select(
        "extract_no", F.explode(F.array_compact(F.array(after, before))).alias("m")
    )
    partitions = moves.groupBy("extract_no", "m.partition").agg(
        F.sum("m.rows").alias("rows"), F.sum("m.put").alias("put"), F.sum("m.left").alias("left")
    )
    per = partitions.groupBy("extract_no").agg(
        F.sum(F.when(F.col("put") + F.col("left") > 0, F.col("rows"))).alias("cow_rows_written"),
        F.sum("put").alias("mor_rows_written"),
        F.sum("left").alias("mor_deletes_written"),
    )
    grid = spark.range(1, LAST_EXTRACT + 1).select(F.col("id").cast("int").alias("extract_no"))
    filled = grid.join(per, "extract_no", "left").na.fill(0)
    # One row per extract by now.
    return filled.withColumn("mor_deletes_pending", F.sum("mor_deletes_written").over(Window.orderBy("extract_no")))


def compat_missed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract, keys whose values changed but the digest rule applied no update, and why.

    Runs the compat sequence, then compares every saved state n-1 with clean
    extract n in one join on ``(extract_no, patientid)``.
    """
    run = new_run_dir(spark, "sync-compat")
    ing = ingest_to(spark, tables_dir, run)
    sync_sequence(spark, seed_state(spark, tables_dir), ing.clean(), ing.held(), EXTRACTS, RUN_DATE, run, KEY, TRACKED, "compat")
    states = completed_states(spark, run)
    prev = reduce(
        DataFrame.unionByName,
        [read_target(spark, states[n - 1]).withColumn("extract_no", F.lit(n)) for n in EXTRACTS],
    )
    j = prev.select("extract_no", KEY, *[F.col(c).alias(f"o_{c}") for c in TRACKED]).join(
        ing.clean().select("extract_no", KEY, *[F.col(c).alias(f"n_{c}") for c in TRACKED]), ["extract_no", KEY]
    )
    om = legacy_digest(F.col(KEY), *[F.col(f"o_{c}") for c in TRACKED])
    nm = legacy_digest(F.col(KEY), *[F.col(f"n_{c}") for c in TRACKED])
    differ = any_differs([F.col(f"o_{c}") for c in TRACKED], [F.col(f"n_{c}") for c in TRACKED])
    applied = om.isNotNull() & nm.isNotNull() & (om != nm)
    reason = F.when(om.isNull() | nm.isNull(), F.lit("null")).when(om == nm, F.lit("collision"))
    return j.filter(differ & ~applied).select("extract_no", KEY, reason.alias("reason"))


def repair_compat_target(spark: SparkSession, tables_dir: str, repaired_dir: str | None = None) -> DataFrame:
    """Finds the patients that the original digest rule left with outdated values, since when, and
    what is right, and writes the repaired target to ``repaired_dir`` (a new folder by default).

    The latest extract confirms most rows as they are. What was right, from the first extract on, is
    worked out once, and for the other patients only."""
    run = new_run_dir(spark, "repair")
    _sequence(spark, tables_dir, "compat", run)
    final = read_target(spark, completed_states(spark, run)[LAST_EXTRACT])
    seed, extracts = seed_state(spark, tables_dir), ingested(spark, tables_dir, run).table()
    unconfirmed = unconfirmed_keys(final, extracts.filter(F.col("extract_no") == LAST_EXTRACT), KEY, TRACKED)
    unconfirmed.write.parquet(f"{run}/unconfirmed")
    keys = spark.read.schema(unconfirmed.schema).parquet(f"{run}/unconfirmed")
    kept, seed, extracts = [rows.join(keys, KEY, "left_semi") for rows in (stored_states(spark, run, EXTRACTS), seed, extracts)]
    right = states_of(sync_timeline(seed, extracts, None, KEY, TRACKED, LAST_EXTRACT, RUN_DATE), KEY, TRACKED)
    found = outdated_rows(kept, right, ["extract_no", KEY], TRACKED)
    found.write.parquet(f"{run}/outdated")
    differing = spark.read.schema(found.schema).parquet(f"{run}/outdated")
    outdated = differing.filter(F.col("extract_no") == LAST_EXTRACT).drop("extract_no")
    since = wrong_since(differing, KEY, LAST_EXTRACT)
    repaired(final, outdated, KEY).hint("rebalance", "sat_end_dts").write.partitionBy("sat_end_dts").parquet(repaired_dir or f"{run}/target")
    return outdated.join(since, KEY).select(KEY, *[f"wrong_{c}" for c in TRACKED], *TRACKED, "action", "sat_end_dts", "wrong_since")


# ---------------------------------------------------------------- audits and profiles


def audit_extract_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered extract, the five most repeated keys (NULL key group included)."""
    counts = audit.count_by_key(ingest.spread_by(read_extracts(spark, tables_dir), ["extract_no", KEY], []), ["extract_no", KEY])
    top = audit.top_k_per_group(counts, ["extract_no"], [F.desc("n"), F.asc_nulls_first(KEY)], 5)
    return top.select("extract_no", F.col("rank").cast("int"), KEY, "n", "n_key")


def audit_target_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent keys of the final synced table (all 1 when the sync is right)."""
    final = sync_all_extracts(spark, tables_dir)
    counts = final.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    top = audit.top_k_per_group(counts.withColumn("_all", F.lit(0)), ["_all"], [F.desc("n"), F.asc(KEY)], 5)
    return top.select(F.col("rank").cast("int"), KEY, "n")


def duplicate_keys_per_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once in an extract: rows, distinct value tuples and files."""
    raw = read_extracts(spark, tables_dir).filter(F.col(KEY).isNotNull())
    g = raw.groupBy("extract_no", KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*TRACKED)).alias("n_records"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return g.filter(F.col("n_rows") >= 2)


def extract_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered extract: rows, NULL keys, keys, held keys, NULL attributes, late rows, files."""
    raw = read_extracts(spark, tables_dir)
    late = F.col("received_at") >= batch_start(RUN_DATE, F.col("extract_no") + 1)
    base = raw.groupBy("extract_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("gender").isNull()).alias("null_gender"),
        F.count_if(F.col("ethnicity").isNull()).alias("null_ethnicity"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct("source_file").alias("files"),
    )
    keys = ingest.extract_key_status(raw).groupBy("extract_no").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if("held").alias("held_keys")
    )
    j = base.join(keys, "extract_no", "left")
    return j.select(
        "extract_no", "rows", "null_keys", F.coalesce("keys", F.lit(0)).alias("keys"),
        F.coalesce("held_keys", F.lit(0)).alias("held_keys"), "null_age", "null_gender", "null_ethnicity",
        "late_rows", "files",
    )


def late_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files with rows that arrived on or after the next extract's date."""
    raw = read_extracts(spark, tables_dir)
    due = batch_start(RUN_DATE, F.col("extract_no") + 1)
    as_of = batch_start(RUN_DATE, F.col("extract_no"))
    late = raw.filter(F.col("received_at") >= due)
    g = late.groupBy("extract_no", "source_file").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("received_at").alias("first_late_at")
    )
    secs = F.unix_micros(F.col("first_late_at")) - F.unix_micros(as_of)
    return g.select(
        "extract_no", "source_file", "late_rows", "first_late_at",
        F.floor(secs / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def _file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    file = ["extract_no", "source_file"]
    keys = ingest.spread_by(read_extracts(spark, tables_dir), [*file, KEY], ["received_at"]).groupBy(*file, KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return keys.groupBy(*file).agg(
        F.sum("n").alias("rows"),
        F.count(KEY).alias("keys"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )


def early_apply_losses(spark: SparkSession, tables_dir: str, longest_wait: int = 6) -> DataFrame:
    """Patients whom each extract would lack, and wrongly delete, if applied after 0 to ``longest_wait`` days.

    A patient has arrived with the earliest row. Each key is reduced to the number of days
    it took, so all waits are counted in one pass.
    """
    rows = read_extracts(spark, tables_dir).filter(F.col(KEY).isNotNull())
    first = rows.groupBy("extract_no", KEY).agg(F.min("received_at").alias("at"))
    took = F.floor((F.unix_micros("at") - F.unix_micros(batch_start(RUN_DATE, F.col("extract_no")))) / F.lit(86_400_000_000))
    before = states_of(timeline(spark, tables_dir), KEY, TRACKED).select((F.col("extract_no") + 1).alias("extract_no"), KEY, F.lit(True).alias("stored"))
    late = first.select("extract_no", KEY, took.alias("took")).filter("took > 0").join(before, ["extract_no", KEY], "left")
    waits = range(longest_wait + 1)
    counts = late.groupBy("extract_no").agg(F.array(*[
        F.struct(F.lit(w).alias("wait_days"), F.count_if(F.col("took") > w).alias("missing"), F.count_if((F.col("took") > w) & F.col("stored")).alias("wrong")) for w in waits
    ]).alias("w")).select("extract_no", F.inline("w"))
    grid = spark.range(1, LAST_EXTRACT + 1).select(F.col("id").cast("int").alias("extract_no"), F.explode(F.array(*map(F.lit, waits))).alias("wait_days"))
    return grid.join(counts, ["extract_no", "wait_days"], "left").select(
        "extract_no", "wait_days", F.coalesce("missing", F.lit(0)).alias("missing_patients"), F.coalesce("wrong", F.lit(0)).alias("wrong_deletes")
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose rows arrived more than an hour apart (delivered twice)."""
    raw = read_extracts(spark, tables_dir)
    g = raw.groupBy("extract_no", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    gap = F.unix_micros("last_received_at") - F.unix_micros("first_received_at")
    return g.filter(gap > F.lit(3_600_000_000))


def extract_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct keys, NULL keys and arrival window."""
    return _file_stats(spark, tables_dir)


def target_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per change-date partition of the final table, by last action."""
    final = sync_all_extracts(spark, tables_dir)
    return final.groupBy("sat_end_dts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("action") == "I").alias("inserted"),
        F.count_if(F.col("action") == "U").alias("updated"),
    )


def sync_all_extracts_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitions of the stored final table with their rows, to check how it lies on disk."""
    return stored_partitions(spark, _sequence(spark, tables_dir, "safe"), "sat_end_dts")


def site_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and extract, delivered keys that were new, updated or unchanged."""
    t = timeline(spark, tables_dir, extra=["site_code"]).filter(F.col("delivered"))
    ch = F.col("change")
    return t.groupBy("extract_no", "site_code").agg(
        F.count_if(ch == "I").alias("inserted"),
        F.count_if(ch == "U").alias("updated"),
        F.count_if(ch.isNull()).alias("unchanged"),
    )


def demographics_per_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per gender and ethnicity code in every clean extract, with mean plausible age."""
    c = lazy_clean(spark, tables_dir)
    plausible = F.when(F.col("age").between(0, 120), F.col("age"))
    return c.groupBy("extract_no", "gender", "ethnicity").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("age").alias("with_age"),
        F.avg(plausible).alias("mean_age"),
    )


def approx_distinct_patients_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per site (1% relative standard deviation)."""
    raw = read_extracts(spark, tables_dir)
    return raw.groupBy("site_code").agg(F.approx_count_distinct(KEY, rsd=0.01).cast("double").alias("approx_patients"))


def approx_age_quantiles_per_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of delivered ages per clean extract."""
    c = lazy_clean(spark, tables_dir).filter(F.col("age").isNotNull())
    q = c.groupBy("extract_no").agg(F.percentile_approx("age", [0.5, 0.9, 0.99], 10000).alias("q"))
    return q.select("extract_no", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- per-patient history


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed as version 0 plus every clean extract row, long format."""
    s = seed_state(spark, tables_dir).select(F.lit(0).alias("extract_no"), KEY, *TRACKED)
    return s.unionByName(lazy_clean(spark, tables_dir))


def _presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = seed_state(spark, tables_dir).select(F.lit(0).alias("version"), KEY)
    raw = read_extracts(spark, tables_dir).filter(F.col(KEY).isNotNull())
    return s.unionByName(raw.select(F.col("extract_no").alias("version"), KEY).distinct())


def patient_presence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, first and last version present, versions present and drop-outs."""
    return history.presence_spans(_presence(spark, tables_dir), KEY)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients of each first-appearance cohort still present in every later version."""
    return history.cohort_retention(spark, _presence(spark, tables_dir), KEY, LAST_EXTRACT)


def age_transition_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive versions where a patient's age drops or jumps more than a year."""
    return history.age_anomalies(_versions(spark, tables_dir), KEY)


def attribute_null_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes filled in or lost between consecutive versions."""
    return history.null_transitions(_versions(spark, tables_dir), KEY, TRACKED)


def patient_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stretch of unchanged values in the saved states (type-2 history)."""
    states = states_of(timeline(spark, tables_dir), KEY, TRACKED)
    return history.value_versions(states, KEY, TRACKED, LAST_EXTRACT)


def compare_states(spark: SparkSession, tables_dir: str, a: int = 10, b: int = 20) -> DataFrame:
    """Keys added, removed or changed between two saved states."""
    states = _history_table(spark, tables_dir, max(a, b))
    return history.compare_versions(
        states.filter(F.col("extract_no") == a), states.filter(F.col("extract_no") == b), KEY, TRACKED
    )



# ---------------------------------------------------------------- model on a pinned version


PINNED_EXTRACT = 15


def train_on_pinned_extract(spark: SparkSession, tables_dir: str, pinned: int = PINNED_EXTRACT) -> DataFrame:
    """Retention model trained on the target pinned at extract ``pinned``.

    Features come from the pinned state only (plausible age, gender and
    ethnicity codes, one-hot encoded); the label is whether the patient is
    still in the final state. Both inputs are fixed versions of the sequence,
    so every run trains on the same rows. Returns ``(patientid, retained,
    p_retained)`` for every pinned patient; the model is Spark ML logistic
    regression, trained and scored on the executors.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    states = _history_table(spark, tables_dir)
    pinned_rows = states.filter(F.col("extract_no") == pinned).select(KEY, *TRACKED)
    final_keys = states.filter(F.col("extract_no") == LAST_EXTRACT).select(KEY, F.lit(1.0).alias("_in_final"))
    data = pinned_rows.join(final_keys, KEY, "left").select(
        KEY,
        F.when(F.col("age").between(0, 120), F.col("age")).otherwise(F.lit(None)).cast("double").alias("_age"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(f"_{c}") for c in ("gender", "ethnicity")],
        F.coalesce(F.col("_in_final"), F.lit(0.0)).alias("retained"),
    )
    data = data.withColumn("_age_known", F.col("_age").isNotNull().cast("double")).withColumn(
        "_age", F.coalesce(F.col("_age"), F.lit(0.0)) / F.lit(100.0)
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["_gender", "_ethnicity"], outputCols=["_g", "_e"], stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["_g", "_e"], outputCols=["_g1", "_e1"], handleInvalid="keep"),
            VectorAssembler(inputCols=["_age", "_age_known", "_g1", "_e1"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="retained", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data)
    scored = model.transform(data)
    return scored.select(
        KEY,
        F.col("retained").cast("int").alias("retained"),
        vector_to_array(F.col("probability"))[1].alias("p_retained"),
    )


# Reference SQL (DuckDB dialect) for the jobs above whose result can be stated
# as one query over the input tables ``patient_seed`` and ``patient_extracts``.
# Tests compare each job with its statement; keep both in step.

# Distinct delivered records per (extract, key), NULL equal to NULL.
_RECORDS = """records AS (
    SELECT DISTINCT extract_no, patientid, age, gender, ethnicity
    FROM patient_extracts WHERE patientid IS NOT NULL),
conflicting AS (
    SELECT extract_no, patientid FROM records GROUP BY extract_no, patientid HAVING count(*) > 1),
clean AS (
    SELECT r.* FROM records r ANTI JOIN conflicting c USING (extract_no, patientid)),
seed_rows AS (
    SELECT DISTINCT * FROM patient_seed WHERE patientid IS NOT NULL),
seed AS (
    SELECT s.* FROM seed_rows s
    WHERE patientid IN (SELECT patientid FROM seed_rows GROUP BY patientid HAVING count(*) = 1))"""

CLEAN_EXTRACTS_SQL = f"""WITH {_RECORDS}
SELECT extract_no, patientid, age, gender, ethnicity FROM clean"""

QUARANTINED_ROWS_SQL = f"""WITH {_RECORDS}
SELECT e.*, 'null_key' AS reason FROM patient_extracts e WHERE e.patientid IS NULL
UNION ALL
SELECT e.*, 'conflicting_key' AS reason FROM patient_extracts e
JOIN conflicting c ON e.extract_no = c.extract_no AND e.patientid = c.patientid"""

SEED_STATE_SQL = f"""WITH {_RECORDS}
SELECT patientid, age, gender, ethnicity, action, sat_end_dts FROM seed"""

LEGACY_DIGESTS_SQL = f"""WITH {_RECORDS},
versions AS (
    SELECT 0 AS extract_no, patientid, age, gender, ethnicity FROM seed
    UNION ALL
    SELECT extract_no, patientid, age, gender, ethnicity FROM clean)
SELECT extract_no, patientid,
       md5(CAST(patientid AS VARCHAR) || CAST(age AS VARCHAR) || CAST(gender AS VARCHAR)
           || CAST(ethnicity AS VARCHAR)) AS md5
FROM versions"""

FIRST_EXTRACT_LABELS_SQL = f"""WITH {_RECORDS},
b AS (SELECT * FROM clean WHERE extract_no = 1),
h AS (SELECT patientid FROM conflicting WHERE extract_no = 1)
SELECT coalesce(s.patientid, b.patientid) AS patientid,
       CASE WHEN s.patientid IS NULL THEN 'I'
            WHEN b.patientid IS NULL THEN 'D'
            WHEN s.age IS DISTINCT FROM b.age OR s.gender IS DISTINCT FROM b.gender
                 OR s.ethnicity IS DISTINCT FROM b.ethnicity THEN 'U' END AS action
FROM seed s FULL JOIN b ON s.patientid = b.patientid
WHERE coalesce(s.patientid, b.patientid) NOT IN (SELECT patientid FROM h)"""

FIRST_EXTRACT_STATE_SQL = f"""WITH {_RECORDS},
b AS (SELECT * FROM clean WHERE extract_no = 1),
h AS (SELECT patientid FROM conflicting WHERE extract_no = 1)
SELECT b.patientid, b.age, b.gender, b.ethnicity,
       CASE WHEN s.patientid IS NULL THEN 'I' ELSE 'U' END AS action, '2024-01-02' AS sat_end_dts
FROM b LEFT JOIN seed s ON s.patientid = b.patientid
WHERE s.patientid IS NULL OR s.age IS DISTINCT FROM b.age OR s.gender IS DISTINCT FROM b.gender
      OR s.ethnicity IS DISTINCT FROM b.ethnicity
UNION ALL
SELECT s.patientid, s.age, s.gender, s.ethnicity, s.action, s.sat_end_dts
FROM seed s LEFT JOIN b ON s.patientid = b.patientid
WHERE (b.patientid IS NOT NULL AND s.age IS NOT DISTINCT FROM b.age AND s.gender IS NOT DISTINCT FROM b.gender
       AND s.ethnicity IS NOT DISTINCT FROM b.ethnicity)
   OR (b.patientid IS NULL AND s.patientid IN (SELECT patientid FROM h))"""

REPEATED_KEYS_SQL = """SELECT extract_no, patientid, count(*) AS n_rows,
       count(DISTINCT (age, gender, ethnicity)) AS n_records, count(DISTINCT source_file) AS n_files
FROM patient_extracts WHERE patientid IS NOT NULL
GROUP BY extract_no, patientid HAVING count(*) >= 2"""

EXTRACT_PROFILE_SQL = f"""WITH {_RECORDS},
held AS (SELECT extract_no, count(*) AS held_keys FROM conflicting GROUP BY extract_no)
SELECT e.extract_no, count(*) AS rows, count(*) FILTER (WHERE patientid IS NULL) AS null_keys,
       count(DISTINCT patientid) AS keys, coalesce(any_value(h.held_keys), 0) AS held_keys,
       count(*) FILTER (WHERE age IS NULL) AS null_age, count(*) FILTER (WHERE gender IS NULL) AS null_gender,
       count(*) FILTER (WHERE ethnicity IS NULL) AS null_ethnicity,
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(e.extract_no + 1))
           AS late_rows,
       count(DISTINCT source_file) AS files
FROM patient_extracts e LEFT JOIN held h ON h.extract_no = e.extract_no
GROUP BY e.extract_no"""

DEMOGRAPHICS_SQL = f"""WITH {_RECORDS}
SELECT extract_no, gender, ethnicity, count(*) AS patients, count(age) AS with_age,
       avg(CASE WHEN age BETWEEN 0 AND 120 THEN age END) AS mean_age
FROM clean GROUP BY extract_no, gender, ethnicity"""
