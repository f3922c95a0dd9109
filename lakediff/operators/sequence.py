"""Apply a numbered sequence of full extracts, one after another.

``sync_sequence`` applies a few extracts in each pass: their rows are laid side by
side by key, joined with the state once, and applied to it one after another.
Each state is written to a fresh folder (never over its input, so a
plan never reads what it overwrites) and recorded in an append-only progress log.
A rerun with the same ``out_dir`` resumes after the last recorded extract; folders
left half-written by a lost run are simply never recorded and are ignored. This is
the only exact way for ``compat`` mode, where a missed update carries forward.

``sync_by_partition_rewrite`` is the copy-on-write variant: it keeps a single
date-partitioned table and, per extract, stages and rewrites only the
partitions rows leave or enter, then removes partitions left empty. What it is
about to do is recorded first, so a stopped run can be repeated.

``resolve_changes`` is the merge-on-read variant: the state as of an extract is
the base plus the latest appended change per key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakediff.functions.rows import batch_stamp
from lakediff.operators.diff import values_change
from lakediff.operators.ingest import assert_unique_keys
from lakediff.operators.merge import ACTION, STAMP
from lakediff.operators.tables import NULL_PARTITION
from lakediff.session import list_files, list_subfolders, remove_own_folder, touch
from lakediff.sources.patients import TARGET_SCHEMA, read_target

V = "extract_no"


def stamp_for(run_date: str, batch_no: int) -> str:
    """``run_date`` plus ``batch_no`` days as ``yyyy-MM-dd``; fixed once per run."""
    return (dt.date.fromisoformat(run_date) + dt.timedelta(days=batch_no)).isoformat()


def _state_folder(written: str, extract_no: int) -> str:
    return f"{written}/{V}={extract_no}"


def completed_states(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Recorded ``extract_no -> state folder`` of a sequence run, empty when new.

    The progress log is a folder of empty marker files ``NN-<turn>-<id>``, one per completed
    state, which lies in the folder that pass ``<id>`` wrote. A marker is created
    only after its state was fully written, so a state folder without one is
    an unfinished attempt and is ignored. A marker ``reopened-<turn>-NN`` makes
    states from ``NN`` on that were written in earlier turns void.
    """
    names = [name.split("-") for name in list_files(spark, f"{out_dir}/_progress")]
    reopened = [(int(turn), int(n)) for kind, turn, n in (x for x in names if len(x) == 3) if kind == "reopened"]
    found = {}
    for number, turn, tag in (x for x in names if len(x) == 3 and x[0].isdigit()):
        if all(int(turn) >= t or int(number) < n for t, n in reopened):
            found[int(number)] = _state_folder(f"{out_dir}/state/{turn}-{tag}", int(number))
    return found


def _turn(spark: SparkSession, out_dir: str) -> int:
    return max([0, *(int(x.split("-")[1]) for x in list_files(spark, f"{out_dir}/_progress") if x.startswith("reopened-"))])


def reopen(spark: SparkSession, out_dir: str, extract_no: int) -> None:
    """Has the next run apply ``extract_no`` and all later extracts again, from the state before."""
    touch(spark, f"{out_dir}/_progress/reopened-{_turn(spark, out_dir) + 1}-{extract_no:02d}")


def stored_states(spark: SparkSession, out_dir: str, numbers: list[int]) -> DataFrame:
    """The states after the extracts ``numbers`` in one table with ``extract_no``. States that a pass
    wrote together are read together."""
    passes: dict[str, list[int]] = {}
    for n, path in completed_states(spark, out_dir).items():
        if n in numbers:
            passes.setdefault(path.rsplit("/", 1)[0], []).append(n)
    schema = StructType([StructField(V, IntegerType()), *TARGET_SCHEMA])
    found = [spark.read.schema(schema).parquet(written).filter(F.col(V).isin(own)).select(schema.names) for written, own in passes.items()]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


CHANGES = "extract_no int, inserted bigint, updated bigint, deleted bigint, rows_after bigint"


def _write_changes(spark: SparkSession, written: str, before: str, numbers: list[int], run_date: str) -> None:
    """Counts what each extract of a pass did to the state, in the pass's own folder. Rows that an extract
    inserts or updates carry its stamp; what is missing from the sum was deleted."""
    own = F.col(STAMP) == batch_stamp(run_date, F.col(V))
    states = spark.read.schema(f"{ACTION} string, {V} int, {STAMP} string").parquet(written)
    counts = states.groupBy(V).agg(F.count_if(own & (F.col(ACTION) == "I")), F.count_if(own & (F.col(ACTION) == "U")), F.count(F.lit(1)))
    found = {n: tuple(rest) for n, *rest in counts.collect()}
    rows, changes = read_target(spark, before).count(), []
    for n in numbers:
        inserted, updated, after = found.get(n, (0, 0, 0))
        changes.append((n, inserted, updated, rows + inserted - after, after))
        rows = after
    spark.createDataFrame(changes, CHANGES).coalesce(1).write.parquet(f"{written}/_changes")


def applied_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """For each applied extract, the rows it inserted, updated and deleted and the rows after it,
    from a sequence that ran with ``count_changes``."""
    passes: dict[str, list[int]] = {}
    for n, path in completed_states(spark, out_dir).items():
        if n:
            passes.setdefault(path.rsplit("/", 1)[0], []).append(n)
    found = [spark.read.schema(CHANGES).parquet(f"{written}/_changes").filter(F.col(V).isin(numbers)) for written, numbers in passes.items()]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], CHANGES)


def _write_states(spark: SparkSession, out_dir: str, numbers: list[int], states: DataFrame, turn: int, before: str | None = None, run_date: str | None = None) -> dict[int, str]:
    """Writes the states after ``numbers`` in one go, with ``run_date`` also what changed since ``before``,
    and then commits each by a marker; their folders."""
    tag = uuid.uuid4().hex[:8]
    written = f"{out_dir}/state/{turn}-{tag}"
    states.hint("rebalance", V, STAMP).write.partitionBy(V, STAMP).parquet(written)
    if run_date:
        _write_changes(spark, written, before, numbers, run_date)
    for n in numbers:
        touch(spark, f"{_state_folder(written, n)}/_SUCCESS")  # a state without rows has a folder too
        touch(spark, f"{out_dir}/_progress/{n:02d}-{turn}-{tag}")
    return {n: _state_folder(written, n) for n in numbers}


def side_by_side(clean: DataFrame, held: DataFrame, numbers: list[int], key: str, cols: list[str]) -> DataFrame:
    """One row per key with its values in each of the extracts ``numbers`` as ``<c>_<n>``, and whether the
    extract holds the key back as ``held_<n>`` (NULL: not delivered)."""
    kept = held.select(V, key, *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in cols], F.lit(1).alias("_held"))
    rows = clean.select(V, key, *cols, F.lit(0).alias("_held")).unionByName(kept).filter(F.col(V).isin(numbers))
    # Nearly all keys are in every extract, each in a part of its own, so nothing combines before the shuffle.
    return rows.repartition(key).groupBy(key).agg(*[
        value.alias(f"{name}_{n}") for n in numbers
        for name, value in [("held", F.max(F.when(F.col(V) == n, F.col("_held"))) == 1), *[(c, F.max(F.when(F.col(V) == n, F.col(c)))) for c in cols]]
    ])


def next_states(state: DataFrame, clean: DataFrame, held: DataFrame, numbers: list[int], run_date: str, key: str, cols: list[str], mode: str) -> DataFrame:
    """The states after each of the extracts ``numbers``, applied to ``state`` in order: ``extract_no``,
    the columns of ``state``, and ``applied``, whether that extract inserted or updated the row.
    Every extract is compared with what the one before it left."""
    kept = [*cols, ACTION, STAMP]
    old = state.select(key, F.struct(*kept, F.lit(False).alias("applied")).alias("_after_0"))
    rows, before = old.join(side_by_side(clean, held, numbers, key, cols), key, "full"), F.col("_after_0")
    for n in numbers:
        new = [F.col(f"{c}_{n}") for c in cols]
        put = lambda label: F.struct(*[v.alias(c) for v, c in zip(new, cols)], F.lit(label).alias(ACTION), F.lit(stamp_for(run_date, n)).alias(STAMP), F.lit(True).alias("applied"))
        stays = F.when(before.isNotNull(), F.struct(*[before[c].alias(c) for c in kept], F.lit(False).alias("applied")))
        differs = values_change([F.col(key)], [before[c] for c in cols], new, mode)
        after = F.when(F.col(f"held_{n}").isNull(), None).when(F.col(f"held_{n}"), stays).when(before.isNull(), put("I")).when(differs, put("U")).otherwise(stays)
        # A column of its own for each state: Spark compiles these, but not a fold over an array.
        rows, before = rows.withColumn(f"_after_{n}", after), F.col(f"_after_{n}")
    versions = F.array(*[F.struct(F.lit(n).alias(V), F.col(f"_after_{n}").alias("row")) for n in numbers])
    return rows.select(key, F.explode(versions).alias("_s")).filter("_s.row IS NOT NULL").select(f"_s.{V}", key, *[f"_s.row.{c}" for c in [*kept, "applied"]])


def sync_sequence(
    spark: SparkSession,
    seed_state: DataFrame,
    clean: DataFrame,
    held: DataFrame,
    extract_numbers: list[int],
    run_date: str,
    out_dir: str,
    key: str,
    cols: list[str],
    mode: str = "safe",
    validate: bool = True,
    count_changes: bool = False,
    per_pass: int = 8,
) -> str:
    """Apply ``extract_numbers`` in order to ``seed_state``; returns the final state's folder.

    ``clean`` holds ``extract_no``, the key and ``cols`` with one row per
    extract and key, straight from a table (ideally partitioned by ``extract_no``, so each
    pass reads only its extracts); ``held`` lists ``(extract_no, key)`` to keep.
    Every state is written partitioned by ``sat_end_dts``; for ``count_changes`` see
    :func:`applied_changes`. ``per_pass`` extracts are applied and recorded at a time, so
    that is the most that a stopped run has to repeat.
    """
    done = completed_states(spark, out_dir)
    if validate and not done:
        assert_unique_keys(seed_state, [key], "seed state")
        assert_unique_keys(clean, [V, key], "extract", stored=True)
    turn = _turn(spark, out_dir)
    if 0 not in done:
        done |= _write_states(spark, out_dir, [0], seed_state.select(F.lit(0).alias(V), key, *cols, ACTION, STAMP), turn)
    last, numbers = 0, sorted(set(extract_numbers))
    while numbers:
        if numbers[0] in done:
            last = numbers.pop(0)
            continue
        ahead = list(takewhile(lambda n: n not in done, numbers[:per_pass]))
        states = next_states(read_target(spark, done[last]), clean, held, ahead, run_date, key, cols, mode).drop("applied")
        done |= _write_states(spark, out_dir, ahead, states, turn, done[last], run_date if count_changes else None)
    return done[last]


def _partition_in(values: list) -> Column:
    """Rows whose partition value is in ``values``; a None entry selects the NULL partition."""
    cond = F.col(STAMP).isin([v for v in values if v is not None])
    return cond | F.col(STAMP).isNull() if None in values else cond


def touched_partitions(before: dict[str | None, int], after: dict[str | None, tuple[int, int]]) -> list[tuple[str | None, int, int]]:
    """Partitions that rows leave or enter with an extract, with their rows before and after it.

    ``after`` has each partition's rows and how many of them the extract put there. The others
    were there before, so what is missing from them has left."""
    sizes = [(p, before.get(p, 0), *after.get(p, (0, 0))) for p in {**before, **after}]
    return [(p, old, new) for p, old, new, put in sizes if put or old > new]


REWRITES = "extract_no int, sat_end_dts string, rows_before bigint, rows_after bigint"


def _rewrites(spark: SparkSession, out_dir: str) -> dict[int, tuple[str, str]]:
    """Recorded ``extract_no -> (pass, table)``. A record is an empty file that is created once
    the new partitions and their report are complete, before the table changes."""
    names = [name.split("-") for name in list_files(spark, f"{out_dir}/_rewrites")]
    return {int(n): (tag, table) for n, tag, table in sorted(x for x in names if len(x) == 3)}


def _rewrite_report(spark: SparkSession, out_dir: str, rewrites: dict[int, tuple[str, str]]) -> DataFrame:
    passes: dict[str, list[int]] = {}
    for n, (tag, _) in rewrites.items():
        passes.setdefault(tag, []).append(n)
    found = [spark.read.schema(REWRITES).parquet(f"{out_dir}/report/{tag}").filter(F.col(V).isin(numbers)) for tag, numbers in passes.items()]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], REWRITES)


def _restored(spark: SparkSession, out_dir: str, seed_state: DataFrame) -> DataFrame:
    """The rows after the last recorded rewrite: its new partitions, and the others as they are in
    its table. What the rewrite may have left half done in the table is not read."""
    done = _rewrites(spark, out_dir)
    if not done:
        return seed_state
    last = max(done)
    tag, table = done[last]
    touched = [r[STAMP] for r in _rewrite_report(spark, out_dir, {last: done[last]}).select(STAMP).collect()]
    in_touched = F.coalesce(_partition_in(touched), F.lit(False))
    return read_target(spark, f"{out_dir}/table/{table}").filter(~in_touched).unionByName(read_target(spark, _state_folder(f"{out_dir}/stage/{tag}", last)))


def sync_by_partition_rewrite(
    spark: SparkSession,
    seed_state: DataFrame,
    clean: DataFrame,
    held: DataFrame,
    extract_numbers: list[int],
    run_date: str,
    out_dir: str,
    key: str,
    cols: list[str],
    per_pass: int = 8,
) -> tuple[str, DataFrame]:
    """Copy-on-write sync of one table; returns its folder and the partition report.

    ``per_pass`` extracts are compared with the table at a time: that gives the partitions which
    each of them touches (a list bounded by the number of distinct change dates), whose new contents
    and a report of them are written to fresh folders. Then, extract by extract, the rewrite is recorded,
    exactly these partitions are replaced by a dynamic-overwrite write from the staged copy, and
    those left empty are removed.

    A run that stops anywhere can be repeated with the same ``out_dir``: it restores the table
    from the last record in a new folder and goes on with the next extract. The report has
    ``(extract_no, sat_end_dts, rows_before, rows_after)``.
    """
    table_name = uuid.uuid4().hex[:8]
    table = f"{out_dir}/table/{table_name}"
    last = max(_rewrites(spark, out_dir), default=0)
    _restored(spark, out_dir, seed_state).select(key, *cols, ACTION, STAMP).write.partitionBy(STAMP).parquet(table)
    ahead = sorted({n for n in extract_numbers if n > last})
    for numbers in (ahead[i : i + per_pass] for i in range(0, len(ahead), per_pass)):
        tag = uuid.uuid4().hex[:8]
        stage = f"{out_dir}/stage/{tag}"
        current = read_target(spark, table)
        # Kept for the count and the write, which both read it.
        states = next_states(current, clean, held, numbers, run_date, key, cols, "safe").persist()
        rows = F.count(F.lit(1))
        before, after = dict(current.groupBy(STAMP).agg(rows).collect()), {n: {} for n in numbers}
        for n, partition, *sizes in states.groupBy(V, STAMP).agg(rows, F.count_if("applied")).collect():
            after[n][partition] = tuple(sizes)
        touched = {}
        for n in numbers:
            touched[n] = touched_partitions(before, after[n])
            before = {partition: size for partition, (size, _) in after[n].items()}
        report = [(n, *partition) for n in numbers for partition in touched[n]]
        changed = F.broadcast(spark.createDataFrame(report, REWRITES).select(F.col(V).alias("_n"), F.col(STAMP).alias("_p")))
        new = states.join(changed, (F.col(V) == F.col("_n")) & F.col(STAMP).eqNullSafe(F.col("_p")), "left_semi")
        new.drop("applied").hint("rebalance", V, STAMP).write.partitionBy(V, STAMP).parquet(stage)
        states.unpersist()
        spark.createDataFrame(report, REWRITES).coalesce(1).write.parquet(f"{out_dir}/report/{tag}")
        for n in (n for n in numbers if touched[n]):
            touch(spark, f"{_state_folder(stage, n)}/_SUCCESS")  # all its partitions may be left empty
            touch(spark, f"{out_dir}/_rewrites/{n:02d}-{tag}-{table_name}")
            staged = read_target(spark, _state_folder(stage, n))
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STAMP).parquet(table)
            emptied = {NULL_PARTITION if p is None else p for p, _, after in touched[n] if not after}
            for name in list_subfolders(spark, table):
                if unquote(name.partition("=")[2]) in emptied:
                    remove_own_folder(spark, f"{table}/{name}")
    return table, _rewrite_report(spark, out_dir, _rewrites(spark, out_dir))


def resolve_changes(
    base: DataFrame, changes: DataFrame, key: str, cols: list[str], upto: int
) -> DataFrame:
    """State as of extract ``upto`` from a base table plus appended change rows.

    ``changes`` has ``extract_no``, the key, ``action`` (``I``/``U``/``D``),
    ``cols`` and ``change_date``. Per key the change with the highest
    ``extract_no`` wins over the base row (one hash aggregate of a struct
    ordered by ``extract_no``, so only one row per key survives map-side); a
    winning ``D`` removes the key.
    """

    def row(v, a, s):
        return F.struct(v.alias("v"), *[F.col(c) for c in cols], a.alias("a"), s.alias("s"))

    b = base.select(key, row(F.lit(-1), F.col(ACTION), F.col(STAMP)).alias("r"))
    c = changes.filter(F.col("extract_no") <= upto).select(
        key, row(F.col("extract_no"), F.col("action"), F.col("change_date")).alias("r")
    )
    win = b.unionByName(c).groupBy(key).agg(F.max("r").alias("r"))
    return win.filter(~F.col("r.a").eqNullSafe(F.lit("D"))).select(
        key, *[F.col(f"r.{c}").alias(c) for c in cols], F.col("r.a").alias(ACTION), F.col("r.s").alias(STAMP)
    )
