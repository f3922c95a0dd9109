"""Ingest delivered extracts and the seed into clean, one-row-per-key inputs.

Delivered extracts are dirty: exact repeats, files delivered twice, NULL keys
and keys delivered twice with different values. The clean form keeps one row
per ``(extract_no, patientid)``; keys with conflicting values are *held* (left
out of that extract, kept in the target by the sync) and, with NULL-key rows,
sent to a quarantine side output.

The conflict test is one hash aggregate: per key it keeps only the least and the
greatest value of each attribute, and a key is held exactly when they differ. No group
is ever collected. Rows go to many small tasks by extract and key first
(:func:`spread_by`), so no task holds the keys of a whole input split.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakediff.sources.patients import KEY, TARGET_COLUMNS, TRACKED

EXTRACT_KEYS = ["extract_no", KEY]
KEY_TABLE_SCHEMA = "extract_no int, patientid bigint, age int, gender int, ethnicity int, held boolean"


#: Least number of tasks for each input split, and the rows that each is meant to get.
TASKS_PER_SPLIT = 8
ROWS_PER_TASK = 250_000
#: Most rows of a task where more tasks would make the shuffle sort in memory.
MOST_ROWS_PER_TASK = 10 * ROWS_PER_TASK


def spread_by(delivered: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys`` and ``columns`` of delivered rows, those with equal ``keys`` together, in tasks whose
    size does not grow with the input; ``delivered`` comes straight from a table.

    Few keys are delivered twice, so combining rows before the shuffle would save next to nothing
    and keep nearly every row of a split in memory. The rows are counted first: a split
    of well compressed rows holds many times more of them than another. Up to
    ``spark.shuffle.sort.bypassMergeThreshold`` tasks, rows go straight to files; for more,
    a whole split would be sorted in memory, so there are more only if tasks would get too large.
    """
    rows, splits = delivered.count(), max(1, delivered.rdd.getNumPartitions())
    tasks = max(TASKS_PER_SPLIT * splits, -(-rows // ROWS_PER_TASK))
    unsorted = int(delivered.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if tasks > unsorted:
        tasks = max(unsorted, -(-rows // MOST_ROWS_PER_TASK))
    return delivered.select(*keys, *columns).repartition(tasks, *keys)


def _value_range(df: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Per group the least and greatest value tuple; NULL compares equal to NULL."""
    record = F.struct(*[F.col(c) for c in values])
    return df.groupBy(*group).agg(F.min(record).alias("_lo"), F.max(record).alias("_hi"))


def extract_key_status(extracts: DataFrame, with_site: bool = False) -> DataFrame:
    """``(extract_no, patientid, age, gender, ethnicity, held)`` for every non-NULL key delivered.

    A key is held when any attribute has two values, or a value beside NULL, in one
    extract. Numbers alone are compared, so Spark hashes instead of sorting; the
    smallest ``site_code`` of the key's rows is added only ``with_site``.
    """
    site = [F.min("site_code").alias("site_code")] if with_site else []
    ranges = (
        spread_by(extracts.filter(F.col(KEY).isNotNull()), EXTRACT_KEYS, [*TRACKED, *(["site_code"] if with_site else [])])
        .groupBy(*EXTRACT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            *[f(c).alias(f"_{name}_{c}") for c in TRACKED for name, f in (("min", F.min), ("max", F.max), ("count", F.count))],
            *site,
        )
    )
    differs = [
        (F.col(f"_count_{c}") > 0) & ((F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (F.col(f"_count_{c}") < F.col("_rows")))
        for c in TRACKED
    ]
    held = F.coalesce(reduce(lambda a, b: a | b, differs), F.lit(False)).alias("held")
    return ranges.select(*EXTRACT_KEYS, *[F.col(f"_min_{c}").alias(c) for c in TRACKED], *(["site_code"] if with_site else []), held)


def key_table(extracts: DataFrame, with_site: bool = False) -> DataFrame:
    """Flat ``(extract_no, patientid, age, gender, ethnicity, held)``, and ``site_code`` if asked for.

    The one aggregate the ingest writes: clean rows are ``held = false`` (their
    values as delivered), held keys are ``held = true`` (values NULL).
    """
    status = extract_key_status(extracts, with_site)
    return status.withColumns({c: F.when(~F.col("held"), F.col(c)) for c in TRACKED})


def write_key_table(extracts: DataFrame, run_dir: str) -> str:
    """Writes :func:`key_table` below ``run_dir``, partitioned by ``extract_no`` and ``held``; its folder.

    Clean rows and held keys lie in files of their own, so reading one kind doesn't read the other."""
    path = f"{run_dir}/extract_keys/{uuid.uuid4().hex[:8]}"
    key_table(extracts).hint("rebalance", "extract_no").write.partitionBy("extract_no", "held").parquet(path)
    return path


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """One row per ``(extract_no, patientid)`` whose delivered values all agree.

    Repeats and re-deliveries collapse; sentinel values are kept as delivered.
    """
    return extract_key_status(extracts).filter(~F.col("held")).select("extract_no", KEY, *TRACKED)


def held_keys(extracts: DataFrame) -> DataFrame:
    """``(extract_no, patientid)`` of keys with conflicting values within an extract."""
    return extract_key_status(extracts).filter(F.col("held")).select(*EXTRACT_KEYS)


def quarantined_rows(extracts: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Every rejected input row, unchanged, with a ``reason``.

    ``null_key`` for a NULL key; ``conflicting_key`` for every row of a held key.
    Repeated input rows are kept as often as they occur. ``held`` is the
    ``(extract_no, patientid)`` list of held keys when it was already written
    (the key table's ``held`` rows), so the extracts are not aggregated again;
    without it the list is computed here.
    """
    if held is None:
        held = held_keys(extracts)
    null_rows = extracts.filter(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key"))
    conflict_rows = extracts.join(held.select(*EXTRACT_KEYS), EXTRACT_KEYS, "left_semi").withColumn(
        "reason", F.lit("conflicting_key")
    )
    return null_rows.unionByName(conflict_rows)


def seed_status(seed: DataFrame) -> DataFrame:
    """Per non-NULL seed key: its (single) row when all its copies agree."""
    rest = [c for c in TARGET_COLUMNS if c != KEY]
    ranges = _value_range(seed.filter(F.col(KEY).isNotNull()), [KEY], rest)
    return ranges.withColumn("usable", F.col("_lo").eqNullSafe(F.col("_hi")))


def seed_state(seed: DataFrame) -> DataFrame:
    """State 0 of every sync: one row per usable seed key, columns as seeded."""
    rest = [c for c in TARGET_COLUMNS if c != KEY]
    return (
        seed_status(seed)
        .filter("usable")
        .select(KEY, *[F.col(f"_lo.{c}").alias(c) for c in rest])
    )


def rejected_seed_rows(seed: DataFrame) -> DataFrame:
    """Seed rows left out of state 0, with ``reason`` ``null_key`` or ``conflicting_key``."""
    bad = seed_status(seed).filter(~F.col("usable")).select(KEY)
    return seed.filter(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key")).unionByName(
        seed.join(bad, KEY, "left_semi").withColumn("reason", F.lit("conflicting_key"))
    )


def assert_unique_keys(df: DataFrame, keys: list[str], what: str, stored: bool = False) -> None:
    """Raise when ``df`` has a NULL or repeated key; run before any write.

    Only a single offending key reaches the driver. Rows that come straight from a
    ``stored`` table are dealt to small tasks first: nearly all keys differ, so a task
    would otherwise hold every key of its input split.
    """
    bad = (
        (spread_by(df, keys, []) if stored else df).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.col("_n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"{what}: key {bad[0].asDict()} is NULL or repeated")
