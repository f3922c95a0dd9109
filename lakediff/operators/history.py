"""Per-key history over numbered versions: presence, runs, transitions, cohorts.

All functions take long-format frames with one row per ``(version, key)`` and
work with window functions partitioned by key (a key has at most one row per
version, so no partition grows beyond the number of versions) or with hash
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakediff.functions.rows import any_differs


def presence_spans(presence: DataFrame, key: str, version: str = "version") -> DataFrame:
    """``(key, first_version, last_version, versions_present, gaps)``.

    ``gaps`` counts maximal runs of absent versions between the first and last
    presence: a step of more than one version between consecutive presences.
    """
    w = Window.partitionBy(key).orderBy(version)
    step = F.col(version) - F.lag(version).over(w)
    return (
        presence.withColumn("_gap", F.when(step > 1, 1).otherwise(0))
        .groupBy(key)
        .agg(
            F.min(version).cast("int").alias("first_version"),
            F.max(version).cast("int").alias("last_version"),
            F.count(F.lit(1)).cast("int").alias("versions_present"),
            F.sum("_gap").cast("int").alias("gaps"),
        )
    )


def cohort_retention(spark: SparkSession, presence: DataFrame, key: str, last_version: int, version: str = "version") -> DataFrame:
    """``(cohort, extract_no, patients)`` for every version from the cohort's first to ``last_version``.

    Zero counts are included: the grid is built from the (few) distinct cohorts
    with ``sequence``, never by pairing keys.
    """
    w = Window.partitionBy(key)
    tagged = presence.withColumn("cohort", F.min(version).over(w))
    counts = tagged.groupBy("cohort", F.col(version).alias("extract_no")).agg(F.count(F.lit(1)).alias("patients"))
    grid = (
        tagged.select("cohort").distinct()
        .select("cohort", F.explode(F.sequence(F.col("cohort"), F.lit(last_version))).alias("extract_no"))
    )
    return grid.join(counts, ["cohort", "extract_no"], "left").select(
        F.col("cohort").cast("int"), F.col("extract_no").cast("int"), F.coalesce("patients", F.lit(0)).cast("long").alias("patients")
    )


def consecutive_pairs(versions: DataFrame, key: str, cols: list[str], version: str = "extract_no") -> DataFrame:
    """Rows present in version n and n-1, with ``prev_<c>`` for each column."""
    w = Window.partitionBy(key).orderBy(version)
    out = versions.withColumn("_prev_v", F.lag(version).over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out.filter(F.col("_prev_v") == F.col(version) - 1).drop("_prev_v")


def age_anomalies(versions: DataFrame, key: str) -> DataFrame:
    """Consecutive versions where age drops or jumps by more than one year."""
    p = consecutive_pairs(versions, key, ["age"])
    return p.filter(
        F.col("age").isNotNull() & F.col("prev_age").isNotNull()
        & ((F.col("age") < F.col("prev_age")) | (F.col("age") > F.col("prev_age") + 1))
    ).select("extract_no", key, "prev_age", "age")


def null_transitions(versions: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``(extract_no, key, attribute, transition)`` where a value was filled in or lost."""
    p = consecutive_pairs(versions, key, cols)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                F.when(F.col(f"prev_{c}").isNull() & F.col(c).isNotNull(), F.lit("filled"))
                .when(F.col(f"prev_{c}").isNotNull() & F.col(c).isNull(), F.lit("lost"))
                .alias("transition"),
            )
            for c in cols
        ]
    )
    return (
        p.select("extract_no", key, F.explode(entries).alias("t"))
        .filter(F.col("t.transition").isNotNull())
        .select("extract_no", key, "t.attribute", "t.transition")
    )


def value_versions(states: DataFrame, key: str, cols: list[str], last_version: int, version: str = "extract_no") -> DataFrame:
    """One row per maximal run of consecutive states with equal values (NULL-safe)."""
    w = Window.partitionBy(key).orderBy(version)
    prev_v = F.lag(version).over(w)
    starts = (prev_v.isNull()) | (prev_v != F.col(version) - 1) | any_differs(
        [F.col(c) for c in cols], [F.lag(c).over(w) for c in cols]
    )
    runs = states.withColumn("_start", F.when(starts, 1).otherwise(0)).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        runs.groupBy(key, "_run")
        .agg(
            F.min(version).cast("int").alias("valid_from"),
            F.max(version).cast("int").alias("valid_to"),
            *[F.first(c).alias(c) for c in cols],
        )
        .select(key, "valid_from", "valid_to", *cols, (F.col("valid_to") == last_version).alias("is_current"))
    )


def compare_versions(a: DataFrame, b: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``(key, change)``: ``added`` (only in b), ``removed`` (only in a), ``changed``."""
    x = a.select(key, *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    y = b.select(key, *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    j = x.join(y, key, "full")
    change = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .when(any_differs([F.col(f"a_{c}") for c in cols], [F.col(f"b_{c}") for c in cols]), F.lit("changed"))
    )
    return j.select(key, change.alias("change")).filter(F.col("change").isNotNull())
