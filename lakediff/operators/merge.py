"""Apply a change set to a target state, as ``MERGE INTO`` would.

There is no table provider with row-level operations here, so the merge is
expressed with joins and returns the next state as a DataFrame; callers write
it to a new location. ``merge_changes`` runs all three clauses through one full
outer join. ``merge_delete``, ``merge_update`` and ``merge_insert`` are the
single-clause forms; they use anti / left joins, so Spark may broadcast a change
set of measured small size instead of shuffling the target.

``sync_snapshot`` is the fused diff-and-merge cycle used by the sequence jobs:
one full outer join of the state with the incoming snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakediff.operators.diff import align, labelled

ACTION, STAMP = "action", "sat_end_dts"


def _marked(df: DataFrame, marker: str) -> DataFrame:
    return df.withColumn(marker, F.lit(True))


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    cols: list[str],
    stamp: str,
) -> DataFrame:
    """Next state after ``WHEN MATCHED AND action='D' THEN DELETE``,
    ``WHEN MATCHED AND action='U' THEN UPDATE`` (values, action ``U``, stamp) and
    ``WHEN NOT MATCHED AND action='I' THEN INSERT`` (values, action ``I``, stamp).

    ``changes`` has ``keys``, ``action`` and ``cols`` with unique keys. A row that
    meets no clause changes nothing. The side of a row is told by presence
    markers, never by attribute values, and ``action`` is compared NULL-safely.
    """
    t = _marked(target, "_t")
    c = changes.select(*keys, F.col("action").alias("_act"), *[F.col(x).alias(f"_c_{x}") for x in cols])
    c = _marked(c, "_c")
    j = t.join(c, keys, "full")
    matched = F.col("_t").isNotNull() & F.col("_c").isNotNull()
    upd = matched & F.col("_act").eqNullSafe(F.lit("U"))
    ins = F.col("_t").isNull() & F.col("_act").eqNullSafe(F.lit("I"))
    keep = (F.col("_t").isNotNull() & ~(matched & F.col("_act").eqNullSafe(F.lit("D")))) | ins
    apply = upd | ins
    return j.filter(keep).select(
        *keys,
        *[F.when(apply, F.col(f"_c_{x}")).otherwise(F.col(x)).alias(x) for x in cols],
        F.when(upd, F.lit("U")).when(ins, F.lit("I")).otherwise(F.col(ACTION)).alias(ACTION),
        F.when(apply, F.lit(stamp)).otherwise(F.col(STAMP)).alias(STAMP),
    )


def merge_delete(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Removes target rows whose key is labelled ``D`` in ``changes``."""
    gone = changes.filter(F.col("action").eqNullSafe(F.lit("D"))).select(*keys)
    return target.join(gone, keys, "left_anti")


def merge_update(
    target: DataFrame, changes: DataFrame, keys: list[str], cols: list[str], stamp: str
) -> DataFrame:
    """Assigns new values, action ``U`` and the stamp to target rows labelled ``U``."""
    upd = changes.filter(F.col("action").eqNullSafe(F.lit("U"))).select(
        *keys, *[F.col(x).alias(f"_u_{x}") for x in cols], F.lit(True).alias("_u")
    )
    j = target.join(upd, keys, "left")
    hit = F.col("_u").isNotNull()
    return j.select(
        *keys,
        *[F.when(hit, F.col(f"_u_{x}")).otherwise(F.col(x)).alias(x) for x in cols],
        F.when(hit, F.lit("U")).otherwise(F.col(ACTION)).alias(ACTION),
        F.when(hit, F.lit(stamp)).otherwise(F.col(STAMP)).alias(STAMP),
    )


def merge_insert(
    target: DataFrame, changes: DataFrame, keys: list[str], cols: list[str], stamp: str
) -> DataFrame:
    """Adds rows labelled ``I`` whose key the target does not have."""
    new = (
        changes.filter(F.col("action").eqNullSafe(F.lit("I")))
        .join(target.select(*keys), keys, "left_anti")
        .select(*keys, *cols, F.lit("I").alias(ACTION), F.lit(stamp).alias(STAMP))
    )
    return target.unionByName(new)


def sync_snapshot(
    state: DataFrame,
    batch: DataFrame,
    keys: list[str],
    cols: list[str],
    stamp: str,
    mode: str = "safe",
    held: DataFrame | None = None,
) -> DataFrame:
    """One diff-and-merge cycle against a full snapshot; returns the next state.

    Keys only in ``batch`` are inserted, keys whose values changed (by ``mode``)
    are updated, both with ``stamp``; keys only in ``state`` are deleted unless
    listed in ``held``, which keeps them as they are. Unchanged keys keep their
    action and stamp.
    """
    lab = labelled(align(state, batch, keys, cols, carry=[ACTION, STAMP], held=held), keys, cols, mode)
    apply = F.col("action").isin("I", "U")
    keep = F.col("_in_old") & ~F.col("action").eqNullSafe(F.lit("D"))
    return lab.filter(apply | keep).select(
        *keys,
        *[F.when(apply, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in cols],
        F.when(apply, F.col("action")).otherwise(F.col(f"old_{ACTION}")).alias(ACTION),
        F.when(apply, F.lit(stamp)).otherwise(F.col(f"old_{STAMP}")).alias(STAMP),
    )
