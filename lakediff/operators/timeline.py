"""All states of a safe-mode sync sequence in one window pass.

In ``safe`` mode the state after extract *n* depends only on extract *n* and on
the last state a key was actually in: a key delivered cleanly takes the
delivered values, a held key keeps its previous row (or stays absent), and any
other key is absent. So instead of folding 31 full outer joins, every state and
every change of the sequence follows from one shuffle of all versions by key,
then window functions ordered by version inside each key:

1. *decisions*: the seed as version 0, each clean extract row as version n and
   each held key as a *carry* marker at version n;
2. a carry is effective only when it continues an unbroken run of versions that
   started with a delivered row (gaps-and-islands on ``version - row_number``);
3. comparing each state row with the state row at ``version - 1`` gives ``I``
   (no previous row) or ``U`` (values differ, NULL-safe); a state row with no
   successor before the last version produces a ``D`` at the next version;
4. each state's ``action`` / ``sat_end_dts`` is its last ``I``/``U`` event, or
   the seed's own when there was none.

Each key has at most one row per version, so no group grows with the data and
a hot site does not matter: partitioning is by patient key. All three window
steps share the same ``partitionBy`` so Spark plans a single exchange.

The shortcut is exact for ``safe`` only; ``compat`` carries missed updates
forward and needs the fold in :mod:`lakediff.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakediff.functions.rows import any_differs, batch_stamp

V = "extract_no"


def sync_timeline(
    seed_state: DataFrame,
    clean: DataFrame,
    held: DataFrame,
    key: str,
    cols: list[str],
    last_version: int,
    run_date: str,
    action_col: str = "action",
    stamp_col: str = "sat_end_dts",
    extra: list[str] | None = None,
) -> DataFrame:
    """Rows ``(extract_no, key, cols…, action, sat_end_dts, change, prev_stamp, delivered)``.

    One row per key present in state ``extract_no`` (``change`` is ``seed`` for
    version 0, then ``I``, ``U`` or NULL for kept rows), plus one row per
    deletion with ``change`` ``D`` at the version where the key disappears,
    carrying the removed row. ``prev_stamp`` is the ``sat_end_dts`` the key had in
    the previous state (for ``U``, ``D`` and kept rows). ``delivered`` is true
    when the key was in the clean extract of that version.

    ``held`` lists ``(extract_no, key)`` of held keys. When it is None,
    ``clean`` instead carries a boolean ``held`` column and its held rows are
    the carry markers, so one per-extract key table feeds both without being
    computed twice.
    """
    vals = [F.col(c) for c in cols]
    extra = extra or []
    extra_struct = F.struct(*[F.col(c) for c in extra]) if extra else F.lit(None).cast("string")
    def typed_null(c: str):
        return F.lit(None).cast(seed_state.schema[c].dataType)

    base = seed_state.select(
        F.lit(0).alias(V),
        F.col(key),
        F.struct(*vals).alias("_vals"),
        F.col(action_col).alias("_seed_action"),
        F.col(stamp_col).alias("_seed_stamp"),
        F.lit(True).alias("_delivered"),
    )

    if held is None:
        marked = clean
    else:
        marked = clean.select(V, key, *cols, *extra, F.lit(False).alias("held")).unionByName(
            held.select(
                V, key, *[typed_null(c).alias(c) for c in cols],
                *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in extra], F.lit(True).alias("held"),
            )
        )
    is_held = F.coalesce(F.col("held"), F.lit(False))
    deliveries = marked.select(
        F.col(V).cast("int").alias(V),
        F.col(key),
        F.when(~is_held, F.struct(*vals)).alias("_vals"),
        typed_null(action_col).alias("_seed_action"),
        typed_null(stamp_col).alias("_seed_stamp"),
        (~is_held).alias("_delivered"),
        F.when(~is_held, extra_struct).alias("_extra"),
    )
    extra_type = deliveries.schema["_extra"].dataType
    base = base.withColumn("_extra", F.lit(None).cast(extra_type))
    decisions = base.unionByName(deliveries).filter(F.col(V) <= last_version)

    by_key = Window.partitionBy(key).orderBy(V)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    island = F.col(V) - F.row_number().over(by_key)
    d = decisions.withColumn("_island", island)
    d = d.withColumn(
        "_run_island", F.last(F.when(F.col("_delivered"), F.col("_island")), ignorenulls=True).over(upto)
    ).withColumn(
        "_state", F.last(F.when(F.col("_delivered"), F.col("_vals")), ignorenulls=True).over(upto)
    ).withColumn(
        "_seed", F.first(F.when(F.col(V) == 0, F.struct("_seed_action", "_seed_stamp")), ignorenulls=True).over(upto)
    )
    states = d.filter(F.col("_delivered") | (F.col("_run_island") == F.col("_island"))).select(
        V, key, "_delivered", "_extra", F.col("_state").alias("_vals"),
        F.col("_seed._seed_action").alias("_seed_action"), F.col("_seed._seed_stamp").alias("_seed_stamp"),
    )

    prev_v = F.lag(V).over(by_key)
    prev_vals = F.lag("_vals").over(by_key)
    contiguous = prev_v.isNotNull() & (prev_v == F.col(V) - 1)
    differs = any_differs([F.col(f"_vals.{c}") for c in cols], [prev_vals.getField(c) for c in cols])
    change = (
        F.when(F.col(V) == 0, F.lit("seed"))
        .when(~contiguous, F.lit("I"))
        .when(F.col("_delivered") & differs, F.lit("U"))
    )
    next_v = F.lead(V).over(by_key)
    s = states.withColumn("_change", change).withColumn(
        "_gone_next", (next_v.isNull() | (next_v != F.col(V) + 1)) & (F.col(V) < last_version)
    )
    event = F.when(F.col("_change").isin("I", "U"), F.struct(F.col("_change").alias("a"), batch_stamp(run_date, F.col(V)).alias("s")))
    s = s.withColumn("_event", F.last(event, ignorenulls=True).over(upto))
    s = s.withColumn("_action", F.coalesce(F.col("_event.a"), F.col("_seed_action"))).withColumn(
        "_stamp", F.coalesce(F.col("_event.s"), F.col("_seed_stamp"))
    )
    s = s.withColumn(
        "_prev_stamp", F.when(F.col("_change").isNull() | (F.col("_change") == "U"), F.lag("_stamp").over(by_key))
    )

    # Present rows and deletions come out of the same pass: every state row
    # yields itself, plus its deletion at the next version when it has no
    # successor there, so the windows above run once.
    def row(version, change, prev_stamp, delivered, extras):
        return F.struct(
            version.alias(V), *[F.col(f"_vals.{c}").alias(c) for c in cols],
            F.col("_action").alias(action_col), F.col("_stamp").alias(stamp_col),
            change.alias("change"), prev_stamp.alias("prev_stamp"), delivered.alias("delivered"),
            *[e.alias(c) for c, e in zip(extra, extras)],
        )

    present = row(
        F.col(V), F.col("_change"), F.col("_prev_stamp"), F.col("_delivered") & (F.col(V) > 0),
        [F.col(f"_extra.{c}") for c in extra],
    )
    gone = row(
        F.col(V) + 1, F.lit("D"), F.col("_stamp"), F.lit(False),
        [F.lit(None).cast(extra_type[c].dataType) for c in extra],
    )
    rows = F.when(F.col("_gone_next"), F.array(present, gone)).otherwise(F.array(present))
    out = s.select(key, F.explode(rows).alias("_r"))
    return out.select(
        F.col(f"_r.{V}").alias(V), key, *[F.col(f"_r.{c}").alias(c) for c in cols],
        F.col(f"_r.{action_col}").alias(action_col), F.col(f"_r.{stamp_col}").alias(stamp_col),
        "_r.change", "_r.prev_stamp", "_r.delivered", *[F.col(f"_r.{c}").alias(c) for c in extra],
    )


def states_of(timeline: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``(extract_no, key, cols…, action, sat_end_dts)`` for every state row."""
    return timeline.filter(F.col("change").isNull() | (F.col("change") != "D")).select(
        V, key, *cols, "action", "sat_end_dts"
    )


def change_log(timeline: DataFrame, key: str, cols: list[str], run_date: str) -> DataFrame:
    """Every insert, update and delete with the values involved and the extract's stamp."""
    return timeline.filter(F.col("change").isin("I", "U", "D")).select(
        V, key, F.col("change").alias("action"), *cols, batch_stamp(run_date, F.col(V)).alias("change_date")
    )
