"""Compare a current state with a full snapshot and label every key.

The original sync stores a narrow ``(key, md5)`` relation per side, joins them
with a full outer join, and joins back to both sides for attributes (five joins
per batch). Here a single full outer join carries the attributes of both sides,
with a presence marker per side, so each batch costs one shuffle of each input.

Two comparison modes:

``safe`` (default)
    column-by-column, NULL equal to NULL and unequal to any value;
``compat``
    the original digest rule: an update only when both legacy digests are
    non-NULL and differ, so changes to or from NULL and texts that collide when
    joined without a separator are missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakediff.functions.rows import any_differs, legacy_digest

MODES = ("safe", "compat")


def row_checksums(df: DataFrame, keys: list[str], cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """``(extra…, keys…, md5)`` with the legacy digest over the key and tracked columns."""
    extra = extra or []
    return df.select(*extra, *keys, legacy_digest(*keys, *cols).alias("md5"))


def compare_digests(target: DataFrame, extract: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
    """How two digest tables (``keys``, ``md5``) with unique keys compare, as one row of counts.

    ``target_rows``, ``extract_rows`` and the NULL digests of either count whole tables. All
    other keys but the ``held`` ones are in ``only_target``, in ``only_extract``, or on both
    sides with digests that are the ``same``, ``different`` or, if one is NULL, ``undecided``.
    """
    t = target.select(*keys, F.col("md5").alias("_t"), F.lit(True).alias("_in_t"))
    e = extract.select(*keys, F.col("md5").alias("_e"), F.lit(True).alias("_in_e"))
    j = t.join(e, keys, "full").join(held.select(*keys, F.lit(True).alias("_held")), keys, "left")
    in_t, in_e, free = F.col("_in_t").isNotNull(), F.col("_in_e").isNotNull(), F.col("_held").isNull()
    both = free & in_t & in_e
    return j.agg(
        F.count_if(in_t).alias("target_rows"),
        F.count_if(in_e).alias("extract_rows"),
        F.count_if(in_t & F.col("_t").isNull()).alias("target_null_digests"),
        F.count_if(in_e & F.col("_e").isNull()).alias("extract_null_digests"),
        F.count_if(free & in_t & ~in_e).alias("only_target"),
        F.count_if(free & in_e & ~in_t).alias("only_extract"),
        F.count_if(both & (F.col("_t") == F.col("_e"))).alias("same"),
        F.count_if(both & (F.col("_t") != F.col("_e"))).alias("different"),
        F.count_if(both & (F.col("_t").isNull() | F.col("_e").isNull())).alias("undecided"),
    )


def align(
    old: DataFrame,
    new: DataFrame,
    keys: list[str],
    cols: list[str],
    carry: list[str] | None = None,
    held: DataFrame | None = None,
) -> DataFrame:
    """Full outer join of two keyed sides carrying both sides' attributes.

    Columns: ``keys``, ``old_<c>``/``new_<c>`` for each tracked column,
    ``old_<a>`` for each ``carry`` column of the old side, and the markers
    ``_in_old``, ``_in_new`` and ``_held``. ``held`` lists keys that are on the
    new side but must not be applied; they join as new-side rows flagged held, so
    the whole comparison is still one join.
    """
    carry = carry or []
    o = old.select(
        *keys,
        *[F.col(c).alias(f"old_{c}") for c in cols],
        *[F.col(c).alias(f"old_{c}") for c in carry],
        F.lit(True).alias("_in_old"),
    )
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in cols], F.lit(False).alias("_held"))
    if held is not None:
        n = n.unionByName(
            held.select(
                *keys,
                *[F.lit(None).cast(new.schema[c].dataType).alias(f"new_{c}") for c in cols],
                F.lit(True).alias("_held"),
            )
        )
    n = n.withColumn("_in_new", F.lit(True))
    return (
        o.join(n, keys, "full")
        .withColumn("_in_old", F.coalesce(F.col("_in_old"), F.lit(False)))
        .withColumn("_in_new", F.coalesce(F.col("_in_new"), F.lit(False)))
        .withColumn("_held", F.coalesce(F.col("_held"), F.lit(False)))
    )


def values_change(key: list[Column], old: list[Column], new: list[Column], mode: str) -> Column:
    """Whether ``new`` values of a key count as an update of its ``old`` ones under ``mode``."""
    if mode == "safe":
        return any_differs(old, new)
    if mode == "compat":
        # Equal values have equal digests or none, so only the others are digested.
        return any_differs(old, new) & F.coalesce(legacy_digest(*key, *old) != legacy_digest(*key, *new), F.lit(False))
    raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def changed(aligned: DataFrame, keys: list[str], cols: list[str], mode: str) -> Column:
    """Whether a key present on both sides counts as updated under ``mode``."""
    return values_change([F.col(k) for k in keys], [F.col(f"old_{c}") for c in cols], [F.col(f"new_{c}") for c in cols], mode)


def labelled(aligned: DataFrame, keys: list[str], cols: list[str], mode: str) -> DataFrame:
    """Adds ``action`` (``I``/``U``/``D``/NULL) to an aligned frame; held keys get NULL."""
    in_old, in_new = F.col("_in_old"), F.col("_in_new") & ~F.col("_held")
    action = (
        F.when(in_old & in_new & changed(aligned, keys, cols, mode), F.lit("U"))
        .when(in_new & ~in_old, F.lit("I"))
        .when(in_old & ~F.col("_in_new"), F.lit("D"))
    )
    return aligned.withColumn("action", action)


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: list[str],
    cols: list[str],
    mode: str = "safe",
    held: DataFrame | None = None,
) -> DataFrame:
    """``(keys…, action)`` for every key on either side that is not held.

    Unchanged keys are included with a NULL action.
    """
    lab = labelled(align(old, new, keys, cols, held=held), keys, cols, mode)
    return lab.filter(~F.col("_held")).select(*keys, "action")


def change_details(
    old: DataFrame,
    new: DataFrame,
    keys: list[str],
    cols: list[str],
    mode: str = "safe",
    held: DataFrame | None = None,
) -> DataFrame:
    """``(keys…, action, cols…)``: the change set with the values it applies or removes.

    ``safe``: new values for ``I`` and ``U``, old values for ``D`` and for
    unchanged keys, NULLs carried as they are. ``compat``: each value is the
    incoming one when the key is on the new side and the value is not NULL,
    otherwise the current one, as the original change view computes it.
    """
    lab = labelled(align(old, new, keys, cols, held=held), keys, cols, mode).filter(~F.col("_held"))
    if mode == "safe":
        take_new = F.col("action").isin("I", "U")
        values = [F.when(take_new, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in cols]
    else:
        values = [F.coalesce(F.col(f"new_{c}"), F.col(f"old_{c}")).alias(c) for c in cols]
    return lab.select(*keys, "action", *values)
