"""Row fingerprints, change predicates and change stamps.

All helpers return ``Column`` expressions over built-in functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def legacy_digest(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the decimal texts of ``cols`` joined with no separator.

    This is the change-detection digest of the original sync. ``concat`` is NULL
    as soon as one input is NULL, so the digest is NULL too; and because there is
    no separator, ``(7, 1, 10)`` and ``(71, 1, 0)`` give the same text.
    """
    return F.md5(F.concat(*[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]))


def safe_digest(*cols: Column | str) -> Column:
    """MD5 over length-prefixed fields with an explicit NULL marker.

    Unlike :func:`legacy_digest` it is never NULL and different field tuples
    never share a text, so equal digests mean equal rows (up to MD5 collisions).
    """
    parts = []
    for c in cols:
        s = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.md5(F.concat_ws("|", *parts))


def any_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL comparing equal to NULL and unequal to a value."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def classify_change(in_old: Column, in_new: Column, changed: Column) -> Column:
    """``U`` when present on both sides and changed, ``I`` when only new,
    ``D`` when only old, NULL when unchanged (no ``otherwise``)."""
    return (
        F.when(in_old & in_new & changed, F.lit("U"))
        .when(in_new & ~in_old, F.lit("I"))
        .when(in_old & ~in_new, F.lit("D"))
    )


def batch_stamp(run_date: str, batch_no: Column | int) -> Column:
    """Change date of a batch: ``run_date`` plus ``batch_no`` days, as ``yyyy-MM-dd`` text."""
    days = F.lit(batch_no) if isinstance(batch_no, int) else batch_no.cast("int")
    return F.date_format(F.date_add(F.to_date(F.lit(run_date)), days), "yyyy-MM-dd")


def batch_start(run_date: str, batch_no: Column) -> Column:
    """Midnight UTC of a batch's as-of date, as a timestamp."""
    day = F.date_add(F.to_date(F.lit(run_date)), batch_no.cast("int"))
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)
