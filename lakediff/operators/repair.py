"""Repairing a kept table that has drifted from what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakediff.functions.rows import any_differs


def outdated_rows(kept: DataFrame, right: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Rows of both tables whose ``cols`` differ (NULL equals NULL): the columns of ``right``,
    with the values that ``kept`` has as ``wrong_*``."""
    wrong = kept.select(*key, *[F.col(c).alias(f"wrong_{c}") for c in cols])
    return right.join(wrong, key).filter(any_differs([F.col(c) for c in cols], [F.col(f"wrong_{c}") for c in cols]))


def unconfirmed_keys(kept: DataFrame, latest: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keys of ``kept`` that may be outdated, judged by the latest extract alone.

    What an extract delivers is right, so a row with the same ``cols`` (NULL equals NULL) needs no
    further look. Only rows with other values and those whose key the extract holds back do.
    ``latest`` has the key, ``cols`` and ``held``."""
    new = latest.select(key, "held", *[F.col(c).alias(f"_new_{c}") for c in cols])
    return kept.join(new, key).filter(F.col("held") | any_differs([F.col(c) for c in cols], [F.col(f"_new_{c}") for c in cols])).select(key)


def wrong_since(differing: DataFrame, key: str, last: int, version: str = "extract_no") -> DataFrame:
    """For each key that differs in version ``last``, the first of the unbroken run of versions
    up to ``last`` in which it does. ``differing`` has the key and ``version`` of all that differ."""
    versions = differing.groupBy(key).agg(F.collect_set(version).alias("versions"))
    agreeing = F.array_except(F.sequence(F.lit(-1), F.lit(last)), "versions")
    return versions.filter(F.array_contains("versions", last)).select(key, (F.array_max(agreeing) + 1).alias("wrong_since"))


def repaired(kept: DataFrame, outdated: DataFrame, key: str) -> DataFrame:
    """``kept`` with its outdated rows replaced; all others stay as they are."""
    return kept.join(outdated.select(key), key, "left_anti").unionByName(outdated.select(*kept.columns))
