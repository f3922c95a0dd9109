"""Key audits, previews and top-k reports.

Top-k per group is written as ``row_number() <= k`` over a window; Spark's
window-group-limit rule then keeps at most ``k`` rows per group in every map
task before the shuffle, so a group never ships more than ``k`` rows per
input partition, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys…, n, n_key)``: rows per key group and non-NULL key values in it.

    A NULL key forms its own group, in which ``n_key`` (``count(key)``) is 0.
    """
    first = keys[-1]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count(F.col(first)).alias("n_key"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_key_counts(counts: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` most repeated keys: count descending, then key ascending."""
    return counts.orderBy(F.desc("n"), F.asc_nulls_first(key)).limit(k)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows (a load check); only the count is defined."""
    return df.limit(n)


def first_by_key(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the lowest keys."""
    return df.orderBy(*keys).limit(n)
