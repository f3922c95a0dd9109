"""Planning which small data files to rewrite together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakediff.operators.manifests import SMALL_FILE_BYTES

GROUP_BYTES = 128 * 1024 * 1024
#: Into so many parts the files of a partition are dealt before they are summed up.
DEALS = 1024


def compaction_groups(files: DataFrame, small: int = SMALL_FILE_BYTES, limit: int = GROUP_BYTES) -> DataFrame:
    """Groups the live data files under ``small`` bytes of each table partition for compaction.

    Returns ``table_name``, ``event_date``, ``file_path``, ``file_size_in_bytes`` and ``group_no`` (from 1,
    without gaps). A group has at most ``limit`` bytes, and no two groups of a partition would fit
    into that together. Partitions with a single small file have no rows; a NULL date is a
    partition of its own.

    Files are laid end to end and the whole length is cut into equal stretches; a file
    belongs to the stretch in which it begins. As every file is short beside a stretch, the
    groups differ little in size. Places come from running sums within parts of a partition and
    sums of whole parts, so a partition with most of all files is spread over many tasks.
    """
    if limit <= 10 * small:
        raise ValueError("groups must hold more than ten small files")
    partition = ["table_name", "event_date"]
    rows = files.filter((F.col("content") == 0) & (F.col("file_size_in_bytes") < small)).select(*partition, "file_path", "file_size_in_bytes")
    rows = rows.withColumn("deal", F.pmod(F.xxhash64("file_path"), F.lit(DEALS)))
    whole = Window.partitionBy(*partition)
    deals = rows.groupBy(*partition, "deal").agg(F.sum("file_size_in_bytes").alias("bytes"), F.count(F.lit(1)).alias("files"))
    deals = deals.select(
        F.col("table_name").alias("t"), F.col("event_date").alias("d"), F.col("deal").alias("k"),
        (F.sum("bytes").over(whole.orderBy("deal")) - F.col("bytes")).alias("before"), F.sum("bytes").over(whole).alias("total"), F.sum("files").over(whole).alias("files"),
    ).filter("files > 1")
    earlier = Window.partitionBy(*partition, "deal").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("earlier", F.coalesce(F.sum("file_size_in_bytes").over(earlier), F.lit(0))).join(
        deals, (F.col("table_name") == F.col("t")) & F.col("event_date").eqNullSafe(F.col("d")) & (F.col("deal") == F.col("k"))
    )
    groups = F.when(F.col("total") <= limit, F.lit(1)).otherwise(F.greatest(F.lit(2), F.floor(F.col("total") / (limit - small)) + 1))
    group = F.floor(F.coalesce(F.try_divide((F.col("before") + F.col("earlier")) * groups.cast("double"), F.col("total")), F.lit(0.0)))
    return placed.select(*partition, "file_path", "file_size_in_bytes", (F.least(group, groups - 1) + 1).cast("int").alias("group_no"))
