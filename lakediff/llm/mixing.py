"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, up to a number of passes over
its documents. Whole passes come first; what is left of a source's share is sampled
without replacement: each document draws an exponential key, divided by its quality
weight, and the smallest keys are taken until the share is full. The document that
crosses the edge gives its first words only.

Keys of a source are cut into ranges, so that a source that holds most documents is
summed up in many tasks: sums of whole ranges say where each range begins, and only
within a range are documents put in order. There are about as many ranges as documents
in a range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakediff.session import new_run_dir

#: Characters that prose has few of; markup, tables and numbers have many.
SYMBOLS = "0123456789|<>{}[]()#$%&*+=/\\@^_~"


def word_count(text: Column) -> Column:
    """Runs of characters other than the space and 0x09 to 0x0D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the squared share of characters that aren't symbols or digits."""
    share = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: list[float], share: float, passes: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources in code point order, NULL last, take ``weights`` in turn and split ``share``
    of all sizes by them. None gets more than ``passes`` times its size; the others share
    the excess by weight. Filling stops at one level for all: with sources in the order in
    which they fill up, it is the first level that its own source can still hold.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(passes)) * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    full = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    level = (F.lit(share) * F.sum("source_size").over(everywhere) - F.coalesce(full, F.lit(0.0))) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everywhere)
    target = F.least("most", F.coalesce(level, F.lit(math.inf)) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, passes: float = 2.0, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """Says how much a mix takes of each row of ``docs`` (doc_id, source, text).

    ``share`` is the size of the mix in sizes of the corpus, in words; for the targets see
    ``source_targets``. ``quality`` weighs documents within a source (by default
    ``prose_weight``; at least a tiny positive number).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` (whole ones)
    and ``part`` (the words taken from the start of one more). Each row counts on its own,
    also repeated ones and those without an id; a NULL or blank text has size 0 and
    gives nothing. The same rows give the same mix in any order and partitioning.
    """
    spark = docs.sparkSession
    weight = F.greatest((prose_weight(F.col("text")) if quality is None else quality).cast("double"), F.lit(1e-6))
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    uniform = (F.pmod(drawn, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    folder = new_run_dir(spark, "mix")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(uniform) / weight).alias("key")).write.parquet(f"{folder}/sizes")
    rows = spark.read.schema("doc_id long, source string, size long, key double").parquet(f"{folder}/sizes")

    ranges = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, passes)
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    starts = sums.select(F.col("source").alias("s"), F.col("range").alias("r"), before.alias("before"))
    starts = starts.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")

    earlier = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.round(F.col("target") - copies * F.col("source_size")).cast("long") - F.col("before") - F.col("earlier")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), F.greatest(F.lit(0), F.least("size", left)).alias("part"))
