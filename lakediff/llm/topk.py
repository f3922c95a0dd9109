"""Exact search for the vectors with the highest inner products.

Vectors are seen as sparse rows of whole numbers. A block of candidates is held
as an inverted index: for each component, the rows that have it and their
weights. A query goes through its own components one at a time and adds the
weighted postings to a dense array of scores; a partial sort of that array gives
the block's best, and the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; NULL for a vector that is NULL or has
    a NULL or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


class Postings:
    """The inverted index of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray]):
        self.ids = ids
        length = np.array([len(v) for v in vectors])
        flat = np.concatenate(vectors) if len(vectors) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(ids)), length)
        term = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
        there = flat != 0
        order = np.argsort(term[there], kind="stable")
        self._rows, self._weights = row[there][order], flat[there][order]
        self._at = np.searchsorted(term[there][order], np.arange(length.max(initial=0) + 1))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The query's inner product with every vector of the block."""
        total = np.zeros(len(self.ids), np.int64)
        for term in np.flatnonzero(query[:len(self._at) - 1]):
            a, b = self._at[term], self._at[term + 1]
            if b - a == len(total):  # every vector has the component
                total += query[term] * self._weights[a:b]
            else:
                total[self._rows[a:b]] += query[term] * self._weights[a:b]
        return total

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, without the query itself; ties go to smaller ids."""
        score = self.scores(query)
        rows = np.flatnonzero(self.ids != query_id)
        if len(rows) > k:
            least = np.partition(score[rows], len(rows) - k)[len(rows) - k]
            rows = rows[score[rows] >= least]
        rows = rows[np.lexsort((self.ids[rows], -score[rows]))[:k]]
        return self.ids[rows], score[rows]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block_rows: int = 8192) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, the
    ``k`` other rows with the highest inner products of ``whole_numbers``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Rows without an id or with an unusable vector take no part.
    Of rows that share an id, one counts (the greatest vector). Vectors may differ in
    length; missing components count as 0. Scores must fit 64 bits. Both sides are
    dealt out in blocks of ``block_rows``, and each pair of blocks is one group.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"), is_query.alias("query")).where("vec_id is not null and vector is not null")
    rows = rows.groupBy("vec_id", "query").agg(F.max("vector").alias("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = math.ceil(max(total, 1) / block_rows), math.ceil(max(asked, 1) / block_rows)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "vector", own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("query").select("vec_id", "vector", own(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def unpacked(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        return table["vec_id"].to_numpy(), [np.asarray(v.values.to_numpy(zero_copy_only=False), np.int64) for v in table["vector"]]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        index = Postings(*unpacked(left))
        found = [(q, *index.best(q, v, k)) for q, v in zip(*unpacked(right))]
        size = [len(ids) for _, ids, _ in found]
        join = lambda xs: np.concatenate(xs) if xs else np.zeros(0, np.int64)
        return pa.table({"query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), size), "vec_id": join([x for _, x, _ in found]), "score": join([x for _, _, x in found])})

    pair = ["block", "query_block"]
    found = candidates.groupBy(*pair).cogroup(queries.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
