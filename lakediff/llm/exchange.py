"""Asking the whole corpus about keys that a document has.

Documents are dealt into chunks of a few megabytes. Each chunk sends its distinct
keys (hashes) with a count, sorted and cut into buckets by key; the task of a
bucket adds up what all chunks sent and answers each one in the order of its own
keys. So a key that half of all documents hold costs one entry a chunk, and no
task or driver sees more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
ASKED = "bucket int, chunk int, keys binary, counts binary"
ANSWERS = "chunk int, bucket int, found binary"


def text_size(docs: DataFrame) -> int:
    """Bytes of text."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_chunks(docs: DataFrame, size: int, *more: Column, parts: int = 1) -> DataFrame:
    """``docs`` as (chunk, doc_id, text, *more), in chunks of about ``CHUNK_BYTES / parts``.
    Rows without an id are dealt by their text."""
    n = max(1, math.ceil(size * parts / CHUNK_BYTES))
    return docs.select(F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(n)).cast("int").alias("chunk"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def cut(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted 64-bit ``keys``; one more than buckets."""
    edges = np.array([-(-(i << 32) // buckets) << 32 for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def key_bytes(size: int) -> int:
    """Bytes of a key that tell apart what ``size`` bytes of text hold, but for one in a thousand."""
    return min(8, math.ceil((math.log2(size + 1) + 10) / 8))


def sent(chunk: int, keys: np.ndarray, counts: np.ndarray, buckets: int, width: int = 8) -> pa.Table:
    """A chunk's distinct sorted keys and their counts, by bucket. Of a key, the
    highest ``width`` bytes travel."""
    at = cut(keys, buckets)
    full = np.flatnonzero(np.diff(at))
    high = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:]
    return pa.table({"bucket": pa.array(full, pa.int32()), "chunk": pa.array(np.full(len(full), chunk), pa.int32()),
                     "keys": pa.array([high[at[i]:at[i + 1]].tobytes() for i in full], pa.binary()),
                     "counts": pa.array([counts[at[i]:at[i + 1]].astype("<u4").tobytes() for i in full], pa.binary())})


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys and counts of a bucket, and where those of each row begin."""
    counts = table["counts"].to_pylist()
    at = np.cumsum([0, *(len(x) // 4 for x in counts)])
    flat = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(at[-1], -1)
    keys = np.zeros((at[-1], 8), np.uint8)
    keys[:, 8 - flat.shape[1]:] = flat
    return keys.view("<u8").ravel(), np.frombuffer(b"".join(counts), "<u4").astype(np.int64), at


def summed(asked: DataFrame, answer: Callable[[np.ndarray], np.ndarray] = lambda total: total.astype("<u4")) -> DataFrame:
    """For each chunk and bucket, ``answer`` of the total count of each key that the chunk sent."""

    def total(table: pa.Table) -> pa.Table:
        keys, counts, at = received(table)
        _, place = np.unique(keys, return_inverse=True)
        found = np.bincount(place, counts).astype(np.int64)[place]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "found": pa.array([answer(found[a:b]).tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(total, ANSWERS)


def answers(table: pa.Table) -> list[bytes]:
    """A chunk's answers in the order of its keys."""
    return [x for _, x in sorted(zip(table["bucket"].to_pylist(), table["found"].to_pylist()))]
