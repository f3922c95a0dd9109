"""Scoring texts by a language model learned from the corpus.

Single words are counted exactly. How often each pair of words stands in the corpus
goes into log-frequency Bloom filters, one for each range of pair hashes, so they
grow with the corpus and leave no pair out. While the filters are small together, all
workers get them; beyond that, each stays in the task that builds it, and documents
ask there. Both ways probe the same bits. A word's probability joins both counts, weighted
by how often the word before it was seen.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakediff.llm import count_filter, exchange
from lakediff.llm.spans import mixed, slabs, text_bytes, words

#: Stands for the end of a text.
END = np.uint64(0x5BD1E995_9E3779B1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and then ``END``, and where the tokens of each text begin."""
    found, at = words(data, offsets)
    return np.insert(found, at[1:], END), at + np.arange(len(at))


def pairs(token: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text's first follows ``END``."""
    before = np.concatenate([[END], token[:-1]])
    before[at[:-1]] = END
    return mixed(before * np.uint64(3) + token)


def score_documents(docs: DataFrame, learn: Column, prior: float = 20.0, add: float = 0.1, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Scores the texts of ``docs`` (doc_id, text) with a model of those rows where ``learn`` holds.

    Tokens are the words, with A to Z in lower case, and an end. Returns ``doc_id``,
    ``learned`` (whether the row taught the model), ``n_tokens``, ``n_known`` (tokens
    that the model has seen), ``train_tokens``, ``base_score`` (log10 probability by
    single words, with ``add`` added to each count) and ``score`` (by pairs as well;
    ``prior`` is the weight of single words against the counts after a word).
    Filters that may take more than ``broadcast_bytes`` together stay where they are built.
    NULL texts count as empty and have the end alone; repeated rows stay and count
    each time.
    """
    size = exchange.text_size(docs)
    flag = F.coalesce(learn, F.lit(False))
    chunks = exchange.in_chunks(docs, size, flag.alias("learned"))
    buckets, width = max(1, math.ceil(size / exchange.BUCKET_BYTES)), exchange.key_bytes(size)

    def own_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(table["text"])
        found = [tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slabs(offsets)]
        return np.concatenate([x for x, _ in found]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in found]))])

    def asked(chunk: int, found: np.ndarray, learned: np.ndarray, width: int = 8) -> pa.Table:
        keys, place = np.unique(found, return_inverse=True)
        return exchange.sent(chunk, keys, np.bincount(place, learned), buckets, width)

    kept_bits = np.uint64((1 << 64) - (1 << 64 - 8 * width))  # pair hashes travel without their lowest bytes

    def own_pairs(token: np.ndarray, at: np.ndarray) -> np.ndarray:
        return pairs(token, at) & kept_bits

    def counted(pick, width: int):
        """Sends what ``pick`` makes of the tokens, added up over some megabytes of text."""
        def count(batches):
            for batch in batches:
                for a, b in slabs(text_bytes(batch.column(0))[1], exchange.BUCKET_BYTES):
                    found = pick(*own_tokens(pa.Table.from_batches([batch.slice(a, b - a)])))
                    yield from asked(0, found, np.ones(len(found)), width).to_batches()
        return learnt.mapInArrow(count, exchange.ASKED).groupBy("bucket")

    def key_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts, _ = exchange.received(table)
        keys, place = np.unique(keys, return_inverse=True)
        return keys, np.bincount(place, counts)

    def totals(table: pa.Table) -> pa.Table:
        _, counts = key_counts(table)
        return pa.table({"n": pa.array([int(counts.sum())]), "v": pa.array([len(counts)])})

    def pair_filter(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([count_filter.build(*key_counts(table))], pa.binary())})

    learnt = docs.select(F.coalesce("text", F.lit("")).alias("text")).where(flag)
    n, v = counted(lambda token, at: token, 8).applyInArrow(totals, "n long, v long").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    small = n * count_filter.BITS_PER_MEMBER / 8 <= broadcast_bytes  # no pair has more members than occurrences
    filters = counted(own_pairs, width).applyInArrow(pair_filter, "bucket int, filter binary").collect() if small else []
    held = docs.sparkSession.sparkContext.broadcast({r["bucket"]: bytes(r["filter"]) for r in filters})

    def probed(keys: np.ndarray) -> np.ndarray:
        """The levels of sorted pair hashes, by the filters that every worker has."""
        at = exchange.cut(keys, buckets)
        return np.concatenate([count_filter.levels(held.value[i], keys[a:b]) if i in held.value else np.zeros(b - a, np.uint8) for i, (a, b) in enumerate(zip(at, at[1:]))])

    def ask(table: pa.Table) -> pa.Table:
        """Asks for words and, in buckets after theirs, for pairs whose filters stay in place."""
        chunk, (token, at) = table["chunk"][0].as_py(), own_tokens(table)
        learned = np.repeat(table["learned"].to_numpy(), np.diff(at))
        of_words = asked(chunk, token, learned)
        if small:
            return of_words
        of_pairs = asked(chunk, own_pairs(token, at), learned, width)
        return pa.concat_tables([of_words, of_pairs.set_column(0, "bucket", pc.add(of_pairs["bucket"], pa.scalar(buckets, pa.int32())))])

    def answer(table: pa.Table) -> pa.Table:
        keys, counts, at = exchange.received(table)
        keys, place = np.unique(keys, return_inverse=True)
        found = np.bincount(place, counts).astype("<u4")
        if table["bucket"][0].as_py() >= buckets:
            found = count_filter.levels(count_filter.build(keys[found > 0], found[found > 0]), keys)
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "found": pa.array([found[place[a:b]].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    known = chunks.groupBy("chunk").applyInArrow(ask, exchange.ASKED).groupBy("bucket").applyInArrow(answer, exchange.ANSWERS)

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "learned": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()),
                             "train_tokens": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
        token, at = own_tokens(table)
        keys, place = np.unique(token, return_inverse=True)
        pair_keys, pair_place = np.unique(own_pairs(token, at), return_inverse=True)
        answers = b"".join(exchange.answers(found))
        count = np.frombuffer(answers, "<u4", len(keys)).astype(float)[place]
        level = probed(pair_keys) if small else np.frombuffer(answers, np.uint8, offset=4 * len(keys))
        pair = count_filter.COUNTS[level][pair_place]
        single = (count + add) / (n + add * (v + 1))
        before = np.concatenate([[0.0], count[:-1]])
        before[at[:-1]] = count[at[1] - 1]  # the last token of a text is its end
        both = (np.minimum(pair, before) + prior * single) / (before + prior)
        total = lambda x: np.add.reduceat(x, at[:-1])
        return pa.table({"doc_id": table["doc_id"], "learned": table["learned"], "n_tokens": np.diff(at), "n_known": total((count > 0).astype(np.int64)), "train_tokens": np.full(table.num_rows, n),
                         "base_score": total(np.log10(single)), "score": total(np.log10(both))})

    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
