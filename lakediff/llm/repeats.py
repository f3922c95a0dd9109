"""Removing passages that stand in an earlier document, to the byte.

Texts are parsed into phrases at places that only the bytes around them decide: in
each stretch of ``length`` bytes, the run with the smallest rolling hash is the
trigger, so equal stretches have equal triggers wherever they stand. A phrase is
made of the neighbouring stretches with the same trigger. First the triggers are
counted over the corpus; most stand in one document only, and so does all their
phrase. The other phrases form the dictionary, each chunk of documents sending a
phrase once. Hashes of its ``length``-byte windows are sorted by trigger range;
equal ones lie side by side there, and the parse, which knows the documents of
each phrase, tells whether an earlier one has them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakediff.llm import exchange
from lakediff.llm.spans import SpanHashes, mixed, slabs, text_bytes

_PLACE = np.uint64(28)
_LOWEST = -(1 << 63)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


@dataclass
class Parse:
    """The phrases of some texts: each covers the stretches that begin in
    ``[start, end)`` and has a trigger hash, a hash of its bytes and its text."""

    start: np.ndarray
    end: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int, trigger: int) -> Parse:
        found: list[tuple] = [tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64))]
        for a, b in slabs(offsets):
            base, size = offsets[a], offsets[b] - offsets[a]
            if size < length:
                continue
            sums = SpanHashes(data[base:offsets[b]])
            runs = mixed(sums.windows(trigger))
            place = _smallest(runs >> _PLACE << _PLACE | np.arange(len(runs), dtype=np.uint64), length - trigger + 1) & np.uint64((1 << 28) - 1)
            ends = np.maximum(offsets[a + 1:b + 1] - base - length + 1, offsets[a:b] - base)  # of the stretches of each text
            begins = offsets[a:b] - base
            inside = np.zeros(size + 1, np.int64)
            np.add.at(inside, begins, 1)
            np.add.at(inside, ends, -1)
            inside = np.cumsum(inside)[:len(place)] > 0
            change = np.ones(len(place) + 1, bool)
            change[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
            edge = np.flatnonzero(change)
            start, end = edge[:-1], edge[1:]
            keep = inside[start]
            start, end = start[keep], end[keep]
            # Triggers are small hashes; mixed once more, they spread over all buckets.
            found.append((start + base, end + base, mixed(runs[place[start].astype(np.int64)] + np.uint64(1)), mixed(sums.of(start, end - 1 + length)), np.searchsorted(offsets, start + base, "right") - 1))
        return cls(*(np.concatenate(x) for x in zip(*found)))


def _sorted_docs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids (ascending), bytes and offsets of a chunk's texts."""
    table = table.sort_by("place")
    return (table["place"].to_numpy(), *text_bytes(table["text"]))


def _triggers(parse: Parse, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triggers, sorted, each with 1, or 2 if several documents have it."""
    order = np.argsort(parse.trigger, kind="stable")
    keys, doc = parse.trigger[order], place[parse.text[order]]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], 1 + (doc[first] != doc[last])


def drop_repeats(docs: DataFrame, length: int = 50, trigger: int = 16) -> DataFrame:
    """Removes from the texts of ``docs`` (doc_id, text) each byte that a string of
    ``length`` bytes covers which also begins in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``kept`` (the other bytes of the UTF-8 text), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes). Strings are judged on the
    texts as given. NULL texts count as empty; a NULL id is the smallest; rows with
    the same id don't count against each other.
    """
    size = exchange.text_size(docs)
    buckets, width = max(1, math.ceil(size * 4 / exchange.BUCKET_BYTES)), exchange.key_bytes(size)  # phrases need more room than keys
    chunks = exchange.in_chunks(docs, size, F.coalesce("doc_id", F.lit(_LOWEST)).alias("place"), parts=2)

    def ask(table: pa.Table) -> pa.Table:
        place, data, offsets = _sorted_docs(table)
        return exchange.sent(table["chunk"][0].as_py(), *_triggers(Parse.of(data, offsets, length, trigger), place), buckets, width)

    def dictionary(table: pa.Table, found: pa.Table):
        """The texts, their parse where triggers repeat, the first phrase of each kind in
        order of triggers, and for each phrase its kind."""
        place, data, offsets = _sorted_docs(table)
        parse = Parse.of(data, offsets, length, trigger)
        keys, _ = _triggers(parse, place)
        sizes = np.diff(exchange.cut(keys, buckets))
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(exchange.answers(found), sizes[sizes > 0])]
        repeated = np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)
        keep = repeated[np.searchsorted(keys, parse.trigger)] if len(keys) else repeated
        parse = Parse(*(x[keep] for x in (parse.start, parse.end, parse.trigger, parse.phrase, parse.text)))
        order = np.lexsort((parse.phrase, parse.trigger))
        new = np.ones(len(order), bool)
        new[1:] = (parse.phrase[order][1:] != parse.phrase[order][:-1]) | (parse.trigger[order][1:] != parse.trigger[order][:-1])
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        return place, data, offsets, parse, order[new], kind

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows:
            place, data, _, parse, first, _ = dictionary(table, found)
            at = exchange.cut(parse.trigger[first], buckets)
            for i in np.flatnonzero(np.diff(at)):
                own = first[at[i]:at[i + 1]]
                n = parse.end[own] - parse.start[own] + length - 1
                byte = np.arange(n.sum()) + np.repeat(parse.start[own] - (np.cumsum(n) - n), n)
                rows.append((int(i), table["chunk"][0].as_py(), data[byte].tobytes(), n.astype("<u4").tobytes() + place[parse.text[own]].astype("<i8").tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.table({k: pa.array(x, t) for k, x, t in zip(("bucket", "chunk", "keys", "counts"), columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))})

    def compare(table: pa.Table) -> pa.Table:
        """For each stretch of each phrase, whether a smaller document has it."""
        stretch, owner, at = [], [], [0]
        for text, about in zip(table["keys"].to_pylist(), table["counts"].to_pylist()):
            k = len(about) // 12
            n, place = np.frombuffer(about, "<u4", k).astype(np.int64), np.frombuffer(about, "<i8", k, 4 * k)
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) < np.repeat(n - length + 1, n)
            stretch.append(mixed(SpanHashes(np.frombuffer(text, np.uint8)).windows(length))[inside[:len(text) - length + 1]] if len(text) > length else mixed(SpanHashes(np.frombuffer(text, np.uint8)).of(np.array([0]), np.array([length]))))
            owner.append(np.repeat(place, n - length + 1))
            at.append(at[-1] + len(owner[-1]))
        stretch, owner = np.concatenate(stretch), np.concatenate(owner)
        order = np.lexsort((owner, stretch))
        first = np.concatenate([[True], stretch[order][1:] != stretch[order][:-1]])
        earlier = np.empty(len(order), bool)
        earlier[order] = owner[order] > owner[order][first][np.cumsum(first) - 1]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "found": pa.array([np.packbits(earlier[a:b]).tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "kept": pa.array([], pa.binary()), "n_bytes": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "n_spans": pa.array([], pa.int64())})
        second = found["second"].to_numpy(zero_copy_only=False)
        place, data, offsets, parse, first, kind = dictionary(table, found.filter(pa.array(~second)))
        at = exchange.cut(parse.trigger[first], buckets)
        n = parse.end - parse.start
        total = np.concatenate([[0], np.cumsum(n[first])])
        sizes = [int(total[b] - total[a]) for a, b in zip(at, at[1:]) if b > a]
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=m) for x, m in zip(exchange.answers(found.filter(pa.array(second))), sizes)]
        earlier = np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)
        window = np.repeat(total[kind] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        repeated = earlier[window] | np.repeat(place[parse.text] > place[parse.text[first]][kind], n)
        start = (np.repeat(parse.start - (np.cumsum(n) - n), n) + np.arange(n.sum()))[repeated]
        cover = np.zeros(len(data) + 1, np.int32)
        cover[start] += 1
        cover[start + length] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = gone[inner]
        lost, runs = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(begins)])
        left, to = data[~gone].tobytes(), offsets - lost[offsets]
        ids = table.sort_by("place")["doc_id"]
        return pa.table({"doc_id": ids, "kept": pa.array([left[a:b] for a, b in zip(to, to[1:])], pa.binary()), "n_bytes": np.diff(offsets), "n_removed": np.diff(lost[offsets]), "n_spans": np.diff(runs[offsets])})

    groups = chunks.groupBy("chunk")
    known = exchange.summed(groups.applyInArrow(ask, exchange.ASKED), lambda total: np.packbits(total >= 2))
    phrases = groups.cogroup(known.groupBy("chunk")).applyInArrow(send, exchange.ASKED)
    earlier = phrases.groupBy("bucket").applyInArrow(compare, exchange.ANSWERS)
    both = known.withColumn("second", F.lit(False)).union(earlier.withColumn("second", F.lit(True)))
    return groups.cogroup(both.groupBy("chunk")).applyInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
