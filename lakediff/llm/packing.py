"""Packing tokenised documents into training sequences of one length.

Harmonic packing: with capacity C, a rest of a document with between C/(k+1)
and C/k tokens belongs to class k, and a sequence of class k takes exactly k
such rests. Classes need no look at other sequences, so every worker packs its
own partition alone, without a shuffle. The room that the k rests leave is
filled by the start of the next document, which is why almost nothing is
padded and why a document is cut about once for each sequence that it meets.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakediff.llm.spans import SpanHashes, mixed
from lakediff.llm.wordcache import WordCache

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

#: Texts with characters from here on, with the dotted capital I (two characters
#: in lower case) or with what may be a special token are left to the tokenizer.
_PLAIN_END = 0x180
_NOT_PLAIN = re.compile("[^\\x00-\\u012f\\u0131-\\u017f]|<\\|")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_KINDS = np.array([_SPACE if i in (*range(9, 14), 0x20, 0x85, 0xA0) else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(i))[0], _OTHER)
                   for i in range(_PLAIN_END)], np.uint8)
#: The letter that the vocabulary has for each byte: its own, or one past the others.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
#: Endings that the tokenizer takes together with the apostrophe before them.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordTokenizer:
    """Encodes texts as the ``tokenizers`` library does with a vocabulary of
    lower-case words, but encodes each different word once."""

    def __init__(self, path: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._cache = WordCache()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = [bool(_NOT_PLAIN.search(x)) for x in texts]
        plain = ["" if o else x for x, o in zip(texts, odd)]
        ids, at = self._plain(plain)
        return [np.array(self._library.encode(x, add_special_tokens=False).ids, np.int32) if o else ids[at[i]:at[i + 1]]
                for i, (x, o) in enumerate(zip(texts, odd))]

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text start."""
        joined = "\n".join(texts).lower() + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint16)
        kind = _KINDS[codes]
        start = kind != _SPACE
        start[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
        for i in np.flatnonzero(start[:-1] & (codes[:-1] == ord("'")) & (kind[1:] == _LETTER)):
            for ending in _ENDINGS:
                if joined.startswith(ending, i + 1):
                    start[i + 1] = False
                    start[i + 1 + len(ending)] |= kind[i + 1 + len(ending)] == _LETTER
                    break
        first = np.flatnonzero(start)
        last = np.flatnonzero((kind[:-1] != _SPACE) & ((kind[1:] == _SPACE) | start[1:])) + 1

        def new(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids: list[int] = []
            length = np.zeros(len(words), np.int64)
            merge = self._library.model.tokenize
            for i, (a, b) in enumerate(zip(first[words].tolist(), last[words].tolist())):
                found = merge(joined[a:b].encode().decode("latin-1").translate(_LETTERS))
                length[i] = len(found)
                ids += [x.id for x in found]
            return np.array(ids, np.int32), length

        ids, count = self._cache.encode(mixed(SpanHashes(codes).of(first, last)), new)
        size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        word = np.searchsorted(first, np.concatenate([[0], np.cumsum(size)]))
        return ids, np.concatenate([[0], np.cumsum(count)])[word]


class HarmonicPacker:
    """Packs the documents of one worker; ``full`` has the rows of closed sequences."""

    def __init__(self, capacity: int, classes: int, worker: int):
        self.capacity, self.classes = capacity, classes
        self._next = worker << 36
        self._open: dict[int, list] = {}
        self._waiting: list = []
        self._room = 0
        self.full: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        n, at = len(ids), 0
        if self._waiting:
            at = min(self._room, n)
            self._waiting.append((doc_id, 0, ids[:at], n))
            self._room -= at
            if not self._room:
                self._close(self._waiting)
                self._waiting = []
        while n - at >= self.capacity:
            self._close([(doc_id, at, ids[at:at + self.capacity], n)])
            at += self.capacity
        if at < n:
            k = min(self.capacity // (n - at), self.classes)
            own = self._open.setdefault(k, [])
            own.append((doc_id, at, ids[at:], n))
            if len(own) == k:
                del self._open[k]
                self._room = self.capacity - sum(len(x[2]) for x in own)
                if self._room:
                    self._waiting = own
                else:
                    self._close(own)

    def finish(self) -> None:
        """Joins what incomplete sequences hold; only the very last is not full."""
        own, room = [], self.capacity
        for doc_id, start, ids, n in [x for one in (self._waiting, *self._open.values()) for x in one]:
            while len(ids):
                own.append((doc_id, start, ids[:room], n))
                start, ids, room = start + len(own[-1][2]), ids[room:], room - len(own[-1][2])
                if not room:
                    self._close(own)
                    own, room = [], self.capacity
        if own:
            self._close(own)
        self._open, self._waiting = {}, []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.full.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), n, self._next, offset))
            offset += len(ids)
        self._next += 1

    def rows(self) -> pa.RecordBatch:
        rows, self.full = self.full, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)


_tokenizers: dict[str, WordTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, classes: int = 64,
                   batch_chars: int = 2_000_000) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids in the ``tokenizer`` file and then
    ``end_id``; a NULL or empty text has the end alone. Returns a row for each
    piece: ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and the
    piece's ``offset`` there. Each token lies in exactly one piece; sequences
    have no gaps, and in each partition all but one are full. Repeated rows are
    packed once each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, WordTokenizer(tokenizer))
        packer = HarmonicPacker(capacity, classes, TaskContext.get().partitionId())
        end = np.array([end_id], np.int32)
        for batch in batches:
            first = 0
            sizes = np.cumsum([len(x or "") for x in batch.column(1).to_pylist()])
            while first < batch.num_rows:
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + batch_chars, "right")))
                part = batch.slice(first, last - first)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode([x or "" for x in part.column(1).to_pylist()])):
                    packer.add(doc_id, np.concatenate([ids, end]))
                first = last
                yield packer.rows()
        packer.finish()
        yield packer.rows()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
