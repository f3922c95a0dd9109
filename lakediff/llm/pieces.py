"""Encoding and decoding with a SentencePiece vocabulary of merged pairs.

The vocabulary says which neighbouring symbols join and in which order. All
words of a batch are merged together: each round finds the best pair of every
word in one flat symbol array, joins it wherever it stands, and drops the
symbols that went away, until no word has a pair left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakediff.llm.spans import SpanHashes, mixed, slabs, text_bytes
from lakediff.llm.wordcache import WordCache

_MARK = "▁"  # stands for a space in the vocabulary
_NONE = np.int64(1 << 40)


class PieceVocabulary:
    """The tables for merging, from a SentencePiece model file.

    For models of the pair-merging kind that fall back to bytes, put a space
    before the text and change it in no other way.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = len(model)
        self.end_id = model.eos_id()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(n)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        as_byte = dict(zip(self.byte_ids.tolist(), range(256)))
        normal = {model.id_to_piece(i): i for i in range(n) if not special[i] and i not in as_byte}
        surface = [b"" if special[i] else bytes([as_byte[i]]) if i in as_byte else model.id_to_piece(i).replace(_MARK, " ").encode()
                   for i in range(n)]
        self.unknown = [i for i in range(n) if model.is_unknown(i)]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_at = np.concatenate([[0], np.cumsum([len(x) for x in surface])])
        self.chars = {p.replace(_MARK, " "): i for p, i in normal.items() if len(p) == 1}

        # Characters outside the vocabulary get ids beyond it; nothing joins them.
        score = {p: model.get_score(i) for p, i in normal.items()}
        rank = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = {(normal[p[:k]], normal[p[k:]]): (rank[score[p]], i) for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rank = np.array([r for r, _ in pairs.values()], np.int64)[order]
        self.joined = np.array([i for _, i in pairs.values()], np.int64)[order]
        # A joined pair may be joined everywhere at once if its result takes part in later pairs only.
        later = np.full(n, _NONE)
        same = {r: 0 for r in rank.values()}
        for p in normal:
            same[rank[score[p]]] += 1
        for (a, b), (r, _) in pairs.items():
            later[a], later[b] = min(later[a], r), min(later[b], r)
        self.at_once = np.zeros(n, bool)
        for p, i in normal.items():
            self.at_once[i] = same[rank[score[p]]] == 1 and later[i] > rank[score[p]]
        # Bytes that stand next to each other in no piece: words end between them.
        self.adjacent = np.zeros((256, 256), bool)
        for p in normal:
            b = np.frombuffer(p.replace(_MARK, " ").encode(), np.uint8)
            self.adjacent[b[:-1], b[1:]] = True
        self.adjacent[:, 0x80:0xC0] = True  # inside a character

    def pairs_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the joined id of each pair; a rank of ``_NONE`` means that it doesn't join."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.rank[at], _NONE), self.joined[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joins symbols of the same word (words are numbered in order) until no pair is left."""
        done_symbols, done_words = [], []
        rank = np.full(len(symbols), _NONE)
        joined = np.zeros(len(symbols), np.int64)
        rank[:-1], joined[:-1] = self.pairs_of(symbols[:-1], symbols[1:])
        rank[:-1][word[:-1] != word[1:]] = _NONE
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            active = best < _NONE
            if not active.all():
                keep = np.repeat(active, size)
                done_symbols.append(symbols[~keep])
                done_words.append(word[~keep])
                symbols, word, rank, joined = symbols[keep], word[keep], rank[keep], joined[keep]
                best, size = best[active], size[active]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            # Where a pair can't be joined everywhere at once, only the word's leftmost is.
            leftmost = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            hit = hit[leftmost | self.at_once[joined[hit]]]
            # Of pairs that overlap, every second one stays.
            run = np.flatnonzero(np.concatenate([[True], hit[1:] != hit[:-1] + 1]))
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2 == 0]
            symbols[hit] = joined[hit]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            at = np.cumsum(stay)[hit] - 1
            symbols, word, rank, joined = symbols[stay], word[stay], rank[stay], joined[stay]
            for i in (at, at[at > 0] - 1):
                i = i[i + 1 < len(symbols)]
                r, j = self.pairs_of(symbols[i], symbols[i + 1])
                rank[i], joined[i] = np.where(word[i] == word[i + 1], r, _NONE), j
            if len(symbols):
                rank[-1] = _NONE
        if not done_symbols:
            return symbols, word
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, one after the other, and how many each has."""
        texts = [w.decode() for w in words]
        text = "".join(texts)
        odd: dict[str, int] = {}
        base = len(self.surface_at)
        symbols = np.array([self.chars[c] if c in self.chars else base + odd.setdefault(c, len(odd)) for c in text], np.int64)
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
        if odd:  # a character outside the vocabulary becomes its bytes
            size = np.ones(len(symbols), np.int64)
            other = list(odd)
            at = np.flatnonzero(symbols >= base)
            own = [self.byte_ids[np.frombuffer(other[i - base].encode(), np.uint8)] for i in symbols[at].tolist()]
            size[at] = [len(x) for x in own]
            new = np.repeat(symbols, size)
            new[np.repeat(symbols >= base, size)] = np.concatenate(own) if own else []
            symbols, word = new, np.repeat(word, size)
        return symbols.astype(np.int32), np.bincount(word, minlength=len(words))


class PieceCodec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = PieceVocabulary(path)
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and where those of each text start."""
        v = self.vocabulary
        empty = pc.equal(pc.fill_null(texts, ""), "").to_numpy(zero_copy_only=False)
        texts = pc.replace_substring(pc.fill_null(texts, ""), _MARK, " ")
        data, at = text_bytes(pc.if_else(pa.array(empty), "", pc.binary_join_element_wise(" ", texts, "")))
        start = np.ones(len(data), bool)
        start[1:] = ~v.adjacent[data[:-1], data[1:]]
        start[at[:-1][~empty]] = True
        first = np.flatnonzero(start)
        last = np.append(first[1:], len(data))
        whole = data.tobytes()
        ids, count = self._cache.encode(mixed(SpanHashes(data).of(first, last)),
                                        lambda w: v.encode_words([whole[a:b] for a, b in zip(first[w].tolist(), last[w].tolist())]))
        word = np.searchsorted(first, at)
        to = np.concatenate([[0], np.cumsum(count)])[word]
        return np.insert(ids, to[1:], v.end_id), to + np.arange(len(to))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        v = self.vocabulary
        length = (v.surface_at[1:] - v.surface_at[:-1])[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        text = v.surface[np.arange(total[-1]) + np.repeat(v.surface_at[ids] - total[:-1], length)].tobytes()
        own = [text[a:b] for a, b in zip(total[at[:-1]].tolist(), total[at[1:]].tolist())]
        return [(x[1:] if x[:1] == b" " else x).decode("utf-8", "replace") for x in own]


_codecs: dict[str, PieceCodec] = {}


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encodes and decodes the texts of ``docs`` (doc_id, text).

    Returns for each row its ``doc_id``, ``ids`` (with the end id only, as
    decimal numbers joined by one space) and ``decoded``, the text of these ids. A
    NULL or empty text has the end id alone. Repeated rows stay; an empty table
    gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(model) or _codecs.setdefault(model, PieceCodec(model))
        names = np.array([str(i) for i in range(len(codec.vocabulary.surface_at))], object)
        for batch in batches:
            for first, last in slabs(text_bytes(batch.column(1))[1]):
                part = batch.slice(first, last - first)
                ids, at = codec.encode(part.column(1))
                text = names[ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([" ".join(text[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string()),
                                                  pa.array(np.diff(at)), pa.array(codec.decode(ids, at), pa.string())], ["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids string, n_tokens long, decoded string")
