"""Scoring texts for toxicity with a weighted lexicon.

The lexicon holds beginnings of words and whole words that labelled toxic
documents use far more often than clean ones, each with its log-odds as weight,
and phrases in which such a word is harmless. Texts are folded first, so that
look-alike letters and digits in place of letters don't hide a word, and one
Aho-Corasick pass finds all entries. A logistic curve over the weight found,
for the text's length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = str.maketrans("авекмнорстухіјѕαεικνορτυχ", "abekmhopctyxijsaeikvoptux")
#: Digits and signs that stand for a letter beside other letters.
_DIGITS = dict(zip("013457@$", "oieastas"))
_AS_LETTER = re.compile(r"(?<![0-9@$])[013457@$](?=[^\W\d_])|(?<=[^\W\d_])[013457@$](?![0-9@$])")
_BETWEEN = re.compile(r"[\W\d_]+")
_SHORTEST, _LONGEST = 3, 8


def folded(text: str) -> str:
    """The words of a text in lower case, with disguises undone and one space around each."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_LOOKALIKES)
    return f" {_BETWEEN.sub(' ', _AS_LETTER.sub(lambda m: _DIGITS[m[0]], text))} "


@dataclass
class Lexicon:
    """Entries with their weights, harmless phrases, and the curve from weight to score."""

    entries: dict[str, float] = field(default_factory=dict)
    harmless: list[str] = field(default_factory=list)
    curve: tuple[float, ...] = (-10.0, 0.0, 0.0, 0.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.harmless:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found

    def hits(self, automaton, text: str) -> list[tuple[int, float]]:
        """Where entries begin in a folded text, with their weights, without those in harmless phrases."""
        if not len(automaton):
            return []
        found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(text)]
        safe = [(start, end) for start, end, weight in found if weight is None]
        return [(start, weight) for start, end, weight in found if weight is not None and not any(a <= start and end <= b for a, b in safe)]

    @staticmethod
    def features(weight: float, words: int) -> list[float]:
        """What the curve sees: the weight, the weight for the text's length, and the length."""
        return [1.0, math.log1p(weight), math.log1p(100 * weight / (words + 50)), math.log1p(words) / 5]

    def score(self, weight: float, words: int) -> float:
        x = sum(a * b for a, b in zip(self.curve, self.features(weight, words)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))


def _entries(text: str) -> set[str]:
    found = set()
    for word in set(text.split()):
        found.add(f" {word} ")
        found.update(f" {word[:k]}" for k in range(_SHORTEST, min(len(word), _LONGEST) + 1))
    return found


def _phrases(text: str, starts: list[int]) -> set[str]:
    """The words at ``starts`` with the word before and the one after."""
    found = set()
    for at in starts:
        end = text.find(" ", at + 1)
        after = text.find(" ", end + 1)
        before = text.rfind(" ", 0, at)
        if after > 0:
            found.add(text[at:after + 1])
        if before >= 0:
            found.add(text[before:end + 1])
    return found


def _counted(rows: DataFrame, terms, least: int) -> DataFrame:
    """How many toxic and clean texts of ``rows`` (text, toxic) have each of their ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = Counter((term, toxic) for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()) for term in terms(folded(text or "")))
                yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n if y else 0 for (_, y), n in found.items()], pa.int64()),
                                                  pa.array([0 if y else n for (_, y), n in found.items()], pa.int64())], ["term", "toxic", "clean"])

    found = rows.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= least)


def _fitted_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, least_texts: int = 4, least_weight: float = 3.5) -> Lexicon:
    """Learns a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    About ``most_rows`` labelled rows, chosen by a hash of their id, are used: two
    thirds for the entries, the rest for the curve. An entry stands in at least
    ``least_texts`` of them and weighs at least ``least_weight``; all such entries count.
    So the lexicon doesn't grow with the corpus. Without labels of both kinds,
    the lexicon is empty and every score is close to 0.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", (F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(3)) == 0).alias("held"))
    known = rows.where("not held")
    size = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not size.get(0) or not size.get(1):
        return Lexicon()
    weight = F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("clean") + 0.5) / (size[0] + 1))
    best = _counted(known, _entries, least_texts).select("term", weight.alias("weight")).where(F.col("weight") >= least_weight)
    entries: dict[str, float] = {}
    for r in sorted(best.collect(), key=lambda r: (len(r.term), r.term)):
        if not any(r.term[:k] in entries for k in range(_SHORTEST + 1, len(r.term))):  # a word counts once
            entries[r.term] = r.weight
    found = Lexicon(entries)
    automaton = found.automaton()
    harmless = _counted(known, lambda text: _phrases(text, [at for at, _ in found.hits(automaton, text)]), 5).where(weight < 0)
    found.harmless = [r.term for r in harmless.orderBy("term").collect()]
    curve = weigh(rows.where("held").withColumn("doc_id", F.col("toxic").cast("long")), found).select("doc_id", "weight", "words").collect()
    y = np.array([r.doc_id for r in curve], float)
    if 0 < y.sum() < len(y):
        found.curve = _fitted_curve(np.array([found.features(r.weight, r.words) for r in curve]), y)
    return found


def weigh(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The lexicon's matches in the texts of ``docs`` (doc_id, text): ``weight``, ``matches``,
    ``words`` and ``score`` (0 to 1) for each row. NULL counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            weight, matches, words = [], [], []
            for text in batch.column(1):
                text = folded(text.as_py() or "")
                hits = lexicon.hits(automaton, text)
                weight.append(sum(w for _, w in hits))
                matches.append(len(hits))
                words.append(max(text.count(" ") - 1, 0))
            score = [lexicon.score(w, n) for w, n in zip(weight, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weight, pa.float64()), pa.array(matches, pa.int64()), pa.array(words, pa.int64()), pa.array(score, pa.float64())], ["doc_id", "weight", "matches", "words", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, weight double, matches long, words long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, least_score: float = 0.7) -> DataFrame:
    """``docs`` without rows that score ``least_score`` or more; all columns stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = []
            for text in batch.column(at):
                text = folded(text.as_py() or "")
                scores.append(lexicon.score(sum(w for _, w in lexicon.hits(automaton, text)), max(text.count(" ") - 1, 0)))
            yield batch.filter(pa.array([s < least_score for s in scores], pa.bool_()))

    at = docs.columns.index("text")
    return docs.mapInArrow(keep, docs.schema)


def in_training(doc_id: Column) -> Column:
    """Whether a row's label may be learned from; one row in three is held out by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))
