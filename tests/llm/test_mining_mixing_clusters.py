"""Phrase mining, source mixing and clustering against plain Python on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakediff.llm import centroids, collocations, exchange, mixing

RNG = random.Random(11)
WORDS = ["of", "the", "New", "york", "éa", "ß", "x"] + ["".join(RNG.choice("abcé") for _ in range(3)) for _ in range(40)]


def _documents() -> list[tuple]:
    rows = []
    for i in range(160):
        text = ""
        for _ in range(RNG.randrange(80)):
            text += RNG.choice(["New York", "of the", "of the new york", RNG.choice(WORDS[:7]), RNG.choice(WORDS)]) + RNG.choice([" "] * 12 + ["  ", "\t", ". ", "\n", ",", " !? "])
        rows.append((i, text, RNG.choice(["en", "en", "en", "fr", None]), RNG.choice(["a", "a", "a", "b", "c", None])))
    odd = [(None, "of the new york", "en", "a"), (None, None, None, None), (7, "", "en", "Z"), (900, " \t\n", "xx", "é"), (901, "x " * 3000, "fr", "b")]
    return rows + rows[:3] + odd


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with columns whose names the operations use themselves."""
    return spark.createDataFrame([(*r, 1, "y") for r in ROWS], "doc_id long, text string, lang string, source string, size int, rank string").repartition(3)


def _phrases(least: int, longest: int, best: int, covered: int = 100) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in ROWS:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        n, rows = sizes[lang], []
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            within = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(100 * b >= covered * a and within(q) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return found


@pytest.mark.parametrize("least, best, covered, dense", [(4, 2000, 100, 1 << 22), (2, 30, 90, 4)])
def test_phrases_match_a_plain_count(docs, monkeypatch, least, best, covered, dense):
    """Also with small blocks, several buckets and tiles counted by coordinates."""
    for module, name, value in ((collocations, "BLOCK_BYTES", 3000), (exchange, "BUCKET_BYTES", 400), (collocations, "DENSE_CELLS", dense)):
        monkeypatch.setattr(module, name, value)
    found = collocations.find_collocations(docs, least=least, longest=5, best=best, covered=covered)
    assert sorted(map(tuple, found.collect())) == sorted(_phrases(least, 5, best, covered))


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 9 * 10**12, 10**14 - 1, 9 * 10**12 + 1, 9 * 10**12 + 3
    row = spark.createDataFrame([(a, n, [l, l], [r, r])], "a long, n long, heads array<long>, tails array<long>").select(collocations.lowest_cut().alias("c")).first().c
    assert (row.score, row.cut, row.l, row.r) == (1000 * a * n // (l * r), 0, l, r)


def test_no_phrases_without_frequent_words(docs):
    assert collocations.find_collocations(docs.where("false")).count() == 0
    assert collocations.find_collocations(docs, least=10**6).count() == 0


def _targets(sizes: dict, weights: list, share: float, passes: float) -> dict:
    """Shares handed out again and again until no source has too much."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(passes * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full)
        target = {s: passes * sizes[s] if s in full else left * weight[s] / open_ for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > passes * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(docs):
    mix = lambda d: mixing.mix_sources(d, [3, 1, 2]).collect()
    found = mix(docs)
    assert len(found) == len(ROWS)
    sizes = Counter({s: 0 for *_, s in ROWS})
    for _, text, _, source in ROWS:
        sizes[source] += len(re.findall(r"[^ \t-\r]+", text or ""))
    want = _targets(sizes, [3, 1, 2], 1.5, 2)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], abs_tol=1e-6)
        assert 0 <= r.part <= r.size and r.copies * r.size + r.part <= 2 * r.size
        taken[r.source] += r.copies * r.size + r.part
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(repr, mix(docs.repartition(7)))) == sorted(map(repr, found))


def test_better_documents_are_sampled_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("one two three").alias("text"), (F.col("id") % 2).alias("good"))
    found = mixing.mix_sources(docs, [1], share=0.3, quality=F.when(F.col("good") == 1, 4.0).otherwise(1.0))
    taken = Counter(r.doc_id % 2 for r in found.where("part > 0").collect())
    assert taken[1] + taken[0] == 1200 and taken[1] > 2.5 * taken[0]
    assert mixing.mix_sources(docs.drop("good").where("false"), [1]).count() == 0


def test_clusters_match_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 11)
    middle = [[RNG.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + RNG.gauss(0, 0.2) for x in RNG.choice(middle)]) for i in range(120)]
    rows += rows[:2] + [(3, [0.5] * 4), (500, None), (501, [0.1, None, 0.1, 0.1]), (502, [0.1] * 3), (503, [float("nan")] * 4), (504, [float("inf")] * 4), (None, [0.25] * 4)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    own = sorted(kept, key=lambda x: (x[0] is None, hashlib.sha256(f"3:{x[0]}".encode()).hexdigest(), x[1]))
    centers = [v for _, v in own[:6]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(5):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if groups[k] else c for k, c in enumerate(centers)]
    inertia = Counter()
    for _, v in kept:
        inertia[nearest(v)[1]] += nearest(v)[0]
    want = [(i, nearest(v)[1], nearest(v)[0], inertia[nearest(v)[1]], sum(inertia.values()), centers[nearest(v)[1]]) for i, v in kept]
    found = centroids.cluster_vectors(vectors, clusters=6, rounds=5, dims=4)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert centroids.cluster_vectors(vectors.where("vec_id = 5"), dims=4).count() == 1
    assert centroids.cluster_vectors(vectors.where("false"), dims=4).count() == 0
