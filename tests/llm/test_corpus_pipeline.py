"""Line dedup against plain Python, and the whole pipeline on a small folder. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakediff.llm import lines, near_duplicates

RNG = random.Random(3)


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) < 2
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lines_of_any_length_match_a_plain_search(spark):
    """Lines that repeat or near-repeat any earlier line go, also where that one goes itself."""
    base = ["Page 1 of 12", "x", "ab", "é", "a longer line with several words in it", "aaaa"]
    rows = []
    for i in range(60):
        text = []
        for _ in range(RNG.randrange(6)):
            line = list(RNG.choice(base)) if RNG.random() < 0.7 else [RNG.choice("abcdefgh ") for _ in range(RNG.randrange(1, 30))]
            for _ in range(RNG.randrange(3)):
                at = RNG.randrange(len(line) + 1)
                line[at:at + RNG.randrange(2)] = [RNG.choice("ab1é")] * RNG.randrange(2)
            text.append("".join(line))
        rows.append((i, "\n".join(text)))
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            bare = line.strip(" \t\r")
            if not bare or not any(_near(bare, other) for other in seen):
                kept.append(line)
            if bare:
                seen.append(bare)
        want[i] = "\n".join(kept)
    docs = spark.createDataFrame([(i, t, 5, 7) for i, t in rows], "doc_id long, text string, n_lines int, N_removed int")
    found = lines.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == want
    kept = lines.drop_repeated_documents_and_lines(docs)
    assert kept.columns == docs.columns and {r.n_lines for r in kept.collect()} == {5}
    assert {r.doc_id for r in kept.collect()} == {i for i, t in rows if want[i].strip() or not t.strip()}


def test_near_duplicates_go_by_row(spark):
    words = lambda n: " ".join(f"w{RNG.randrange(10**6)}" for _ in range(n))
    a, b, c = words(80), words(80), words(80)
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, c), (None, "alone here"), (None, "alone here"), (9, ""), (10, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leader", F.lit(1))
    found = near_duplicates.keep_one_of_each(docs)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted([(1, a), (2, b), (3, c), (None, "alone here"), (9, ""), (10, ""), (None, None)], key=repr)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")
def test_pipeline_packs_what_is_left(spark, tmp_path):
    words = lambda n: " ".join("".join(RNG.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    a, b, bad = words(60), words(60), "vile"
    rows = [(i, words(30) + (f" {bad} {bad}" if i % 3 == 0 else "")) for i in range(60)]
    rows += [(100, a), (101, a), (None, b), (None, b), (102, "words kept\n" + b), (102, "another text of this id"), (103, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    tokens = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        tokens[r.doc_id] += r.length
    assert 101 not in tokens and not any(i in tokens for i in range(0, 60, 3))
    assert {100, 102, 103, None} | {i for i in range(60) if i % 3} == set(tokens)
    assert tokens[103] == 1 and min(n for i, n in tokens.items() if i != 103) > 1
