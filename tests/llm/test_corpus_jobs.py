"""Corpus operations against plain Python on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakediff.llm import count_filter, exchange, fingerprints, language_model, lines, near_duplicates, packing, pieces, queries, repeats, secrets, topk, toxicity

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeé") for _ in range(RNG.randrange(1, 7))) for _ in range(60)]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _texts() -> list[tuple]:
    passages = [" ".join(RNG.choice(WORDS) for _ in range(40)) for _ in range(5)]
    rows: list[tuple] = []
    for i in range(90):
        if RNG.random() < 0.3 and rows:
            words = RNG.choice(rows)[1].split(" ")
            for _ in range(RNG.randrange(3)):
                words[RNG.randrange(len(words))] = RNG.choice(WORDS)
        else:
            words = [RNG.choice(WORDS) for _ in range(RNG.randrange(60))] + ([RNG.choice(passages)] if RNG.random() < 0.4 else [])
        rows.append((i * 3, " ".join(words)))
    return rows + [(1000, None), (1001, ""), (1002, "  \n"), (1003, "a" * 300), (1004, "a" * 200), (1005, "one TWO"), (1006, "One two")]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with a column whose name the operations use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, chunk string").repartition(3)


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 8000)


def _words(text):
    return [x for x in re.split(r"[ \t-\r]+", (text or "").lower()) if x]


def test_repeats_are_removed_to_the_byte(docs):
    seen, want = set(), {}
    for i, t in sorted(ROWS):
        data, own = (t or "").encode(), set()
        gone = [False] * len(data)
        for s in range(len(data) - 49):
            own.add(data[s:s + 50])
            if data[s:s + 50] in seen:
                gone[s:s + 50] = [True] * 50
        seen |= own
        want[i] = (bytes(c for c, g in zip(data, gone) if not g), sum(gone))
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in repeats.drop_repeats(docs).collect()} == want
    assert repeats.drop_repeats(docs.where("false")).count() == 0


@pytest.mark.parametrize("block", [1_000_000, 150])
def test_near_duplicate_groups_are_complete(docs, block):
    sets = {i: frozenset(tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))) if (w := _words(t)) else frozenset() for i, t in ROWS}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, 4, 85, block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_no_group_holds_more_than_two_blocks(spark):
    """Of 400 sets that their leader doesn't reach, each meets each other one."""
    members = spark.range(400).select(F.lit(-1).cast("long").alias("leader"), F.col("id").alias("name"), F.lit(8).alias("blocks"), F.pmod(F.xxhash64("id"), F.lit(8)).cast("int").alias("block"))
    sized = members.select("name", F.lit(10).cast("long").alias("n"))
    groups = {}
    for r in near_duplicates._pairs_of_blocks(members, members.select("leader", "name"), sized, 500).collect():
        groups.setdefault((r.block, r.part), []).append((r.name, r.asks))
    largest = max(Counter(r.block for r in members.collect()).values())
    assert max(map(len, groups.values())) <= 2 * largest < 200
    assert len({(a, b) for g in groups.values() for a, asks in g if asks for b, _ in g}) == 400 * 400


def test_count_filter_never_forgets():
    rng = np.random.default_rng(3)
    keys, counts = np.unique(rng.integers(0, 1 << 62, 20_000).astype(np.uint64)), rng.zipf(1.7, 20_000).clip(1, 10**6)
    stored = count_filter.build(keys, counts[:len(keys)])
    true = np.searchsorted(count_filter.LEVELS, counts[:len(keys)], "right")
    found = count_filter.levels(stored, keys)
    assert (found >= true).all() and (found > true).mean() < 0.02
    assert (count_filter.levels(stored, rng.integers(1 << 62, 1 << 63, 20_000).astype(np.uint64)) > 0).mean() < 0.02
    assert count_filter.levels(count_filter.build(keys[:0], counts[:0]), keys).max() == 0


def test_language_scores(docs):
    """By filters for several ranges of pairs, sent to all workers or kept in place."""
    learned = {i: t for i, t in ROWS if i % 10}
    count = Counter(w for t in learned.values() for w in [*_words(t), None])
    n, v = sum(count.values()), len(count)
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 10 != 0).collect()}
    assert got == {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 10 != 0, broadcast_bytes=0).collect()}
    for i, t in ROWS:
        assert got[i].base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in [*_words(t), None]))
    before = lambda t: list(zip([None, *_words(t)], [*_words(t), None]))
    pair = Counter(p for t in learned.values() for p in before(t))
    level = lambda c: count_filter.COUNTS[np.searchsorted(count_filter.LEVELS, c, "right")]
    score = lambda a, b: math.log10((min(level(pair[a, b]), count[a]) + 20 * (count[b] + 0.1) / (n + 0.1 * (v + 1))) / (count[a] + 20))
    exact = [got[i].score == pytest.approx(sum(score(a, b) for a, b in before(t))) for i, t in ROWS]
    assert sum(exact) > 0.6 * len(exact)  # the filter puts one pair in eighty a level too high
    for i, t in ROWS:
        assert sum(score(a, b) for a, b in before(t)) - 1e-6 <= got[i].score <= sum(score(a, b) for a, b in before(t)) + 0.06 * len(before(t)) + 1.5
    held = [r for r in got.values() if not r.learned]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_documents(docs.where("false"), F.lit(True)).count() == 0


def test_lines_one_edit_apart_go(spark):
    rows = [(1, "a line of some length here\nshort"), (2, "a line of some lenght here\na line of some length herz"), (3, "a line of same length here\nshort\nshorT\n\n"), (4, "a line of some length her"), (5, None), (None, "short")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {None: "short", 1: "a line of some length here", 2: "a line of some lenght here", 3: "\n", 4: "", 5: None}


def test_nearest_vectors(spark):
    rows = [(i, [RNG.choice([0.0, RNG.gauss(0, 0.2)]) for _ in range(6)]) for i in range(300)] + [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (1101, [0.5, 0.5])]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = [(q, k + 1, i, -s) for q in whole if q % 100 == 0 for k, (s, i) in enumerate(sorted((-sum(x * y for x, y in zip(whole[q], whole[i])), i) for i in whole if i != q)[:10])]
    found = topk.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, block_rows=64)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_only_uncopied_secrets_are_masked(spark):
    live, copied = "q7Zk29xLm4Tp81Vd", "a1b2c3d4e5f6a7b8"  # made up for the test
    rows = [(1, f"x password={live} y", "A"), (2, f"token: '{copied}'", "A"), (3, f"token: '{copied}'", "B"), (4, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in secrets.redact_secrets(frame, F.col("source")).collect()} == {1: "x password=[SECRET] y", 2: rows[1][1], 3: rows[2][1], 4: None}


def test_only_values_of_many_owners_count_as_examples(spark):
    """All credentials are made up for the test."""
    shared, busy, plain, example = "q7Zk29xLm4Tp81Vd", "r8Yk29xLm4Tp81Ve", "sesame", "a1b2c3d4e5f6a7b8"
    rows = [(i, f"page {i} token={example}", f"s{i}") for i in range(10)] + [(10, f"x token={shared}", "s0"), (11, f"y token={shared}", "s1"), (12, f"password: {plain}", "s2")]
    rows += [(i, f"page {i} token={busy}", "s3") for i in range(20, 45)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    live = {r.doc_id for r in secrets.secret_spans(frame, F.col("source")).where(F.size("live") > 0).collect()}
    assert live == {10, 11, *range(20, 45)}
    want = {i: t if example in t else t.replace(shared, "[SECRET]").replace(busy, "[SECRET]").replace(plain, "[SECRET]") for i, t, _ in rows}
    assert {r.doc_id: r.text for r in secrets.redact_secrets(frame, F.col("source")).collect()} == want


def test_examples_need_few_of_many_owners(spark):
    """A value that 100 of 300 owners hold is an example, one that two hold isn't. Both are made up for the test."""
    copied, shared = "a1b2c3d4e5f6a7b8", "q7Zk29xLm4Tp81Vd"
    rows = [(i, f"page {i} token={copied if i < 100 else shared if i < 102 else 'none'}", f"s{i}") for i in range(300)]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source"))
    assert {r.doc_id for r in found.where(F.size("live") > 0).collect()} == {100, 101}


def test_toxicity_learns_disguised_words(spark):
    rows = [(i, " ".join(RNG.choices(WORDS, k=30) + (["grobnik"] * 2 if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(frame, frame.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(1, "ab cd gr0bnik gr0bnik"), (2, "ab cd"), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.weigh(texts, lexicon).collect()}
    assert score[1] > 0.7 > 0.3 > score[2] and [r.doc_id for r in toxicity.drop_toxic(texts, lexicon).collect()] == [2, 3]
    assert toxicity.learn_lexicon(frame, frame.select("doc_id", "toxic").where("false")).entries == {}


def test_fingerprints_follow_edits(docs):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(i for i, _ in ROWS)
    texts = {i: t or "" for i, t in ROWS}
    for a, b in zip(order, order[1:] + order[:1]):
        half = len(texts[a]) // 2
        assert got[a].edited == texts[a][:len(texts[a]) - half] + texts[b][:half]
    assert got[1005].near_next == 1.0


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_pieces_equal_the_library_and_packing_loses_nothing(spark, docs):
    import sentencepiece
    from tokenizers import Tokenizer

    odd = ["it's 'sure ''s we'll'd", "ΑΣ İ ſ", "日本 ▁▁ x", "<0x41></s>", " a  b\n\tc", "a" * 500, " " * 70]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 5000)), "doc_id long, text string"))
    texts = {**dict(ROWS), **dict(enumerate(odd, 5000))}
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in pieces.encode_documents(frame, model).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.decoded) == (" ".join(map(str, ids)), library.decode(ids))
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    packed = packing.pack_documents(frame, f"{TOKENIZERS}/word_bpe_49k.json", capacity=128).collect()
    found, used = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in texts.items():
        assert found[i] == b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
    for spans in used.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:])) and sum(n for _, n in spans) <= 128
    assert sum(sum(n for _, n in s) < 128 for s in used.values()) <= frame.rdd.getNumPartitions()


def test_every_row_keeps_its_credentials(spark, tmp_path):
    """Also rows without an id and copies that two sources hold. All credentials are made up for the test."""
    text = "é token = 'abc123xyz789' AKIA" + "A1" * 10 + " " + "0a" * 13 + " password=short"
    rows = [(None, text, "a"), (1, text, "a"), (1, text, "b"), (2, None, "a"), (3, "no key here", None), (4, "", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.credential_spans(spark, str(tmp_path)).collect()
    spans = [("assign", 2, 23), ("access", 25, 49), ("hex", 50, 76)]  # the password is too short to count
    assert [text[a:b] for _, a, b in spans] == ["token = 'abc123xyz789", "AKIA" + "A1" * 10, "0a" * 13]
    digest = lambda spans: hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
    full, empty = (1, 1, 1, digest(spans)), (0, 0, 0, digest([]))
    want = [(None, *full), (1, *full), (1, *full), (2, *empty), (3, *empty), (4, *empty)]
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found) == Counter(want)
