"""Groups of documents whose sets of word shingles are nearly the same.

Two sets with a Jaccard similarity of at least ``s`` share one of their rarest
shingles (the first ``1 - s`` of a set and one more, in an order that is the same
for all). Most documents have enough shingles of their own there and are done as
soon as shingles are counted. For each remaining such shingle the smallest set that has it is the leader of
the others, and every pair that could be alike meets in the group of a leader.
A group is searched by T-occurrence: from a set's inverted lists, the short ones
are merged and counted, the long ones are only probed for what could still reach
the overlap needed. Members linked with the leader need no search of their own,
so large groups of copies take one pass. Links are joined to components.
"""

from __future__ import annotations

import math
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakediff.llm import exchange
from lakediff.llm.spans import mixed, shingle_sets, slabs, text_bytes
from lakediff.session import new_run_dir


def needed_overlap(a, b, percent: int):
    """Least number of common elements of sets of ``a`` and ``b`` elements with
    ``100 * common >= percent * all``."""
    return -(-percent * (a + b) // (100 + percent))


def _sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of texts, one after the other, and where each begins."""
    data, offsets = text_bytes(texts)
    found = [shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size) for a, b in slabs(offsets)]
    return np.concatenate([x for x, _ in found]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in found]))])


def _name_of_set(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each whole set, from a running sum over all of them."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    return mixed(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


class SetIndex:
    """Sets of hashes with inverted lists for search by overlap."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.size)
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._owner = owner[order]
        self._tokens, self._at = np.unique(tokens[order], return_index=True)
        self._at = np.append(self._at, len(order))

    def alike(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets that reach the similarity with ``query``."""
        token = np.searchsorted(self._tokens, query)
        token = token[token < len(self._tokens)]
        token = token[np.isin(self._tokens[token], query, assume_unique=True)]
        start, end = self._at[token], self._at[token + 1]
        order = np.argsort(end - start, kind="stable")
        start, end = start[order], end[order]
        least = int(needed_overlap(len(query), math.ceil(percent * len(query) / 100), percent))
        if len(token) < least:
            return np.zeros(0, np.int64)
        longest = int(end[-1] - start[-1])
        long = min(least - 1, int(least / (math.log2(longest) + 1)), int((end - start > 64).sum())) if longest > 64 else 0
        short = len(token) - long
        size = (end - start)[:short]
        merged = self._owner[np.arange(size.sum()) + np.repeat(start[:short] - (np.cumsum(size) - size), size)]
        common = np.bincount(merged, minlength=len(self.sets))
        found = np.flatnonzero(common >= np.maximum(needed_overlap(self.size, len(query), percent) - long, 1))
        common = common[found]
        for a, b in zip(start[short:], end[short:]):  # binary probes of the long lists
            owners = self._owner[a:b]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            common += owners[place] == found
        return found[common >= needed_overlap(self.size[found], len(query), percent)]


def _search(percent: int):
    """Finds links in a group of sets. The first pass has a leader in each group;
    members that it can't reach are searched for on their own and, if the group has
    more blocks, returned (without ``b``) for those."""

    def search(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        names, first = np.unique(names, return_index=True)
        rows = table.take(pa.array(first))
        sets = [np.frombuffer(x, "<u8") for x in rows["shingles"].to_pylist()]
        index, parent = SetIndex(sets), list(range(len(sets)))
        leader = int(np.searchsorted(names, rows["leader"][0].as_py()))
        asks = np.flatnonzero(rows["asks"].to_numpy())

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        links = []
        led = leader < len(names) and names[leader] == rows["leader"][0].as_py()
        for i in ([leader] if led else []) + [int(i) for i in asks if not led or i != leader]:
            if led and i != leader and root(i) == root(leader):
                continue
            for j in index.alike(sets[i], percent).tolist():
                if root(i) != root(j):
                    parent[root(i)] = root(j)
                    links.append((names[i], names[j]))
        more = [(names[i], None) for i in range(len(names)) if rows["blocks"][0].as_py() > 1 and led and root(i) != root(leader)]
        a, b = zip(*links, *more) if links or more else ((), ())
        return pa.table({"leader": pa.array([rows["leader"][0].as_py()] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return search


def components(links: DataFrame, folder: str) -> DataFrame:
    """The connected components of ``links`` (a, b): each ``a`` with the smallest
    member ``b`` of its component, which itself is not listed.

    Neighbours are hung on the smallest one around, in turn over all links and over
    those to smaller ones, until nothing changes. Every step is kept in ``folder``.
    """
    spark, step, before = links.sparkSession, 0, None
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = small.select("b", "m").union(small.select("a", "m")).toDF("a", "b").where("a != b").distinct()
        edges.write.parquet(f"{folder}/step-{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/step-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        step, before = step + 1, now


def _pairs_of_blocks(members: DataFrame, left: DataFrame, sized: DataFrame, block_shingles: int) -> DataFrame:
    """Lets the members ``left`` (leader, name) over meet all ``members`` (leader, name,
    blocks, block) of their group. They are dealt into parts of about ``block_shingles``
    shingles, and each part meets each block on its own, by (leader, block, part)."""
    parts = left.join(sized, "name").groupBy("leader").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("parts"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    met = members.join(parts, "leader").select("leader", "name", "blocks", "block", every("parts").alias("part"), F.lit(False).alias("asks"))
    own = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    asks = left.join(parts, "leader").join(members.select("leader", "blocks").distinct(), "leader").select("leader", "name", "blocks", every("blocks").alias("block"), own.alias("part"), F.lit(True).alias("asks"))
    return met.union(asks).groupBy("leader", "name", "blocks", "block", "part").agg(F.max("asks").alias("asks"))


def _attached(rows: DataFrame, key: str, found: DataFrame, by: str, parts: int = 64) -> DataFrame:
    """``rows`` with the columns of ``found``, which has one row for each ``key``. Rows are dealt
    into ``parts`` by a hash of ``by``; each part fetches a key once, so no task gets all rows of
    a frequent one."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(parts)))
    fetched = rows.select(key, "part").distinct().join(found, key)
    return rows.join(fetched, [key, "part"], "left").drop("part")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, block_shingles: int = 1_000_000) -> DataFrame:
    """The near-duplicate groups of ``docs`` (doc_id, text).

    Two documents link when ``100 * common >= percent * all`` holds for their distinct
    ``shingle``-word runs (words in lower case; a shorter text is one run as a whole).
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, the document's own included. Documents without words link
    with nothing. Rows without an id are left out; repeated rows stay. Groups with
    more than ``block_shingles`` shingles are searched in blocks.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    size = exchange.text_size(docs)
    buckets, width = max(1, math.ceil(size / exchange.BUCKET_BYTES)), exchange.key_bytes(size)
    chunks = exchange.in_chunks(docs, size).groupBy("chunk")

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_sets(table["text"], shingle)[0], return_counts=True)
        return exchange.sent(table["chunk"][0].as_py(), keys, counts, buckets, width)

    def sign(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "name": pa.array([], pa.int64()), "rare": pa.array([], pa.list_(pa.int64())), "shingles": pa.array([], pa.binary())})
        sets, at = _sets(table["text"], shingle)
        n = np.diff(at)
        keys, place = np.unique(sets, return_inverse=True)
        documents = np.frombuffer(b"".join(exchange.answers(found)), np.uint8)[place]
        order = np.lexsort((sets, documents, np.repeat(np.arange(len(n)), n)))
        prefix = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
        shared = (np.arange(len(sets)) - np.repeat(at[:-1], n) < np.repeat(prefix, n)) & (documents[order] > 1)
        edges = np.concatenate([[0], np.cumsum(shared)])[at]
        rare = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sets[order][shared].view(np.int64)))
        names = _name_of_set(sets, at)
        first = np.zeros(len(n), bool)
        first[np.unique(names, return_index=True)[1]] = True
        whole = [sets[a:b].astype("<u8").tobytes() if keep else None for a, b, keep in zip(at, at[1:], first & (np.diff(edges) > 0))]
        return pa.table({"doc_id": table["doc_id"], "n": n, "name": names, "rare": rare, "shingles": pa.array(whole, pa.binary())})

    kind = "doc_id long, n long, name long, rare array<long>, shingles binary"
    known = exchange.summed(chunks.applyInArrow(ask, exchange.ASKED), lambda total: np.minimum(total, 255).astype(np.uint8))
    chunks.cogroup(known.groupBy("chunk")).applyInArrow(sign, kind).write.parquet(f"{folder}/signed")
    signed = spark.read.schema(kind).parquet(f"{folder}/signed")
    rare = signed.select("name", F.explode("rare").alias("token"))
    leaders = rare.groupBy("token").agg(F.min("name").alias("leader"), F.max("name").alias("last")).where("leader != last").drop("last")
    rare.join(leaders, "token").select("leader", "name").distinct().write.parquet(f"{folder}/members")
    members = spark.read.schema("leader long, name long").parquet(f"{folder}/members")

    sets = signed.where("shingles is not null").select("name", "shingles").dropDuplicates(["name"])

    sized = signed.where("shingles is not null").select("name", "n").distinct()
    sizes = members.join(sized, "name").groupBy("leader").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    placed = members.join(sizes, "leader").withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = placed.where("name != leader").select("leader", "name", "blocks", F.col("own").alias("block"))
    lead = placed.where("name = leader").select("leader", "name", "blocks", every.alias("block"))
    kind = "leader long, a long, b long"
    search = lambda rows: rows.join(sets, "name").groupBy("leader", "block", "part").applyInArrow(_search(percent), kind)
    search(one.union(lead).withColumns({"part": F.lit(0), "asks": F.lit(True)})).write.parquet(f"{folder}/links")
    links = spark.read.schema(kind).parquet(f"{folder}/links")
    left = links.where("b is null").select("leader", F.col("a").alias("name")).distinct()
    if left.limit(1).count():  # members of large groups that their leader doesn't reach meet the other blocks
        links = links.union(search(_pairs_of_blocks(one, left, sized, block_shingles)))
    joined = components(links.where("b is not null").select("a", "b"), folder)
    names = signed.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("least")).join(joined.toDF("name", "root"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    smallest = names.groupBy("root").agg(F.min("least").alias("component_id"))
    rows = _attached(signed.select("doc_id", "n", "name"), "name", _attached(names, "root", smallest, "name").select("name", "component_id"), "doc_id")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``
    (NULL is the largest).

    Rows are told apart by id and text: of rows that share an id, each belongs to the group of
    its own text, and of rows with the same id and text one stays. Blank texts are in no group.
    """
    named = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_kept"))
    groups = near_duplicate_groups(named.select(F.col("_row").alias("doc_id"), "_kept.text"), shingle, percent).select(F.col("doc_id").alias("_row"), "component_id")
    ids = named.select("_row", "_kept.doc_id").join(groups.distinct(), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row"))
    firsts = ids.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return named.join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).select("_kept.*")
