"""Finding credentials in texts and telling live ones from copied examples.

Patterns find candidates. Whether a candidate matters shows only across the
corpus: a key from a tutorial is copied by many owners, a real one stays with
few. So the owners and the documents of each candidate's hash are counted. What
is widely copied is an example; everything else is private, and live if it looks
random.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakediff.session import new_run_dir

#: Kind, pattern, group that holds the secret, and its least length there.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LIVE = "live"
_SPANS = "array<struct<kind:string,start:int,end:int,value_start:int,value_end:int,secret:string,random:boolean>>"


def looks_random(secret: str) -> bool:
    """Whether a value has digits and letters mixed as generated ones do."""
    n = len(secret)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(secret).values())
    return n >= 12 and bits >= 2.5 and any(c.isdigit() for c in secret) and any(c.isalpha() for c in secret)


def candidates(text: str) -> list[dict]:
    """All candidates of a text by start and then kind; the secret itself only as a hash."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(value := m.group(group)) >= least:
                found.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end(), "value_start": m.start(group), "value_end": m.end(group),
                                                 "secret": hashlib.sha256(value.encode()).hexdigest()[:32], "random": looks_random(value)}))
    return [x for _, _, x in sorted(found, key=lambda x: x[:2])]


def least_copies(number: int) -> float:
    """In how many of ``number`` owners or documents a value is widely copied. One more is
    asked for whenever their number doubles: 9 of 300, 20 of a million."""
    return max(2.0, math.log2(max(number, 1)))


def secret_spans(docs: DataFrame, owner: Column) -> DataFrame:
    """The credentials in the texts of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``row_hash`` (of the text, which tells rows with the same id
    apart), ``found`` (every candidate with its place in code points), ``private``
    (the values that aren't examples) and ``live`` (those of them that look random).
    An example is a value that both ``least_copies`` of all owners and ``least_copies`` of
    all documents have, so neither many documents of one owner nor a few of two suffice.
    Only documents with candidates are returned; copies of a row count once.
    ``owner`` says to whom a row belongs; NULL is an owner like others.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [candidates(x or "") for x in batch.column(1).to_pylist()]
            keep = [i for i, x in enumerate(found) if x]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("value_end", pa.int32()), ("secret", pa.string()), ("random", pa.bool_())]))
            part = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), pa.array([found[i] for i in keep], kind)], ["doc_id", "owner", "row_hash", "found"])

    rows = docs.select("doc_id", "text", F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), F.xxhash64("text").alias("row_hash"))
    schema, folder = f"doc_id long, owner string, row_hash long, found {_SPANS}", new_run_dir(docs.sparkSession, "credentials")
    rows.mapInArrow(scan, schema).write.parquet(f"{folder}/found")  # texts are scanned once
    found = docs.sparkSession.read.schema(schema).parquet(f"{folder}/found").distinct()
    values = found.select("doc_id", "row_hash", "owner", F.explode("found").alias("f")).select("doc_id", "row_hash", "owner", "f.secret", "f.value_start", "f.value_end", "f.random")
    all_owners = rows.groupBy("owner").agg(F.count("*").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = values.groupBy("secret", "owner").agg(F.count_distinct(F.struct("doc_id", "row_hash")).alias("documents"))
    copies = holders.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
    examples = copies.where((F.col("owners") >= least_copies(all_owners[0])) & (F.col("documents") >= least_copies(all_owners[1]))).select("secret")
    private = values.join(examples, "secret", "left_anti").groupBy("doc_id", "row_hash").agg(F.array_sort(F.collect_set(F.struct("value_start", "value_end", "random"))).alias("private"))
    key = lambda name: F.struct(F.coalesce(f"{name}.doc_id", F.lit(-1)), F.isnull(f"{name}.doc_id"), f"{name}.row_hash")
    found = found.alias("a").join(private.alias("b"), key("a") == key("b"), "left").select("a.doc_id", "a.row_hash", "a.found", F.coalesce("b.private", F.array().cast("array<struct<value_start:int,value_end:int,random:boolean>>")).alias("private"))
    places = lambda spans: F.transform(spans, lambda x: F.struct(x["value_start"].alias("value_start"), x["value_end"].alias("value_end")))
    return found.select("doc_id", "row_hash", "found", places("private").alias("private"), places(F.filter("private", lambda x: x["random"])).alias("live"))


def redact_secrets(docs: DataFrame, owner: Column, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each credential that isn't a widely copied example replaced by
    ``mask``; all rows and columns stay."""
    spans = secret_spans(docs, owner).where(F.size("private") > 0)
    key = lambda id_, hash_: F.struct(F.coalesce(id_, F.lit(-1)), F.isnull(id_), hash_)
    spans = spans.select(key(F.col("doc_id"), F.col("row_hash")).alias("key"), "private").distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key(docs["doc_id"], F.xxhash64(docs["text"])).alias("key")).join(spans, "key", "left")
    text = F.col("row.text")
    start = lambda i: F.coalesce(F.array_max(F.transform(F.slice("private", 1, i), lambda x: x["value_end"])), F.lit(0))
    # What stands before each private value, with the mask after it, and then the rest.
    before = F.transform("private", lambda x, i: F.concat(F.substring(text, start(i) + 1, F.greatest(x["value_start"] - start(i), F.lit(0))), F.when(x["value_start"] >= start(i), F.lit(mask)).otherwise(F.lit(""))))
    rest = F.substring(text, start(F.size("private")) + 1, F.length(text))
    return rows.select(*[F.when(F.col("private").isNull(), text).otherwise(F.concat(F.array_join(before, ""), rest)).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
