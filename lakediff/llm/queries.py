"""The corpus operations applied to the tables of a folder.

Each job takes ``(spark, tables_dir)``, reads its whole tables and returns a
DataFrame. Texts, token ids and spans are given as digests and counts, which makes
results small enough to compare between runs; the operations return the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakediff.llm import centroids, collocations, fingerprints, language_model, lines, mixing, near_duplicates, packing, pieces, repeats, secrets, topk, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_crc(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of each document lies when all are packed into sequences of 2,048."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), capacity=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that stand earlier, at most one edit apart."""
    return lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that these give back."""
    found = pieces.encode_documents(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    return topk.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    return repeats.drop_repeats(_table(spark, tables_dir, "documents"), length=50).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document; ``spans`` also has those that look live."""
    docs = _table(spark, tables_dir, "documents")
    found = secrets.secret_spans(docs, F.col("source"))
    kinds = [kind for kind, *_ in secrets.PATTERNS]
    count = lambda kind: F.coalesce(F.size(F.filter("found", lambda x: x["kind"] == kind)), F.lit(0)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    ordered = lambda spans, order, kind, start, end: F.transform(spans, lambda x: F.struct(x[start].alias("start"), order(x).alias("place"), kind(x).alias("kind"), x[end].alias("end")))
    base = ordered("found", lambda x: F.array_position(F.array(*map(F.lit, kinds)), x["kind"]), lambda x: x["kind"], "start", "end")
    live = ordered("live", lambda x: F.lit(len(kinds) + 1).cast("long"), lambda x: F.lit(secrets.LIVE), "value_start", "value_end")
    rows = docs.select("doc_id", F.xxhash64("text").alias("row_hash")).alias("d")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("row_hash").alias("found_hash"), "found", "live").distinct()
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("row_hash") == F.col("found_hash")), "left")
    return rows.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds], F.sha2(F.coalesce(written("found"), F.lit("")), 256).alias("base_sha256"),
                       F.coalesce(written(F.array_sort(F.concat(base, live))), F.lit("")).alias("spans"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents by a model of nine in ten of them."""
    found = language_model.score_documents(_table(spark, tables_dir, "documents"), _id_crc(F.col("doc_id")) % 10 != 0)
    return found.select("doc_id", (_id_crc(F.col("doc_id")) % 10 == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined to groups by a Jaccard similarity of 0.85 of four-word shingles."""
    found = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def _lexicon(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Lexicon:
    return toxicity.learn_lexicon(docs, _table(spark, tables_dir, "labels").where(toxicity.in_training(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    found = toxicity.weigh(docs, _lexicon(spark, docs, tables_dir))
    return found.select("doc_id", (~toxicity.in_training(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "matches")


def fingerprinted_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness."""
    found = fingerprints.edited_fingerprints(_table(spark, tables_dir, "documents"))
    written = lambda c: F.array_join(F.transform(c, lambda x: F.hex(x)), ".")
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("fingerprint").alias("fingerprint"), written("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without toxic documents, by a lexicon from the folder's labels."""
    return toxicity.drop_toxic(docs, _lexicon(spark, docs, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(_table(spark, tables_dir, "documents"), least=100, longest=5, best=2000)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpus sizes takes."""
    found = mixing.mix_sources(_table(spark, tables_dir, "documents"), weights=[3, 1, 2], share=1.5, passes=2)
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "source")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster after ten rounds of k-means with eight centroids."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"), clusters=8, rounds=10, dims=64)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
