"""Removing lines that stand earlier in the corpus, as they are or one edit apart.

Two lines are one edit apart when one character is replaced, added or left out.
Leaving out each character in turn gives a line's deletion neighbourhood; lines
one edit apart share a member of it, so hashes of the members turn the search
into an equality join. To keep the neighbourhoods few, lines first leave out a
whole half at a time: only lines that agree in the other half with another line
have the characters of that half left out one by one. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakediff.session import new_run_dir

_LOWEST = -(1 << 63)
_PARTS = 2


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _mark(line_no: Column, line: Column) -> Column:
    """Tells a line of a document from its others."""
    return F.xxhash64(line_no, F.xxhash64(line))


def _bounds(slot: int) -> tuple[str, str, str]:
    """SQL for the length that counts, and where the left-out half begins and ends.
    Slots from ``_PARTS`` on see the line as the longer one of two."""
    length = "n" if slot < _PARTS else "(n - 1)"
    part = slot % _PARTS
    return length, f"cast(floor({length} * {part} / {_PARTS}) as int)", f"cast(floor({length} * {part + 1} / {_PARTS}) as int)"


def _outer_hashes() -> list[Column]:
    """For each slot, the hash of a line without that half."""
    found = []
    for slot in range(2 * _PARTS):
        length, first, last = _bounds(slot)
        found.append(F.expr(f"xxhash64({length}, {slot % _PARTS}, left(line, {first}), substring(line, {last} + {1 if slot < _PARTS else 2}))"))
    return found


def _half() -> Column:
    """The half of a line that its ``slot`` leaves out; of the longer of two lines with its extra character."""
    cases = F.when(F.lit(False), F.lit(None))
    for slot in range(2 * _PARTS):
        _, first, last = _bounds(slot)
        cases = cases.when(F.col("slot") == slot, F.expr(f"substring(line, {first} + 1, {last} - {first} + {int(slot >= _PARTS)})"))
    return cases


def _inner_hashes() -> Column:
    """The neighbourhood members of a line for its ``slot``: (hash, side). Lines with the same
    ``outer`` hash agree in the other half, so only ``half`` is hashed. Lines of one length meet
    with the same character left out (side 0); of two lengths, the shorter line as it is
    (side 1) meets the longer with one left out (side 2)."""
    left_out = lambda member: F.expr(f"transform(if(half = '', array(), sequence(0, length(half) - 1)), p -> {member})")
    one_length = left_out("struct(xxhash64(outer, p, left(half, p), substring(half, p + 2)) as hash, 0 as side)")
    shorter = F.array(F.struct(F.xxhash64("outer", "half").alias("hash"), F.lit(1).alias("side")))
    longer = left_out("struct(xxhash64(outer, concat(left(half, p), substring(half, p + 2))) as hash, 2 as side)")
    return F.when(F.col("slot") < _PARTS, F.concat(one_length, shorter)).otherwise(longer)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (id, text) that stand earlier, by id and then position,
    as they are or one edit apart.

    Returns ``id`` and ``mark`` (of the line in its text). Blank lines never count
    as repeated; all others do, however short.
    """
    folder = new_run_dir(docs.sparkSession, "repeated-lines")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """``rows``, written once for all that use them."""
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("line", _bare(F.col("line"))).where("line != ''").withColumn("n", F.length("line"))
    place = F.struct("id", "line_no")
    # Slot -1 has the whole line, for equal ones; the others are for lines one edit apart.
    whole = F.xxhash64(F.lit(-2), "line")
    keyed = lines.select("id", "line_no", F.xxhash64("line").alias("line_hash"), F.posexplode(F.array(whole, *_outer_hashes())).alias("slot", "outer")).withColumn("slot", F.col("slot") - 1)
    shared = keyed.groupBy("outer").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"), F.min("id").alias("first_id"), F.max("slot").alias("s"), F.count("*").alias("n"))
    hits = kept(keyed.join(shared.where("a != b or s = -1 and n > 1").select("outer", "first_id"), "outer"), "hits")
    equal = hits.where("slot = -1")
    own = Window.partitionBy("outer", "id")  # repeats inside the first document that has the line
    inner = equal.where("id = first_id").withColumn("first_no", F.min("line_no").over(own)).where("line_no > first_no").drop("first_no")
    same = equal.where("id > first_id").union(inner).select("id", "line_no", F.xxhash64("line_no", "line_hash").alias("mark"))
    slots = hits.where("slot >= 0").groupBy("id").agg(F.collect_set(F.struct("line_no", "slot")).alias("slots"))

    near = docs.join(slots, "id").select("id", F.split("text", "\n").alias("lines"), F.explode("slots").alias("s"))
    near = near.select("id", "s.*", _bare(F.element_at("lines", F.col("s.line_no") + 1)).alias("line")).join(same.select("id", "line_no"), ["id", "line_no"], "left_anti")
    near = near.withColumn("n", F.length("line")).withColumns({"half": _half(), "outer": F.element_at(F.array(*_outer_hashes()), F.col("slot") + 1)})
    near = kept(near, "near")
    members = near.select("id", "line_no", F.explode(_inner_hashes()).alias("m")).select("id", "line_no", "m.*")
    group = Window.partitionBy("hash")  # different lines that differ in one character: few
    earliest = lambda side: F.min(F.when(F.col("side") == side, place)).over(group)
    other = F.when(F.col("side") == 0, earliest(0)).when(F.col("side") == 1, earliest(2)).otherwise(earliest(1))
    pairs = members.withColumn("other", other).where(F.col("other") < place).select("id", "line_no", "other.*", F.lit(1).alias("found")).toDF("id", "line_no", "other_id", "other_no", "found")
    text = near.select("id", "line_no", "line").distinct()
    pairs = pairs.distinct().join(text, ["id", "line_no"]).join(text.toDF("other_id", "other_no", "other_line"), ["other_id", "other_no"])
    close = pairs.where(F.levenshtein("line", "other_line", 1) >= 0).select("id", _mark(F.col("line_no"), F.col("line")).alias("mark"))
    return same.select("id", "mark").union(close)


def _with_kept_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` (all columns but the text), its ``lines`` and those ``kept``."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    keyed = docs.select(others.alias("row"), "text", F.coalesce("doc_id", F.lit(_LOWEST)).alias("id"))
    marks = repeated_lines(keyed.select("id", "text")).groupBy("id").agg(F.collect_set("mark").alias("marks"))
    found = keyed.join(marks, "id", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.when(F.col("marks").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x, i: ~F.array_contains("marks", _mark(i, _bare(x)))))
    return found.withColumn("kept", kept)


def _columns(docs: DataFrame) -> list[Column]:
    return [F.array_join("kept", "\n").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) without lines that stand earlier.

    Earlier means in a document with a smaller ``doc_id`` (NULL is the smallest) or
    higher up in the same one. Adds ``n_lines`` and ``n_removed``, in place of columns
    with these names. Documents stay even if nothing is left of them; NULL texts stay
    NULL. Rows with the same id are seen as one document: the same line at the same
    place is no repeat.
    """
    columns = [x for c, x in zip(docs.columns, _columns(docs)) if c.lower() not in ("n_lines", "n_removed")]
    return _with_kept_lines(docs).select(*columns, F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"))


def drop_repeated_documents_and_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that stand earlier, and without the documents of which these
    leave nothing. The columns stay as they are; so do texts that were blank or NULL before."""
    emptied = (F.size("kept") < F.size("lines")) & ~F.exists("kept", lambda x: _bare(x) != "")
    return _with_kept_lines(docs).where(~F.coalesce(emptied, F.lit(False))).select(*_columns(docs))
