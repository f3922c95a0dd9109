"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``size`` smallest distinct hashes are a uniform sample of the shingle set.
Two such samples estimate how alike two texts are, how much of one is in the
other and how many shingles each has; the fingerprint of joined texts follows
from their fingerprints alone, so parts may be sketched apart. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
_LOWEST = -(1 << 63)


def text_words(text: Column) -> Column:
    """The hashes of the lower-cased words of a text; none for NULL or blanks."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")
    return F.transform(words, lambda x: F.xxhash64(x))


def fingerprint(words: Column, size: int = SIZE, shingle: int = 5) -> Column:
    """The ``size`` smallest distinct hashes of ``shingle``-word runs, ascending.
    With fewer words, all of them make one run; without words there is none.
    ``words`` is a column of ``text_words``, which is best selected beforehand."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]))
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, size))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty texts."""
    both = merged(a, b, size)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") - _LOWEST) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def with_next_text(docs: DataFrame, range_bytes: int = 8 << 20, most_ranges: int = 20_000) -> tuple[DataFrame, Window]:
    """Adds ``next_text``, the text of the next document by ascending ``doc_id``
    (after the last, the first), and returns the window that orders documents.

    Ids are cut into ranges of about ``range_bytes`` of text each (longer ones
    beyond ``most_ranges``), so no task orders the whole table. The first
    document of a range is also put at the end of the range before it; these
    copies have ``copied`` = 1 and are to be dropped after the window's last
    use. A NULL id comes first; rows with the same id are ordered by text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_LOWEST)).alias("at"))
    total, first = rows.agg(F.sum(F.octet_length("text")), F.min("at")).first()
    ranges = int(min(max(1, (total or 0) // range_bytes), most_ranges))
    bounds: list[int] = []
    if ranges > 1:
        found = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)], max(10_000, 50 * ranges))).first()[0]
        bounds = sorted(set(found) - {first})
    starts = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    own = F.size(F.filter(starts, lambda x: x <= F.col("at")))
    place = lambda number, copied: F.struct(number.cast("int").alias("range"), F.lit(copied).alias("copied"))
    places = F.when(F.col("at") == F.lit(first), F.array(place(own, 0), place(F.lit(len(bounds)), 1)))
    if bounds:
        places = places.when(F.array_contains(starts, F.col("at")), F.array(place(own, 0), place(own - 1, 1)))
    order = Window.partitionBy("range").orderBy("copied", "at", "text")
    rows = rows.withColumn("place", F.explode(places.otherwise(F.array(place(own, 0))))).select("*", "place.*").drop("place")
    return rows.withColumn("next_text", F.lead("text").over(order)), order


def fingerprint_documents(docs: DataFrame, size: int = SIZE, shingle: int = 5) -> DataFrame:
    """Fingerprints of the texts of ``docs`` (doc_id, text): ``doc_id``,
    ``fingerprint`` and ``n_shingles`` (estimated). NULL texts count as empty and
    have no hashes; repeated rows stay."""
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    prints = words.select("doc_id", fingerprint(F.col("words"), size, shingle).alias("fingerprint"))
    return prints.withColumn("n_shingles", distinct_shingles(F.col("fingerprint"), size))


def edited_fingerprints(docs: DataFrame, size: int = SIZE, shingle: int = 5) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last half
    replaced by the start of the next document, and against that document.

    Returns ``doc_id``, ``n_chars``, ``edited`` (the edited text), the two
    ``fingerprint`` arrays and their likeness ``near_edited`` and ``near_next``.
    """
    rows, order = with_next_text(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.col("next_text"), F.lit(1), half)))
    rows = rows.select("doc_id", "at", "range", "copied", "text", "edited", text_words(F.col("text")).alias("words"), text_words(F.col("edited")).alias("edited_words"))
    rows = rows.select("doc_id", "at", "range", "copied", "text", "edited", fingerprint(F.col("words"), size, shingle).alias("fingerprint"),
                       fingerprint(F.col("edited_words"), size, shingle).alias("edited_fingerprint"))
    rows = rows.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where("copied = 0")
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
                       resemblance(F.col("fingerprint"), F.col("edited_fingerprint"), size).alias("near_edited"),
                       resemblance(F.col("fingerprint"), F.col("next_fingerprint"), size).alias("near_next"))
