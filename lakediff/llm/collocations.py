"""Word sequences that occur together more often than their parts suggest.

Every language is counted on its own. Frequent words get numbers by falling
frequency, so that neighbouring numbers are about equally frequent, and a pair of
numbers falls into a tile of the table of all pairs: its sides are the ranges from one
power of two to the next. Near the origin a tile is small and crowded and is counted as
a dense array; farther out it is large and almost empty and is counted by its sorted
coordinates.

Frequent pairs get numbers in the same way and take the place of the words. Two pairs
that follow each other share a word, so a pair of them is a sequence of three words;
counted, numbered and paired again, they give four words and then five. A sequence can
only be frequent if both of its shorter parts are, so each level has less left to count.

The corpus is held in blocks of a few megabytes. A block sends each tile its distinct
pairs with a count and gets back their numbers: a pair that stands in every document
costs one entry a block, and the table of frequent sequences never has to fit anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakediff.llm import exchange
from lakediff.llm.spans import LOWER, SpanHashes, mixed, slabs, text_bytes
from lakediff.session import new_run_dir, remove_own_folder

BLOCK_BYTES = 4 << 20
#: Tiles of up to so many cells are counted as dense arrays.
DENSE_CELLS = 1 << 22

#: A block's row has ``places``: for each position the place of its word or pair among the block's
#: distinct ones, from 1, or 0; ``tile`` and ``edges`` tell which tiles these were sent to. Other rows
#: are what a tile gets.
BLOCKS = "lang string, block long, tile long, first binary, second binary, counts binary, words binary, places binary, tiles binary, edges binary, n long"
#: What goes back to a block has ``found``; other rows are frequent words or pairs, ``a`` times.
COUNTED = "lang string, block long, tile long, found binary, id long, first long, second long, a long, word string"

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09]] = True


def _rows(schema: str, **columns) -> pa.Table:
    """A table with NULL in the columns of ``schema`` that aren't given."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    n = max(len(c) for c in columns.values())
    fields = [x.split() for x in schema.split(", ")]
    return pa.table({name: pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields})


def _packed(numbers: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return wide.view("<i8").ravel()


def _width(bits: int) -> int:
    """Bytes that hold so many bits."""
    return max(1, -(-bits // 8))


def _block_row(lang: str, block: int, places: np.ndarray, tiles: np.ndarray, edges: np.ndarray, n: int) -> pa.Table:
    """A block's own row, with one 0 where several follow each other."""
    kept = places[(places > 0) | (np.append(0, places[:-1]) > 0)]
    return _rows(BLOCKS, lang=[lang], block=[block], places=[kept.astype("<u4").tobytes()], tiles=[tiles.astype("<i8").tobytes()], edges=[edges.astype("<i8").tobytes()], n=[n])


# ---------------------------------------------------------------- words


def piece_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and whether a new piece begins with it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(ENDS_PIECE | BLANK)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    ended = np.zeros(len(data) + 1, np.int64)
    np.cumsum(ENDS_PIECE[data], out=ended[1:])
    piece = ended[start] + np.searchsorted(offsets, start, "right")
    return start, end, np.diff(piece, prepend=-1) != 0


def word_block(lang: str, block: int, data: np.ndarray, offsets: np.ndarray, buckets: int) -> pa.Table:
    """A block's distinct words with counts, by bucket of their hashes, and its own row."""
    start, end, new = piece_words(data, offsets)
    data = LOWER[data]
    keys, first, place, count = np.unique(mixed(SpanHashes(data).of(start, end)), return_index=True, return_inverse=True, return_counts=True)
    # Each distinct word with a line feed after it, which no word has.
    start, length = start[first], end[first] - start[first] + 1
    edge = np.concatenate([[0], np.cumsum(length)])
    letters = np.append(data, np.uint8(10))[np.arange(edge[-1]) + np.repeat(start - edge[:-1], length)]
    letters[edge[1:] - 1] = 10
    at = exchange.cut(keys, buckets)
    full = np.flatnonzero(np.diff(at))
    part = lambda x: [x[at[i]:at[i + 1]].tobytes() for i in full]
    sent = _rows(BLOCKS, lang=[lang] * len(full), block=[block] * len(full), tile=full, first=part(keys.astype("<u8")), counts=part(count.astype("<u4")),
                 words=[letters[edge[at[i]]:edge[at[i + 1]]].tobytes() for i in full])
    places = np.insert(place + 1, np.flatnonzero(new), 0)
    return pa.concat_tables([sent, _block_row(lang, block, places, full, np.append(at[full], len(keys)), len(place))])


def word_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Reads texts into blocks of one language each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                data, offsets = text_bytes(batch["text"].filter(pc.equal(batch["lang"], lang)))
                for first, last in slabs(offsets, BLOCK_BYTES):
                    a, b = offsets[first], offsets[last]
                    if b > a:
                        yield from word_block(lang, block, data[a:b], offsets[first:last + 1] - a, buckets).to_batches()
                        block += 1

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(read, BLOCKS)


def _numbered(place: np.ndarray, counts: np.ndarray, least: int, slot: int, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Adds up ``counts`` by ``place``. Returns the places with ``least`` or more, most frequent
    first, their numbers and totals, and the number (or 0) of each entry of ``place``. Slots take
    turns, so numbers fall with frequency all over and no two are the same."""
    total = np.bincount(place, counts).astype(np.int64)
    chosen = np.flatnonzero(total >= least)
    chosen = chosen[np.argsort(-total[chosen], kind="stable")]
    ids = np.arange(len(chosen)) * slots + slot + 1
    number = np.zeros(len(total), np.int64)
    number[chosen] = ids
    return chosen, ids, total[chosen], number[place]


def _answers(table: pa.Table, found: np.ndarray) -> pa.Table:
    """What goes back to each block that has a frequent entry."""
    at = np.cumsum([0, *(len(x) // 4 for x in table["counts"].to_pylist())])
    some = np.array([i for i in range(len(table)) if found[at[i]:at[i + 1]].any()], np.int64)
    back = [found[at[i]:at[i + 1]] for i in some]
    return _rows(COUNTED, **{c: table[c].take(some).to_pylist() for c in ("lang", "block", "tile")}, found=[_packed(x, _width(int(x.max()).bit_length())) for x in back])


def _joined(table: pa.Table, column: str) -> bytes:
    return b"".join(table[column].to_pylist())


def count_words(blocks: DataFrame, buckets: int, least: int) -> DataFrame:
    """Adds up the words of each bucket and numbers the frequent ones."""

    def count(table: pa.Table) -> pa.Table:
        _, first, place = np.unique(np.frombuffer(_joined(table, "first"), "<u8"), return_index=True, return_inverse=True)
        chosen, ids, total, found = _numbered(place, np.frombuffer(_joined(table, "counts"), "<u4"), least, table["tile"][0].as_py(), buckets)
        words = _joined(table, "words").split(b"\n")
        frequent = _rows(COUNTED, lang=[table["lang"][0].as_py()] * len(ids), id=ids, a=total, word=[words[i].decode() for i in first[chosen]])
        return pa.concat_tables([_answers(table, found), frequent])

    return blocks.where("tile is not null").select("lang", "block", "tile", "first", "counts", "words").groupBy("lang", "tile").applyInArrow(count, COUNTED)


# ---------------------------------------------------------------- pairs


def _power(numbers: np.ndarray) -> np.ndarray:
    """Of each number, the power of two at or below it."""
    return np.frexp(numbers.astype(np.float64))[1].astype(np.int64) - 1


def pair_block(lang: str, block: int, ids: np.ndarray, side: int, parts: int) -> pa.Table:
    """A block's distinct pairs of neighbouring numbers (0 is none) with counts, by tile, and
    its own row. Numbers have up to ``side`` bits; each tile is dealt out to ``parts`` tasks."""
    here = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    if not len(here):
        return _rows(BLOCKS, lang=[])
    known, local = np.unique(ids, return_inverse=True)
    pair, place, count = np.unique(local[here] * len(known) + local[here + 1], return_inverse=True, return_counts=True)
    first, second = known[pair // len(known)], known[pair % len(known)]
    row, column = _power(first), _power(second)
    tile = (row * side + column) * parts + (first + second) % parts
    order = np.argsort(tile, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    tile, count, row, column = tile[order], count[order], row[order], column[order]
    first, second = first[order] - (1 << row), second[order] - (1 << column)
    start = np.flatnonzero(np.diff(tile, prepend=-1))
    edges = np.append(start, len(tile))
    spans = list(zip(edges, edges[1:]))
    sent = _rows(BLOCKS, lang=[lang] * len(start), block=[block] * len(start), tile=tile[start],
                 first=[_packed(first[a:b], _width(row[a])) for a, b in spans], second=[_packed(second[a:b], _width(column[a])) for a, b in spans],
                 counts=[count[a:b].astype("<u4").tobytes() for a, b in spans])
    places = np.zeros(len(ids), np.int64)
    places[here] = back[place] + 1
    return pa.concat_tables([sent, _block_row(lang, block, places, tile[start], edges, len(here))])


def pair_blocks(blocks: DataFrame, counted: DataFrame, side: int, parts: int) -> DataFrame:
    """Puts the numbers that came back in their positions and pairs them up."""

    def renumber(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return _rows(BLOCKS, lang=[])
        lang, number, places, tiles, edges = (block[c][0].as_py() for c in ("lang", "block", "places", "tiles", "edges"))
        back = dict(zip(answers["tile"].to_pylist(), answers["found"].to_pylist()))
        edges = np.frombuffer(edges, "<i8")
        ids = np.zeros(edges[-1] + 1, np.int64)
        for tile, a, b in zip(np.frombuffer(tiles, "<i8").tolist(), edges, edges[1:]):
            if tile in back:
                ids[a + 1:b + 1] = _unpacked(back[tile], len(back[tile]) // (b - a))
        return pair_block(lang, number, ids[np.frombuffer(places, "<u4")], side, parts)

    own = blocks.where("places is not null").select("lang", "block", "places", "tiles", "edges")
    answers = counted.where("found is not null").select("block", "tile", "found")
    return own.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(renumber, BLOCKS)


def count_pairs(blocks: DataFrame, side: int, parts: int, least: int) -> DataFrame:
    """Adds up the pairs of each tile and numbers the frequent ones."""

    def count(table: pa.Table) -> pa.Table:
        tile = table["tile"][0].as_py()
        row, column = divmod(tile // parts, side)
        first, second = _unpacked(_joined(table, "first"), _width(row)), _unpacked(_joined(table, "second"), _width(column))
        counts = np.frombuffer(_joined(table, "counts"), "<u4")
        if 1 << row + column <= DENSE_CELLS:
            chosen, ids, total, found = _numbered((first << column) + second, counts, least, tile, side * side * parts)
            first, second = chosen >> column, chosen & (1 << column) - 1
        else:
            order = np.lexsort((second, first))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(new) - 1
            chosen, ids, total, found = _numbered(place, counts, least, tile, side * side * parts)
            first, second = first[order][new][chosen], second[order][new][chosen]
        frequent = _rows(COUNTED, lang=[table["lang"][0].as_py()] * len(ids), id=ids, first=first + (1 << row), second=second + (1 << column), a=total)
        return pa.concat_tables([_answers(table, found), frequent])

    return blocks.where("tile is not null").select("lang", "block", "tile", "first", "second", "counts").groupBy("lang", "tile").applyInArrow(count, COUNTED)


# ---------------------------------------------------------------- phrases


def longer_phrases(shorter: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases whose first words and whose last words are the two ``shorter`` phrases of a pair.

    ``heads`` has the counts of a phrase's first words (one, two, ...), ``tails`` those of its last words."""
    first = shorter.select("lang", F.col("id").alias("first"), F.concat("heads", F.array("a")).alias("heads"), F.col("phrase").alias("start"))
    second = shorter.select("lang", F.col("id").alias("second"), F.concat("tails", F.array("a")).alias("tails"), "word")
    rows = pairs.select("lang", "id", "first", "second", "a").join(first, ["lang", "first"]).join(second, ["lang", "second"])
    return rows.select("lang", "id", "first", "second", "a", F.concat_ws(" ", "start", "word").alias("phrase"), "word", "heads", "tails")


def lowest_cut() -> Column:
    """Of the ways to cut a phrase in two, the one with the lowest ``floor(1000 * a * n / (l * r))``,
    where ``l`` and ``r`` are the counts of its parts; of equal ones the first. Products are whole
    decimals of up to 38 digits, so nothing is rounded."""
    whole = "cast({} as decimal(19,0))".format
    score = f"{whole('a * 1000')} * {whole('n')} div ({whole('l')} * {whole('tails[size(tails) - 1 - i]')})"
    return F.expr(f"array_min(transform(heads, (l, i) -> struct({score} as score, i as cut, l, tails[size(tails) - 1 - i] as r)))")


def best_per_language(phrases: DataFrame, best: int) -> DataFrame:
    """The first ``best`` rows of each language by score, count and phrase, with ``rank``.
    Each language is cut into groups first, whose own best go on."""
    groups = math.ceil(math.sqrt(max(phrases.count(), 1) / best))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    own = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*order)
    rows = phrases.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= best)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, covered: int = 100) -> DataFrame:
    """The phrases of ``docs`` (lang, text) whose words belong together most, for each language.

    Texts end pieces at ``.,;:!?`` and line ends; words are what blanks separate, with A to Z in
    lower case. Phrases have 2 to ``longest`` words of one piece and occur ``least`` times or more,
    overlaps included. A phrase is left out where a longer one that contains it occurs at least
    ``covered`` percent as often.

    Returns ``lang`` (NULL: ``und``), ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of the two parts of its lowest cut, ``n`` (all words of the language) and ``score``. NULL and
    blank texts have no words; repeated rows each count; other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    size = exchange.text_size(docs)
    buckets, parts = max(1, math.ceil(size / exchange.BUCKET_BYTES)), max(1, math.ceil(size / exchange.BUCKET_BYTES / 16))
    blocks = written(word_blocks(docs, buckets), "blocks1")
    words = written(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")
    counted = written(count_words(blocks, buckets, least), "counted1")
    none = F.lit([]).cast("array<long>")
    levels = [written(counted.where("id is not null").select("lang", "id", "first", "second", "a", F.col("word").alias("phrase"), "word", none.alias("heads"), none.alias("tails")), "phrases1")]
    for length in range(2, longest + 1):
        side = int(levels[-1].agg(F.max("id")).first()[0] or 0).bit_length()
        if not side:
            break
        blocks = written(pair_blocks(blocks, counted, side, parts), f"blocks{length}")
        for done in ("blocks", "counted"):
            remove_own_folder(spark, f"{folder}/{done}{length - 1}")
        counted = written(count_pairs(blocks, side, parts, least), f"counted{length}")
        levels.append(written(longer_phrases(levels[-1], counted.where("id is not null")), f"phrases{length}"))

    found = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            inside = longer.select("lang", F.explode(F.array("first", "second")).alias("id"), F.col("a").alias("most")).groupBy("lang", "id").agg(F.max("most").alias("most"))
            phrases = phrases.join(inside, ["lang", "id"], "left").where(f"most is null or 100 * most < {covered} * a")
        found.append(phrases.select("lang", "phrase", "a", "heads", "tails"))
    if not found:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    phrases = phrases.join(words, "lang").withColumn("cut", lowest_cut()).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return best_per_language(written(phrases, "candidates"), best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
