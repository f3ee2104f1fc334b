"""Phrases whose words occur together more often than their parts suggest.

Words are numbered by hashes and the most frequent ones are ranked. Adjacent
pairs of two ranked words fall into square tiles, and a tile with many pairs is
counted by direct addressing in a dense array; all other pairs are counted in
sorted coordinate lists. Frequent pairs are then ranked in their turn: two that
overlap in a word make a phrase of three words, two with a frequent one between
them a phrase of four, and both are counted by the same tiles.

What tasks need to know about frequent words and pairs is a bit filter of
bounded size. A rare one that passes it costs a row that is dropped later, and
no frequent one is ever missed, so counts are exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import bounded, load, stored
from sessionlens.llm.words import language_of, texts_by_language, word_counts

#: What ends a piece of text: ``. , ; : ! ?`` and line breaks all become a full stop.
STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
PART_BYTES = 4 << 20

TILE = 1024
TILES = 4
#: Pairs from which on a tile is counted densely.
DENSE_FROM = TILE * TILE // 64
HELD_PAIRS = 2_000_000
CACHED_WORDS = 300_000

BITMAP = 32_768
MOST_BITS = 1 << 28
BITS_EACH = 64

COUNTS = "size int, left long, right long, n long"


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words (A-Z only), with a full stop between pieces, in lists of a few megabytes of text."""
    text = text.lower().translate(STOPS)
    start = 0
    while start < len(text):
        end = text.find(b".", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(b".", b" . ").split()
        start = end


class BitFilter:
    """Tells which ids may belong to a set: all members do, and few others."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, len(bits) * 8 - 1

    def __contains__(self, one: int) -> bool:
        at = one & self.mask
        return bool(self.bits[at >> 3] >> (at & 7) & 1)

    def passed(self, ids: np.ndarray) -> np.ndarray:
        at = ids & self.mask
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def bit_filter(ids: DataFrame) -> np.ndarray:
    """Filter of the ``id`` column; its size follows the number of rows up to ``MOST_BITS``."""
    size = min(MOST_BITS, max(BITMAP, 1 << (BITS_EACH * ids.count()).bit_length()))
    at = F.pmod("id", F.lit(size))
    maps = ids.groupBy(F.floor(at / BITMAP).alias("bucket")).agg(F.bitmap_construct_agg(at % BITMAP).alias("bits")).collect()
    bits = np.zeros(size // 8, np.uint8)
    for row in maps:
        bits[row.bucket * BITMAP // 8 :][: BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def most_frequent(ids: DataFrame) -> np.ndarray:
    """Ids with the largest ``n``, as many as the tiles have room for."""
    return np.array([row.id for row in ids.orderBy(F.desc("n"), "id").limit(TILE * TILES).select("id").collect()], np.int64)


def pair_id(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of two hashes in their order."""
    turned = right.view(np.uint64)
    return left ^ (turned << np.uint64(21) | turned >> np.uint64(43)).view(np.int64)


def pair_id_column(left: str, right: str) -> Column:
    """Spark's counterpart of ``pair_id``."""
    return F.col(left).bitwiseXOR(F.shiftleft(right, 21).bitwiseOR(F.shiftrightunsigned(right, 43)))


def summed(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted coordinate list: equal pairs become one with the sum of their ``n``."""
    order = np.argsort(pair_id(left, right))
    left, right, n = left[order], right[order], n[order]
    starts = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
    return left[starts], right[starts], np.add.reduceat(n, starts) if len(starts) else n


class PairCounter:
    """Counts pairs of ids in dense tiles where both are ranked and frequent, and in coordinate lists otherwise."""

    def __init__(self, size: int, ranked: np.ndarray):
        self.size, self.ranked = size, ranked
        self.order = np.argsort(ranked)
        self.tiles: dict[int, np.ndarray] = {}
        self.lists: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Rank of each id, -1 for those that have none."""
        if not len(self.ranked):
            return np.full(len(ids), -1)
        at = self.order[np.searchsorted(self.ranked, ids, sorter=self.order).clip(max=len(self.ranked) - 1)]
        return np.where(self.ranked[at] == ids, at, -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts the pairs; yields lists that have grown too long to hold."""
        row, column = self.ranks(left), self.ranks(right)
        tile = np.where((row >= 0) & (column >= 0), row // TILE * TILES + column // TILE, TILES * TILES)
        for full in np.flatnonzero(np.bincount(tile, minlength=TILES * TILES)[: TILES * TILES] >= DENSE_FROM):
            here = tile == full
            counts = np.bincount(row[here] % TILE * TILE + column[here] % TILE, minlength=TILE * TILE)
            self.tiles[full] = self.tiles.get(full, 0) + counts
            tile[here] = -1
        rest = tile >= 0
        self.lists.append(summed(left[rest], right[rest], np.ones(int(rest.sum()), np.int64)))
        self.held += len(self.lists[-1][0])
        if self.held > HELD_PAIRS:
            yield self.listed()

    def listed(self) -> pa.RecordBatch:
        left, right, n = summed(*map(np.concatenate, zip(*self.lists))) if self.lists else [np.zeros(0, np.int64)] * 3
        self.lists, self.held = [], 0
        return self.batch(left, right, n)

    def batch(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), self.size, np.int32)), pa.array(left), pa.array(right), pa.array(n)], ["size", "left", "right", "n"])

    def rest(self) -> Iterator[pa.RecordBatch]:
        """All counts that are still held."""
        yield self.listed()
        for tile, counts in self.tiles.items():
            at = np.flatnonzero(counts)
            yield self.batch(self.ranked[tile // TILES * TILE + at // TILE], self.ranked[tile % TILES * TILE + at % TILE], counts[at].astype(np.int64))


class WordIds(dict):
    """Ids of one language's words, as Spark's ``xxhash64(lang, word)`` gives them; 0 for a full stop and rare words."""

    def __init__(self, language: str, frequent: BitFilter):
        super().__init__({b".": 0})
        self.seed, self.frequent = xxhash.xxh64_intdigest(language.encode(), 42), frequent

    def __missing__(self, word: bytes) -> int:
        one = xxhash.xxh64_intdigest(word, self.seed)
        one -= (one >> 63) << 64
        self[word] = one if one in self.frequent else 0
        return self[word]

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[b"."] = 0
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def id_runs(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[np.ndarray]:
    """Word ids in the order of the texts, 0 where a phrase can't go on."""
    known, passing = {}, BitFilter(frequent)
    for batch in bounded(batches, "text"):
        for language, text in texts_by_language(batch, b"."):
            ids = known.setdefault(language, WordIds(language, passing))
            for words in pieces(text):
                yield ids.of(words)


def frequent_pairs(rows: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(left, right, n)`` of adjacent words that occur together at least ``least`` times."""
    shared = rows.sparkSession.sparkContext.broadcast((bit_filter(words), most_frequent(words)))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranked = shared.value
        counter = PairCounter(2, ranked)
        for ids in id_runs(batches, frequent):
            both = (ids[:-1] != 0) & (ids[1:] != 0)
            yield from counter.add(ids[:-1][both], ids[1:][both])
        yield from counter.rest()

    return rows.mapInArrow(counted, COUNTS).groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_longer(rows: DataFrame, words: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``(size, left, right, n)`` of phrases of three and four words, as their first and last pair."""
    shared = rows.sparkSession.sparkContext.broadcast((bit_filter(words), bit_filter(pairs), most_frequent(pairs)))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, paired, ranked = shared.value
        passing = BitFilter(paired)
        three, four = PairCounter(3, ranked), PairCounter(4, ranked)
        for ids in id_runs(batches, frequent):
            pair = pair_id(ids[:-1], ids[1:])
            good = (ids[:-1] != 0) & (ids[1:] != 0) & passing.passed(pair)
            next_too = good[:-1] & good[1:]
            yield from three.add(pair[:-1][next_too], pair[1:][next_too])
            all_three = next_too[:-1] & next_too[1:]
            yield from four.add(pair[:-2][all_three], pair[2:][all_three])
        yield from three.rest()
        yield from four.rest()

    return rows.mapInArrow(counted, COUNTS).groupBy("size", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def spelled_out(words: DataFrame, pairs: DataFrame, longer: DataFrame) -> DataFrame:
    """``(lang, phrase, size, n)`` of all frequent words and phrases."""
    first = words.select(F.col("id").alias("left"), "lang", F.col("word").alias("first"))
    last = words.select(F.col("id").alias("right"), F.col("word").alias("last"))
    two = pairs.join(first, "left").join(last, "right").select("id", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "last", "n")
    start = two.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"))
    end = two.select(F.col("id").alias("right"), F.col("phrase").alias("end"), "last")
    tail = F.when(F.col("size") == 3, F.col("last")).otherwise(F.col("end"))
    many = longer.join(start, "left").join(end, "right").select("lang", F.concat_ws(" ", "start", tail).alias("phrase"), "size", "n")
    parts = [words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n"), two.select("lang", "phrase", F.lit(2).alias("size"), "n"), many]
    return reduce(DataFrame.unionByName, parts)


def part(start: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", start, count), " ")


def cut_scores(known: DataFrame) -> DataFrame:
    """Each phrase of ``known`` with its weakest cut: ``(lang, phrase, size, a, l, r, score)``."""
    phrases = known.where("size > 1").withColumn("words", F.split("phrase", " ")).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    phrases = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size")).alias("rest"))
    counts = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    joined = phrases.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000bd) div (cast(l as decimal(20, 0)) + r)")
    return joined.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")).select("lang", "phrase", "size", "a", "weakest.*")


def contained(known: DataFrame) -> DataFrame:
    """``(lang, phrase, longer_n)``: how often the most frequent longer phrase around each phrase occurs."""
    longer = known.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = longer.select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("count"))
    inner = inner.select("lang", "n", "words", "count", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("count") + 1)).alias("start"))
    return inner.groupBy("lang", part(F.col("start"), F.col("count")).alias("phrase")).agg(F.max("n").alias("longer_n"))


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and
    ``r`` are the counts of its two parts at the cut that scores lowest, and
    ``n`` counts all words of the language. The score, ``2000000 * a / (l + r)``
    rounded down, is a million where the parts never occur apart. A phrase goes
    if a longer one accounts for ``covered_percent`` of its occurrences.

    Null texts count as empty, null languages as ``und``; repeated rows count
    each time, and an empty table has no phrases. Other columns are not read.
    """
    rows = docs.select(language_of(language_column), F.col(text_column).alias("text"))
    every = stored(word_counts(rows, pieces, b".", b"."), "words")
    words = stored(every.where(F.col("n") >= least).withColumn("id", F.xxhash64("lang", "word")), "frequent-words")
    pairs = stored(frequent_pairs(rows, words, least).withColumn("id", pair_id_column("left", "right")), "frequent-pairs")
    known = stored(spelled_out(words, pairs, frequent_longer(rows, words, pairs, least)), "phrases")
    kept = cut_scores(known).join(contained(known), ["lang", "phrase"], "left").where(f"longer_n is null or 100bd * longer_n < {covered_percent}bd * a")
    order = "row_number() over (partition by lang order by score desc, a desc, phrase)"
    ranked = kept.withColumn("rank", F.expr(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(load(spark, data_dir, "documents"))
