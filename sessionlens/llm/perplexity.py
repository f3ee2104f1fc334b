"""Quality rules for documents: counts that any text can fail, and how well its words fit its language.

The language model counts the character n-grams of all words of a language with
Spark and smooths them by modified Kneser-Ney. Since n-grams stay within words, a
text's log-likelihood is the sum of its words', and tasks look each different
word up once. The model lies in sorted arrays of n-gram hashes. Where it exceeds
the size that one task may hold, it is cut by the character before the predicted
one, which no look-up crosses; each part then scores all texts in a pass of its
own and the passes are added up, so no n-gram is ever left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import bounded, load, stored
from sessionlens.llm.words import language_of, word_counts

ORDER = 5
#: What stands before and after each word; neither can be part of one.
BEGIN, END = " ", "\n"
#: Entries of a model that a task holds at once, at 12 bytes each.
MOST_HELD = 8_000_000
CACHED_WORDS = 300_000
GRAMS_AT_ONCE = 500_000
PART_BYTES = 4 << 20
#: With this many words a text's fit is as much chance as character, and the band around it about 1.4 times as wide.
FEW_WORDS = 50
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 5


def parts_of(text: bytes) -> Iterator[list[bytes]]:
    """Words, which white space parts, in lists of a few megabytes of text."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


# ---------------------------------------------------------------------------
# The language model.
# ---------------------------------------------------------------------------

def highest_counts(words: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: each character of the words with the ``ORDER`` - 1 before it, fewer at a word's beginning."""
    marked = words.select("lang", "n", F.concat(F.lit(BEGIN), F.col("word"), F.lit(END)).alias("marked"))
    ends = marked.select("lang", "n", "marked", F.explode(F.sequence(F.lit(2), F.length("marked"))).alias("end"))
    start = F.greatest(F.lit(1), F.col("end") - ORDER + 1)
    return ends.groupBy("lang", F.substring("marked", start, F.col("end") - start + 1).alias("gram")).agg(F.sum("n").alias("n"))


def discounts(level: DataFrame) -> DataFrame:
    """Modified Kneser-Ney's three discounts of each language, from how many n-grams occur one to four times."""
    sizes = [F.count_if(F.col("n") == i).cast("double").alias(f"n{i}") for i in range(1, 5)]
    counted = level.groupBy("lang").agg(*sizes).withColumn("y", F.expr("coalesce(try_divide(n1, n1 + 2 * n2), 0.5)"))
    each = [F.greatest(F.lit(0.1), F.least(F.lit(0.9 * i), F.coalesce(F.expr(f"{i} - {i + 1} * y * try_divide(n{i + 1}, n{i})"), F.lit(0.5)))).alias(f"d{i}") for i in (1, 2, 3)]
    return counted.select("lang", *each)


def smoothed(level: DataFrame, lower: DataFrame | None) -> DataFrame:
    """``(lang, gram, context, p, backoff)`` of one n-gram length; ``backoff`` is the share that its context leaves to shorter ones."""
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    rows = level.join(F.broadcast(discounts(level)), "lang").withColumn("cut", cut).withColumn("context", F.expr("left(gram, length(gram) - 1)"))
    contexts = rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("backoff"))
    rows = rows.join(contexts, ["lang", "context"])
    if lower is None:
        # Every character gets an equal part of what is left, and so does one that no text holds.
        rows = rows.join(F.broadcast(level.groupBy("lang").agg((1 / (F.count("*") + 1)).alias("shorter"))), "lang")
    else:
        rows = rows.withColumn("suffix", F.expr("substring(gram, 2)")).join(lower.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("shorter")), ["lang", "suffix"])
    return rows.select("lang", "gram", "context", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("backoff") * F.col("shorter")).alias("p"), "backoff")


def levels(words: DataFrame) -> list[DataFrame]:
    """Smoothed n-grams of each length from 1 to ``ORDER``.

    The longest are counted by occurrence, as are those at the beginning of a
    word; any other by how many different characters precede it.
    """
    highest = stored(highest_counts(words), "character-grams")
    counts = [highest.where(F.length("gram") == ORDER)]
    for size in range(ORDER - 1, 0, -1):
        preceded = counts[0].groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        counts.insert(0, stored(preceded.unionByName(highest.where(F.length("gram") == size)), "character-grams"))
    out: list[DataFrame] = []
    for level in counts:
        out.append(stored(smoothed(level, out[-1] if out else None), "smoothed-grams"))
    return out


#: Odd factors, one for each character of an n-gram, that make its key.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def gram_keys(codes: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Key of each n-gram, given as a row of code points that ends in zeros if it is short; ``seed`` tells its language."""
    return ((codes.astype(np.uint64) * FACTORS).sum(axis=1, dtype=np.uint64) ^ np.uint64(seed)).view(np.int64)


def code_points(grams: list[str]) -> np.ndarray:
    return np.array(grams, f"U{ORDER}").view(np.uint32).reshape(-1, ORDER)


def language_seed(language: str) -> int:
    return xxhash.xxh64_intdigest(language.encode())


def keyed(rows: DataFrame) -> DataFrame:
    """``(key, value)`` for rows of ``lang``, ``gram`` and ``value``."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = {language: language_seed(language) for language in batch.column("lang").unique().to_pylist()}
            seed = np.array([seeds[language] for language in batch.column("lang").to_pylist()], np.uint64)
            keys = (gram_keys(code_points(batch.column("gram").to_pylist()), 0).view(np.uint64) ^ seed).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("value")], ["key", "value"])

    return rows.select("lang", "gram", "value").mapInArrow(hashed, "key long, value float")


@dataclass
class GramModel:
    """Log probabilities by the key of an n-gram, and log shares left to shorter n-grams by that of a context.

    ``turn`` of ``turns`` tells which of the characters before the predicted one it covers.
    """

    keys: np.ndarray
    values: np.ndarray
    context_keys: np.ndarray
    context_values: np.ndarray
    unknown: dict[str, float]
    turn: int = 0
    turns: int = 1


def gram_models(words: DataFrame) -> Iterator[GramModel]:
    """The model of ``words``, in as many parts as its size asks for."""
    grams = levels(words)
    entries = reduce(DataFrame.unionByName, [level.select("lang", "gram", "context", F.log("p").cast("float").alias("value"), F.log("backoff").cast("float").alias("left")) for level in grams])
    turns = -(-2 * entries.count() // MOST_HELD)
    turns = turns if turns > 2 else 1
    unknown = {row.lang: float(np.log(row.p)) for row in grams[0].groupBy("lang").agg((F.max("backoff") / (F.count("*") + 1)).alias("p")).collect()}

    def arrays(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = keyed(rows).toArrow()
        keys, values = (table.column(i).to_numpy() for i in range(2))
        order = np.argsort(keys)
        return keys[order], values[order]

    for turn in range(turns):
        mine = entries.where((F.col("context") == "") | (F.ascii(F.expr("right(context, 1)")) % turns == turn))
        contexts = mine.where("context != ''").groupBy("lang", F.col("context").alias("gram")).agg(F.first("left").alias("value"))
        yield GramModel(*arrays(mine), *arrays(contexts), unknown, turn, turns)


def found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key, and no number where it has none."""
    if not len(keys):
        return np.full(len(asked), np.nan)
    at = np.searchsorted(keys, asked).clip(max=len(keys) - 1)
    return np.where(keys[at] == asked, values[at], np.nan).astype(float)


class WordScores(dict):
    """Position of each word of one language in ``scores``, its log-likelihood; both start again once they are full."""

    def __init__(self, model: GramModel, language: str):
        super().__init__()
        self.model, self.language, self.seed = model, language, language_seed(language)
        self.scores = np.zeros(0)

    def backed_off(self, gram: str) -> float:
        """Log probability of an n-gram that no text holds."""
        if len(gram) == 1:
            return self.model.unknown.get(self.language, 0.0)
        keys = gram_keys(code_points([gram[:-1], gram[1:]]), self.seed)
        left = np.nan_to_num(found(self.model.context_keys, self.model.context_values, keys[:1])[0])
        shorter = found(self.model.keys, self.model.values, keys[1:])[0]
        return left + (self.backed_off(gram[1:]) if np.isnan(shorter) else shorter)

    def likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word: the sum over its characters and its end, as far as the model covers them."""
        codes = np.frombuffer(b"".join(b" %b\n" % word for word in words).decode().encode("utf-32-le"), np.uint32)
        starts = np.flatnonzero(codes == ord(BEGIN))
        word = np.cumsum(codes == ord(BEGIN)) - 1
        ends = np.flatnonzero(codes != ord(BEGIN))
        if self.model.turns > 1:
            ends = ends[codes[ends - 1] % self.model.turns == self.model.turn]
        sums = np.zeros(len(words))
        for begin in range(0, len(ends), GRAMS_AT_ONCE):
            end = ends[begin : begin + GRAMS_AT_ONCE]
            places = np.maximum(end - ORDER + 1, starts[word[end]])[:, None] + np.arange(ORDER)
            grams = np.where(places <= end[:, None], codes[np.minimum(places, len(codes) - 1)], 0)
            values = found(self.model.keys, self.model.values, gram_keys(grams, self.seed))
            for i in np.flatnonzero(np.isnan(values)):
                values[i] = self.backed_off("".join(map(chr, grams[i][: end[i] - places[i, 0] + 1])))
            sums += np.bincount(word[end], values, len(words))
        return sums

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word, the same for equal ones in one call, and its log-likelihood."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.scores = np.zeros(0)
        new = [word for word in set(words) if word not in self]
        sums = self.likelihoods(new) if new else np.zeros(0)
        self.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate([self.scores, sums])
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return at, self.scores[at]


# ---------------------------------------------------------------------------
# Counts of single texts.
# ---------------------------------------------------------------------------

def repeated_words(words: np.ndarray) -> int:
    """How many of a text's words lie in a window of ``WINDOW`` words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(words, WINDOW)
    mixed = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    same = same[(windows[order[same]] == windows[order[same + 1]]).all(axis=1)]
    covered = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[same], order[same + 1]]))
    covered[twice] += 1
    covered[twice + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def text_counts(text: bytes) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that equal an earlier one."""
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    starts = len(text) - int(bytes_of[0x80:0xC0].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return starts - int(bytes_of[list(SPACES)].sum()), int(bytes_of[list(SYMBOLS)].sum()), len(lines) - len(set(lines))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, models: Iterable[GramModel], id_column: str, text_column: str, language_column: str) -> DataFrame:
    """``(id, lang, counts, likelihood)``: each text's counts, and the log-likelihood of its words."""
    rows = docs.select(F.col(id_column).alias("id"), language_of(language_column), F.col(text_column).alias("text"))
    schema = rows.select("id", "lang").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("likelihood", "double")

    def scored(model: GramModel) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(vars(model))

        def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, known = GramModel(**shared.value), {}
            for batch in bounded(batches, "text"):
                texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
                words = [text.split() for text in texts]
                languages = batch.column("lang").to_pylist()
                out: list = [None] * len(texts)
                for language in set(languages):
                    if language not in known:
                        known[language] = WordScores(model, language)
                    mine = [at for at, other in enumerate(languages) if other == language]
                    numbers, likelihoods = known[language].of([word for at in mine for word in words[at]])
                    ends = np.cumsum([len(words[at]) for at in mine])
                    for at, end in zip(mine, ends.tolist()):
                        own = slice(end - len(words[at]), end)
                        out[at] = (len(words[at]), *text_counts(texts[at]), repeated_words(numbers[own]), float(likelihoods[own].sum()))
                columns = [pa.array(column) for column in zip(*out)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), *columns], ["id", "lang", *COUNTS, "likelihood"])

        return rows.mapInArrow(counted, schema)

    passes = [stored(scored(model), "text-scores") for model in models]
    if len(passes) == 1:
        return passes[0]
    # A repeated row occurs as often in each pass; its sums are divided among its copies.
    together = reduce(DataFrame.unionByName, passes).groupBy("id", "lang", *COUNTS)
    copies = together.agg(F.sum("likelihood").alias("sum"), (F.count("*") / len(passes)).cast("long").alias("copies"))
    each = copies.withColumn("likelihood", F.col("sum") / F.col("copies")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("id", "lang", *COUNTS, "likelihood")


def bands(rows: DataFrame, width: float) -> DataFrame:
    """``(lang, middle, reach)``: the ``fit`` that a language's texts have, and how far from it they may lie.

    That is ``width`` times the distance between the quartiles beyond them.
    Quartiles come from counts of rounded values, so no task orders all texts.
    """
    steps = rows.groupBy("lang", F.floor(F.col("fit") * 1000).alias("step")).agg(F.count("*").alias("n"))
    quartiles = steps.groupBy("lang").agg(F.expr("percentile(step, array(0.25, 0.75), n)").alias("q"))
    first, third = F.col("q")[0] / 1000, F.col("q")[1] / 1000
    return quartiles.select("lang", ((first + third) / 2).alias("middle"), ((0.5 + width) * (third - first)).alias("reach"))


def failed_counts(least_words: int = 10, most_repeated_percent: int = 20) -> Column:
    """Whether a text has too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))


def quality(
    docs: DataFrame, width: float = 3.0, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Counts, perplexity and verdict of every row's whole text.

    ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    perplexity, low, high, base_failed, kept)``. ``perplexity`` is that of the
    text's characters in the model of its language; a text is kept if its counts
    pass and its perplexity lies between ``low`` and ``high``. These are set for
    each language by the texts whose counts pass, and lie further apart for a
    text of few words.

    Null texts have no words and fail; rows without a language are judged
    together as ``und``. Repeated rows are judged one by one, an empty table
    gives no rows, and other columns are not read.
    """
    rows = docs.select(language_of(language_column), F.col(text_column).alias("text"))
    words = stored(word_counts(rows, parts_of), "words")
    scores = measured(docs, gram_models(words), id_column, text_column, language_column)
    # Each word is also charged for its end.
    scores = scores.withColumn("fit", F.try_divide(-F.col("likelihood"), F.col("word_chars") + F.col("n_words"))).withColumn("base_failed", failed_counts())
    limits = bands(scores.where(~F.col("base_failed")), width)
    reach = F.col("reach") * F.sqrt(1 + F.try_divide(F.lit(FEW_WORDS), F.col("n_words")))
    judged = scores.join(F.broadcast(limits), "lang", "left").withColumn("low", F.col("middle") - reach).withColumn("high", F.col("middle") + reach)
    kept = ~F.col("base_failed") & F.coalesce(F.col("fit").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.select(
        F.col("id").alias(id_column), *COUNTS, F.exp("fit").alias("perplexity"), F.exp("low").alias("low"), F.exp("high").alias("high"), "base_failed", kept.alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality(load(spark, data_dir, "documents"))
