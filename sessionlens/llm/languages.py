"""Language identification by word frequencies, with character n-grams for unseen words.

A text's words are scored by their log frequency in each language. A word that
was not seen in training is scored by its n-grams instead: by the longest ones
of which any is known, from four characters down to one. Word and n-gram counts
come from Spark aggregations over labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import bounded, load, result_schema, stored

WORD = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
LONGEST_GRAM = 4
CACHED_WORDS = 200_000
LONGEST_CACHED = 64


@dataclass
class LanguageModel:
    """Log frequencies per language: one row of ``word_scores`` or ``gram_scores`` for each word or n-gram."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts (row per item, column per language) to log frequencies, with half an occurrence added to each."""
    smoothed = counts + 0.5
    return np.log(smoothed / smoothed.sum(axis=0, keepdims=True)) if len(counts) else smoothed


def marked_grams(word: str, size: int) -> list[str]:
    marked = f"_{word}_"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def item_grams(marked: Column, size: int) -> Column:
    """Spark's counterpart of ``marked_grams``; a shorter word has none."""
    starts = F.sequence(F.lit(1), F.length(marked) - size + 1)
    return F.when(F.length(marked) >= size, F.transform(starts, lambda at: F.substring(marked, at, F.lit(size)))).otherwise(F.array().cast("array<string>"))


def fair_shares(sizes: dict[str, int], most: int) -> dict[str, float]:
    """The share of each group's rows to take for ``most`` rows in all: small groups whole, the others evenly."""
    shares, left = {}, most
    for done, (name, size) in enumerate(sorted(sizes.items(), key=lambda item: (item[1], item[0]))):
        taken = min(size, left // (len(sizes) - done))
        shares[name], left = taken / size, left - taken
    return shares


def train(
    labelled: DataFrame, max_documents: int = 20_000, max_words: int = 100_000, max_grams: int = 50_000,
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled texts.

    Rows without a text or language teach nothing. Where there are more than
    ``max_documents``, a share of each language's rows chosen by a hash of the id is
    used, so that a rare language is taken whole. The
    model keeps the most frequent ``max_words`` words and ``max_grams`` n-grams,
    ties in alphabetical order.
    """
    known = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    ).where("text is not null and language is not null")
    sizes = {row.language: row["count"] for row in known.groupBy("language").count().collect()}
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(part) for name, share in fair_shares(sizes, max_documents).items() for part in (name, share)])
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < shares[F.col("language")] * (1 << 20)) if sizes else known
    columns = [f"n{i}" for i in range(len(languages))]
    words = stored(
        chosen.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("total"), *[F.count_if(F.col("language") == name).alias(c) for name, c in zip(languages, columns)]),
        "language-words",
    )
    parts = F.flatten(F.array(*[item_grams(F.concat(F.lit("_"), F.col("item"), F.lit("_")), size) for size in range(1, LONGEST_GRAM + 1)]))
    grams = words.where(F.length("item") <= LONGEST_CACHED).select("total", *columns, F.explode(parts).alias("item"))
    grams = grams.groupBy("item").agg(F.sum("total").alias("total"), *[F.sum(c).alias(c) for c in columns])

    def most_frequent(items: DataFrame, count: int) -> tuple[dict[str, int], np.ndarray]:
        rows = items.orderBy(F.desc("total"), "item").limit(count).collect()
        scores = log_frequencies(np.array([[row[c] for c in columns] for row in rows], float).reshape(len(rows), len(columns)))
        return {row["item"]: i for i, row in enumerate(rows)}, scores

    return LanguageModel(languages, *most_frequent(words, max_words), *most_frequent(grams, max_grams))


class Scorer(dict):
    """Row of ``scores`` for each word; unseen words get theirs from n-grams and are kept up to a bound."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.used = model, len(model.words)
        self.scores = np.zeros((self.used + CACHED_WORDS, len(model.languages)))
        self.scores[: self.used] = model.word_scores

    def unseen(self, word: str) -> np.ndarray:
        """The mean log frequency of the longest known n-grams; the same for every language if there are none."""
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            rows = [self.model.grams[gram] for gram in marked_grams(word, size) if gram in self.model.grams]
            if rows:
                return self.model.gram_scores[rows].mean(axis=0)
        return np.zeros(len(self.model.languages))

    def __missing__(self, word: str) -> int:
        at = self.used
        self.scores[at] = self.unseen(word)
        self.used += 1
        self[word] = at
        return at

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words and its summed scores by language."""
        counts, sums = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.model.languages)))
        for i, text in enumerate(texts):
            words = WORD.findall(text.lower()) if text else []
            counts[i] = len(words)
            for start in range(0, len(words), CACHED_WORDS // 2):
                part = words[start : start + CACHED_WORDS // 2]
                if self.used + len(part) > len(self.scores):
                    self.clear()
                    self.update(self.model.words)
                    self.used = len(self.model.words)
                sums[i] += self.scores[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return counts, sums

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; undetermined and 0 without any letter."""
        counts, sums = self.totals(texts)
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = [self.model.languages[i] if n else UNDETERMINED for i, n in zip(sums.argmax(axis=1), counts)]
        return best, np.where(counts > 0, 1 / odds.sum(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of each row's whole text; only the text decides.

    A null text, or one without a letter, is undetermined (``und``, score 0), as
    is every text if the model was trained on nothing. Languages that tie go to
    the first in alphabetical order. Repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(LanguageModel(**shared.value))
        for batch in bounded(batches, "text"):
            languages, scores = scorer.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(languages, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(identified, result_schema(rows, "lang_pred string, score double")).withColumnRenamed("id", id_column)


def in_fold(document_id: Column, folds: int, fold: int) -> Column:
    """Whether the document belongs to one of ``folds`` parts, dealt by a checksum of its id."""
    return F.crc32(document_id.cast("string")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = load(spark, data_dir, "documents")
    model = train(docs.where(~in_fold(F.col("doc_id"), 4, 2)))
    return identify(docs, model).withColumn("held_out", in_fold(F.col("doc_id"), 4, 2)).select("doc_id", "held_out", "lang_pred", "score")
