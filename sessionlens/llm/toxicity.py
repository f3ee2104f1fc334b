"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings, filters of several widths slide over them, and
each filter's largest response in the text feeds a logistic output. The network
is trained in numpy on a bounded sample of labelled texts. The decision threshold
is calibrated for each language, as recognised from the text alone, on all other
labelled texts, and scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.languages import LONGEST_CACHED, WORD, LanguageModel, Scorer, in_fold
from sessionlens.llm.languages import train as train_languages
from sessionlens.llm.tables import bounded, load, result_schema, stored

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
LEAST_TEXTS = 3
EPOCHS = 8
BATCH = 64
RATE = 0.01
CALIBRATION_SHARE = 0.2
STEPS = 64  # calibrated thresholds are multiples of 1/128
PADDING, RARE = 0, 1
CACHED_WORDS = 500_000


@dataclass
class Network:
    """``rows`` gives each hash bucket's row of ``embeddings``; words too rare to learn from share one."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    fitted: float = 1.0  # the share of labelled texts that it was fitted to, see in_fit
    thresholds: dict[str, float] = field(default_factory=dict)


class Buckets(dict):
    """Hash bucket of each word, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.encode()) % BUCKETS
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= LONGEST_CACHED:
            self[word] = bucket
        return bucket


def word_buckets(text: str | None, buckets: Buckets) -> np.ndarray:
    words = WORD.findall(text.lower()) if text else []
    return np.fromiter(map(buckets.__getitem__, words), np.int32, len(words))


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all texts, each followed by padding for the widest filter, and where each text starts."""
    gap = np.full(max(WIDTHS), PADDING, np.int32)
    sizes = np.array([len(text) + len(gap) for text in texts])
    return np.concatenate([part for text in texts for part in (text, gap)]), np.cumsum(sizes) - sizes


def responses(network: Network, words: np.ndarray) -> Iterator[np.ndarray]:
    """Each width's filter responses at every position."""
    for width, filters in zip(WIDTHS, network.filters):
        total = np.zeros((len(words), FILTERS), np.float32)
        for i in range(width):
            total[: len(words) - i] += (network.embeddings @ filters[i])[words[i:]]
        yield total


def logits(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    words, starts = joined(texts)
    pooled = np.concatenate([np.maximum.reduceat(found, starts, axis=0) for found in responses(network, words)], axis=1)
    return np.maximum(pooled + network.biases, 0) @ network.weights + network.offset[0]


def gradients(network: Network, texts: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss by embeddings, filters, biases, weights and offset."""
    words, starts = joined(texts)
    ends = np.append(starts[1:], len(words))
    found = list(responses(network, words))
    best = [np.array([each[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)]) for each in found]
    pooled = np.concatenate([np.take_along_axis(each, at, axis=0) for each, at in zip(found, best)], axis=1) + network.biases
    hidden = np.maximum(pooled, 0)
    error = (1 / (1 + np.exp(-(hidden @ network.weights + network.offset[0]))) - toxic) / len(texts)
    back = (error[:, None] * network.weights * (pooled > 0)).astype(np.float32)
    by_embedding, by_filter = np.zeros_like(network.embeddings), [np.zeros_like(f) for f in network.filters]
    for k, (width, at) in enumerate(zip(WIDTHS, best)):
        part = back[:, k * FILTERS : (k + 1) * FILTERS]
        for i in range(width):
            row = words[np.minimum(at + i, len(words) - 1)]
            by_filter[k][i] = np.einsum("tf,tfd->df", part, network.embeddings[row])
            np.add.at(by_embedding, row, part[:, :, None] * network.filters[k][i].T[None])
    by_embedding[PADDING] = 0
    return [by_embedding, *by_filter, back.sum(axis=0), (error @ hidden).astype(np.float32), np.array([error.sum()], np.float32)]


def fit(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 0) -> Network:
    """A network fitted to texts given as word buckets, by Adam over shuffled batches."""
    random = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate([np.unique(text) for text in texts]), minlength=BUCKETS)
    known = np.flatnonzero(seen >= LEAST_TEXTS)
    rows = np.full(BUCKETS, RARE, np.int32)
    rows[known] = np.arange(len(known)) + RARE + 1
    start = lambda *shape, scale: (random.normal(size=shape) * scale).astype(np.float32)
    network = Network(
        rows, start(len(known) + 2, DIMENSIONS, scale=0.1), [start(width, DIMENSIONS, FILTERS, scale=0.3) for width in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32), start(FILTERS * len(WIDTHS), scale=0.3), np.array([np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))], np.float32),
    )
    network.embeddings[PADDING] = 0
    texts = [rows[text] for text in texts]
    parameters = [network.embeddings, *network.filters, network.biases, network.weights, network.offset]
    mean, square, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            step += 1
            for p, g, m, s in zip(parameters, gradients(network, [texts[i] for i in batch], toxic[batch]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def in_fit(key: Column, share: float) -> Column:
    """Whether a labelled text belongs to the given share, chosen by a hash of its id."""
    return F.pmod(F.xxhash64(key, F.lit("toxicity")), F.lit(1 << 20)) < int(share * (1 << 20))


def learn(labelled: DataFrame, max_texts: int = 8000) -> Network | float:
    """A network without thresholds, fitted to at most about ``max_texts`` of the ``(id, text, toxic)`` rows.

    A fifth or more of the rows is left for the thresholds, unless the others
    all have one label. Where all labels agree, the result is that label.
    """
    known = labelled.where("toxic is not null")
    most = max_texts / max(1, known.count())
    for share in (min(1 - CALIBRATION_SHARE, most), min(1.0, most)):
        sample = known.where(in_fit(F.col("id"), share)).orderBy("id", "text").collect()
        toxic = np.array([row.toxic for row in sample], np.float32)
        if len(set(toxic.tolist())) == 2:
            buckets = Buckets()
            network = fit([word_buckets(row.text, buckets) for row in sample], toxic)
            network.fitted = share
            return network
    return float(toxic.mean()) if len(toxic) else 0.0


def raw_scores(docs: DataFrame, network: Network, language: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, logit, language)`` of each row's whole text, before any threshold."""
    shared = docs.sparkSession.sparkContext.broadcast((vars(network), vars(language)))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, language = Network(**shared.value[0]), Scorer(LanguageModel(**shared.value[1]))
        buckets = Buckets()
        for batch in bounded(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            found = logits(network, [network.rows[word_buckets(text, buckets)] for text in texts])
            spoken, _ = language.predict(texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.astype(float)), pa.array(spoken, pa.string())], ["id", "logit", "language"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, result_schema(rows, "logit double, language string")).withColumnRenamed("id", id_column)


def best_threshold(levels: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between score levels that gives the best F1; the highest of equals.

    A level ``n`` stands for scores from ``n / STEPS`` to ``(n + 1) / STEPS``; levels may repeat.
    """
    falling, slot = np.unique(-levels, return_inverse=True)
    texts, toxic = np.bincount(slot, texts), np.bincount(slot, toxic)
    at = int((2 * np.cumsum(toxic) / (np.cumsum(texts) + toxic.sum())).argmax())
    below = 1 - falling[at + 1] if at + 1 < len(falling) else -falling[at]
    return float(below - falling[at]) / 2 / STEPS


def thresholds(scored: DataFrame, least_toxic: int = 10) -> dict[str, float]:
    """The best threshold of each language with enough toxic texts, and a common one under the empty name.

    ``scored`` has ``logit``, ``language`` and ``toxic`` for any number of texts;
    only their counts by language and score level leave Spark.
    """
    level = F.floor(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), "logit")) * STEPS)
    rows = scored.groupBy("language", level.alias("level")).agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).collect()
    names = np.array([row.language for row in rows])
    levels, texts, toxic = (np.array([row[c] for row in rows], np.int64) for c in ("level", "texts", "toxic"))
    found = {"": best_threshold(levels, texts, toxic) if toxic.sum() else 0.0}
    for name in np.unique(names):
        own = names == name
        if toxic[own].sum() >= least_toxic:
            found[str(name)] = best_threshold(levels[own], texts[own], toxic[own])
    return found


def shifted(raw: DataFrame, found: dict[str, float]) -> Column:
    """Scores from 0 to 1 in which every language's threshold lies at 0.5."""
    known = F.create_map(*[F.lit(part) for item in found.items() for part in item])
    return 1 / (1 + F.exp(F.coalesce(known[raw["language"]], F.lit(found[""])) - raw["logit"]))


def train(labelled: DataFrame, language: LanguageModel, max_texts: int = 8000, least_toxic: int = 10) -> Network | float:
    """A network fitted to a bounded share of the ``(id, text, toxic)`` rows and calibrated on all others.

    Languages with fewer than ``least_toxic`` toxic texts among those share a common
    threshold. Where all labels agree, the result is that label.
    """
    network = learn(labelled, max_texts)
    if isinstance(network, Network):
        others = labelled.where("toxic is not null").where(~in_fit(F.col("id"), network.fitted))
        # The label travels beside the id, since ids may repeat.
        keyed = others.select(F.struct("id", "toxic").alias("id"), "text")
        network.thresholds = thresholds(raw_scores(keyed, network, language, "id").select("logit", "language", "id.toxic"), least_toxic)
    return network


def toxicity(docs: DataFrame, network: Network | float, language: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` of each row's whole text; 0.5 or more means toxic, and only the text decides.

    A null or wordless text gets the score of an empty one. Repeated rows are
    scored one by one; an empty table gives no rows; other columns are not read.
    """
    if isinstance(network, float):
        return docs.select(F.col(id_column), F.lit(network).alias("score"))
    raw = raw_scores(docs, network, language, id_column, text_column)
    return raw.select(F.col(id_column), shifted(raw, network.thresholds).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; ``held_out`` marks the others.

    All documents are scored once; the thresholds come from those scores too.
    """
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    taught = docs.where(~held_out)
    language = train_languages(taught)
    network = learn(taught.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", "toxic"))
    if isinstance(network, Network):
        raw = stored(raw_scores(docs, network, language), "toxicity-scores")
        others = raw.where(~held_out & ~in_fit(F.col("doc_id"), network.fitted)).join(labels.where("toxic is not null"), "doc_id")
        scores = raw.select("doc_id", shifted(raw, thresholds(others)).alias("score"))
    else:
        scores = docs.select("doc_id", F.lit(network).alias("score"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
