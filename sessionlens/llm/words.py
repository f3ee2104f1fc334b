"""Counts of the words of a whole corpus, by language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import bounded

NO_LANGUAGE = "und"
HELD_WORDS = 300_000

#: Cuts UTF-8 text into lists of words, each list of bounded size.
Splitter = Callable[[bytes], Iterable[list[bytes]]]


def language_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")


def texts_by_language(batch: pa.RecordBatch, between: bytes) -> Iterator[tuple[str, bytes]]:
    """The batch's texts in UTF-8, joined by ``between`` where they share a language; null texts count as empty."""
    texts: dict[str, list[bytes]] = {}
    for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts.setdefault(language, []).append((text or "").encode())
    for language, parts in texts.items():
        yield language, between.join(parts)


def word_counts(rows: DataFrame, split: Splitter, between: bytes = b"\n", ignored: bytes | None = None) -> DataFrame:
    """``(lang, word, n)`` for ``rows`` of ``lang`` and ``text``: how often each word occurs in all texts of a language.

    Words are counted within each task first, in tables of bounded size, so that
    a frequent word is shuffled a few times per task however often it occurs.
    """

    def table(counts: dict[str, Counter]) -> pa.RecordBatch:
        languages, words, sizes = [], [], []
        for language, found in counts.items():
            found.pop(ignored, None)
            languages += [language] * len(found)
            words += found.keys()
            sizes += found.values()
        return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64())], ["lang", "word", "n"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in bounded(batches, "text"):
            for language, text in texts_by_language(batch, between):
                for words in split(text):
                    counts.setdefault(language, Counter()).update(words)
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield table(counts)
                counts = {}
        yield table(counts)

    return rows.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
