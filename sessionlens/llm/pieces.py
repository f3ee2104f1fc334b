"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a space as the marker ``▁``. Where no piece of the model
has a marker after another character, a text's segmentation is that of its
marked words, one after another. Each batch of texts is therefore cut into
marked words, every distinct word is segmented (and decoded) once, and the ids
are joined back by the words' positions.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sessionlens.llm.tables import bounded, load, result_schema

MARKER = "▁"
#: A marker (or the space that becomes one) after another character starts a new word; the model's own marker replaces it.
BOUNDARY = regex.compile(f"(?<=[^ {MARKER}])[ {MARKER}]")
CACHED_WORDS = 100_000
LONGEST_CACHED = 64


def words_are_separable(model: SentencePieceProcessor) -> bool:
    """Whether the model segments each marked word on its own: no normalisation, and no piece that crosses a marker."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    keeps_text = model.encode(" a  b\t ", out_type=str) == model.encode(" a", out_type=str) + model.encode(" b\t", out_type=str) + [MARKER]
    return keeps_text and not any(regex.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)


class WordTable:
    """Ids and decoded text of distinct marked words, kept between batches up to a bound."""

    def __init__(self, model_bytes: bytes):
        self.model = SentencePieceProcessor(model_proto=model_bytes)
        if not words_are_separable(self.model):
            raise ValueError("this model's pieces can cross word markers; its texts can't be segmented word by word")
        self.known: dict[str, tuple[np.ndarray, str]] = {}

    def segments(self, words: list[str]) -> list[tuple[np.ndarray, str]]:
        """One entry per word of ``words``, which are distinct."""
        new = [word for word in words if word not in self.known]
        ids = self.model.encode(new, num_threads=1)
        marker = [self.model.piece_to_id(MARKER)]
        ids = [found or marker for found in ids]
        fresh = {word: (np.array(found, np.int32), text) for word, found, text in zip(new, ids, self.model.decode(ids, num_threads=1) if new else [])}
        out = [fresh.get(word) or self.known[word] for word in words]
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known = {}
        self.known |= {word: entry for word, entry in fresh.items() if len(word) <= LONGEST_CACHED}
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All ids of the texts one after another, each text's number of ids, and the decoded texts."""
        split = [BOUNDARY.split(text) if text else [] for text in texts]
        counts = np.array([len(words) for words in split])
        table: dict[str, int] = {}
        position = np.array([table.setdefault(word, len(table)) for words in split for word in words], np.int64)
        entries = self.segments(list(table))
        sizes = np.array([len(ids) for ids, _ in entries], np.int64)
        pool = np.concatenate([ids for ids, _ in entries]) if entries else np.empty(0, np.int32)
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[position]
        ends = np.cumsum(lengths)
        ids = pool[np.repeat(starts[position] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        per_text = np.diff(np.concatenate([[0], ends])[bounds])
        decoded = [" ".join([entries[table[word]][1] for word in words]) for words in split]
        return ids, per_text, decoded


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids, decoded)``: the piece ids of each row's whole text with an end id, and the text they decode to.

    Equal to the library's own encoding without sampling. A null text counts as
    empty: the end id alone, decoded to an empty text. Repeated rows are encoded
    one by one, an empty table gives no rows, and other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        end = table.model.eos_id()
        for batch in bounded(batches, "text", 2 << 20):
            ids, sizes, decoded = table.encode([text or "" for text in batch.column("text").to_pylist()])
            with_end = np.insert(ids, np.cumsum(sizes), end).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(with_end))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encoded, result_schema(rows, "ids array<int>, decoded string")).withColumnRenamed("id", id_column)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = encode_and_decode(load(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
