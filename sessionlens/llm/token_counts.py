"""Token counts of whole texts under a byte-level BPE tokenizer.

A byte-level BPE never merges across pre-tokens, so a text's count is the sum
of its pre-tokens' lengths in tokens. The lengths of the pre-tokens that are
frequent in the corpus are computed once and broadcast; rarer ones are encoded
where they are met and kept in a bounded cache of the Python worker. Pre-tokens
themselves are never shuffled: their frequencies come from a sketch that each
task fills and that has a fixed size.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm.tables import bounded, load, result_schema

#: How byte-level BPE vocabularies of this family cut a text, with white space as Unicode defines it.
PRE_TOKEN = regex.compile(
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for Spark's regular expressions. It only ranks pre-tokens by frequency, so exotic white space may differ.
PRE_TOKEN_SQL = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

FREQUENT = 10_000
TASKS_MERGED = 64
CACHED = 200_000
LONGEST_CACHED = 64


class Lengths(dict):
    """Tokens of each pre-token: the frequent ones from the start, others as they are met.

    The cache starts again from the frequent ones once it is full, and long
    pre-tokens are not kept, so its memory is bounded.
    """

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        length = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = length
        return length


class Counter:
    """Counts the tokens of whole texts.

    A text that holds a special token's string, or a character newer than this
    Python's Unicode tables (libraries disagree on whether it is a letter), is
    encoded whole by the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths = Lengths(self.tokenizer, frequent)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.settled: set[str] = set()

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        new = set(text) - self.settled
        if new:
            unknown = {c for c in new if unicodedata.category(c) == "Cn"}
            self.settled |= new - unknown
            if unknown:
                return self.whole(text)
        if any(s in text for s in self.special):
            return self.whole(text)
        return sum(map(self.lengths.__getitem__, PRE_TOKEN.findall(text)))

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def frequent_pre_tokens(docs: DataFrame, text_column: str = "text", count: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of all texts, by a mergeable sketch of fixed size."""
    pieces = docs.select(
        F.explode(F.regexp_extract_all(F.col(text_column), F.lit(PRE_TOKEN_SQL), F.lit(0))).alias("piece")
    ).where(F.length("piece") <= LONGEST_CACHED)
    # Sketches are merged in two steps, so that no task reads those of all others.
    nearby = pieces.groupBy(F.floor(F.spark_partition_id() / TASKS_MERGED)).agg(F.expr(f"approx_top_k_accumulate(piece, {2 * count})").alias("sketch"))
    merged = nearby.groupBy(F.lit("all").alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {2 * count})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {count})").alias("top")).first()
    return [row.item for row in top.top] if top else []


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of each row's whole text, without begin, end or padding tokens.

    A null text counts as empty: 0 bytes and 0 tokens. Repeated rows are counted
    one by one, an empty table gives no rows, and other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    count = Counter(tokenizer_json, {})
    frequent = {piece: count.whole(piece) for piece in frequent_pre_tokens(docs, text_column)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Counter(*shared.value)
        for batch in bounded(batches, "text"):
            texts = batch.column("text")
            tokens = pa.array([count(text.as_py()) for text in texts], pa.int64())
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(counted, result_schema(rows, "n_bytes long, n_tokens long"))
    return out.withColumnRenamed("id", id_column)


def over_limit(n_tokens: Column, limit: int = 1024) -> Column:
    return n_tokens > limit


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(load(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", over_limit(F.col("n_tokens")))
