"""A text corpus made ready for language-model training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. All but the last return the columns of ``docs``; the last
gives the documents' piece ids and the text that these decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import decontaminate, languages, pieces, repeats, simhash
from sessionlens.llm.tables import load, stored

#: Nearly all passages of 50 words are longer.
PASSAGE_BYTES = 240


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: without a text, or without any letter in it."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = languages.identify(rows, languages.train(docs), id_column="row")
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """Each row with its text and a key that only rows of one id and text share; rows without an id sort last."""
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    return docs.select(key.alias("key"), "text", F.struct(*docs.columns).alias("row"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once if its row is repeated.

    Different texts under one id, or under none, are different documents.
    """
    rows = keyed(docs)
    found = simhash.near_duplicates(rows, id_column="key")
    first = found.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def whole_characters(kept: Column) -> Column:
    """Bytes as text, without the characters that a cut has parted.

    The text's own replacement characters are kept, in the guise of a code that is no character.
    """
    own = F.replace(kept.cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    whole = F.replace(F.make_valid_utf8(own), F.lit("\ufffd"), F.lit(""))
    return F.replace(whole, F.lit("\ufdd0"), F.lit("\ufffd"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages of about 50 words that occur elsewhere out of the texts; a document of which nothing is left goes."""
    others = F.struct(*[name for name in docs.columns if name != "text"])
    about = F.struct(others.alias("others"), F.isnull("text").alias("missing"))
    found = repeats.remove_repeats(docs.select(about.alias("about"), "text"), PASSAGE_BYTES, id_column="about")
    untouched = F.size("spans") == 0
    text = F.when(untouched, F.col("kept").cast("string")).otherwise(whole_characters(F.col("kept")))
    rest = found.select("about", untouched.alias("untouched"), F.when(~F.col("about.missing"), text).alias("text"))
    columns = [F.col("text") if name == "text" else F.col("about.others").getField(name).alias(name) for name in docs.columns]
    return rest.where("untouched or trim(text) != ''").select(columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = keyed(docs)
    leaks = decontaminate.contaminated(rows, load(spark, data_dir, "benchmark"), id_column="key")
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids with an end id, and the text that they decode to."""
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
