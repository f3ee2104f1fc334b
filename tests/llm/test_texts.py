"""Operators on single texts, against the tokenizer libraries, brute force and held-out labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sessionlens.llm import decontaminate, languages, pieces, token_counts, toxicity


def test_token_counts_equal_the_library(spark, odd_docs, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.token_counts(odd_docs, path).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        text = odd_texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.token_counts(odd_docs.limit(0), path).count() == 0


def test_pieces_equal_the_library(odd_docs, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = pieces.encode_and_decode(odd_docs, path).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        ids = library.encode(odd_texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert pieces.encode_and_decode(odd_docs.limit(0), path).count() == 0


def test_languages_of_known_and_unseen_words(spark, odd_docs):
    # Made-up training texts in two languages.
    taught = spark.createDataFrame([(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de"), (3, None, "en"), (4, "x", None)], "doc_id long, text string, lang string")
    model = languages.train(taught)
    asked = spark.createDataFrame([(1, "the tree"), (2, "der Baum"), (3, "Bäume undhaus"), (4, "?! 7"), (5, None)], "doc_id long, text string")
    found = {row.doc_id: row for row in languages.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "de", "und", "und"]
    assert found[4].score == 0 and 0.5 < found[1].score <= 1
    assert languages.identify(odd_docs, model).count() == odd_docs.count()
    nothing = languages.train(taught.limit(0))
    assert {row.lang_pred for row in languages.identify(asked, nothing).collect()} == {"und"}


def test_rare_languages_are_sampled_whole():
    shares = languages.fair_shares({"en": 10_000, "de": 600, "is": 5}, 1000)
    assert shares["is"] == 1 and shares["de"] == 497 / 600 and shares["en"] == 498 / 10_000
    assert languages.fair_shares({"en": 3, "de": 4}, 100) == {"en": 1, "de": 1} and languages.fair_shares({}, 5) == {}


def test_held_out_languages(spark, sf001):
    found = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_leaks_are_found_up_to_the_edit_budget(spark, odd_docs):
    # Made-up item and texts: exact, in other case and spacing, lightly edited, heavily edited.
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"
    edited = item.replace("quick", "quack").replace("seven", "eleven")
    rows = [(1, f"intro {item} outro"), (2, item.upper().replace(" ", ",\n ")), (3, f"{'filler text ' * 300}{edited}"), (4, item[::2] * 2), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", None), ("c", "tiny"), ("d", "another item that no text of the test holds in any form")], "item_id string, text string")
    found = {row.doc_id: row for row in decontaminate.contaminated(docs, benchmark).collect()}
    assert set(found) == {1, 2, 3} and {row.item_id for row in found.values()} == {"a"}
    assert found[1].edits == 0 and found[2].edits == 0 and 0 < found[3].edits <= len(item) // 10
    in_blocks = decontaminate.contaminated(docs, benchmark, block_bytes=60).select("doc_id").collect()
    assert {row.doc_id for row in in_blocks} == {1, 2, 3}
    assert decontaminate.contaminated(odd_docs, benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_with_all_their_edits(spark):
    # Made-up items of 12, 21 and 30 characters, with one edit in every ten, spread as evenly as they can be.
    items = ["orange kites", "seven quiet grey foxes"[:21], "a painted boat under the bridge"[:30]]
    edited = [items[0][:6] + "7" + items[0][7:], items[1][:7] + "9" + items[1][8:14] + "9" + items[1][15:],
              items[2][:7] + "9" + items[2][8:15] + "9" + items[2][16:23] + "9" + items[2][24:]]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in enumerate(edited)] + [(9, "nothing of the kind")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id, row.edits) for row in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0, 1), (1, 1, 2), (2, 2, 3)}


def test_cut_off_items_count_for_the_text_that_holds_them():
    # Made-up item; the texts hold it without its first or last characters, next to texts without it.
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"
    items = decontaminate.Items(["a"], [decontaminate.normalised(item)], 0.1)
    texts = ["a clean text", item[5:] + " and more", "another clean text", "more and " + item[:-5], "", item[2:-3], "clean"]
    found = {row: match for (row, _), match in decontaminate.search(texts, items).items()}
    assert found == {1: (5, 0, len(item) - 5), 3: (5, 9, len(item) + 4), 5: (5, 0, len(item) - 5)}


def test_alignment_equals_edit_distance():
    random = np.random.default_rng(0)
    for _ in range(30):
        item, data = random.integers(97, 100, 12).astype(np.uint8), random.integers(97, 100, 25).astype(np.uint8)
        row = np.zeros(len(data) + 1, int)
        for symbol in item:
            new = np.empty_like(row)
            new[0] = row[0] + 1
            for j in range(1, len(row)):
                new[j] = min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (data[j - 1] != symbol))
            row = new
        assert decontaminate.aligned(item, data, -30, 30)[0] == row.min()


def test_thresholds_give_each_language_its_best_f1(spark):
    # Made-up scores: toxic texts start at 2 in one language and at -1 in the other; a third has too few.
    rows = [(i / 10, "en", int(i >= 20)) for i in range(-50, 50)] + [(i / 10, "de", int(i >= -10)) for i in range(-50, 50)] + [(9.0, "fr", 1)]
    found = toxicity.thresholds(spark.createDataFrame(rows, "logit double, language string, toxic int"))
    assert set(found) == {"", "en", "de"} and 1.9 < found["en"] <= 2 and -1.1 < found["de"] <= -1
    assert toxicity.thresholds(spark.createDataFrame([], "logit double, language string, toxic int")) == {"": 0.0}


def test_toxic_words_are_learned_for_unseen_texts(spark, odd_docs):
    # Made-up texts: those that hold "grumbug" are labelled toxic.
    words = np.random.default_rng(1).integers(0, 60, (600, 12))
    rows = [(i, " ".join(f"w{chr(97 + w // 26)}{chr(97 + w % 26)}" for w in line) + (" grumbug" if i % 4 == 0 else "") + " end", int(i % 4 == 0)) for i, line in enumerate(words)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    language = languages.train(labelled.select("id", "text", F.lit("xx").alias("lang")), id_column="id")
    network = toxicity.train(labelled.where("id < 500"), language)
    scored = toxicity.toxicity(labelled, network, language, id_column="id").join(labelled, "id").where("id >= 500")
    assert scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    odd = toxicity.toxicity(odd_docs, network, language).collect()
    assert len(odd) == odd_docs.count() and all(0 <= row.score <= 1 for row in odd)
    assert toxicity.train(labelled.where("toxic = 0"), language) == 0.0
    assert toxicity.train(labelled.limit(0), language) == 0.0
