"""Operators that compare rows, against brute force, and the pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sessionlens.llm import cells, embedding_links, licences, quotes, repeats, simhash


def components(linked):
    """Smallest member reachable from each row of a boolean matrix."""
    root = list(range(len(linked)))
    for _ in root:
        root = [min([root[i], *(root[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(root))]
    return root


def test_fingerprint_links_equal_brute_force():
    random.seed(2)
    near = [random.getrandbits(64) for _ in range(4)]
    prints = []
    for _ in range(150):
        value = random.choice(near)
        for _ in range(random.randint(0, 5)):
            value ^= 1 << random.randrange(64)
        prints.append(value)
    prints, cell = np.array(prints, np.uint64), np.sort(np.random.default_rng(0).integers(0, 3, 150))
    linked = (np.bitwise_count(prints[:, None] ^ prints[None]) <= 3) & (cell[:, None] == cell[None])
    assert simhash.clusters(cell, prints).tolist() == components(linked)


def test_near_duplicates_keep_odd_rows(odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {row.doc_id: row for row in found}
    assert [by_id[i].component_id for i in (0, 1, 2, 3)] == [0, 0, 0, 0] and by_id[0].fingerprint == 0
    assert by_id[5].component_id == 4
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def kept_by_brute_force(texts, length):
    seen = {}
    for text in texts:
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = True
        out.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, block_rows):
    # Made-up texts that share parts of one passage, and periodic ones.
    monkeypatch.setattr(cells.cells, "__defaults__", (block_rows,))
    random.seed(5)
    noise = lambda n: "".join(random.choice("ab cdé") for _ in range(n))
    passage = noise(900)
    texts = [passage, f"x{passage[:500]}y", "z" * 1500, "q" * 399, None, "", "ab" * 400, passage[100:499]]
    for _ in range(25):
        at = random.randint(0, 500)
        texts.append(noise(random.randint(0, 300)) + passage[at : at + random.randint(380, 420)] + noise(random.randint(0, 300)))
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = kept_by_brute_force([(text or "").encode() for text in texts], repeats.LENGTH)
    assert {row.doc_id: bytes(row.kept) for row in found} == dict(enumerate(want))


def test_repeated_rows_repeat_each_other(spark, odd_docs):
    twice = spark.createDataFrame([(1, "abc " * 50 + "d" * 300), (1, "abc " * 50 + "d" * 300)], "doc_id long, text string")
    assert [len(row.kept) for row in repeats.remove_repeats(twice).collect()] == [0, 0]
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_periodic_text_is_listed_in_few_contexts():
    for text in (b" " * 200_000, b"abc " * 50_000):
        contexts = list(repeats.listed_contexts(1, text, repeats.LENGTH))
        assert len(contexts) < 20 and sum(context[3] for context in contexts) > 40_000


def test_embedding_links_equal_brute_force(spark):
    random_rows = np.random.default_rng(3)
    centres = random_rows.normal(size=(12, 64))
    rows = []
    for i in range(500):
        centre = centres[random_rows.integers(0, 12)]
        vector = centre / np.linalg.norm(centre) + random_rows.normal(size=64) * random_rows.choice([0, 0.012, 0.02])
        rows.append((i, [float(np.float32(x)) for x in vector], int(random_rows.integers(0, 2)) if i % 50 else None))
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] + [1.0] * 63]
    table = spark.createDataFrame(rows + [(900 + i, vector, 1) for i, vector in enumerate(odd)], "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: (row.n_links, row.component_id) for row in embedding_links.linked_vectors(table).collect()}
    usable = [row for row in rows if row[2] is not None]
    vectors, labels = embedding_links.unit(np.array([row[1] for row in usable])), np.array([row[2] for row in usable])
    linked = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    want = {key: (0, key) for key in found} | {row[0]: (int(n), usable[root][0]) for row, n, root in zip(usable, linked.sum(axis=1), components(linked))}
    missed = sum(want[key][0] - found[key][0] for key in found)
    assert len(found) == 506 and 0 <= missed <= 0.01 * linked.sum()
    assert embedding_links.linked_vectors(table.limit(0)).count() == 0
    mixed = spark.createDataFrame([(i, [1.0] * (64 if i % 2 else 32), 1) for i in range(6)], table.schema)
    assert {row.vec_id: (row.n_links, row.component_id) for row in embedding_links.linked_vectors(mixed).collect()} == {i: (2, i % 2) for i in range(6)}


def test_replies_follow_what_they_quote(spark):
    # Made-up messages; turn 3 answers turn 0, turn 4 answers turn 3.
    rows = [
        (1, 0, "user", "Where is the key?"), (1, 1, "user", "Another matter."), (1, 2, "assistant", "> another  MATTER\nYes."),
        (1, 3, "assistant", "> Where is the key?\nUnder the mat."), (1, 4, "user", ">> Where is the key?\n> Under the mat.\nThanks!"),
        (2, 0, "user", "> Where is the key?\nQuoted from elsewhere."), (2, 1, "user", None), (2, None, "user", "no turn"),
    ]
    found = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(row.conv_id, row.turn): (row.text, row.reply_to, row.thread, row.depth) for row in found.collect()}
    assert got[1, 2] == ("Yes.", 1, 1, 1) and got[1, 3] == ("Under the mat.", 0, 0, 1) and got[1, 4] == ("Thanks!", 3, 0, 2)
    assert got[2, 0] == ("Quoted from elsewhere.", None, 0, 0) and got[2, 1] == (None, None, 1, 0) and len(got) == 8


@pytest.mark.parametrize("turns", [4096, 2])
def test_replies_go_to_the_latest_earlier_writer_of_a_line(spark, monkeypatch, turns):
    # Made-up messages in which a line recurs.
    monkeypatch.setattr(quotes, "TURNS", turns)
    rows = [(1, 0, "user", "Thanks!"), (1, 1, "user", "> Thanks!\nFor what?"), (1, 3, "user", "Thanks!"), (1, 6, "user", "> thanks\nWelcome."), (1, 7, "user", "Thanks!")]
    found = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {row.turn: row.reply_to for row in found.collect()} == {0: None, 1: 0, 3: None, 6: 3, 7: None}


def test_nested_quotes_link_where_outer_ones_have_no_source(spark):
    # Made-up messages; the one that turn 2 answers is missing.
    rows = [(1, 0, "user", "Where is the key?"), (1, 2, "user", ">> Where is the key?\n> Under the mat.\nThanks!")]
    found = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {row.turn: (row.reply_to, row.thread, row.depth) for row in found.collect()} == {0: (None, 0, 0), 2: (0, 0, 1)}


def test_licence_families(spark, odd_docs):
    # Made-up documents around common notices.
    texts = ["First line.\nReleased under the MIT License.\nlast", "This work is licensed under the GNU General Public License, version 3.",
             "Licensed under the Riverbank Sharing Terms.", "He lost his driving license after the accident.", "nothing", None]
    found = {row.doc_id: row for row in licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {key: (row.family, row.confirmed) for key, row in found.items()} == {0: ("mit", True), 1: ("gpl", True), 2: ("unknown", False)}
    assert found[0].line == 1
    assert licences.licence_notices(odd_docs).count() == 0


def test_licence_texts_are_read_across_wrapped_lines(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    docs = spark.createDataFrame([(0, f"A title\n\n{mit}\n\nA last line."), (1, bsd)], "doc_id long, text string")
    found = licences.licence_notices(docs).collect()
    assert {(row.doc_id, row.line, row.text, row.family, row.confirmed) for row in found} == {(0, 2, mit, "mit", True), (1, 0, bsd, "bsd", True)}


def test_licences_are_named_without_english_legal_words(spark):
    # Made-up documents: notices in several languages, then prose with the same small words.
    texts = ["This text is available under CC BY-SA 4.0.", "Lizenziert unter CC BY 4.0", "Publicado bajo la licencia MIT.", "Tous droits réservés.",
             "Der Hund, der mit uns kam, schläft unter der Treppe.", "Elle est sous la pluie.", "This is the end of the road."]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: (row.family, row.confirmed) for row in found} == {0: ("cc-by-sa", True), 1: ("cc-by", True), 2: ("mit", True), 3: ("proprietary", True)}


def test_pipeline_stages_take_effect(spark, tmp_path, tokenizer_dir):
    # Made-up corpus: a text without letters, a copy, a shared passage and a benchmark leak.
    random.seed(9)
    words = lambda n: " ".join("".join(random.choice("abcdefgh") for _ in range(random.randint(2, 7))) for _ in range(n))
    leak, shared = words(30), words(58)
    texts = ["123 !!", words(200), None, f"{words(100)} {shared} {words(90)}", f"{words(100)} {shared} {words(80)}", f"{words(60)} {leak} {words(60)}"]
    texts.append(texts[1])
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row.decoded for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 3, 4} and found[1] == texts[1]
    assert shared[5:-5] not in found[3] and texts[3].startswith(found[3][:100])


def test_pipeline_stages_keep_clean_odd_rows(spark, tmp_path):
    # Made-up rows: no id, one id for two texts, a repeated row, a replacement character of the text's own, clashing columns.
    random.seed(4)
    words = lambda n: " ".join("".join(random.choice("abcdefgh") for _ in range(random.randint(2, 7))) for _ in range(n))
    leak, shared = words(30), "é" * 300
    texts = [(None, words(50)), (None, words(60)), (7, words(70)), (7, words(80)), (8, f"\ufffd{words(9)}x{shared}"), (9, f"{words(9)}{shared}"), (None, f"{words(20)} {leak}")]
    columns = "doc_id long, text string, lang string, key int, row string, id string, about string"
    docs = spark.createDataFrame([(*pair, "en", 1, "r", None, "a") for pair in [*texts, texts[2]]], columns)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pairs = lambda frame: sorted(((row.doc_id, row.text) for row in frame.collect()), key=str)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert pairs(corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))) == sorted(texts, key=str)
    assert pairs(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted([*texts[:-1], texts[2]], key=str)
    cut = dict(pairs(corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path))))
    assert cut[8] == texts[4][1].removesuffix(shared) and cut[9] == texts[5][1].removesuffix(shared)
