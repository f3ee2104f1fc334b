"""Quality rules against plain Python, and the language model against its own laws."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sessionlens.llm import perplexity


def counts_by_brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(odd_docs, odd_texts, spark):
    random.seed(1)
    texts = odd_texts + [" ".join(random.choices("a b é# <c> d\n e f \x0b".split(" "), k=40)) for _ in range(40)]
    docs = spark.createDataFrame([(i, text, None if i % 3 else "en", 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, lang string, n int, fit int")
    found = {row.doc_id: row for row in perplexity.quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, (n, chars, symbols, lines, repeated) = found[i], counts_by_brute_force(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert row.base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (row.kept and row.base_failed)
    assert perplexity.quality(docs.limit(0)).count() == 0


@pytest.fixture
def words(spark):
    random.seed(4)
    made_up = ["".join(random.choices("abcd", k=random.randint(1, 7))) for _ in range(300)]
    return spark.createDataFrame([("en", word, n) for word, n in Counter(made_up).items()], "lang string, word string, n long")


def test_probabilities_after_each_context_sum_to_one(words):
    model = next(perplexity.gram_models(words))
    scores = perplexity.WordScores(model, "en")
    for context in (" ", " a", "a", "ab", "bcda", " ddd", "zz"):
        total = 0.0
        for character in "abcd\nz":
            gram = (context + character)[-perplexity.ORDER :]
            seen = perplexity.found(model.keys, model.values, perplexity.gram_keys(perplexity.code_points([gram]), scores.seed))[0]
            total += np.exp(scores.backed_off(gram) if np.isnan(seen) else seen)
        assert total == pytest.approx(1, abs=1e-4), context


def test_parts_of_a_model_give_the_whole_score(words, monkeypatch):
    texts = [b"abcd", b"dcba", b"zebra", b"a"]
    whole = perplexity.WordScores(next(perplexity.gram_models(words)), "en").of(texts)[1]
    monkeypatch.setattr(perplexity, "MOST_HELD", 500)
    parts = [perplexity.WordScores(model, "en").of(texts)[1] for model in perplexity.gram_models(words)]
    assert len(parts) > 2 and np.allclose(sum(parts), whole, atol=1e-4)


def test_misfits_are_rejected_and_plain_texts_kept(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    random.seed(6)
    noise = [(-i, " ".join("".join(random.choices("qxzjkvw0123456789", k=7)) for _ in range(60)), "en") for i in range(1, 6)]
    all_docs = docs.unionByName(spark.createDataFrame(noise, docs.schema))
    found = perplexity.quality(all_docs).toPandas().set_index("doc_id")
    assert not found.kept[found.index < 0].any() and not found.base_failed[found.index < 0].any()
    assert found.kept[(found.index >= 0) & ~found.base_failed].mean() > 0.95
    monkeypatch.setattr(perplexity, "MOST_HELD", 40_000)
    again = perplexity.quality(all_docs).toPandas().set_index("doc_id")
    assert np.allclose(found.perplexity.dropna(), again.perplexity.reindex(found.index).dropna(), rtol=1e-3)
