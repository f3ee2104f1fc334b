"""Phrase mining against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from sessionlens.llm import phrases


def brute_force(rows, least, top, percent):
    counts, totals = Counter(), Counter()
    for text, language in rows:
        language = language or "und"
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[language, tuple(words[at : at + size])] += 1
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    found = []
    for (language, words), a in frequent.items():
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(l == language and len(longer) > len(words) and inside(longer) and 100 * n >= percent * a for (l, longer), n in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[language, words[:k]], counts[language, words[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        found.append((language, " ".join(words), a, l, r, totals[language], score))
    out = []
    for language in totals:
        ranked = sorted((row for row in found if row[0] == language), key=lambda row: (-row[6], -row[2], row[1].encode()))[:top]
        out += [(row[0], rank, *row[1:]) for rank, row in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("dense_from, held", [(1, 5), (10**9, 10**9)])
def test_phrases_equal_brute_force(spark, monkeypatch, dense_from, held):
    monkeypatch.setattr(phrases, "TILE", 4)
    monkeypatch.setattr(phrases, "TILES", 2)
    monkeypatch.setattr(phrases, "DENSE_FROM", dense_from)
    monkeypatch.setattr(phrases, "HELD_PAIRS", held)
    monkeypatch.setattr(phrases, "PART_BYTES", 50)
    random.seed(5)
    words = ["The", "the", "sea", "old", "Éa", "éa", "x y", "of", "-", "long", "very-long", "z"]
    texts = [" ".join(random.choices(words, k=30)) + random.choice([".", "\n", "\t", " the old sea of z ", "!! "]) * 3 for _ in range(60)]
    rows = [(text, random.choice(["en", "de", None])) for text in texts] + [(None, "en"), ("", "fr"), (" \t.", None), ("the old sea of z", "en")] * 5
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=6, top=25)
    expected = brute_force(rows, 6, 25, 80)
    assert len(expected) > 40
    assert sorted(map(tuple, found.collect())) == expected


def test_no_rows_have_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string, n long, word string")
    assert phrases.collocations(empty).count() == 0
