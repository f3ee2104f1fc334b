"""Spelling variants against edit distances of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from sessionlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, least, times):
    runs = (re.sub("[A-Z]", lambda c: c[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in Counter(runs).items() if len(word) >= 6 and n >= least}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= times * n else None
    out = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(out)


@pytest.mark.parametrize("levels", [24, 2])
def test_variants_equal_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(spelling, "LEVELS", levels)
    random.seed(3)
    letters = "abÀé÷"
    bases = ["".join(random.choices(letters, k=random.randint(6, 14))) for _ in range(25)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 300, "b" * 150 + "a" + "b" * 149]
    words = []
    for base in bases:
        for count in (60, 10, 2, 2, 2):
            words += [base.replace("a", "A") if count == 10 else base] * count
            at = random.randrange(len(base))
            base = base[:at] + random.choice(["", base[at] + random.choice(letters), random.choice(letters)]) + base[at + 1 :]
    random.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "1 2"]
    found = spelling.spelling_variants(spark.createDataFrame([(t, 1, "x") for t in texts], "text string, word int, near string"), least=2)
    expected = brute_force(texts, 2, 5)
    assert any(row[1] and row[2] != row[1] for row in expected)
    assert sorted(map(tuple, found.collect())) == expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
