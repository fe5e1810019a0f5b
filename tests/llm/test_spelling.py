"""Spelling groups against a comparison of every word with every other."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marginlens.llm import spelling


def near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(texts, shortest=6, least=5, times=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    form, rows = {}, []
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(w, v))
        if others and -others[0][0] >= times * n:
            form[w] = others[0][1]
        rows.append((w, n, len(others)))
    out = []
    for w, n, others in rows:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, others, counts[form[w]] if w in form else None))
    return sorted(out)


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefgh"])
def test_search_finds_all_words_with_one_error_behind_the_exact_part(letters):
    rng = random.Random(letters)
    words = sorted({"".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(300)})
    index = spelling.WordIndex(words)
    texts = words + ["zzz", "azb"]
    exact = np.array([len(x) // 2 for x in texts])
    text, word = spelling.one_error(index, texts, exact)
    found = {(texts[a], words[b]) for a, b in zip(text, word, strict=True) if texts[a] != words[b]}
    assert found == {(a, b) for a in texts for b in words if near(a, b) and b.startswith(a[: len(a) // 2])}


@pytest.mark.parametrize("indexed", [20_000, 7])
def test_groups_equal_a_plain_comparison(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    rng = random.Random(indexed)
    words = ["".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(60)] + ["stationary", "stationery", "Stationary", "stationar", "stationa"]
    texts = [" ".join(rng.choices(words, weights=[1 / (k % 17 + 1) ** 2 for k in range(len(words))], k=120)) for _ in range(40)]
    texts += [None, "", "12 34", "x" * 3000, *["stationary, stationary! " * 300, "stationar " * 20, "stationa " * 5]]
    docs = spark.createDataFrame([(x, "w") for x in texts], "text string, word string")
    got = sorted(map(tuple, spelling.spelling_groups(docs).collect()), key=lambda r: r[0])
    assert got == plain_groups(texts)


def test_large_groups_count_each_near_word_once(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", 5)
    words = [f"common{a}{b}" for a in "abcdefg" for b in "abcdefg"]  # all begin alike, and each has 12 near words
    vocabulary = spark.createDataFrame([(x, 5) for x in words], "word string, n long")
    assert {r.word: r.n_near for r in spelling.near_words(vocabulary).collect()} == dict.fromkeys(words, 12)


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
