"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rankwatch.llm import spelling


def is_near(a, b):
    """One inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(texts, length=5, count=3):
    """word -> (form, root, n, n_near, form_n), from all pairs of words."""
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= length and c >= count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def invented(seed, words, letters, sizes):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.choice(sizes))) for _ in range(words)]


@pytest.mark.parametrize("right", [True, False])
@pytest.mark.parametrize("letters, sizes", [("ab", [2, 3, 4, 5, 9]), ("abcdé", [4, 5, 6]), ("abcdefghijklmnopqrstuvwxyzÿ", [2, 3])])
def test_a_search_finds_all_words_with_an_equal_half(right, letters, sizes):
    words = sorted(set(invented(1, 600, letters, sizes)))
    asked, indexed = np.arange(len(words)) % 3 > 0, np.arange(len(words)) % 4 > 0
    found = {(words[a], words[b]) for a, b in zip(*spelling.near_in(words, indexed, asked, right))}
    same = lambda a, b: b.endswith(a[len(a) // 2:]) if right else b.startswith(a[:len(a) // 2])
    must = {(a, b) for i, a in enumerate(words) if asked[i] for j, b in enumerate(words) if indexed[j] and is_near(a, b) and same(a, b)}
    assert must <= found and all(is_near(a, b) for a, b in found)


@pytest.mark.parametrize("indexed", [100_000, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    monkeypatch.setattr(spelling, "_COUNTED", 50)
    words = invented(2, 150, "abé", [5, 6, 7]) + ["colour", "color", "colors", "colorx", "x" * 3000, "x" * 2999]
    draw = random.Random(3)
    texts = [" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=60)) for _ in range(40)]
    texts += [None, "", "  ", "COLOR Color, color", "x" * 3000] * 4 + [" ".join(words[-6:])] * 3 + ["×÷×÷É 1abcde2 abācdefg"] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = spelling.variants(docs).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == expected(texts)
    assert len(rows) == len(expected(texts))


def test_texts_without_words_have_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("abc 12345",)], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
