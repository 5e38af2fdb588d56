"""Spelling variants against a comparison of all pairs of words, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, least_letters=5, least_count=3):
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(run.translate(lower) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    forms, rows = {}, []
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        best = min(around, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows.append((word, forms[word], n, len(around), counts[best] if forms[word] else None))
    result = []
    for word, form, n, n_near, form_n in rows:
        root = word
        while forms[root]:
            root = forms[root]
        result.append((word, form, root, n, n_near, form_n))
    return sorted(result)


def corpus(seed, letters="aabcdé", count=500):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]
    words += [w[:k] + rng.choice(letters) + w[k + 1 :] for w in words for k in [rng.randrange(len(w))]]
    words += [w[:k] + w[k + 1 :] for w in words for k in [rng.randrange(len(w))] if rng.random() < 0.5]
    weights = [1 / (1 + k % 97) for k in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=60)) for _ in range(150)]
    odd = [None, "", " 12 ", "Straße-ÉTÉ été aaaaa AAAAA aaaaaa aaaaaa aaaaaa aaaaa×aaaaa÷", ("y" * 3000 + " ") * 3, ("y" * 3001 + " ") * 6]
    return texts + texts[:5] + odd


@pytest.mark.parametrize(("seed", "block"), [(1, 1 << 18), (2, 500)])
def test_variants_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)
    texts = corpus(seed)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit("x"), "n": F.lit(1)})
    found = sorted(map(tuple, spelling.spelling_variants(docs).collect()))
    want = expected(texts)
    assert found == want
    assert any(row[1] for row in want) and len({row[2] for row in want}) < len(want)


@pytest.mark.parametrize("reverse", [False, True])
def test_one_error_behind_the_exact_half(reverse):
    words = ["hello", "hallo", "helo", "hell", "help", "jello", "helll"]
    exact = np.full(len(words), 2)
    who, match, deleted = spelling.one_error(words, np.ones(len(words), bool), exact, reverse)
    found = sorted((words[a], words[b], bool(d)) for a, b, d in zip(who, match, deleted, strict=True))
    want = sorted(
        (a, b, len(b) < len(a))
        for a in words
        for b in words
        if a[:2] == b[:2] and near(a, b) and len(b) <= len(a)
    )
    assert found == want


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
