"""Near duplicates against a comparison of all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import minhash
from pricewatch.llm.text import mix


def corpus(seed, count=200):
    """Texts with exact copies, chains of edited copies and a passage that many share."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passage, texts = rng.choices(words, k=40), []
    for k in range(count):
        text = rng.choices(words, k=rng.randint(1, 200))
        if k > 10 and rng.random() < 0.6:
            text = texts[rng.randrange(k)].split(" ")
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif rng.random() < 0.5:
            text = text[:20] + passage
        texts.append(" ".join(text))
    odd = [(None, "a row without an id " * 9), (900, None), (901, ""), (902, " \n\t "), (903, "x" * 100_000), (904, "é")]
    return list(enumerate(texts)) + [(3, texts[3]), (5, texts[7]), *odd]


def expected(rows, n, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))})
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(a & b)
            if both and 100 * both >= percent * len(a | b):
                parent[root(i)] = root(j)
    smallest = {}
    for k, (key, _) in enumerate(rows):
        if key is not None:
            smallest[root(k)] = min(smallest.get(root(k), key), key)
    answers = []
    for k, (key, _) in enumerate(rows):
        component = smallest.get(root(k))
        answers.append((key, len(sets[k]), component, key is not None and key == component))
    return sorted(answers, key=str)


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 5, 85), (2, 3, 80)])
def test_groups_equal_all_pairs(spark, seed, n, percent):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs = docs.withColumns({"id": F.lit("clash"), "node": F.lit(1), "kept": F.lit("x")})
    found = minhash.near_duplicates(docs, n=n, percent=percent).collect()
    want = expected(rows, n, percent)
    assert sorted(map(tuple, found), key=str) == want
    assert sum(not kept for *_, kept in want) > 20


def test_packed_minima_estimate_the_similarity():
    rng = np.random.default_rng(3)
    values = mix(rng.integers(1, 1 << 62, 6000).astype(np.uint64))
    off = []
    for share in (0.2, 0.5, 0.8):
        step = int(1000 * (1 - share) / (1 + share))  # two sets of 1000 with this similarity
        for k in range(0, 4000, 500):
            two = np.concatenate((values[k : k + 1000], values[k + step : k + step + 1000]))
            a, b = minhash.pack(minhash.minima(two, np.array([0, 1000, 2000])))
            equal = 1 - int(np.bitwise_count(a ^ b).sum()) / minhash.PERMUTATIONS
            off.append(2 * equal - 1 - share)
    assert abs(np.mean(off)) < 0.02 and np.abs(off).max() < 0.15


def test_table_without_words(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
