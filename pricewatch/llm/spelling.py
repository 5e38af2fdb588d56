"""Spelling variants: words of a corpus that differ by one letter.

Two words are near when one inserted, deleted or replaced letter turns one
into the other. The error lies in one half of the longer word, so the other
half is equal in both. Each word is therefore searched twice: once its first
half is matched exactly and the rest with one error, once its second half is
matched exactly and the rest, read backwards, with one error.

The search runs over an FM-index of the vocabulary and another one of the
reversed vocabulary. An index holds all prefixes of its words, sorted by their
last letters; reading one more letter narrows an interval of ranks. All words
advance together, one letter a step.

Spark spreads the work: words that share a matched half get the same block,
and each block has an index of its own. The number of blocks grows with the
vocabulary, so an index stays small. Words that share a half are few, since
only the other half can differ.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.tables import stored
from pricewatch.session import ship_code

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[a-zÀ-ÿ]+"  # a word, once A to Z are lower case
BLOCK_LETTERS = 1 << 18  # letters of one index, on average


def word_runs(text: Column) -> Column:
    """All words of a text: runs of the letters A to Z, in lower case, and U+00C0 to U+00FF, unchanged."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


class Index:
    """FM-index of a list of distinct words.

    A row is a prefix of a word; rows are sorted by their letters from last to
    first, and prefixes that are whole words apart from that by word number.
    The letter that follows a prefix in its word is the row's symbol, 0 at the
    word's end.
    """

    def __init__(self, letters: np.ndarray, size: np.ndarray):
        words, rows = len(size), len(letters) + len(size)
        first = np.cumsum(size + 1) - size - 1  # row number of each word's empty prefix, before sorting
        symbol = np.zeros(rows, np.int64)
        inside = np.ones(rows, bool)
        inside[first + size] = False
        symbol[inside] = letters
        empty = np.zeros(rows, bool)
        empty[first] = True
        rank = np.empty(rows, np.int64)
        rank[empty] = np.arange(words)
        rank[~empty] = words + letters  # the last letter of the prefix
        # Sort by ever longer endings, twice as long each time, until no two rows are equal.
        at = np.arange(rows)
        length = at - np.repeat(first, size + 1)
        step = 1
        while True:
            before = rank[at - np.minimum(step, length)]
            order = np.lexsort((before, rank))
            fresh = (rank[order][1:] != rank[order][:-1]) | (before[order][1:] != before[order][:-1])
            rank = np.empty(rows, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(fresh)))
            if fresh.all():
                break
            step *= 2
        self.rows = rows
        self.word = np.repeat(np.arange(words), size + 1)[order]
        # All rows by symbol, then rank: one search both counts a symbol and finds where its rows begin.
        self.by_symbol = np.sort(symbol[order] * rows + at)

    def extend(self, symbol: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the prefixes one letter longer."""
        base = symbol * self.rows
        return np.searchsorted(self.by_symbol, base + low), np.searchsorted(self.by_symbol, base + high)

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that equals the prefix of each interval, or -1."""
        at = np.searchsorted(self.by_symbol, low)
        row = self.by_symbol[np.minimum(at, self.rows - 1)]
        return np.where(row < high, self.word[np.minimum(row, self.rows - 1)], -1)


def one_error(words: list[str], asking: np.ndarray, exact: np.ndarray, reverse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words found from the ``asking`` ones by replacing or deleting one letter behind the first ``exact``.

    Gives the number of the asking word, that of the word found, and whether
    a letter was deleted. Deleting any letter of a run such as ``ll`` gives
    the same word; only the run's last letter counts, or its first if the
    words are reversed.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(points, return_inverse=True)
    letters = letters.astype(np.int64) + 1
    index = Index(letters, size)
    first = np.cumsum(size) - size

    ask = np.flatnonzero(asking)
    low, high = np.zeros(len(ask), np.int64), np.full(len(ask), len(words), np.int64)
    tried = tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, bool),)  # asking word, interval, deleted
    found = []
    at = 0
    while len(ask) or len(tried[0]):
        # Words that end here.
        who, lo, hi, deleted = tried
        done = size[who] == at
        match = index.whole_words(lo[done], hi[done])
        hit = match >= 0
        found.append((who[done][hit], match[hit], deleted[done][hit]))
        who, lo, hi, deleted = (column[~done] for column in tried)
        # Other words share the prefix only if its interval holds more than one row.
        going = (size[ask] > at) & (high - low > 1)
        ask, low, high = ask[going], low[going], high[going]

        lo, hi = index.extend(letters[first[who] + at], lo, hi)
        parts = [(who, lo, hi, deleted)]
        here = letters[first[ask] + at]
        open_ = exact[ask] <= at
        beside = first[ask] + (max(at - 1, 0) if reverse else np.minimum(at + 1, size[ask] - 1))
        edge = np.full(len(ask), at == 0) if reverse else size[ask] == at + 1
        drop = open_ & (edge | (letters[beside] != here))
        parts.append((ask[drop], low[drop], high[drop], np.ones(drop.sum(), bool)))
        if open_.any():
            for letter in range(1, len(alphabet) + 1):
                other = open_ & (here != letter)
                lo, hi = index.extend(letter, low[other], high[other])
                some = hi > lo
                parts.append((ask[other][some], lo[some], hi[some], np.zeros(some.sum(), bool)))
        tried = tuple(np.concatenate(column) for column in zip(*parts, strict=True))
        some = tried[2] > tried[1]
        tried = tuple(column[some] for column in tried)
        low, high = index.extend(here, low, high)
        at += 1
    who, match, deleted = (np.concatenate(column) for column in zip(*found, strict=True))
    return who, match, deleted


def _search_block(block: pd.DataFrame) -> pd.DataFrame:
    """Near words within a block, one row for each word and near word."""
    # A word comes once for each of its halves that fell into this block.
    block = block.sort_values("asks", ascending=False, kind="stable").drop_duplicates("word")
    words, count = block["word"].to_numpy(object), block["n"].to_numpy()
    reverse = bool(block["backwards"].iloc[0])
    who, match, deleted = one_error(words.tolist(), block["asks"].to_numpy(bool), block["half"].to_numpy(), reverse)
    # A replaced letter is found from both words, a deleted one from the longer word only.
    word, near = np.concatenate((who, match[deleted])), np.concatenate((match, who[deleted]))
    if reverse:
        words = np.array([text[::-1] for text in words], object)
    return pd.DataFrame({"word": words[word], "near": words[near], "near_n": count[near]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of near words, both ways round, of a table ``(word, n)`` of distinct words."""
    ship_code(words.sparkSession)
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    blocks = 1 + 3 * letters // (2 * BLOCK_LETTERS)  # half of all words are indexed under two halves
    sides = []
    for backwards in (False, True):
        # The first half is the shorter one; a word may also be found by one that is a letter longer.
        half, longer = (F.expr(f"int((length(word) + {k + backwards}) div 2)") for k in (0, 1))
        text = F.reverse("word") if backwards else F.col("word")
        sides.append(
            words.select(
                text.alias("word"),
                "n",
                F.lit(backwards).alias("backwards"),
                half.alias("half"),
                F.explode(F.array_distinct(F.array(half, longer))).alias("shared"),
            )
        )
    spread = sides[0].union(sides[1]).select(
        "word",
        "n",
        "backwards",
        "half",
        (F.col("half") == F.col("shared")).alias("asks"),
        F.pmod(F.xxhash64(F.substring("word", F.lit(1), F.col("shared"))), F.lit(blocks)).alias("block"),
    )
    return spread.groupBy("backwards", "block").applyInPandas(_search_block, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms of each word ends.

    Every round doubles how far a word sees. A form is at least twice as
    frequent as its word, so chains are short and have no loops.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(ahead, "root", "left"), "roots")
        if longer.where("further IS NOT NULL").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all texts with the more frequent word that each may be a variant of.

    A row for each word of at least ``least_letters`` letters and
    ``least_count`` occurrences: ``word``, ``n`` (occurrences), ``n_near``
    (near words), ``form`` (the most frequent near word, the first in
    code-point order of equal ones, if it occurs at least twice as often as
    the word; else null), ``form_n`` (its occurrences) and ``root`` (where the
    chain of forms ends; the word itself without a form).

    Null and empty texts have no words. Repeated rows count again. Other
    columns are ignored. An empty table gives no rows. ``least_letters`` must
    be 2 or more, so that each half has a letter.
    """
    words = stored(
        docs.select(F.explode(word_runs(F.col(text_col).cast("string"))).alias("word"))
        .where(F.length("word") >= least_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count),
        "words",
    )
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
