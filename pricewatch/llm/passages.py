"""Removal of word passages that also stand in an earlier document.

A passage of ``n`` words is a duplicate if the same words also start in a
document with a smaller id. Comparing every window of every text would shuffle
the corpus many times over, so windows grow level by level: only windows whose
shorter parts occur in two or more documents are extended to twice the length,
until ``n`` is reached or no candidate is left.

A window is looked up by its *anchor*, the smallest hash among the parts of
the previous length inside it. Equal windows have equal anchors, so a window
whose anchor occurs in one document only cannot repeat, and a text sends a few
anchors per window length instead of every part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.tables import stored
from pricewatch.llm.text import (
    NOT_SPACE,
    Words,
    cover,
    distinct,
    find_words,
    hash_between,
    list_values,
    only,
    owned_by,
    prefix_hashes,
    ranges,
    text_slices,
    window_minimum,
)
from pricewatch.session import ship_code

SHORTEST = 4  # words of the first level


def levels(n: int) -> list[int]:
    """Window lengths that double up to ``n``."""
    lengths = [min(SHORTEST, n)]
    while lengths[-1] < n:
        lengths.append(min(2 * lengths[-1], n))
    return lengths


def _windows(words: Words, length: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and anchor of every window of ``length`` words inside one text."""
    count = len(words.hash) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.arange(count)
    parts = np.arange(len(words.hash) - part + 1)
    hashes = hash_between(prefix_hashes(words.hash), parts, parts + part)
    text = np.searchsorted(words.first_word, first, side="right") - 1
    inside = first + length <= words.first_word[text + 1]
    return first[inside], text[inside], window_minimum(hashes, length - part + 1)[inside]


def _anchors(length: int, part: int):
    """Distinct anchors of every text, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                words = find_words(batch.column(1), start, stop, NOT_SPACE, lower=False)
                _, text, anchor = _windows(words, length, part)
                text, anchor = distinct(text, anchor)
                ids = batch.column(0).slice(start, stop - start).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(anchor.view(np.int64))], ["id", "hash"])

    return run


def _kept(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words of each text that are not removed, joined by one space."""
    text = np.searchsorted(words.first_word, np.arange(len(removed)), side="right") - 1
    stay = np.flatnonzero(~removed)
    mask = cover(len(words.data), words.start[stay], words.end[stay])
    data = words.data.copy()
    joined = stay[1:][text[stay][1:] == text[stay][:-1]]  # words that follow another kept word
    gap = words.start[joined] - 1
    mask[gap] = True
    data[gap] = 32
    sizes = np.concatenate(([0], np.cumsum(mask)))[words.first_byte]
    whole = data[mask].tobytes()
    return [whole[a:b] for a, b in zip(sizes[:-1], sizes[1:], strict=True)]


def _results(words: Words, removed: np.ndarray, with_kept: bool) -> dict[str, pa.Array]:
    sums = np.concatenate(([0], np.cumsum(removed)))[words.first_word]
    kept = _kept(words, removed)
    column = {"kept_text": pa.array(kept, pa.binary()).cast(pa.string())} if with_kept else {}
    return column | {
        "n_words": pa.array(np.diff(words.first_word)),
        "n_removed": pa.array(np.diff(sums)),
        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
    }


def _refine(part: int, length: int, longer: int, with_kept: bool):
    """Extend the windows of ``length`` words that may repeat to ``longer`` words.

    Columns in: id, text, first and last open window (relative to the text;
    null before the first level) and the anchors that occur in this text
    alone. Texts left without candidates get their result; the others get
    their open windows and the anchors of the next level.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                ids, texts, opened, closed, alone = batch.slice(start, stop - start).columns
                words = find_words(texts, 0, stop - start, NOT_SPACE, lower=False)
                first, text, anchor = _windows(words, length, part)
                values, owner = list_values(alone)
                repeats = np.zeros(len(words.hash) + longer, bool)
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                repeats[first] = named[text] & ~np.isin(owned_by(text, anchor), owned_by(owner, values))
                repeats[: len(words.hash)] &= _open(words, opened, closed)
                first, text, anchor = _windows(words, longer, length)
                still = repeats[first] & repeats[first + longer - length]
                mask = np.zeros(len(words.hash), bool)
                mask[first[still]] = True
                opened, closed = _ranges_by_text(words, mask)
                text, anchor = distinct(text[still], anchor[still])
                bounds = np.searchsorted(text, np.arange(stop - start + 1))
                busy = np.diff(bounds) > 0
                settled = _results(words, np.zeros(len(words.hash), bool), with_kept)
                hashes = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(anchor.view(np.int64)))
                yield pa.RecordBatch.from_pydict(
                    {"id": ids, "text": only(texts, busy), "opened": opened, "closed": closed}
                    | {"hashes": hashes}
                    | {name: only(values, ~busy) for name, values in settled.items()}
                )

    return run


def _ranges_by_text(words: Words, mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs of open windows as two list columns, counted from each text's first word.

    Windows never start in the last words of a text, so runs do not cross texts
    unless windows are single words; such runs are split at the text's end.
    """
    first = words.first_word
    cuts = np.unique(np.concatenate([*ranges(mask), first]))
    begin, end = cuts[:-1], cuts[1:]
    used = mask[begin]
    begin, end = begin[used], end[used]
    text = np.searchsorted(first, begin, side="right") - 1
    bounds = pa.array(np.searchsorted(text, np.arange(len(first))).astype(np.int32))
    return tuple(pa.ListArray.from_arrays(bounds, pa.array(x - first[text])) for x in (begin, end))


def _open(words: Words, opened: pa.Array, closed: pa.Array) -> np.ndarray:
    if opened.null_count == len(opened):  # no level has closed any window yet
        return np.ones(len(words.hash), bool)
    begin, text = list_values(opened)
    end, _ = list_values(closed)
    shift = words.first_word[text]
    return cover(len(words.hash), begin.view(np.int64) + shift, end.view(np.int64) + shift)


def _remove(n: int, with_kept: bool):
    """Remove the open windows that an earlier text holds; ``owned`` lists those that none does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                ids, texts, opened, closed, owned = batch.slice(start, stop - start).columns
                words = find_words(texts, 0, stop - start, NOT_SPACE, lower=False)
                first, text, window = _windows(words, n, n)
                values, owner = list_values(owned)
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                earlier = named[text] & _open(words, opened, closed)[first]
                earlier &= ~np.isin(owned_by(text, window), owned_by(owner, values))
                removed = cover(len(words.hash), first[earlier], first[earlier] + n)
                yield pa.RecordBatch.from_pydict({"id": ids} | _results(words, removed, with_kept))

    return run


RESULTS = "n_words long, n_removed long, kept_sha256 string"


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 13, with_kept: bool = True
) -> DataFrame:
    """``(id_col, n_words, n_removed, kept_text, kept_sha256)`` for every row of ``docs``.

    Words are runs of characters other than spaces and tab to carriage
    return, compared as they are. A word is removed if a window of ``n`` words
    over it also starts in a row with a smaller id; windows are judged on the
    texts as given. ``kept_text`` joins the kept words by one space; without
    ``with_kept`` it is left out and takes no space on disk. Texts of
    fewer than ``n`` words lose nothing; null and empty texts have no words.
    Rows that share an id do not remove words from each other, and rows
    without an id neither lose words nor cause a removal. Other columns are
    ignored, whatever their names. An empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(texts.dtypes)["id"]
    lengths = [*levels(n), n]
    results = f"kept_text string, {RESULTS}" if with_kept else RESULTS
    none = F.lit(None).cast("array<bigint>")
    hashes = texts.where("id IS NOT NULL").mapInArrow(_anchors(lengths[1], lengths[0]), f"id {id_type}, hash long")
    work = texts.select("id", "text", none.alias("opened"), none.alias("closed"))
    schema = f"id {id_type}, text string, opened array<long>, closed array<long>, hashes array<long>, {results}"
    settled = []
    for part, length, longer in zip(lengths, lengths[1:], [*lengths[2:], n], strict=False):
        if part == length:
            break
        # An anchor found once belongs to one text alone; it is sent back there.
        alone = hashes.groupBy("hash").agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1")
        lists = alone.groupBy("id").agg(F.collect_list("hash").alias("alone"))
        joined = work.select("id", "text", "opened", "closed").join(lists, "id", "left")
        work = stored(joined.mapInArrow(_refine(part, length, longer, with_kept), schema), "passages")
        settled.append(work.where("text IS NULL"))
        work = work.where("text IS NOT NULL")
        hashes = work.where("id IS NOT NULL").select("id", F.explode("hashes").alias("hash"))
    owners = hashes.groupBy("hash").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("hash").alias("owned"))
    last = (
        work.select("id", "text", "opened", "closed")
        .join(owners, "id", "left")
        .mapInArrow(_remove(n, with_kept), f"id {id_type}, {results}")
    )
    for part in settled:
        last = last.unionByName(part.select(*last.columns))
    return last.withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without passages of 13 words that an earlier document holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs, with_kept=False)
