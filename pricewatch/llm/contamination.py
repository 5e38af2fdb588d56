"""Benchmark passages inside documents, found with a Wu-Manber search over words.

All windows of ``n`` words of the benchmark items are searched at once. For
windows of one length, a shift table says how far the search may jump when it
sees a given block of two words at the end of its window: as far as that block
stands from the end of any pattern, or past it if no pattern has it. Most of a
clean text is therefore never looked at. Where the shift is zero, the block's
bucket holds the patterns that end so, and a direct comparison of the words
decides.

All texts of a slice are searched together: one step moves every open position
with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.tables import stored, text_and_rest
from pricewatch.llm.text import ALPHANUMERIC, Words, cover, find_words, list_values, mix, ranges, text_slices
from pricewatch.session import ship_code

BLOCK = 2  # words of a block
# Benchmark text held by one search. A larger benchmark is searched in parts,
# each with its own pass over the documents.
MAX_PATTERN_BYTES = 16 << 20


@dataclass
class Patterns:
    """All windows of one length, with their shift table and suffix buckets."""

    length: int
    blocks: np.ndarray  # sorted block hashes that occur in a pattern
    shifts: np.ndarray  # how far each of them lets the search jump
    suffixes: np.ndarray  # sorted hashes of the last block, one per pattern
    texts: list[bytes]  # the words of each pattern, joined by a space
    items: list[set[str]]  # ids of the items that hold each pattern


def _block_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block that ends at each word; the first words have none."""
    out = mix(hashes.copy())
    for _ in range(size - 1):
        out[1:] = mix(out[:-1] + hashes[1:])
    return out


def _word_bytes(words: Words, first: int, count: int) -> bytes:
    return b" ".join(
        words.data[a:b].tobytes()
        for a, b in zip(words.start[first : first + count], words.end[first : first + count], strict=True)
    )


def build_patterns(items: list[str | None], texts: list[str], n: int) -> list[Patterns]:
    """Patterns of the item texts, by length: windows of ``n`` words, or a shorter item whole."""
    found: dict[int, dict[bytes, list]] = {}
    column = pa.array(texts, pa.string())
    words = find_words(column, 0, len(column), ALPHANUMERIC, lower=True)
    for item, first, last in zip(items, words.first_word[:-1], words.first_word[1:], strict=True):
        length = min(n, last - first)
        for at in range(first, last - length + 1) if length else ():
            entry = found.setdefault(int(length), {}).setdefault(_word_bytes(words, at, length), [at, set()])
            entry[1].update([] if item is None else [item])
    out = []
    for length, entries in sorted(found.items()):
        size = min(BLOCK, length)
        blocks = _block_hashes(words.hash, size)
        first = np.array([at for at, _ in entries.values()])
        ends = first[:, None] + np.arange(size - 1, length)
        shift = np.broadcast_to(length - 1 - np.arange(size - 1, length), ends.shape)
        order = np.lexsort((shift.ravel(), blocks[ends].ravel()))
        known, at = np.unique(blocks[ends].ravel()[order], return_index=True)
        suffix = blocks[first + length - 1]
        by_suffix = np.argsort(suffix, kind="stable")
        keys = list(entries)
        out.append(
            Patterns(
                length,
                known,
                shift.ravel()[order][at],
                suffix[by_suffix],
                [keys[i] for i in by_suffix],
                [entries[keys[i]][1] for i in by_suffix],
            )
        )
    return out


def search(words: Words, patterns: Patterns) -> tuple[list[int], list[int]]:
    """First word of every occurrence, and the pattern found there."""
    length, size = patterns.length, min(BLOCK, patterns.length)
    blocks = _block_hashes(words.hash, size)
    at, end = words.first_word[:-1] + length - 1, words.first_word[1:]
    starts, which = [], []
    while True:
        inside = at < end
        at, end = at[inside], end[inside]
        if not len(at):
            return starts, which
        seen = blocks[at]
        slot = np.minimum(np.searchsorted(patterns.blocks, seen), len(patterns.blocks) - 1)
        shift = np.where(patterns.blocks[slot] == seen, patterns.shifts[slot], length - size + 1)
        for last in at[shift == 0]:
            text = _word_bytes(words, last - length + 1, length)
            low, high = (np.searchsorted(patterns.suffixes, blocks[last], side=x) for x in ("left", "right"))
            for pattern in range(low, high):
                if patterns.texts[pattern] == text:
                    starts.append(int(last) - length + 1)
                    which.append(pattern)
        at = at + np.maximum(shift, 1)


def _scan(searched):
    """Add the hit ranges and matched items of one part of the benchmark to every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                rows = batch.slice(start, stop - start)
                words = find_words(rows.column("text"), 0, len(rows), ALPHANUMERIC, lower=True)
                before, text = list_values(rows.column("begins"))
                until, _ = list_values(rows.column("ends"))
                shift = words.first_word[text]
                mask = cover(len(words.hash), before.view(np.int64) + shift, until.view(np.int64) + shift)
                items = [set(x) for x in rows.column("items").to_pylist()]
                for patterns in searched.value:
                    first, which = search(words, patterns)
                    first = np.array(first, np.int64)
                    mask |= cover(len(mask), first, first + patterns.length)
                    for text, pattern in zip(
                        np.searchsorted(words.first_word, first, side="right") - 1, which, strict=True
                    ):
                        items[text].update(patterns.items[pattern])
                hits = [ranges(mask[a:b]) for a, b in zip(words.first_word[:-1], words.first_word[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {name: rows.column(name) for name in rows.schema.names}
                    | {
                        "n_words": pa.array(np.diff(words.first_word)),
                        "begins": pa.array([a for a, _ in hits], pa.list_(pa.int64())),
                        "ends": pa.array([b for _, b in hits], pa.list_(pa.int64())),
                        "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    }
                )

    return run


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 13,
    hit_share: int = 20,
) -> DataFrame:
    """``docs`` with the benchmark passages each text holds.

    Words are runs of digits, ASCII letters (A-Z lower-cased) and non-ASCII
    characters. Every window of ``n`` words of an item is searched, or the
    whole item if it is shorter. Added columns: ``n_words``; ``hits``, the word
    ranges inside occurrences (end exclusive); ``n_hit``, the words in them;
    ``items``, the matched item ids as sorted strings; and ``contaminated``,
    true if at least one word in ``hit_share`` is hit.

    A null text has no words and is clean, items without words match nothing,
    and items without an id count as hits but are not listed. Columns of
    ``docs`` with the name of an added column are replaced. Repeated rows
    repeat; an empty table gives no rows, an empty benchmark no hits.
    """
    spark = docs.sparkSession
    ship_code(spark)
    added = ["n_words", "hits", "n_hit", "items", "contaminated"]
    rest, names = text_and_rest(docs, text_col, added)
    none = F.array().cast("array<bigint>")
    found = rest.select(
        "*", F.lit(0).cast("long").alias("n_words"), none.alias("begins"), none.alias("ends"),
        F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = items.where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // MAX_PATTERN_BYTES + 1
    for part in range(parts):
        if part:
            found = stored(found, "contamination")
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        patterns = build_patterns([r.item for r in rows], [r.text for r in rows], n)
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(patterns)), found.schema)
    hits = F.arrays_zip(F.col("begins").alias("start"), F.col("ends").alias("end"))
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        *(F.col(f"c{k}").alias(name) for k, name in enumerate(names)),
        F.col("text").alias(text_col),
        "n_words",
        hits.alias("hits"),
        n_hit.alias("n_hit"),
        "items",
        ((n_hit > 0) & (hit_share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
