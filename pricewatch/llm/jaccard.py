"""Exact Jaccard join of documents on their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``numerator / denominator``. Documents reachable over links form one
component, named by its smallest id.

How links are found without comparing every pair:

1. Documents with equal shingle sets collapse into one class, named by its
   smallest id.
2. Each class belongs to the *tiles* of its size band (and of the next band,
   if a larger partner could lie there). A tile holds the sets of a band that
   have one certain shingle among their rarest. So many of the rarest count
   that linked sets, which differ in few shingles, always share one of them.
   This loses no link, whatever the data, and a line that very many documents
   repeat makes no tile unless a document holds little else.
3. In a tile, hashed bitmap signatures bound the overlap of two sets from
   above. A bit tells whether an odd number of a set's shingles fall on it, so
   every bit that differs is a shingle which only one side has.
4. Pairs that pass the bound are decided by an exact intersection of their
   sorted shingle arrays.

Each set is first compared with one other only, the smallest member of its
tiles that passes the bound. Pairs inside a component need no further work, so
a second comparison covers just the pairs of a tile that still lie in different
components: sets outside the component of the tile's smallest member against
all others. Groups of near copies thus cost about one comparison per member, not
one per pair. Tiles carry ids, sizes and each bitmap folded to a quarter, and
for long texts, which a folded bitmap can't tell apart, most of the whole one.
Whole bitmaps are attached to the distinct pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pricewatch.llm.tables import discard, stored
from pricewatch.llm.text import NOT_SPACE, Words, find_words, gather, hash_between, mix, prefix_hashes, text_slices
from pricewatch.operators.components import connected_components
from pricewatch.session import ship_code

BITMAP_WORDS = 32  # 64-bit words of a bitmap signature
FOLDED_WORDS = 8  # words of a bitmap folded for the tiles
LONG_SET = 500  # sets of more shingles fill a folded bitmap
LONG_WORDS = 24  # words of the whole bitmap that tiles carry for them
BAND_GROWTH = 4  # sizes of one band differ by less than this factor
CELL_BITS = 14  # shingles are counted in this many bits of their hash, which bounds the table of counts
SECOND_SEED = np.uint64(0x94D049BB133111EB)  # makes the second set hash independent of the first


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted per text, and their bounds.

    A text of fewer than ``n`` words, but not none, has its whole word
    sequence as its only shingle.
    """
    count = np.diff(words.first_word)
    n_shingles = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), n_shingles)
    within = np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    start = words.first_word[:-1][text] + within
    end = np.minimum(start + n, words.first_word[1:][text])
    values = hash_between(prefix_hashes(words.hash), start, end)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[fresh], text[fresh]
    return values, np.searchsorted(text, np.arange(len(count) + 1))


def _rarest_first(values: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Shingle hashes renumbered so that those of rarer cells are smaller; no two become equal."""
    cell = (values & np.uint64(len(rank) - 1)).astype(np.int64)
    return (rank[cell].astype(np.uint64) << np.uint64(64 - CELL_BITS)) | (values >> np.uint64(CELL_BITS))


def _tiles(
    values: np.ndarray, bounds: np.ndarray, rank: np.ndarray, numerator: int, denominator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tile keys of every set and their bounds."""
    size = np.diff(bounds)
    values = _rarest_first(values, rank)
    values = values[np.lexsort((values, np.repeat(np.arange(len(size)), size)))]
    # A linked set shares at least this many shingles, so it cannot miss all of the others and one more.
    common = -(-size * numerator // denominator)
    taken = np.where(size > 0, size - common + 1, 0)
    first = np.cumprod(np.full(20, BAND_GROWTH, np.int64))
    low = np.searchsorted(first, size, side="right")
    high = np.searchsorted(first, size * denominator // numerator, side="right")
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in range(int((high - low).max(initial=-1)) + 1):
        rows = np.flatnonzero((low + step <= high) & (size > 0))
        owner = np.repeat(rows, taken[rows])
        band = (low[owner] + step).astype(np.uint64)
        keys.append(mix(values[gather(bounds[:-1], taken, rows)] + mix(band + np.uint64(1))))
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(size) + 1))


def _bitmaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One bitmap signature per set: ``BITMAP_WORDS`` 64-bit words. Each shingle flips one bit."""
    maps = np.zeros((len(bounds) - 1, BITMAP_WORDS), np.uint64)
    member = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    word = (values & np.uint64(BITMAP_WORDS - 1)).astype(np.int64)
    np.bitwise_xor.at(maps, (member, word), np.uint64(1) << ((values >> np.uint64(8)) & np.uint64(63)))
    return maps


def _per_set(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each set."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _names(values: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Two independent hashes of each set."""
    return {
        "set_a": pa.array(_per_set(mix(values), bounds).view(np.int64)),
        "set_b": pa.array(_per_set(mix(mix(values) + SECOND_SEED), bounds).view(np.int64)),
    }


def _sizes(n: int):
    """Size and hashes of every set, then one row per task with its number of shingles in each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, kind = np.zeros(1 << CELL_BITS, np.int64), None
        for batch in batches:
            kind = batch.column(0).type
            for start, stop in text_slices(batch.column(1)):
                values, bounds = shingles(find_words(batch.column(1), start, stop, NOT_SPACE, lower=True), n)
                cells += np.bincount((values & np.uint64(len(cells) - 1)).astype(np.int64), minlength=len(cells))
                yield pa.RecordBatch.from_pydict(
                    {"id": batch.column(0).slice(start, stop - start), "n_shingles": pa.array(np.diff(bounds))}
                    | _names(values, bounds)
                    | {"cells": pa.nulls(stop - start, pa.list_(pa.int64()))}
                )
        if kind is not None:
            none = pa.nulls(1, pa.int64())
            counts = pa.array([cells], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(
                {"id": pa.nulls(1, kind), "n_shingles": none, "set_a": none, "set_b": none, "cells": counts}
            )

    return run


def _sum_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of all rows of a task."""
    total = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        total += batch.column(0).flatten().to_numpy().reshape(-1, len(total)).sum(axis=0)
    cell = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"cell": pa.array(cell), "shingles": pa.array(total[cell])})


def _cell_ranks(sizes: DataFrame) -> np.ndarray:
    """Rank of every cell by its number of shingles in the whole corpus. The table has a fixed size."""
    counts = np.zeros(1 << CELL_BITS, np.int64)
    # One task a core adds up many rows, so what is shuffled does not grow with the number of input files.
    cells = sizes.where("cells IS NOT NULL").select("cells").coalesce(sizes.sparkSession.sparkContext.defaultParallelism)
    cells = cells.mapInArrow(_sum_cells, "cell long, shingles long")
    for cell, total in cells.groupBy("cell").agg(F.sum("shingles")).collect():
        counts[cell] = total
    rank = np.empty(len(counts), np.uint16)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return rank


def _signatures(n: int, rank: np.ndarray, numerator: int, denominator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                values, bounds = shingles(find_words(batch.column(1), start, stop, NOT_SPACE, lower=True), n)
                tiles, tile_bounds = _tiles(values, bounds, rank, numerator, denominator)
                maps = _bitmaps(values, bounds).view(np.int64)
                columns = {
                    "id": batch.column(0).slice(start, stop - start),
                    "n_shingles": pa.array(np.diff(bounds)),
                    **_names(values, bounds),
                    **{f"bits{k}": pa.array(np.ascontiguousarray(maps[:, k])) for k in range(BITMAP_WORDS)},
                    "tiles": pa.ListArray.from_arrays(
                        pa.array(tile_bounds.astype(np.int32)), pa.array(tiles.view(np.int64))
                    ),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _sorted_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                values, bounds = shingles(find_words(batch.column(1), start, stop, NOT_SPACE, lower=True), n)
                blobs = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).slice(start, stop - start),
                        "set_a": pa.array(_per_set(mix(values), bounds).view(np.int64)),
                        "members": pa.array(blobs, pa.binary()),
                    }
                )

    return run


@F.pandas_udf(LongType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Size of the intersection of two sorted shingle arrays."""
    sizes = []
    for a, b in zip(left, right, strict=True):
        both = np.concatenate((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)))
        both.sort(kind="stable")  # merges the two sorted runs
        sizes.append(int((both[1:] == both[:-1]).sum()))
    return pd.Series(sizes, dtype="int64")


def _similar(overlap, left, right, numerator: int, denominator: int):
    """Whether an overlap of two sets of the given sizes reaches the threshold."""
    return denominator * overlap >= numerator * (left + right - overlap)


def _bound(numerator: int, denominator: int, words: int = BITMAP_WORDS, prefix: str = "bits"):
    """Join condition: sizes and bitmaps of ``a`` and ``b`` allow a large enough overlap.

    Every bit that differs stands for a shingle that only one side has, and
    linked sets have few of those. ``words`` are compared. Each appears once in
    the expression, so that the code Spark makes of it stays small enough for
    the JVM to compile.
    """
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    differing = sum(F.bit_count(F.col(f"a.{prefix}{k}").bitwiseXOR(F.col(f"b.{prefix}{k}"))) for k in range(words))
    most = numerator + denominator
    return (most * F.least(a, b) >= numerator * (a + b)) & (most * differing <= (denominator - numerator) * (a + b))


def _folded(sketch: DataFrame) -> DataFrame:
    """Ids, sizes and bitmaps short enough to be repeated in every tile of a set.

    Words laid over each other by exclusive or are again a bitmap in which each
    shingle flips one bit. Only sets above ``LONG_SET`` keep words of the whole one.
    """
    folded = [
        reduce(Column.bitwiseXOR, (F.col(f"bits{j}") for j in range(k, BITMAP_WORDS, FOLDED_WORDS))).alias(f"fold{k}")
        for k in range(FOLDED_WORDS)
    ]
    whole = [F.when(F.col("n_shingles") > LONG_SET, F.col(f"bits{k}")).alias(f"bits{k}") for k in range(LONG_WORDS)]
    return sketch.select("id", "n_shingles", *folded, *whole)


def _folded_bound(numerator: int, denominator: int):
    """``_bound`` for rows of ``_folded``: by the whole bitmaps too where both sides have them."""
    whole = F.coalesce(_bound(numerator, denominator, LONG_WORDS), F.lit(True))
    return _bound(numerator, denominator, FOLDED_WORDS, "fold") & whole


def _least_tiles(numerator: int, denominator: int):
    """How many tiles linked sets of the sizes ``small`` and ``large`` share, at least.

    The k-th rarest shingle that both hold comes in each set behind k - 1
    others that both hold and behind those that the other set lacks. Linked
    sets lack few, so many of their common shingles are among the rarest ones
    that make tiles. Long texts that share some shingles by chance fail this.
    """
    overlap = F.ceil(numerator * (F.col("small") + F.col("large")) / F.lit(numerator + denominator))
    return overlap - F.ceil(numerator * F.col("large") / F.lit(denominator)) + 1


def _linked(pairs: DataFrame, texts: DataFrame, classes: DataFrame, n: int, numerator: int, denominator: int):
    """The pairs ``(a, b)`` whose exact similarity reaches the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    involved = texts.join(wanted, "id", "left_semi").mapInArrow(
        _sorted_sets(n), f"id {dict(texts.dtypes)['id']}, set_a long, members binary"
    )
    sets = stored(
        involved.join(classes.select("id", "set_a", "n_shingles"), ["id", "set_a"]).drop("set_a").dropDuplicates(["id"])
    )
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("left"), F.col("n_shingles").alias("n_left"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("right"), F.col("n_shingles").alias("n_right"))
    linked = stored(
        pairs.join(left, "a")
        .join(right, "b")
        .where(_similar(_overlap("left", "right"), F.col("n_left"), F.col("n_right"), numerator, denominator))
        .select("a", "b")
    )
    discard(sets)
    return linked


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    numerator: int = 80,
    denominator: int = 100,
) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Words are runs of characters other than spaces and tab to carriage
    return, with A-Z lower-cased; a set holds the distinct shingles of ``n``
    words. A text of fewer words has one shingle, its whole word sequence. A
    null, empty or blank text has an empty set, links with nothing and is its
    own component. Repeated rows each get a row, in the same component. A row
    without an id takes the component of equal sets, or null. Other columns of
    ``docs`` are ignored, whatever their names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(texts.dtypes)["id"]
    sizes = stored(
        texts.mapInArrow(_sizes(n), f"id {id_type}, n_shingles long, set_a long, set_b long, cells array<long>")
    )
    sets = sizes.where("cells IS NULL").drop("cells")
    named = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("id"))
    bits = ", ".join(f"bits{k} long" for k in range(BITMAP_WORDS))
    signed = texts.mapInArrow(
        _signatures(n, _cell_ranks(sizes), numerator, denominator),
        f"id {id_type}, n_shingles long, set_a long, set_b long, {bits}, tiles array<long>",
    )
    # All rows of a class agree on every column but the id.
    classes = stored(signed.join(named, ["set_a", "set_b", "id"]).dropDuplicates(["id"]).drop("set_b"))

    # Dealt out by tile once, for both the centers and the join with them.
    tiles = classes.select(F.explode("tiles").alias("tile"), "id").repartition("tile")
    centers = tiles.groupBy("tile").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center < last")
    shared = stored(tiles.join(centers.select("tile", "center"), "tile"))
    sketch = classes.drop("set_a", "tiles")
    stars = (
        shared.where("center < id").select("center", "id").distinct().alias("p")
        .join(sketch.alias("a"), F.col("p.center") == F.col("a.id"))
        .join(sketch.alias("b"), F.col("p.id") == F.col("b.id"))
        .where(_bound(numerator, denominator))
        .groupBy(F.col("b.id").alias("b"))
        .agg(F.min("a.id").alias("a"))
        .select("a", "b")
    )
    stars = stored(stars)
    links = _linked(stars, texts, classes, n, numerator, denominator)
    known = connected_components(links, "a", "b")

    # Tiles whose members are not yet all connected: compare across components.
    labelled = shared.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "tile", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = labelled.groupBy("tile").agg(F.min("component").alias("main"), F.max("component").alias("y")).where("main < y")
    open_tiles = stored(labelled.join(mixed.drop("y"), "tile").join(_folded(sketch), "id"))
    discard(shared)
    left, right = F.col("a.id"), F.col("b.id")
    likely = stored(
        open_tiles.where("component <> main").alias("a")
        .join(
            open_tiles.alias("b"),
            (F.col("a.tile") == F.col("b.tile"))
            & (F.col("a.component") != F.col("b.component"))
            & ((F.col("b.component") == F.col("b.main")) | (left < right))
            & _folded_bound(numerator, denominator),
        )
        .select(
            F.least(left, right).alias("x"),
            F.greatest(left, right).alias("y"),
            F.least("a.n_shingles", "b.n_shingles").alias("small"),
            F.greatest("a.n_shingles", "b.n_shingles").alias("large"),
        )
        .groupBy("x", "y", "small", "large")
        .agg(F.count("*").alias("tiles"))
        .where(F.col("tiles") >= _least_tiles(numerator, denominator))
        .select("x", "y")
    )
    discard(open_tiles)
    rest = stored(
        likely.alias("p")
        .join(sketch.alias("a"), F.col("p.x") == left)
        .join(sketch.alias("b"), F.col("p.y") == right)
        .where(_bound(numerator, denominator))
        .select(left.alias("a"), right.alias("b"))
        .join(stars, ["a", "b"], "left_anti")
    )
    discard(likely, stars)
    more = _linked(rest, texts, classes, n, numerator, denominator)
    discard(rest, classes)
    components = connected_components(links.union(more), "a", "b")

    return (
        sets.select("id", "n_shingles", "set_a", "set_b")
        .join(named.withColumnRenamed("id", "class"), ["set_a", "set_b"], "left")
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("id"))
            .otherwise(F.coalesce("component", "class"))
            .alias("component_id"),
        )
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id.

    Repeated rows of that id count as one. Texts without words and rows
    without an id belong to no group and stay. ``settings`` are those of
    ``jaccard_components``.
    """
    groups = jaccard_components(docs, id_col, text_col, **settings)
    chosen = (
        groups.where(F.col(id_col) == F.col("component_id"))
        .groupBy(F.col(id_col).alias("chosen"))
        .agg((F.count("*") > 1).alias("repeated"))
    )
    kept = docs.join(stored(chosen, "groups"), F.col(id_col) == F.col("chosen"))
    return (
        kept.where("NOT repeated")
        .unionByName(kept.where("repeated").dropDuplicates([id_col]))
        .select(*(F.col(f"`{name}`") for name in docs.columns))
        .unionByName(docs.where(F.col(id_col).isNull()))
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table: three-word shingles, similarity 0.9."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return jaccard_components(docs, n=3, numerator=90, denominator=100)
