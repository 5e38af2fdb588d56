"""Removal of byte strings that also stand in an earlier document.

A string of ``n`` bytes is a duplicate if it also starts in a document with a
smaller id. Suffixes of a whole corpus cannot be ordered in one place, so they
are dealt out first: every string of ``n`` bytes has an *anchor*, the smallest
hash among its grams of ``GRAM`` bytes. Equal strings have equal anchors, so
each anchor can be settled on its own, and a string whose anchor occurs in one
document only is no duplicate.

Neighbouring strings with one anchor form one piece of text. Inside a shared
passage these pieces are equal, and grouping their hashes settles most repeats
before any text is moved, so many copies cost little. Only where an anchor has
different pieces are their bytes compared: strings that such pieces share, mostly
at the edges of passages, are found through merged Burrows-Wheeler transforms
(see ``bwt``), whose repeated intervals name the first document that holds each
string.

A line that very many documents share gives each of them another piece, as the
text around it differs. Pieces of such an anchor do not fit one task. They are
cut into their strings of ``n`` bytes, which are grouped by hashes.

Rows that share an id but not a text are told apart by a hash of the text, their
*mark*. It is 0 for all other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.bwt import repeated_blocks
from pricewatch.llm.tables import discard, stored
from pricewatch.llm.text import (
    BYTE_VALUES,
    cover,
    distinct,
    hash_between,
    hash_spans,
    list_values,
    only,
    owned_by,
    prefix_hashes,
    ranges,
    string_offsets,
    text_slices,
    texts_of,
    window_minimum,
)
from pricewatch.session import ship_code

GRAM = 24
MERGE_BYTES = 1 << 18  # pieces are merged in groups of whole anchors of about this size
ANCHOR_BYTES = 1 << 20  # an anchor with more bytes of pieces is not merged in one task


def _strings(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text of every string of ``n`` bytes inside one text."""
    count = max(int(bounds[-1]) - n + 1, 0)
    start, text = np.arange(count), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    inside = start + n <= bounds[text + 1]
    return start[inside], text[inside]


def _windows(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and anchor of every string of ``n`` bytes inside one text."""
    gram, (start, text) = min(GRAM, n), _strings(bounds, n)
    grams = np.arange(max(len(data) - gram + 1, 0))
    hashes = hash_between(prefix_hashes(BYTE_VALUES[data]), grams, grams + gram)
    return start, text, window_minimum(hashes, n - gram + 1)[start]


def _numbered(text: np.ndarray, anchor: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each anchor among the distinct anchors of all texts, ordered by text, and each text's first number."""
    order = np.lexsort((anchor, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (text[order][1:] != text[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(fresh) - 1
    return number, np.searchsorted(text[order][fresh], np.arange(texts))


def _anchors(n: int):
    """Distinct anchors of every text, one row each, numbered within the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                _, text, anchor = _windows(*texts_of(batch.column(1), start, stop), n)
                # Runs of one anchor first; few values are left to sort.
                fresh = np.ones(len(text), bool)
                fresh[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                text, anchor = distinct(text[fresh], anchor[fresh])
                number, first = _numbered(text, anchor, stop - start)
                ids = batch.column(0).slice(start, stop - start).take(pa.array(text))
                number = pa.array((number - first[text]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([ids, number, pa.array(anchor.view(np.int64))], ["id", "number", "anchor"])

    return run


def _results(data: np.ndarray, bounds: np.ndarray, removed: np.ndarray, with_kept: bool) -> dict[str, pa.Array]:
    sums = np.concatenate(([0], np.cumsum(removed)))[bounds]
    kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    spans = [len(ranges(removed[a:b])[0]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    column = {"kept": pa.array(kept, pa.binary())} if with_kept else {}
    return column | {
        "n_bytes": pa.array(np.diff(bounds)),
        "n_removed": pa.array(np.diff(sums)),
        "n_spans": pa.array(spans, pa.int64()),
        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
    }


RESULTS = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _pieces(n: int, with_kept: bool):
    """Settle texts whose anchors are all their own; cut the candidates of the others into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                ids, texts, mark, alone = batch.slice(first, last - first).columns
                data, bounds = texts_of(texts, 0, last - first)
                start, text, anchor = _windows(data, bounds, n)
                numbers, owner = list_values(alone.cast(pa.list_(pa.int64())))
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                fresh = np.ones(len(start) + 1, bool)
                fresh[1:-1] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                cut = np.flatnonzero(fresh)  # neighbours with one anchor stand or fall together
                begin, end, text, anchor = start[cut[:-1]], start[cut[1:] - 1] + n, text[cut[:-1]], anchor[cut[:-1]]
                number, first_number = _numbered(text, anchor, last - first)
                single = np.zeros(len(number), bool)
                single[first_number[owner] + numbers.view(np.int64)] = True
                still = named[text] & ~single[number]
                begin, end, text, anchor = begin[still], end[still], text[still], anchor[still]
                per_text = pa.array(np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32))
                busy = np.diff(per_text.to_numpy()) > 0
                pieces = pa.StructArray.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(begin - bounds[text]),
                        pa.array(end - begin),
                    ],
                    ["anchor", "at", "size"],
                )
                # Neighbouring pieces make one run of candidate strings.
                until = end - n + 1
                opens = np.ones(len(begin), bool)
                opens[1:] = (text[1:] != text[:-1]) | (begin[1:] != until[:-1])
                closes = np.append(opens[1:], True)[: len(begin)]
                shift = bounds[text[opens]]
                runs = pa.StructArray.from_arrays(
                    [pa.array(begin[opens] - shift), pa.array(until[closes] - shift)], ["begin", "end"]
                )
                per_run = pa.array(np.searchsorted(text[opens], np.arange(last - first + 1)).astype(np.int32))
                settled = _results(data, bounds, np.zeros(len(data), bool), with_kept)
                yield pa.RecordBatch.from_pydict(
                    {"id": ids, "mark": mark, "text": only(texts, busy), "pieces": pa.ListArray.from_arrays(per_text, pieces)}
                    | {"runs": pa.ListArray.from_arrays(per_run, runs)}
                    | {name: only(values, ~busy) for name, values in settled.items()}
                )

    return run


def _owners(n: int):
    """Ranges of strings that no earlier document holds. Rows come sorted by anchor."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        anchor, at = (rows.column(k).to_numpy() for k in (0, 2))
        bounds, data = string_offsets(rows.column(3).chunk(0))
        size = np.diff(bounds)
        # Rows that share an id own their equal strings together.
        rank = pc.rank(rows.column(1).chunk(0), tiebreaker="dense").to_numpy().astype(np.int64)
        _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(members[group] > 1)  # a piece alone with its anchor has nothing to merge with
        owned = np.concatenate((np.ones(size.sum(), bool), [True]))
        origin = np.cumsum(size) - size
        owned[:-1] &= np.arange(size.sum()) - np.repeat(origin, size) <= np.repeat(size - n, size)
        if len(shared):
            string, offset, block = repeated_blocks(data, bounds[:-1][shared], size[shared], n)
            string = shared[string]
            best = np.full(block.max(initial=0) + 1, len(rows) + 1)
            np.minimum.at(best, block, rank[string])
            lost = best[block] != rank[string]
            owned[origin[string[lost]] + offset[lost]] = False
        begin, end = ranges(owned[:-1])
        row = np.searchsorted(origin, begin, side="right") - 1
        ids, marks = (rows.column(k).chunk(0).take(pa.array(row)) for k in (1, 4))
        begin, end = (pa.array(at[row] + x - origin[row]) for x in (begin, end))
        return pa.RecordBatch.from_arrays([ids, marks, begin, end], ["id", "mark", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < MERGE_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            anchor = rows.column(0).to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1], side="left"))  # the last anchor may go on
            if whole:
                yield settle(rows.slice(0, whole))
            waiting, size = rows.slice(whole).to_batches(), rows.slice(whole).nbytes
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return run


def _string_owners(pieces: DataFrame, n: int) -> DataFrame:
    """What ``_owners`` finds, from the strings of the pieces one by one; no group of them is ever held."""
    shifted = pieces.select("*", F.explode(F.sequence(F.lit(0), F.length("piece") - n)).alias("shift"))
    strings = shifted.selectExpr("anchor", "id", "mark", "at + shift AS at", f"substring(piece, shift + 1, {n}) AS string")
    firsts = _first_places(strings, "string")
    lowest = F.min("id").over(Window.partitionBy("anchor", "hash", "check"))
    return (
        firsts.withColumn("lowest", lowest)
        .where("id = lowest")
        .selectExpr("id", "mark", "at AS begin", "at + 1 AS end")
    )


def _first_places(places: DataFrame, content: str, *also: str) -> DataFrame:
    """The row of smallest id for each content of an anchor, and for each mark; contents are compared by 96 bits of hashes."""
    hashed = places.withColumns({"hash": F.xxhash64(content), "check": F.hash(content)})
    return hashed.groupBy("anchor", "hash", "check", "mark", *also).agg(
        F.min_by("at", "id").alias("at"), F.min("id").alias("id")
    )


def _remove(n: int, with_kept: bool):
    """Remove the strings at the pieces of each text that it does not own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                ids, texts, froms, sizes, begins, ends = batch.slice(first, last - first).columns
                data, bounds = texts_of(texts, 0, last - first)
                start, text = _strings(bounds, n)

                def inside(low: pa.Array, high: pa.Array, start=start, bounds=bounds, length=len(data)) -> np.ndarray:
                    low, owner = list_values(low)
                    high, shift = list_values(high)[0].view(np.int64), bounds[owner]
                    return cover(length, low.view(np.int64) + shift, high + shift)[start]

                candidate, own = inside(froms, sizes), inside(begins, ends)
                start, text, own = start[candidate], text[candidate], own[candidate]
                value = owned_by(text, hash_spans(data, start, start + n))
                lost = start[~np.isin(value, value[own])]
                removed = cover(len(data), lost, lost + n)
                yield pa.RecordBatch.from_pydict({"id": ids} | _results(data, bounds, removed, with_kept))

    return run


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 50, with_kept: bool = True
) -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept, kept_sha256)`` for every row of ``docs``.

    Texts are UTF-8 bytes. A byte is removed if a string of ``n`` bytes over it
    also starts in a row with a smaller id; strings are judged on the texts as
    given. ``kept`` holds the other bytes; a removal may split a character.
    Without ``with_kept`` that column is left out and takes no space on disk.
    Texts shorter than ``n`` bytes lose nothing; null texts are empty. Rows
    that share an id do not remove bytes from each other, and rows without an
    id neither lose bytes nor cause a removal. Other columns are ignored,
    whatever their names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    id_type = dict(texts.dtypes)["id"]
    results = f"kept binary, {RESULTS}" if with_kept else RESULTS
    anchors = texts.where("id IS NOT NULL").mapInArrow(_anchors(n), f"id {id_type}, number int, anchor long")
    alone = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("texts"), F.min("id").alias("id"), F.min("number").alias("number"))
        .where("texts = 1")
    )
    # Numbers mean something in one text only. Rows that share an id go without them and keep all candidates.
    repeated = texts.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id")
    numbers = alone.groupBy("id").agg(F.collect_list("number").alias("alone")).join(repeated, "id", "left_anti")
    lists = stored(
        numbers.withColumn("shared", F.lit(False)).unionByName(
            repeated.select("id", F.lit(None).cast("array<int>").alias("alone"), F.lit(True).alias("shared"))
        ),
        "substrings",
    )
    # Without shared ids every mark is 0, and an id alone names a text.
    key = ["id"] if lists.where("shared").isEmpty() else ["id", "mark"]
    mark = F.when(F.col("shared"), F.xxhash64("text")).otherwise(0).alias("mark")
    # The merge join shuffles the texts by id; they are kept that way, so that the later joins move only the small side.
    work = stored(
        texts.join(lists.hint("merge"), "id", "left")
        .select("id", "text", mark, "alone")
        .mapInArrow(
            _pieces(n, with_kept),
            f"id {id_type}, mark long, text binary, pieces array<struct<anchor:long,at:long,size:long>>, "
            f"runs array<struct<begin:long,end:long>>, {results}",
        ),
        "substrings",
        by="id",
    )
    discard(lists)
    busy = work.where("text IS NOT NULL")
    # Pieces overlap, so only their places are stored and shuffled; their bytes are read from the text.
    piece = "substring(text, CAST(p.at + 1 AS INT), CAST(p.size AS INT)) AS piece"
    places = busy.where("id IS NOT NULL").select("id", "mark", "text", F.explode("pieces").alias("p"))
    # Stored, as both sides of the join below need them.
    different = stored(
        _first_places(places.selectExpr("id", "mark", "p.*", piece), "piece", "size").drop("hash", "check"), "substrings"
    )
    rivals = different.groupBy("anchor").agg(F.count("*").alias("pieces"), F.sum("size").alias("bytes"))
    firsts = stored(different.join(rivals, "anchor"), "substrings")
    discard(different)
    # Bytes are needed only where an anchor has different pieces.
    wanted = (
        firsts.where("pieces > 1")
        .withColumn("large", F.col("bytes") > ANCHOR_BYTES)
        .groupBy(*key)
        .agg(F.collect_list(F.struct("anchor", "at", "size", "large")).alias("wanted"))
    )
    pieces = stored(
        busy.select("id", "mark", "text")
        .join(wanted, key)
        .select("id", "mark", "text", F.explode("wanted").alias("p"))
        .selectExpr("p.anchor", "id", "p.at", piece, "mark", "p.large"),
        "substrings",
    )
    # A fixed number of partitions: comparing pieces takes more time than their few bytes suggest.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = (
        pieces.where("NOT large")
        .drop("large")
        .repartition(parts, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_owners(n), f"id {id_type}, mark long, begin long, end long")
    )
    # Stored, so that the pieces' shuffle files are gone before the texts are shuffled.
    owners = stored(
        firsts.where("pieces = 1")
        .selectExpr("id", "mark", "at AS begin", f"at + size - {n} + 1 AS end")
        .unionByName(merged)
        .unionByName(_string_owners(pieces.where("large"), n))
        .groupBy(*key)
        .agg(F.collect_list(F.struct("begin", "end")).alias("own")),
        "substrings",
    )
    discard(firsts, pieces)
    busy = busy.selectExpr("id", "mark", "text", "runs.begin AS froms", "runs.end AS untils")
    last = (
        busy.join(owners, key, "left")
        .select("id", "text", "froms", "untils", "own.begin", "own.end")
        .mapInArrow(_remove(n, with_kept), f"id {id_type}, {results}")
    )
    return last.unionByName(work.where("text IS NULL").select(*last.columns)).withColumnRenamed("id", id_col)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without strings of 50 bytes that an earlier document holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_strings(docs, with_kept=False)
