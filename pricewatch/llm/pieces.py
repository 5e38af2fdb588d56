"""Encoding and decoding with the pieces of a SentencePiece model.

A text is split into the pieces whose scores add up to the most (a unigram
model's best segmentation), found with the Viterbi algorithm over a
double-array trie. A character that no piece holds is spelled in byte pieces.
Spaces are kept as markers inside the pieces, so decoding gives back the
exact text.

A piece holds markers at its front only, so no piece crosses from a word into
the next space. Each stretch from one run of spaces to the next is therefore
segmented on its own, once per distinct stretch of a slice of texts, and all
of them together: one step advances every stretch with a few array operations.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from pricewatch.llm.tables import text_and_rest
from pricewatch.llm.text import gather, hash_spans, text_slices, texts_of
from pricewatch.session import ship_code

MARKER = "▁"  # stands for a space inside a piece
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # kinds of piece in a model file
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much less than the worst piece
SLICE_BYTES = 2 << 20
SLICE_PIECES = 1 << 18  # pieces decoded at a time


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class Model:
    """Pieces and their trie. Size is set by the vocabulary, not by the data."""

    base: np.ndarray  # where a node's children start
    check: np.ndarray  # parent of each slot
    piece: np.ndarray  # piece that ends at a node, or -1
    score: np.ndarray  # log score of each piece
    byte_piece: np.ndarray  # piece of each byte value
    spelling: np.ndarray  # bytes of all pieces, a space for each marker
    starts: np.ndarray  # first byte of each piece in spelling
    sizes: np.ndarray  # bytes of each piece


def _double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: node ``s`` has child ``t = base[s] + byte`` if ``check[t] == s``."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, piece in keys.items():
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = piece
    size = 257 * len(children) + 512  # never more than this; cut to what is used below
    used, slot = bytearray(size), [0] * len(children)
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used[0], single, shared, top = 1, 256, 1, 0
    for node, below in enumerate(children):
        piece[slot[node]] = ends[node]
        if len(below) == 1:  # only children fill the gaps that others leave
            single = used.index(0, single)
            start = single - next(iter(below))
        elif below:
            start, tries = shared, 0
            while any(used[start + byte] for byte in below):
                start, tries = start + 1, tries + 1
            # A crowded stretch is not searched again.
            shared = start if tries > 20 else shared
        for byte, child in below.items():
            used[start + byte] = 1
            check[start + byte], slot[child] = slot[node], start + byte
            top = max(top, start + byte)
        base[slot[node]] = start if below else 0
    end = top + 257  # so that a lookup from any node stays inside
    return base[:end].copy(), check[:end].copy(), piece[:end].copy()


def load_model(path: str) -> Model:
    """Read a SentencePiece model file that has byte pieces and puts a marker before the first word.

    Raises ValueError if the file lacks byte pieces, or if a piece holds a
    marker behind another character.
    """
    with open(path, "rb") as file:
        entries = [dict(_fields(value)) for number, value in _fields(file.read()) if number == 1]
    keys, spellings, scores, byte_piece = {}, [], [], np.full(256, -1, np.int32)
    for number, entry in enumerate(entries):
        text, kind = entry[1].decode(), entry.get(3, NORMAL)
        scores.append(struct.unpack("<f", entry[2])[0] if 2 in entry else 0.0)
        spelling = b""
        if kind == BYTE:
            spelling = bytes([int(text[3:5], 16)])
            byte_piece[spelling[0]] = number
        elif kind in (NORMAL, USER_DEFINED):
            if MARKER in text.lstrip(MARKER):
                raise ValueError(f"piece {number} holds a marker behind another character")
            spelling = text.replace(MARKER, " ").encode()
            keys[spelling] = number
        elif kind == UNKNOWN:
            spelling = " ⁇ ".encode()
        spellings.append(spelling)
    if (byte_piece < 0).any():
        raise ValueError("the model has no byte pieces")
    sizes = np.array([len(x) for x in spellings])
    return Model(
        *_double_array(keys),
        np.array(scores),
        byte_piece,
        np.frombuffer(b"".join(spellings), np.uint8),
        np.cumsum(sizes) - sizes,
        sizes,
    )


def _segment(model: Model, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of every stretch of ``data``, and where each stretch's pieces begin.

    ``best[i]`` is the score of the best segmentation up to byte ``i`` of a
    stretch; stretches lie one after the other, with one more slot each.
    """
    origin = np.cumsum(size + 1) - size - 1
    slots = int((size + 1).sum())
    best = np.full(slots, -np.inf)
    best[origin] = 0
    came_from, by_piece = np.zeros(slots, np.int64), np.full(slots, -1, np.int64)
    worst = model.score[model.piece[model.piece >= 0]].min(initial=0) - UNKNOWN_PENALTY
    # A character begins at every byte that does not continue one.
    order = np.argsort(-size, kind="stable")
    start, size, origin = start[order], size[order], origin[order]
    for at in range(int(size.max(initial=0))):
        live = np.searchsorted(-size, -at, side="left")  # stretches longer than ``at``
        first = np.flatnonzero((data[start[:live] + at] & 0xC0) != 0x80)
        here = best[origin[first] + at]
        left = size[first] - at
        node = np.zeros(len(first), np.int64)
        byte = data[start[first] + at]
        width = 1 + (byte >= 0xC0).astype(np.int64) + (byte >= 0xE0) + (byte >= 0xF0)
        covered = np.zeros(len(first), bool)
        open_rows, depth = np.arange(len(first)), 0
        while len(open_rows):
            rows = first[open_rows]
            below = model.base[node[open_rows]] + data[start[rows] + at + depth]
            found = model.check[below] == node[open_rows]
            open_rows, below = open_rows[found], below[found]
            node[open_rows] = below
            depth += 1
            piece = model.piece[below]
            ends = piece >= 0
            hit, piece = open_rows[ends], piece[ends]
            covered[hit] |= width[hit] == depth
            target, score = origin[first[hit]] + at + depth, here[hit] + model.score[piece]
            better = score > best[target]
            target = target[better]
            best[target], came_from[target], by_piece[target] = score[better], at, piece[better]
            open_rows = open_rows[left[open_rows] > depth]
        bare = np.flatnonzero(~covered)
        target, score = origin[first[bare]] + at + width[bare], here[bare] + worst
        better = score > best[target]
        target = target[better]
        best[target], came_from[target], by_piece[target] = score[better], at, -1
    # Walk back from every end, marking where pieces end.
    ends_piece = np.full(slots, -1, np.int64)
    at = size.copy()
    rows = np.flatnonzero(at > 0)
    while len(rows):
        slot = origin[rows] + at[rows]
        piece, before = by_piece[slot], came_from[slot]
        ends_piece[slot[piece >= 0]] = piece[piece >= 0]
        for row in np.flatnonzero(piece < 0):
            for byte in range(before[row], at[rows[row]]):
                value = data[start[rows[row]] + byte]
                ends_piece[origin[rows[row]] + byte + 1] = model.byte_piece[value]
        at[rows] = before
        rows = rows[before > 0]
    used = np.flatnonzero(ends_piece >= 0)
    return ends_piece[used], np.searchsorted(used, np.sort(origin))


def encode_texts(model: Model, column: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of rows ``first`` to ``last``, and where each row's pieces begin."""
    data, bounds = texts_of(column, first, last)
    full = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][full], 32)  # the marker before the first word
    bounds = bounds + np.concatenate(([0], np.cumsum(full)))
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[bounds[:-1][full]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))[: len(start)]
    _, example, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
    pieces, begins = _segment(model, data, start[example], (end - start)[example])
    sizes = np.diff(np.append(begins, len(pieces)))
    counts = np.concatenate(([0], np.cumsum(sizes[which])))
    return pieces[gather(begins, sizes, which)], counts[np.searchsorted(start, bounds)]


def decode_pieces(model: Model, pieces: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each row of pieces, without the marker before its first word."""
    data = model.spelling[gather(model.starts, model.sizes, pieces)].tobytes()
    ends = np.concatenate(([0], np.cumsum(model.sizes[pieces])))[bounds]
    rows = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
    return [(row[1:] if row[:1] == b" " else row).decode(errors="replace") for row in rows]


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(0), SLICE_BYTES):
                pieces, bounds = encode_texts(shared.value, batch.column(0), start, stop)
                rows = batch.slice(start, stop - start)
                ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*rows.schema.names, "pieces"])

    return run


def encode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``pieces``: the ids of the pieces of each text.

    A null or empty text has no pieces. The character that serves as marker
    is spelled in bytes where a text holds it itself, so it survives decoding.
    A column named ``pieces`` is replaced; repeated rows repeat; an empty
    table gives no rows. ``model_path`` is read on the driver.
    """
    ship_code(docs.sparkSession)
    rest, names = text_and_rest(docs, text_col, ["pieces"])
    schema = StructType(rest.schema.fields[:]).add("pieces", ArrayType(IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    return rest.mapInArrow(_encode(shared), schema).toDF(text_col, *names, "pieces")


def decoder(spark: SparkSession, model_path: str):
    """A function from a column of piece ids to a column of texts; null becomes empty."""
    ship_code(spark)
    shared = spark.sparkContext.broadcast(load_model(model_path))

    def decode(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        pieces, texts, row = column.flatten().to_numpy(zero_copy_only=False), [], 0
        while row < len(sizes):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_PIECES, side="right")) - 1)
            part = bounds[row : stop + 1]
            texts.append(pa.array(decode_pieces(shared.value, pieces[part[0] : part[-1]], part - part[0]), pa.string()))
            row = stop
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    decode.__annotations__ = {"column": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(decode, StringType())

    def apply(pieces: Column | str) -> Column:
        return udf(pieces)

    return apply


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every row of the ``documents`` table, and whether they decode to the same text."""
    model_path = model_path or default_model()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decoder(spark, model_path)("pieces")
    return encode(docs, model_path).select(
        "doc_id",
        "pieces",
        F.size("pieces").alias("n_pieces"),
        (decoded == F.coalesce("text", F.lit(""))).alias("lossless"),
    )
