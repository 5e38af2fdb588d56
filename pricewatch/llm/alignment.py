"""Alignment of the tokens that two tokenizers make of the same text.

Each text is encoded twice: by a byte-level BPE vocabulary (side A) and by a
SentencePiece model (side B). Both token sequences cover the same bytes, so
tokens are matched by position:

1. An as-of merge finds, for the start of every A token, the B token that
   covers it, and a second one the other way round. Both together are all
   pairs of tokens that share a byte.
2. Pairs that end at the same byte are *links*. They cut the text into groups:
   the smallest stretches that both tokenizers cut alike.

Positions count on from text to text within a slice, and both sides begin at
the first byte of every text, so a position names the document as well and no
token is matched across texts.

No token of either side crosses from a word into the space behind it. Texts
are therefore cut there, and each distinct stretch of a slice is encoded once.

How often two ids are linked in the whole corpus says how well they match.
Two tokens that end together are such that the bytes of one end the bytes of
the other, so the number of linkable id pairs is below the summed lengths of
all vocabulary entries, whatever the corpus. That bound is what allows the
table of counts to be broadcast.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.tables import stored, text_and_rest
from pricewatch.llm.text import BYTE_VALUES, gather, hash_between, hash_spans, prefix_hashes, text_slices, texts_of
from pricewatch.session import ship_code

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = "▁"  # stands for a space inside a piece
SLICE_BYTES = 1 << 19  # longer slices repeat more of their stretches, but take more memory


@dataclass
class Vocabulary:
    """Bytes of every token id, one after the other."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        size = np.array([len(token) for token in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves, all others take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class ByteLevel:
    """Encoder of a byte-level BPE vocabulary (a ``tokenizers`` JSON file)."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        letters, special = _byte_letters(), {token["id"] for token in saved["added_tokens"]}
        tokens = {
            bytes(letters[c] for c in text): number
            for text, number in saved["model"]["vocab"].items()
            if number not in special
        }
        spelled = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            spelled[number] = token
        self.vocabulary = Vocabulary.of(spelled)
        # Ids follow the order of the merges, so they serve as ranks.
        self._encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(stretch) for stretch in stretches]


class Pieces:
    """Encoder of a SentencePiece model that puts a marker before the first word."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(k) for k in range(len(self._model))]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("a piece holds a marker behind another character")
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.vocabulary = Vocabulary.of(
            [bytes([int(m[1], 16)]) if (m := byte.fullmatch(p)) else p.replace(MARKER, " ").encode() for p in pieces]
        )
        self._space = [self._model.piece_to_id(MARKER)]

    def encode(self, stretches: list[str]) -> list[list[int]]:
        # The model adds the first space of a stretch itself, but not to an empty text.
        found = self._model.encode([stretch[1:] for stretch in stretches], num_threads=1)
        return [ids or self._space for ids in found]


@dataclass
class Tokens:
    """Tokens of a slice of texts."""

    id: np.ndarray
    end: np.ndarray  # byte behind each token
    first: np.ndarray  # each text's first token, and the number of tokens

    @property
    def start(self) -> np.ndarray:
        return np.concatenate(([0], self.end[:-1])).astype(np.int64)


def _with_space(column: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of rows ``first`` to ``last``, a space before each text that isn't empty, and where each begins."""
    data, bounds = texts_of(column, first, last)
    full = np.diff(bounds) > 0
    return np.insert(data, bounds[:-1][full], 32), bounds + np.concatenate(([0], np.cumsum(full)))


def _stretches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at a space behind a printable ASCII character or a letter U+00C0 to U+00FF."""
    solid = (data > 32) & (data < 127)
    solid[1:] |= data[:-1] == 0xC3
    cut = data == 32
    cut[1:] &= solid[:-1]
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


def _encode(encoder, texts: list[str], names: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all stretches, the number of each stretch's tokens, and whether they spell it exactly."""
    found = encoder.encode(texts)
    size = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int64, int(size.sum()))
    first = np.cumsum(size) - size
    vocabulary = encoder.vocabulary
    spelled = vocabulary.data[gather(vocabulary.start, vocabulary.size, ids)]
    ends = np.concatenate(([0], np.cumsum(vocabulary.size[ids])))
    sums = prefix_hashes(BYTE_VALUES[spelled])
    exact = hash_between(sums, ends[first], ends[first + size]) == names
    return ids[gather(first, size, which)], size[which], exact[which]


def tokenize(encoders: tuple, column: pa.Array, first: int, last: int) -> tuple[Tokens, Tokens]:
    """Tokens of both sides. Texts that either side doesn't spell exactly have none."""
    data, bounds = _with_space(column, first, last)
    start = _stretches(data, bounds)
    end = np.append(start[1:], len(data))[: len(start)]
    names, example, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
    raw = data.tobytes()
    texts = [raw[a:b].decode() for a, b in zip(start[example], end[example], strict=True)]
    text = np.searchsorted(bounds, start, side="right") - 1  # of each stretch
    sides = [_encode(encoder, texts, names, which) for encoder in encoders]
    good = np.ones(last - first, bool)
    for _, _, exact in sides:
        good[text[~exact]] = False
    result = []
    for (ids, size, _), encoder in zip(sides, encoders, strict=True):
        owner = np.repeat(text, size)
        kept = good[owner]
        ids, owner = ids[kept], owner[kept]
        result.append(
            Tokens(ids, np.cumsum(encoder.vocabulary.size[ids]), np.searchsorted(owner, np.arange(last - first + 1)))
        )
    return result[0], result[1]


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all A and B tokens that share a byte, in text order."""
    left = pd.DataFrame({"start": a.start, "a": np.arange(len(a.id))})
    right = pd.DataFrame({"start": b.start, "b": np.arange(len(b.id))})
    covering_b = pd.merge_asof(left, right, on="start")
    covering_a = pd.merge_asof(right, left.assign(a_start=left["start"]), on="start")
    # Tokens that start together are found both ways.
    covering_a = covering_a[covering_a["start"] != covering_a["a_start"]]
    pairs = np.concatenate((covering_b[["a", "b"]].to_numpy(), covering_a[["a", "b"]].to_numpy()))
    # Later tokens never meet earlier ones again, so the sum of both numbers orders the pairs.
    pairs = pairs[np.argsort(pairs.sum(axis=1), kind="stable")]
    return pairs[:, 0], pairs[:, 1]


class Spelling:
    """Writes groups as text: ids joined by commas, ``|`` between the sides, ``;`` between groups."""

    def __init__(self, encoders: tuple):
        count = max(len(encoder.vocabulary.size) for encoder in encoders)
        self.inner, self.bar, self.last = (
            np.array([f"{k}{mark}" for k in range(count)], object) for mark in (",", "|", ";")
        )

    def write(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The groups of every text. ``last_a`` and ``last_b`` number the last tokens of each group."""
        group_a = np.searchsorted(last_a, np.arange(len(a.id)))
        group_b = np.searchsorted(last_b, np.arange(len(b.id)))
        ends_a, ends_b = np.append(last_a + 1, 0), np.append(last_b + 1, 0)  # the last serves group -1
        words = np.empty(len(a.id) + len(b.id), object)
        names_a, names_b = self.inner[a.id], self.inner[b.id]
        names_a[last_a], names_b[last_b] = self.bar[a.id[last_a]], self.last[b.id[last_b]]
        words[np.arange(len(a.id)) + ends_b[group_a - 1]] = names_a
        words[np.arange(len(b.id)) + ends_a[group_b]] = names_b
        bounds = a.first + b.first
        words = words.tolist()
        return ["".join(words[i:j])[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def _align(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*paths)
        spelling = Spelling(encoders)
        for batch in batches:
            for start, stop in text_slices(batch.column(0), SLICE_BYTES):
                a, b = tokenize(encoders, batch.column(0), start, stop)
                at_a, at_b = overlaps(a, b)
                together = a.end[at_a] == b.end[at_b]
                last_a, last_b = at_a[together], at_b[together]
                first = np.searchsorted(last_a, a.first)
                links = pa.StructArray.from_arrays(
                    [pa.array(a.id[last_a].astype(np.int32)), pa.array(b.id[last_b].astype(np.int32))], ["a", "b"]
                )
                found = {
                    "n_a": pa.array(np.diff(a.first)),
                    "n_b": pa.array(np.diff(b.first)),
                    "n_overlaps": pa.array(np.diff(np.searchsorted(at_a, a.first))),
                    "groups": pa.array(spelling.write(a, b, last_a, last_b), pa.string()),
                    "links": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), links),
                }
                rest = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns[1:], *found.values()], [*rest.schema.names[1:], *found]
                )

    return run


_LOADED: dict[tuple[str, str], tuple] = {}


def _encoders(byte_path: str, piece_path: str) -> tuple:
    """Both encoders, built once a Python worker from the files that Spark sent to it."""
    from pyspark import SparkFiles

    key = (byte_path, piece_path)
    if key not in _LOADED:
        _LOADED[key] = ByteLevel(SparkFiles.get(byte_path)), Pieces(SparkFiles.get(piece_path))
    return _LOADED[key]


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with, in place of the text, how both tokenizers cut it.

    ``n_a`` and ``n_b`` count the tokens, ``n_overlaps`` the pairs that share
    a byte. ``groups`` lists the ids between common ends, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the ids of each pair that ends
    together. Both sides see a space before the text. Strings of special
    tokens are plain text.

    A text that is null or empty, or that one side can't spell exactly, has no
    tokens: zeros, an empty string and an empty list. Repeated rows repeat;
    input columns named like a result are replaced; an empty table gives no
    rows. The paths are read on Spark's driver and sent to all executors.
    """
    spark = docs.sparkSession
    ship_code(spark)
    for path in (byte_path, piece_path):
        spark.sparkContext.addFile(path)
    results = ["n_a", "n_b", "n_overlaps", "groups", "links"]
    rest, names = text_and_rest(docs, text_col, results)
    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rest.schema.fields[1:])
    schema = "n_a long, n_b long, n_overlaps long, groups string, links array<struct<a: int, b: int>>"
    paths = os.path.basename(byte_path), os.path.basename(piece_path)
    return rest.mapInArrow(_align(paths), f"{kept}, {schema}" if kept else schema).toDF(*names, *results)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, links, best)``: how often two ids are linked, and whether no other A id beats that for the B id."""
    counts = (
        aligned.select(F.explode("links").alias("link"))
        .groupBy(F.col("link.a").alias("a"), F.col("link.b").alias("b"))
        .agg(F.count("*").alias("links"))
    )
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("a", "b", "links", (F.col("links") == most).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` instead of its links.

    ``count_sum`` adds up how often the ids of each link are linked anywhere
    in ``aligned``; ``n_best`` counts the links whose ids are linked as often
    as any of the B id, ties included.
    """
    # A row number keeps rows apart that share every column.
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(link_counts(rows), "link_counts")
    scored = (
        rows.select("row", F.explode("links").alias("link"))
        .select("row", F.col("link.a").alias("a"), F.col("link.b").alias("b"))
        .join(F.broadcast(counts), ["a", "b"])  # at most as many rows as the vocabularies have bytes
        .groupBy("row")
        .agg(F.count_if("best").alias("n_best"), F.sum("links").alias("count_sum"))
    )
    return (
        rows.withColumn("n_links", F.size("links").cast("long"))
        .drop("links")
        .join(scored, "row", "left")
        .drop("row")
        .fillna(0, ["n_best", "count_sum"])
    )


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every row of the ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return score_links(aligned).select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),  # every link ends a group
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_overlaps",
    )
