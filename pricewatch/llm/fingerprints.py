"""Fingerprints of texts that stay alike when a text is edited.

A digest counts the hashed byte triplets of a text in buckets and notes, for
each bucket, in which quartile of all buckets its count falls. An edit moves
few counts across a quartile, so the digests of two versions differ in few
places. The length goes in on a logarithmic scale. Two digests are compared by
a difference score that is bounded by what unrelated digests reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from pricewatch.llm.text import mix, text_slices, texts_of
from pricewatch.session import ship_code

BUCKETS = 512
# Byte triplets of each five-byte window: the newest byte with two before it.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
LENGTH_STEP = 1.2  # one step of the length code is a factor of this size
# Mean difference of two independent digests: 1.25 a bucket.
UNRELATED = 1.25 * BUCKETS


def digests(column: pa.Array, start: int, stop: int) -> list[str]:
    """Digests of rows ``start`` to ``stop``: two hexadecimal digits of length, then two bits a bucket."""
    data, bounds = texts_of(column, start, stop)
    values = data.astype(np.uint64)
    size = np.diff(bounds)
    row = np.repeat(np.arange(stop - start), size)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], size)
    counts = np.zeros((stop - start) * BUCKETS, np.int64)
    for salt, (near, far) in enumerate(TRIPLETS):
        at = np.flatnonzero(place >= far)
        key = values[at] | values[at - near] << np.uint64(8) | values[at - far] << np.uint64(16)
        bucket = mix(key + np.uint64((salt + 1) << 24)) >> np.uint64(40)
        counts += np.bincount(row[at] * BUCKETS + (bucket % BUCKETS).astype(np.int64), minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    ordered = np.sort(counts, axis=1)
    codes = sum((counts > ordered[:, [BUCKETS * k // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    steps = np.minimum(np.log1p(size) / np.log(LENGTH_STEP), 255).astype(np.uint8)
    return [bytes([step]).hex() + row.tobytes().hex() for step, row in zip(steps, packed, strict=True)]


def _add_digests(columns: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = {
                name: pa.array(
                    [d for a, b in text_slices(batch.column(text), row_bytes=8 * BUCKETS) for d in digests(batch.column(text), a, b)],
                    pa.string(),
                )
                for name, text in columns.items()
            }
            kept = {name: batch.column(name) for name in batch.schema.names if name not in columns.values()}
            yield pa.RecordBatch.from_pydict(kept | added)

    return run


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column replaced by its fingerprint, named by ``{fingerprint: text column}``.

    Equal texts have equal fingerprints; a null text counts as empty. Rows
    are handled one by one, so repeated rows repeat and an empty table gives
    no rows. Other columns stay; a fingerprint may not take the name of one.
    """
    ship_code(docs.sparkSession)
    taken = set(docs.columns) - set(columns.values())
    if taken & set(columns):
        raise ValueError(f"columns exist already: {sorted(taken & set(columns))}")
    schema = StructType([field for field in docs.schema if field.name not in columns.values()])
    for name in columns:
        schema = schema.add(name, "string")
    return docs.mapInArrow(_add_digests(columns), schema)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two fingerprints from 0 (unrelated) to 1 (equal).

    Short texts fill few buckets. Their difference is measured against all
    that the buckets of both fingerprints hold.
    """
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1).astype(np.int16) for x in (left, right))
    differ, held = np.abs(a[:, 0] - b[:, 0]).astype(np.int64), np.zeros(len(a), np.int64)
    for shift in (0, 2, 4, 6):
        code_a, code_b = a[:, 1:] >> shift & 3, b[:, 1:] >> shift & 3
        differ += np.abs(code_a - code_b).sum(axis=1)
        held += code_a.sum(axis=1) + code_b.sum(axis=1)
    return pd.Series(1 - np.minimum(differ / np.clip(held, 1, UNRELATED), 1))


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row of a slice the text of the row after it. Columns: slice, copied, id, text."""
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        slices, copied = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        # A copied row only closes its slice; the row before it may come with an earlier batch.
        rows = np.flatnonzero(~copied[:-1] & (slices[:-1] == slices[1:]))
        if len(rows):
            own, following = (batch.take(pa.array(x)) for x in (rows, rows + 1))
            yield pa.RecordBatch.from_arrays([own.column(2), own.column(3), following.column(3)], ["id", "text", "next"])
        waiting = batch.slice(len(batch) - 1)


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, next)``: each text with that of the next row by descending id.

    The last row is followed by the first. Rows that share an id are ordered
    by text, and rows without an id come last. The table is cut into slices of
    similar size by id; each slice also gets the first row of the slice after
    it, so no task needs the whole order.
    """
    spark = docs.sparkSession
    ship_code(spark)
    lowest = docs.agg(F.min(id_col)).first()[0]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [] if lowest is None else docs.approxQuantile(id_col, [k / (4 * parts) for k in range(1, 4 * parts)], 0.001)
    cuts = F.array(*(F.lit(float(c)) for c in sorted(set(cuts)))).cast("array<double>")
    # Descending: the first slice has the largest ids. Nulls go behind the smallest.
    key = F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))
    placed = texts.withColumn("slice", F.size(F.filter(cuts, lambda c: c > key)))
    # One row per slice.
    firsts = placed.groupBy("slice").agg(F.max("id").alias("first"))
    firsts = [(r.slice, r.first) for r in firsts.orderBy("slice").collect()]
    if not firsts:
        return texts.select("id", "text", F.lit("").alias("next"))
    before = {first: number for (_, first), (number, _) in zip(firsts, [firsts[-1], *firsts], strict=False)}
    receivers = F.lit(before.pop(None, None)).cast("int")  # of rows without an id, if a slice holds no others
    if before:
        known = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        receivers = F.when(F.col("id").isNull(), receivers).otherwise(known[F.col("id")])
    copies = F.array(
        F.struct("slice", F.lit(False).alias("copied")), F.struct(receivers.alias("slice"), F.lit(True).alias("copied"))
    )
    dealt = placed.select(F.explode(copies).alias("to"), "id", "text").where("to.slice IS NOT NULL")
    return (
        dealt.select("to.slice", "to.copied", "id", "text")
        .repartition(parts, "slice")
        .sortWithinPartitions("slice", "copied", F.desc_nulls_last("id"), "text")
        .mapInArrow(_pair_up, f"id {dict(texts.dtypes)['id']}, text string, next string")
    )


def _edited(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as many characters of another."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints of the ``documents`` table tell an edited text from another one.

    Each text is compared with a copy whose last third comes from the next
    document, and with that next document.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pairs = with_next_text(docs, "doc_id", "text").withColumn("edited", _edited(F.col("text"), F.col("next")))
    measured = pairs.select(
        F.col("id").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "text",
        "edited",
        "next",
    )
    digested = add_fingerprints(
        measured, {"fingerprint": "text", "edited_fingerprint": "edited", "next_fingerprint": "next"}
    )
    return digested.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
