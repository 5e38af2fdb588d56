"""Near-duplicate documents by b-bit MinHash.

Documents are near copies when their word shingle sets have a Jaccard
similarity of at least ``percent``. Documents reachable over such links form
one group, named by its smallest id.

1. Every set gets ``PERMUTATIONS`` minima, each under another hash function.
   Two sets agree in a minimum with a probability equal to their similarity.
2. Of each minimum the lowest bit is kept and packed into a short signature.
   Half of the unlike minima agree in this bit by chance; the estimate of the
   similarity corrects for that. Many one-bit minima tell more than fewer, longer
   ones of the same total size.
3. The first full minima are hashed in ``BANDS`` bands of ``BAND_ROWS``. Sets that share a band are
   candidates. At a similarity of 0.85 fewer than one link in ten thousand
   million shares none, at 0.8 fewer than one in ten million.
4. Candidates whose estimate is near the threshold or above are decided by the
   intersection of their whole shingle sets.

Equal sets count as one. Each set is first compared with one member of each of
its bands only: the one that meets the most others, which lies in the middle of
a group of near copies, so that nearly all links are found there. What is left
are bands whose members are still in different groups; there, only members
outside the center's group are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.jaccard import shingles
from pricewatch.llm.tables import stored
from pricewatch.llm.text import NOT_SPACE, ROLL, find_words, mix, owned_by, text_slices, texts_of
from pricewatch.operators.components import connected_components
from pricewatch.session import ship_code

PERMUTATIONS = 1024
BANDS, BAND_ROWS = 32, 4
SIGNATURE = [f"bits{k}" for k in range(PERMUTATIONS // 64)]
MARGIN = 5  # an estimate may fall short of the threshold by so many standard deviations

# Hash functions x -> factor * x + shift over 32-bit values; an odd factor makes each a permutation.
FACTORS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64) * ROLL) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (mix(FACTORS + ROLL) >> np.uint64(32)).astype(np.uint32)


def minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of minima for every set; none of the sets may be empty."""
    lowest = np.empty((PERMUTATIONS, len(bounds) - 1), np.uint32)
    values = (values >> np.uint64(32)).astype(np.uint32)
    for k in range(PERMUTATIONS if len(bounds) > 1 else 0):
        np.minimum.reduceat(values * FACTORS[k] + SHIFTS[k], bounds[:-1], out=lowest[k])
    return lowest.T


def pack(lowest: np.ndarray) -> np.ndarray:
    """The lowest bits of each row of minima, packed into 64-bit words."""
    packed = np.packbits((lowest & np.uint32(1)).astype(np.uint8), axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def bands(lowest: np.ndarray) -> np.ndarray:
    """One hash for every band of each row of minima."""
    rows = lowest[:, : BANDS * BAND_ROWS].reshape(len(lowest), BANDS, BAND_ROWS).astype(np.uint64)
    keys = mix(np.arange(BANDS, dtype=np.uint64) + ROLL)
    for k in range(BAND_ROWS):
        keys = mix(keys + mix(rows[:, :, k]))
    return keys


def _set_names(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes of every set; together they stand for it."""
    names = []
    for scrambled in (mix(values), mix(mix(values + ROLL))):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scrambled)))
        names.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return names


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                values, bounds = shingles(find_words(batch.column(1), start, stop, NOT_SPACE, lower=True), n)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                lowest = minima(values, np.append(bounds[:-1][full], len(values)))
                signature = np.zeros((len(size), len(SIGNATURE)), np.int64)
                signature[full] = pack(lowest).view(np.int64)
                keys = bands(lowest)
                first = np.concatenate(([0], np.cumsum(size > 0))) * BANDS
                name, second = _set_names(values, bounds)
                columns = {
                    "id": batch.column(0).slice(start, stop - start),
                    "n_shingles": pa.array(size),
                    "name": pa.array(name),
                    "second": pa.array(second),
                    **{word: pa.array(np.ascontiguousarray(signature[:, k])) for k, word in enumerate(SIGNATURE)},
                    "bands": pa.ListArray.from_arrays(
                        pa.array(first.astype(np.int32)), pa.array(keys.ravel().view(np.int64))
                    ),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _whole_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                values, bounds = shingles(find_words(batch.column(1), start, stop, NOT_SPACE, lower=True), n)
                name, second = _set_names(values, bounds)
                ends, data = pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(values)
                members = pa.Array.from_buffers(pa.large_binary(), stop - start, [None, ends, data])
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).slice(start, stop - start),
                        "name": pa.array(name),
                        "second": pa.array(second),
                        "members": members.cast(pa.binary()),
                    }
                )

    return run


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the two shingle sets of every pair by the size of their intersection."""
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        for start, stop in text_slices(left):
            sets = []
            for column in (left, right):
                data, bounds = texts_of(column, start, stop)
                owner = np.repeat(np.arange(stop - start), np.diff(bounds) // 8)
                sets.append((owner, owned_by(owner, np.frombuffer(data.tobytes(), np.uint64))))
            (owner, values), (_, others) = sets
            both = np.bincount(owner[np.isin(values, others)], minlength=stop - start)
            rows = batch.slice(start, stop - start).drop_columns(["left", "right"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(both)], [*rows.schema.names, "both"])


def least_agreeing(percent: int) -> int:
    """How many of the packed minima a candidate's must agree with, at least."""
    expected = (1 + percent / 100) / 2  # chance hits come on top of the similarity
    return int(PERMUTATIONS * expected - MARGIN * (PERMUTATIONS * expected * (1 - expected)) ** 0.5)


def _likely(a: str, b: str, percent: int) -> Column:
    """Whether sizes and packed minima of two sets allow the similarity."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.col(f"{a}.{word}").bitwiseXOR(F.col(f"{b}.{word}"))) for word in SIGNATURE)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
        differing <= PERMUTATIONS - least_agreeing(percent)
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose similarity reaches the threshold, by their whole shingle sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    named = stored(sets.join(wanted, "node").select("node", "id", "name", "second", "n_shingles"), "wanted")
    rows = texts.join(named.select("id").distinct(), "id", "left_semi")
    whole = rows.mapInArrow(_whole_sets(n), f"id {dict(texts.dtypes)['id']}, name long, second long, members binary")
    whole = stored(
        whole.join(named, ["id", "name", "second"]).select("node", "n_shingles", "members").dropDuplicates(["node"]),
        "whole_sets",
    )
    left, right = (whole.toDF(node, f"size_{node}", side) for node, side in (("a", "left"), ("b", "right")))
    both = (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", "size_a", "size_b", "left", "right")
        .mapInArrow(_shared_shingles, "a long, b long, size_a long, size_b long, both long")
    )
    return stored(both.where(100 * F.col("both") >= percent * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b"), "links")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    Words are runs of characters other than spaces and tab to carriage
    return, with A-Z lower-cased; a set holds the distinct shingles of ``n``
    words. A text of fewer words has one shingle, its whole word sequence. A
    null, empty or blank text has an empty set, links with nothing and is its
    own group. ``kept`` marks the row that stays of each group.

    Repeated rows each get a row, in the same group. Rows that share an id but
    not a text are compared each on its own. A row without an id takes the
    smallest id of its group, or null. Other columns are ignored, whatever
    their names. An empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    words = ", ".join(f"{word} long" for word in SIGNATURE)
    signed = stored(
        texts.mapInArrow(
            _signatures(n),
            f"id {dict(texts.dtypes)['id']}, n_shingles long, name long, second long, {words}, bands array<long>",
        ),
        "signatures",
    )
    # Rows with the same set agree on all columns but the id.
    same = {column: F.first(column).alias(column) for column in ("n_shingles", *SIGNATURE, "bands")}
    sets = signed.where("n_shingles > 0").groupBy("name", "second").agg(F.min("id").alias("id"), *same.values())
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    sketches = sets.select("node", "n_shingles", *SIGNATURE)

    banded = sets.select(F.explode("bands").alias("band"), "node")
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = stored(banded.join(shared, "band"), "bands")
    # Sets that meet many others lie in the middle of their group, so most others link to them.
    met = banded.groupBy("node").agg(F.sum("members").alias("met"))
    centers = banded.join(met, "node").groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("center"))
    banded = stored(banded.drop("members").join(centers, "band"), "centers")
    stars = stored(
        banded.where("center <> node")
        .select(F.least("center", "node").alias("a"), F.greatest("center", "node").alias("b"))
        .distinct().alias("p")
        .join(sketches.alias("x"), F.col("p.a") == F.col("x.node"))
        .join(sketches.alias("y"), F.col("p.b") == F.col("y.node"))
        .where(_likely("x", "y", percent))
        .select("p.a", "p.b"),
        "stars",
    )
    links = _confirmed(stars, texts, sets, n, percent)

    # Bands whose members are not all in one group yet.
    groups = connected_components(links, "a", "b").withColumnRenamed("component", "found")
    group = F.coalesce("found", "node").alias("group")
    labelled = banded.join(groups, "node", "left").select("band", "node", "center", group)
    main = F.max(F.when(F.col("node") == F.col("center"), F.col("group"))).alias("main")
    mixed = labelled.groupBy("band").agg(main, F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
    labelled = labelled.drop("center").join(mixed.select("band", "main"), "band")
    labelled = stored(labelled.join(sets.select("node", "n_shingles", *SIGNATURE, "bands"), "node"), "open_bands")
    left, right = F.col("x.node"), F.col("y.node")
    across = (
        labelled.where("group <> main").alias("x")
        .join(
            labelled.alias("y"),
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.group") != F.col("y.group"))
            & ((F.col("y.group") == F.col("y.main")) | (left < right))
            & _likely("x", "y", percent)
            # A pair that shares several bands counts in one of them.
            & (F.col("x.band") == F.array_min(F.array_intersect("x.bands", "y.bands"))),
        )
        .select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .join(stars, ["a", "b"], "left_anti")
    )
    links = links.union(_confirmed(stored(across, "across"), texts, sets, n, percent))
    groups = connected_components(links, "a", "b").withColumnRenamed("component", "group")
    labelled = sets.join(groups, "node", "left").select("name", "second", "id", F.coalesce("group", "node").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("id").alias("smallest"))
    answer = stored(labelled.join(smallest, "group").select("name", "second", "smallest"), "groups")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("smallest"))
    return (
        signed.select("id", "n_shingles", "name", "second")
        .join(answer, ["name", "second"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(f"`{id_col}`") == F.col("component_id"), F.lit(False)))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the whole ``documents`` table, at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)
