"""Ordered scans per key that stay balanced when one key holds most rows.

``Window.partitionBy(key)`` sends every row of a key to one task, so a product
holding a third of a 100 TB history would be sorted by a single task. These
helpers instead range-partition the rows on ``(key, order)``: the partitioner
samples the full ordering, so a heavy key is cut into many consecutive
*slices*, each of bounded size. Work is done per ``(key, slice)`` with
ordinary window functions, and whatever must cross a slice boundary (a row
count, the previous row, the running minimum) is carried over from a small
table of per-slice aggregates.

Only a key that spans several slices needs a carry, and each boundary between
two consecutive slices is crossed by at most one key, so a carry table holds
fewer rows than there are slices, or than twice as many if a key's last row is
carried back as well. That bound is what makes it safe to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.session import materialize_bucketed

# A slice's label: what rows are grouped and bucketed by.
SLICE = "_slice"
# A slice's position in (keys, order) order: what carries are ordered by.
SLICE_POS = "_slice_pos"

_LABELS: dict[tuple[str, int], list[int]] = {}


def bucket_labels(spark, n: int) -> list[int]:
    """``labels[i]`` is an integer that Spark's bucketing (Murmur3 hash modulo
    ``n``) places in bucket ``i``, so slice ``i`` labelled with it fills bucket
    ``i`` alone. Found once per application and slice count from ``64 * n``
    candidates (``n`` rows come back to the driver)."""
    cache_key = (spark.sparkContext.applicationId, n)
    if cache_key not in _LABELS:
        probe = spark.range(0, 64 * n).select(F.col("id").cast("int").alias("v"))
        found = probe.groupBy(F.pmod(F.hash("v"), F.lit(n)).alias("b")).agg(F.min("v").alias("v")).collect()
        labels = {r.b: r.v for r in found}
        if len(labels) < n:
            raise RuntimeError(f"no bucket label found for some of {n} slices")
        _LABELS[cache_key] = [labels[i] for i in range(n)]
    return _LABELS[cache_key]


def _num_slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], slices: int | None = None
) -> DataFrame:
    """Range-partition on ``keys`` then ``order`` and tag rows with their slice.

    Slice positions (``SLICE_POS``) follow ``(keys, order)``, so a key's rows
    occupy a run of consecutive positions. The tagged rows are written once as
    a table bucketed by slice: range bounds come from sampling, so two
    evaluations of the plan could slice differently, and the per-row work and
    the carry tables must agree. Each range partition holds one slice, so the
    bucketed write needs no shuffle, and reading it back gives the per-slice
    windows and aggregates their partitioning for free.
    """
    n = _num_slices(df, slices)
    labels = F.array(*[F.lit(v) for v in bucket_labels(df.sparkSession, n)])
    ordering = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    tagged = (
        df.repartitionByRange(n, *ordering)
        .withColumn(SLICE_POS, F.spark_partition_id())
        .withColumn(SLICE, F.element_at(labels, F.col(SLICE_POS) + 1))
    )
    return materialize_bucketed(tagged, SLICE, n)


def _join_keys(keys: Sequence[str]) -> list[str]:
    return list(keys) + [SLICE]


def _attach_carry(local: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a carry table (bounded by the slice count) onto the rows."""
    # Both sides descend from the same sliced rows, so the carry's key columns
    # are renamed to keep the join condition unambiguous.
    renamed = carry.select(
        *[F.col(k).alias(f"_carry_key_{i}") for i, k in enumerate(_join_keys(keys))],
        *[c for c in carry.columns if c not in _join_keys(keys)],
    )
    cond = [
        F.col(k).eqNullSafe(F.col(f"_carry_key_{i}")) for i, k in enumerate(_join_keys(keys))
    ]
    joined = local.join(F.broadcast(renamed), cond, "left")
    return joined.drop(*[f"_carry_key_{i}" for i in range(len(keys) + 1)])


def _slice_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*[F.col(k) for k in keys], F.col(SLICE))


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """``row_number()`` over ``partitionBy(keys).orderBy(order)``, without the
    one-task-per-key hot spot. ``order`` must be a total order within a key."""
    sliced = slice_rows(df, keys, order, slices)
    local = sliced.withColumn("_local_rn", F.row_number().over(_slice_window(keys).orderBy(*order)))
    counts = sliced.groupBy(*keys, SLICE, SLICE_POS).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(SLICE_POS).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        counts.withColumn("_offset", F.sum("_n").over(before))
        .where(F.col("_offset") > 0)
        .select(*keys, SLICE, "_offset")
    )
    out_df = _attach_carry(local, carry, keys)
    return out_df.withColumn(
        out, (F.col("_local_rn") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long")
    ).drop("_local_rn", "_offset", SLICE, SLICE_POS)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_key: Column,
    values: Sequence[str],
    prefix: str = "prev_",
    slices: int | None = None,
    last_prefix: str | None = None,
) -> DataFrame:
    """Adds ``prefix + v`` holding the previous row's ``v`` within the key
    (``lag(v)``), NULL on a key's first row.

    ``order_key`` is one sortable value that orders rows exactly as ``order``.
    With ``last_prefix``, every row also gets ``last_prefix + v``, the ``v`` of
    its key's last row; rows whose ``order_key`` is NULL are never the last.
    """
    sliced = slice_rows(df, keys, order, slices)
    w = _slice_window(keys).orderBy(*order)
    local = sliced.withColumn("_local_rn", F.row_number().over(w))
    for v in values:
        local = local.withColumn(prefix + v, F.lag(v).over(w))
    row = F.struct(*[F.col(v).alias(v) for v in values])
    if last_prefix:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        local = local.withColumn("_local_last", F.last(F.when(order_key.isNotNull(), row), ignorenulls=True).over(whole))
    last = sliced.groupBy(*keys, SLICE, SLICE_POS).agg(F.max_by(row, order_key).alias("_last"))
    by_slice = Window.partitionBy(*keys).orderBy(SLICE_POS)
    carry = last.withColumn("_carry", F.lag("_last").over(by_slice))
    needed, carried = F.col("_carry").isNotNull(), ["_carry"]
    if last_prefix:
        # The earlier slices of a key need its last row too: at most two rows for each boundary that a key crosses.
        whole = by_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carry = carry.withColumn("_carry_last", F.last("_last", ignorenulls=True).over(whole)).withColumn(
            "_slices", F.count(F.lit(1)).over(whole)
        )
        needed, carried = F.col("_slices") > 1, ["_carry", "_carry_last"]
    joined = _attach_carry(local, carry.where(needed).select(*keys, SLICE, *carried), keys)
    first_in_slice = F.col("_local_rn") == 1
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(first_in_slice, F.col("_carry." + v)).otherwise(F.col(prefix + v))
        )
        if last_prefix:
            final = F.coalesce(F.col("_carry_last"), F.col("_local_last"))
            joined = joined.withColumn(last_prefix + v, final.getField(v))
    return joined.drop("_local_rn", "_local_last", "_carry", "_carry_last", SLICE, SLICE_POS)


def with_prior_min(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Adds ``out``: the minimum of ``value`` over all earlier rows of the key
    (NULL on a key's first row)."""
    sliced = slice_rows(df, keys, order, slices)
    w = _slice_window(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local_min", F.min(value).over(w))
    mins = sliced.groupBy(*keys, SLICE, SLICE_POS).agg(
        F.min(value).alias("_slice_min"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*keys).orderBy(SLICE_POS).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        mins.withColumn("_carry_min", F.min("_slice_min").over(before))
        .withColumn("_carry_rows", F.sum("_n").over(before))
        .where(F.col("_carry_rows") > 0)
        .select(*keys, SLICE, "_carry_min")
    )
    joined = _attach_carry(local, carry, keys)
    prior = F.least(F.col("_local_min"), F.col("_carry_min"))
    return joined.withColumn(out, prior).drop("_local_min", "_carry_min", SLICE, SLICE_POS)
