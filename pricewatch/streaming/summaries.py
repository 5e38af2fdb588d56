"""Streaming upkeep of per-product summaries as history rows arrive.

``start_summary_stream`` keeps each product's lowest, current and first price
in Spark's streaming aggregation state (one row per product, in the
checkpoint). Every micro-batch's changed products are written as a new delta
version; the current summary is, per product, its row in the latest version.

``start_record_low_stream`` keeps the record-low events current. Rows may
arrive late, so each micro-batch recomputes, for the products it touches,
only the rows from the product's earliest newly arrived row onward; the
lowest price before that point comes from one aggregate. Each batch writes a
complete new version of the (small) events table, so replaying a batch after a
restart rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewatch import schemas
from pricewatch.functions.ordering import time_id_key
from pricewatch.operators.joins import join_aggregate, join_checked
from pricewatch.operators.ordered import with_prior_min
from pricewatch.session import materialize

SUMMARY_COLUMNS = ["product_name", "min_price", "current_price", "first_price"]
EVENT_COLUMNS = ["id", "product_name", "created_at", "product_price", "previous_low", "drop"]


def _history_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRICE_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, handler: Callable, checkpoint_path: str, available_now: bool, mode: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SUMMARY_SCHEMA = "product_name string, min_price int, current_price int, first_price int"
# Fold the deltas into a snapshot every this many micro-batches.
DEFAULT_SNAPSHOT_EVERY = 50


def start_summary_stream(
    spark: SparkSession,
    source_dir: str,
    summary_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Maintain the per-product price summary of history files arriving in ``source_dir``.

    Each micro-batch writes the products it changed as ``deltas/version=<id>``;
    every ``snapshot_every`` batches the current summary is folded into
    ``snapshots/version=<id>``, so a reader needs the newest snapshot and the
    deltas after it only.
    """
    rows = _history_stream(spark, source_dir, max_files_per_trigger)
    key = time_id_key("created_at", "id")
    agg = rows.groupBy("product_name").agg(
        F.min("product_price").alias("min_price"),
        F.max_by("product_price", key).alias("current_price"),
        F.min_by("product_price", key).alias("first_price"),
    )

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{summary_path}/deltas/version={batch_id}")
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            compact_summary(batch.sparkSession, summary_path, batch_id)

    return _start(agg, write_delta, checkpoint_path, available_now, "update")


def _latest_snapshot(spark: SparkSession, summary_path: str) -> int | None:
    try:
        index = spark.read.schema("version bigint").parquet(f"{summary_path}/snapshot_index")
    except AnalysisException:
        return None
    return index.agg(F.max("version")).first()[0]


def _summary_upto(spark: SparkSession, summary_path: str, upto: int | None) -> DataFrame:
    """The summary as of delta version ``upto`` (all versions when None)."""
    snap = _latest_snapshot(spark, summary_path)
    deltas = spark.read.schema(SUMMARY_SCHEMA + ", version bigint").parquet(f"{summary_path}/deltas")
    if snap is not None:
        deltas = deltas.where(F.col("version") > snap)
    if upto is not None:
        deltas = deltas.where(F.col("version") <= upto)
    parts = deltas
    if snap is not None:
        base = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{summary_path}/snapshots/version={snap}")
        parts = base.withColumn("version", F.lit(snap).cast("bigint")).unionByName(deltas)
    latest = F.max_by(F.struct(*SUMMARY_COLUMNS[1:]), "version").alias("s")
    return parts.groupBy("product_name").agg(latest).select("product_name", "s.*")


def compact_summary(spark: SparkSession, summary_path: str, version: int) -> None:
    """Fold the deltas up to ``version`` into a snapshot. Rewriting the same
    snapshot again (after a restart) gives the same files."""
    current = _summary_upto(spark, summary_path, version)
    current.write.mode("overwrite").parquet(f"{summary_path}/snapshots/version={version}")
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(
        f"{summary_path}/snapshot_index"
    )


def current_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """Each product's current row: the newest snapshot, then newer deltas."""
    return _summary_upto(spark, summary_path, None)


STATE_SCHEMA = "product_name string, min_price int, max_key decimal(38,0)"
EVENTS_SCHEMA = (
    "id bigint, product_name string, created_at timestamp_ntz, product_price int, previous_low int, drop bigint"
)


TAIL_COLUMNS = ["id", "product_name", "created_at", "product_price", "_low_before"]


def _below_earlier_low(tail: DataFrame) -> DataFrame:
    """The rows of ``tail`` that can be a record low. The others never are the lowest price before such a row either."""
    low = F.col("_low_before")
    return tail.where(low.isNull() | (F.col("product_price") < low)).select(*TAIL_COLUMNS)


def _events_in_tail(tail: DataFrame) -> DataFrame:
    """Record-low events among ``tail`` rows, given each product's lowest price
    before its tail (``_low_before``, NULL when there is none)."""
    order = [F.col("created_at").asc(), F.col("id").asc()]
    tail = with_prior_min(tail, ["product_name"], order, "product_price", "_low_tail")
    prior = F.least(F.col("_low_tail"), F.col("_low_before"))
    return tail.withColumn("previous_low", prior).where(
        F.col("previous_low").isNotNull() & (F.col("product_price") < F.col("previous_low"))
    ).select(
        "id", "product_name", "created_at", "product_price", "previous_low",
        (F.col("previous_low").cast("long") - F.col("product_price")).alias("drop"),
    )


def recompute_record_lows(
    received: DataFrame, batch: DataFrame, previous: DataFrame | None, state: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The events table and the per-product state after ``batch`` arrived.

    ``received`` holds every row so far (batch included), ``previous`` the
    events table before the batch, ``state`` each product's lowest price and
    latest ordering key before the batch. A product whose new rows all come
    after its latest stored row is handled from the batch alone: its earlier
    minimum is in ``state``. Only products that received a late row are
    recomputed from the stored rows, and only from their earliest new row on.
    """
    key = time_id_key("created_at", "id")
    added = batch.groupBy("product_name").agg(
        F.min(key).alias("_from"), F.max(key).alias("_to"), F.min("product_price").alias("_lowest")
    )
    first_batch = state is None
    if first_batch:
        state = batch.sparkSession.createDataFrame([], STATE_SCHEMA)
    # One row per product. All steps below need it, so the batch is summed up once.
    known = materialize(join_checked(added, state, "product_name", "left"))
    starts = known.select("product_name", "_from")
    in_order = known.where(F.col("max_key").isNull() | (F.col("_from") > F.col("max_key")))
    late = known.where(F.col("max_key").isNotNull() & (F.col("_from") <= F.col("max_key"))).select("product_name", "_from")
    # In-order products: the tail is the batch itself.
    before = in_order.select("product_name", F.col("min_price").alias("_low_before"))
    tail = _below_earlier_low(join_checked(batch, before, "product_name"))
    if not late.isEmpty():
        rows = join_checked(received.withColumn("_key", key), late, "product_name")
        before = rows.where(F.col("_key") < F.col("_from")).groupBy("product_name").agg(
            F.min("product_price").alias("_low_before")
        )
        late_tail = join_aggregate(rows.where(F.col("_key") >= F.col("_from")), before, "product_name", "left")
        tail = tail.unionByName(_below_earlier_low(late_tail))
    # Few rows undercut an earlier low. Kept, they are ordered without reading the stored rows again.
    fresh = _events_in_tail(tail if first_batch else materialize(tail))
    added = known.select("product_name", F.col("_lowest").alias("min_price"), F.col("_to").alias("max_key"))
    new_state = state.unionByName(added).groupBy("product_name").agg(
        F.min("min_price").alias("min_price"), F.max("max_key").alias("max_key")
    )
    if previous is None:
        return fresh, new_state
    kept = join_checked(previous.withColumn("_key", key), starts, "product_name", "left").where(
        F.col("_from").isNull() | (F.col("_key") < F.col("_from"))
    )
    return kept.select(*EVENT_COLUMNS).unionByName(fresh), new_state


def start_record_low_stream(
    spark: SparkSession,
    source_dir: str,
    work_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the record-low events of history files arriving in ``source_dir`` current.

    ``work_path`` holds the received rows (one folder per micro-batch), and one
    version per micro-batch of the events table and of the per-product state.
    Replaying a micro-batch after a restart rewrites its own versions from the
    previous ones, so the result does not change.
    """
    rows = _history_stream(spark, source_dir, max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = f"{work_path}/received/batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        batch = session.read.schema(schemas.PRICE_HISTORY).parquet(arrived)  # reads the needed columns only
        received = session.read.parquet(f"{work_path}/received").where(F.col("batch") <= batch_id).drop("batch")
        previous = state = None
        if batch_id > 0:
            previous = session.read.schema(EVENTS_SCHEMA).parquet(f"{work_path}/events/version={batch_id - 1}")
            state = session.read.schema(STATE_SCHEMA).parquet(f"{work_path}/state/version={batch_id - 1}")
        events, new_state = recompute_record_lows(received, batch, previous, state)
        events.write.mode("overwrite").parquet(f"{work_path}/events/version={batch_id}")
        new_state.write.mode("overwrite").parquet(f"{work_path}/state/version={batch_id}")

    return _start(rows, update, checkpoint_path, available_now, "append")


def current_record_lows(spark: SparkSession, work_path: str) -> DataFrame:
    """The events table as of the latest committed micro-batch."""
    try:
        versions = spark.read.schema(STATE_SCHEMA + ", version int").parquet(f"{work_path}/state")
    except AnalysisException:
        return spark.createDataFrame([], EVENTS_SCHEMA)
    latest = versions.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], EVENTS_SCHEMA)
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{work_path}/events/version={latest}")
