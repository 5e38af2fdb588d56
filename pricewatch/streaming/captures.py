"""Streaming ingest of page snapshots arriving as files.

The stream reads new snapshot files, pairs each capture with the layouts its
URL is watched under, extracts and judges it, and then drops repeated
deliveries (state: the captures seen so far, kept in the checkpoint). Page
bodies are gone by then, so no shuffle moves them. Late captures are ingested
like any other: nothing is dropped for lateness.

Every micro-batch is appended to the price history with new ids, so all
reports see it at once. Before it appends, a batch notes its first id beside
the checkpoint. A batch that is replayed after a stop takes the noted id
again, numbers its rows in the same order and so recognizes the rows that were
already stored. The stream must be the only writer while it runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewatch import schemas
from pricewatch.functions.html import BUILTIN_LAYOUTS, Layout
from pricewatch.operators.ids import assign_ids
from pricewatch.operators.joins import join_checked
from pricewatch.operators.pages import accepted_observations, judge_matched, rejected_observations, watched_pairs
from pricewatch.session import RECOMMENDED_CONF, materialize
from pricewatch.sources.history import as_history, max_stored_id_at, read_history

CAPTURE_KEY = ["capture_id", "source_scraper", "url"]
# Bounds the pages that a Python worker holds, however many files a micro-batch has.
PAGES_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def judged_capture_stream(captures: DataFrame, targets: DataFrame, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Streaming judged rows of newly arrived captures, each once for every layout it is watched under."""
    matched = join_checked(captures, watched_pairs(targets), "url")
    return judge_matched(matched, layouts or BUILTIN_LAYOUTS).dropDuplicates(CAPTURE_KEY)


def _noted_first_id(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.schema("first_id long").parquet(path).first()[0]
    except (AnalysisException, TypeError):  # no note, or one whose writing was cut off
        return None


def append_batch(
    judged: DataFrame, batch_id: int, history_path: str, rejects_path: str, notes_path: str
) -> None:
    """Append one micro-batch of judged captures to the history and the rejects, each row once however often it runs."""
    spark = judged.sparkSession
    judged = materialize(judged)
    note = f"{notes_path}/batch-{batch_id}"
    start = _noted_first_id(spark, note)
    replayed = start is not None
    stored = read_history(spark, history_path)
    if not replayed:
        start = max_stored_id_at(spark, history_path) if stored is not None else 0
        spark.createDataFrame([(start,)], "first_id long").coalesce(1).write.mode("append").parquet(note)
    accepted = accepted_observations(judged).orderBy(*CAPTURE_KEY)
    rows = as_history(assign_ids(accepted.select(*schemas.OBSERVATION_COLUMNS), start))
    rejects = rejected_observations(judged)
    if replayed:
        if stored is not None:
            rows = rows.join(stored.where(F.col("id") > start).select("id"), "id", "left_anti")
        try:
            written = spark.read.parquet(rejects_path).select(*CAPTURE_KEY)
            rejects = rejects.join(written, CAPTURE_KEY, "left_anti")
        except AnalysisException:  # no rejects yet
            pass
    for new, path in ((rows.select(*schemas.HISTORY_COLUMNS), history_path), (rejects, rejects_path)):
        new = materialize(new)
        if not new.isEmpty():
            new.write.mode("append").parquet(path)


def start_capture_ingest(
    spark: SparkSession,
    source_dir: str,
    targets: DataFrame,
    history_path: str,
    rejects_path: str,
    checkpoint_path: str,
    layouts: dict[str, Layout] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest of snapshot files arriving in ``source_dir``.

    Observations are appended to the history at ``history_path``, captures
    that give none to ``rejects_path``, with the reason. Restarting with the
    same ``checkpoint_path`` resumes where the last batch ended.
    """
    reader = spark.readStream.schema(schemas.PAGE_CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    judged = judged_capture_stream(reader.parquet(source_dir), targets, layouts)
    notes_path = f"{checkpoint_path.rstrip('/')}-first-ids"

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, history_path, rejects_path, notes_path)

    writer = judged.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # The query copies the session's settings when it starts, so the caller's stay as they are.
    given = spark.conf.get(PAGES_AT_ONCE)
    spark.conf.set(PAGES_AT_ONCE, RECOMMENDED_CONF[PAGES_AT_ONCE])
    try:
        return writer.start()
    finally:
        spark.conf.set(PAGES_AT_ONCE, given)
