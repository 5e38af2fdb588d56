"""Writing observation batches into a history table, and SQL over stored tables.

A history table is a Parquet folder with the history schema. Appends add part
files and never touch stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators.ids import assign_ids, max_stored_id
from pricewatch.sources.tables import read_parquet

MODES = {"append": "append", "replace": "errorifexists", "fail": "errorifexists"}


class TableExists(RuntimeError):
    """A write in 'fail' mode found the target already present."""


def as_history(df: DataFrame) -> DataFrame:
    """Columns in history order with the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PRICE_HISTORY.fields])


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history at ``path``, or None when there is no table there."""
    try:
        return read_parquet(spark, path, schemas.PRICE_HISTORY)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


_V1_SOURCES = "spark.sql.sources.useV1SourceList"
_AGG_PUSHDOWN = "spark.sql.parquet.aggregatePushdown"


def max_stored_id_at(spark: SparkSession, path: str) -> int:
    """The largest id stored at ``path`` (0 when empty), read from Parquet
    footer statistics.

    With the v2 Parquet reader and aggregate pushdown, ``MAX(id)`` is answered
    from each file's footer, so a 100 TB history costs one footer read per file
    rather than a scan of its id column. The two settings are made on a
    separate session (same cluster, own SQL settings), so the caller's session
    is never changed. Files written without statistics fall back to a scan of
    the id column.
    """
    lookup = spark.newSession()
    v1 = lookup.conf.get(_V1_SOURCES, "") or ""
    lookup.conf.set(_V1_SOURCES, ",".join(n for n in v1.split(",") if n.strip().lower() != "parquet"))
    lookup.conf.set(_AGG_PUSHDOWN, "true")
    try:
        value = lookup.read.parquet(path).agg(F.max("id")).first()[0]
    except Exception:
        return max_stored_id(read_parquet(spark, path, schemas.PRICE_HISTORY))
    return int(value) if value is not None else 0


def append_observations(spark: SparkSession, observations: DataFrame, path: str) -> DataFrame:
    """Append observations (history columns without ``id``) with new ids.

    Returns the appended rows as written. Nothing is written for an empty batch.
    """
    stored = read_history(spark, path)
    start = max_stored_id_at(spark, path) if stored is not None else 0
    rows = assign_ids(observations.select(*schemas.OBSERVATION_COLUMNS), start)
    rows = as_history(rows)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)
    return rows


def replace_table(rows: DataFrame, path: str) -> None:
    """Put ``rows`` in place of the table at ``path`` in one step.

    The rows are written beside the table first, so a failed write leaves the
    table as it was, and ``rows`` may be computed from the table itself. The
    old table stays beside the new one, as ``<path>.replaced-<unique name>``,
    for its owner to keep or delete.
    """
    spark = rows.sparkSession
    path, unique = path.rstrip("/"), uuid.uuid4().hex
    rows.write.parquet(f"{path}.new-{unique}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hadoop(path)) and not files.rename(hadoop(path), hadoop(f"{path}.replaced-{unique}")):
        raise OSError(f"cannot move the old table at {path}")
    if not files.rename(hadoop(f"{path}.new-{unique}"), hadoop(path)):
        files.rename(hadoop(f"{path}.replaced-{unique}"), hadoop(path))
        raise OSError(f"cannot put the new table at {path}")


def write_history(spark: SparkSession, observations: DataFrame, path: str, mode: str) -> DataFrame:
    """Write a batch to the history at ``path`` in 'append', 'replace' or 'fail' mode.

    'append' keeps stored rows and gives the batch ids above them; 'replace'
    leaves only the batch, numbered from 1 (see ``replace_table``); 'fail' raises ``TableExists`` when
    the table exists and leaves it unchanged. A missing table is created by
    every mode. Returns the table read back.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    stored = read_history(spark, path)
    if mode == "fail" and stored is not None:
        raise TableExists(f"history table already exists at {path}")
    start = max_stored_id_at(spark, path) if (stored is not None and mode == "append") else 0
    rows = as_history(assign_ids(observations.select(*schemas.OBSERVATION_COLUMNS), start))
    if mode == "replace":
        replace_table(rows, path)
    else:
        rows.write.mode(MODES[mode]).parquet(path)
    return read_parquet(spark, path, schemas.PRICE_HISTORY)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the given tables, registered as temporary views.

    ``args`` binds named parameters (``:name``) so values never need to be
    pasted into the SQL text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
