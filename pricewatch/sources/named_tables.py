"""A price history kept as a named table of the session's catalog.

One name, such as ``shop.price_history``, serves writing and reading, so a job
needs no storage path. The rows lie in a folder beside the catalog's other
tables. Appends add files to it. A replacement is written to a new folder,
and one catalog command then points the name at it: a reader sees either all
old or all new rows, and a run that stops at any point leaves a whole table.
The folder that was replaced stays for its owner to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricewatch import schemas
from pricewatch.operators.ids import assign_ids, max_stored_id
from pricewatch.sources.history import TableExists, as_history
from pricewatch.sources.tables import check_schema


def _quoted(name: str) -> str:
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder that no table has used, in the warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{name.replace('`', '')}-{uuid.uuid4().hex}"


def read_named_history(spark: SparkSession, name: str) -> DataFrame:
    """The history stored under ``name``. Fails if a declared column is missing or has another type."""
    spark.catalog.refreshTable(_quoted(name))
    table = spark.table(_quoted(name))
    check_schema(table.schema, schemas.PRICE_HISTORY, name)
    return as_history(table)


def create_named_history(rows: DataFrame, name: str) -> None:
    """Store ``rows`` as a new table ``name``. The name appears once all rows are written."""
    spark = rows.sparkSession
    folder = _new_folder(spark, name)
    as_history(rows).write.parquet(folder)
    # The declared columns hold even if no row was written.
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.PRICE_HISTORY.fields)
    spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING parquet LOCATION '{folder}'")


def replace_named_history(rows: DataFrame, name: str) -> None:
    """Put ``rows`` in place of the table's rows in one step. They may be computed from the table itself."""
    spark = rows.sparkSession
    folder = _new_folder(spark, name)
    as_history(rows).write.parquet(folder)
    spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(_quoted(name))


def write_named_history(spark: SparkSession, observations: DataFrame, name: str, mode: str = "append") -> DataFrame:
    """Write a batch of observations to the table ``name`` and return the rows written, with their new ids.

    'append' keeps the stored rows and numbers the batch above them, in the
    order in which its rows come; 'replace' leaves only the batch, numbered
    from 1; 'fail' raises ``TableExists`` if there is such a table. A missing
    table is created in every mode, also by an empty batch.
    """
    if mode not in ("append", "replace", "fail"):
        raise ValueError(f"mode must be 'append', 'replace' or 'fail', not {mode!r}")
    exists = spark.catalog.tableExists(_quoted(name))
    if exists and mode == "fail":
        raise TableExists(f"there is already a table {name}")
    start = max_stored_id(read_named_history(spark, name)) if exists and mode == "append" else 0
    rows = as_history(assign_ids(observations.select(*schemas.OBSERVATION_COLUMNS), start))
    if not exists:
        create_named_history(rows, name)
    elif mode == "replace":
        replace_named_history(rows, name)
    elif not rows.isEmpty():
        rows.write.insertInto(_quoted(name))
    return rows
