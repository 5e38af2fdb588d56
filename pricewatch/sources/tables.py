"""Reading the stored tables with their declared schemas.

A tables directory holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). Every read applies the
declared schema, so a column is never inferred differently from one file set
to the next, and fails when the stored data lacks a declared column or holds
it in another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewatch import schemas


class SchemaMismatch(ValueError):
    """The stored data does not carry a declared column in its declared type."""


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in a tables directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # Narrower integers widen safely into the declared integer type.
    ints = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if stored in ints and declared in ints:
        return ints.index(stored) <= ints.index(declared)
    return False


def check_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` unless ``stored`` carries every declared column in a compatible type."""
    fields = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in fields:
            raise SchemaMismatch(f"{where}: column {field.name!r} is missing")
        if not _compatible(fields[field.name], field.dataType):
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is stored as "
                f"{fields[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with a declared schema, after checking it.

    The check reads Parquet footers only. Integer columns stored narrower
    than declared are widened by a cast, which keeps the scan's pushdown.
    """
    raw = spark.read.parquet(path)
    stored = raw.schema
    check_schema(stored, schema, path)
    fields = {f.name: f.dataType for f in stored.fields}
    df = raw.select(*[f.name for f in schema.fields])
    casts = []
    for field in schema.fields:
        if fields[field.name] != field.dataType:
            casts.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            casts.append(df[field.name])
    return df.select(*casts)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables directory, read with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name])


def watch_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist."""
    return read_table(spark, tables_dir, "watch_targets")


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored page snapshots."""
    return read_table(spark, tables_dir, "page_captures")


def raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extractor batches."""
    return read_table(spark, tables_dir, "raw_extracts")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history."""
    return read_table(spark, tables_dir, "price_history")


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attempts to send alerts."""
    return read_table(spark, tables_dir, "alert_log")


def shop_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers seen at several shops."""
    return read_table(spark, tables_dir, "shop_offers")


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored history row, repeats included, in the declared schema."""
    return price_history(spark, tables_dir)
