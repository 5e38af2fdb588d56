"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import new_work_dir

# Lets Spark drop the shuffle files of a finished write at once, instead of
# when the driver happens to collect its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Up to this many buckets of one task are written side by side; without it Spark sorts all rows by bucket first.
WRITERS, MOST_WRITERS = "spark.sql.maxConcurrentOutputFileWriters", "64"

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables written by ``stored``


def stored(df: DataFrame, purpose: str = "corpus", by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it. The shuffle files behind the write are released when it ends.

    ``by`` names a column that ``df`` is already shuffled by. The rows are kept
    in buckets of that column, so joins on it alone don't shuffle them again.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    settings = {CLEANUP: "true"} | ({WRITERS: MOST_WRITERS} if by else {})
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        if by:
            table = _bucketed(df, path, by)
        else:
            df.write.parquet(path)
            table = spark.read.schema(df.schema).parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    _FOLDERS[table] = path
    return table


def _bucketed(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` in as many buckets as a shuffle has partitions; the catalog knows the table only until it is read."""
    spark, name = df.sparkSession, f"pricewatch_corpus_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, by).option("path", path).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this session, once every step that reads them has been stored too."""
    for table in tables:
        jvm, folder = table.sparkSession._jvm, _FOLDERS.pop(table)
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_and_rest(docs: DataFrame, text_col: str, taken: list[str], keep: list[str] | None = None):
    """The text as column ``text`` followed by other columns under neutral names, and their own names.

    Python steps add result columns; neutral names keep an input column of
    the same name from clashing. Columns named in ``taken`` are left out, so
    the result replaces them.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in (text_col, *taken)]
    rest = [F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(names)]
    return docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), *rest), names
