"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Adaptive execution re-plans joins and splits
# skewed join partitions at run time; times are zone-free, so the session zone
# only matters for date arithmetic, which is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages run to tens of kilobytes; smaller Arrow batches bound the memory a
    # Python worker holds per batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    # Streaming state (seen capture ids, per-product summaries) grows with the
    # data; RocksDB keeps it on local disk and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the session settings the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. A cluster
    names a shared folder there; when it is unset, a folder below the
    session's warehouse (``spark.sql.warehouse.dir``) is used instead.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            # The warehouse folder is the session's other shared location.
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    Later branches then see exactly the same rows and partitions, even when a
    plan computed twice would differ (sampled range bounds, partition ids),
    and a lost executor never forces the upstream work to be repeated.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in every Python worker.

    Python UDFs are pickled by reference to their module, so executors need
    the package. It is zipped once per application and handed to
    ``addPyFile``, which copies it to every executor, including executors
    that join later.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pricewatch-code-"), "pricewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize_bucketed(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Write ``df`` below the checkpoint folder as a table bucketed by
    ``column`` and read it back.

    Like ``materialize`` it fixes the rows once, and in addition the rows come
    back hash-partitioned by ``column``: later windows and aggregates grouped
    by ``column`` (plus any other columns) need no shuffle. The catalog entry
    exists only while the table is read back; the files stay, like checkpoint
    files.
    """
    spark = df.sparkSession
    name = f"pricewatch_slices_{uuid.uuid4().hex}"
    path = new_work_dir(spark, "slices")
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
