"""Prepares the ``documents`` table for training: five stages, each on what the one before kept.

    python -c "import corpus_pipeline; ..."  # or call run(spark, tables_dir)

Every stage takes ``(spark, docs, tables_dir)``. All but the last return the
columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm import contamination, jaccard, language, pieces, secrets
from pricewatch.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.document_language(docs).where("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    return jaccard.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination.find_contamination(docs, benchmark).where("NOT contaminated").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by its kind; all documents stay."""
    clean = secrets.scan_secrets(docs).withColumnRenamed("clean_text", "text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each keeps is written once and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
