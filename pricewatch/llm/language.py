"""Language of a text, from several kinds of evidence joined by Bayes' rule.

* The text itself: likelihood of its byte triplets under a model of each
  language. The models are counted over the whole corpus, by declared language.
* The language its markup or metadata declares, which is right most of the time.
* Its host: languages seen on the host, smoothed towards those of the address
  suffix, which are smoothed towards those of the whole corpus. A host with few
  pages therefore says little more than its suffix.

A text may also be in none of the declared languages, or in no language at all.
That is one more hypothesis, under which every triplet is equally likely. The
model of a text's own language explains it better, also if names, codes or
rare words stand in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pricewatch.llm.tables import stored
from pricewatch.llm.text import LOWER, mix, text_slices, texts_of
from pricewatch.session import ship_code

BUCKETS = 4096  # hashed byte triplets of a language model
TEXT_LIMIT = 200.0  # a text counts as at most this many independent triplets
DECLARED_RIGHT = 0.9  # share of declarations taken to be right
SMOOTHING = 10.0  # rows that the next wider level of a host prior counts as
LEAST_CONFIDENCE = 0.5
FOREIGN_TRIPLETS = 0.2  # share of a text's triplets that may be of no language, such as names and codes
UNKNOWN_SHARE = 0.01  # share of texts expected to be in none of the declared languages
UNKNOWN = "und"
BUSY_HOSTS = 10_000  # a host with more than one in so many rows is busy, so there are fewer busy ones than this


def declared_code(column: Column) -> Column:
    """Two-letter code of a declared language such as ``en``, ``EN-us`` or ``pt_BR``; null if there is none.

    Two letters bound the number of languages, and with it the models' size.
    """
    code = F.lower(F.regexp_extract(column.cast("string"), r"^\s*([A-Za-z]{2})(?:[-_].*)?\s*$", 1))
    return F.when(code != "", code)


def _triplets(column: pa.Array, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every byte triplet that holds a letter."""
    data, bounds = texts_of(column, start, stop)
    data = LOWER[data]
    row = np.repeat(np.arange(stop - start), np.diff(bounds))
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    used = (row[2:] == row[:-2]) & (letter[2:] | letter[1:-1] | letter[:-2])
    wide = data.astype(np.uint64)
    key = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    return row[2:][used], (mix(key[used] + np.uint64(1 << 30)) >> np.uint64(40)).astype(np.int64) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triplet counts of each declared language, summed over a whole task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            row, bucket = _triplets(batch.column(1), start, stop)
            codes = batch.column(0).slice(start, stop - start).dictionary_encode()
            which = codes.indices.to_numpy()
            for number, code in enumerate(codes.dictionary.to_pylist()):
                counts = np.bincount(bucket[which[row] == number], minlength=BUCKETS)
                totals[code] = totals.get(code, 0) + counts
    for code, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"code": [code] * len(used), "bucket": used, "seen": counts[used]})


def _likelihoods(shared):
    """Add each text's log likelihood under every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                row, bucket = _triplets(batch.column(0), start, stop)
                size = np.bincount(row, minlength=stop - start)
                weight = np.minimum(TEXT_LIMIT / np.maximum(size, 1), 1)
                sums = [np.bincount(row, model[bucket], minlength=stop - start) * weight for model in models]
                flat = np.stack(sums, axis=1).ravel() if sums else np.zeros(0)
                bounds = pa.array(np.arange(stop - start + 1, dtype=np.int32) * len(models))
                rows = batch.slice(start, stop - start)
                added = [pa.array(size), pa.ListArray.from_arrays(bounds, pa.array(flat))]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *added], [*rows.schema.names, "triplets", "likelihood"]
                )

    return run


def identify_language(
    docs: DataFrame,
    text_col: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
) -> DataFrame:
    """``docs`` with ``language``, ``confidence`` and ``accepted``.

    ``declared``, ``host`` and ``suffix`` are columns computed from ``docs``;
    without one, that evidence is left out. Models and priors are counted over
    all rows with a declared language. ``confidence`` is the posterior
    probability of ``language``, which is ``und`` for a text that no declared
    language explains. A row is accepted if its language is known and the
    confidence is at least one half. Null, empty and purely numeric texts are
    not; without any letters the language is ``und``, with confidence 0. If no
    row declares a language, every row is ``und``. Input columns named like an added one are replaced, repeated rows
    repeat, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    kept = [name for name in docs.columns if name not in ("language", "confidence", "accepted")]
    # One struct holds the input row, so its column names cannot clash.
    rows = docs.select(
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"),
        declared_code(F.lit(None) if declared is None else declared).alias("code"),
        *(
            F.coalesce((F.lit(None) if column is None else column).cast("string"), F.lit("")).alias(name)
            for name, column in (("host", host), ("suffix", suffix))
        ),
    )
    counts = rows.where("code IS NOT NULL").select("code", "text").mapInArrow(_count, "code string, bucket long, seen long")
    # At most 26 * 26 languages of BUCKETS rows each.
    table = counts.groupBy("code", "bucket").agg(F.sum("seen").alias("seen")).toPandas()
    languages = sorted(table["code"].unique())
    if not languages:
        return rows.select("row.*", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    models = np.full((len(languages), BUCKETS), 0.5)
    models[np.searchsorted(languages, table["code"]), table["bucket"]] += table["seen"]
    models /= models.sum(axis=1, keepdims=True)
    models = np.log((1 - FOREIGN_TRIPLETS) * models + FOREIGN_TRIPLETS / BUCKETS)
    models = np.vstack((models, np.full(BUCKETS, -np.log(BUCKETS))))  # the last one is for unknown languages
    seen = F.array(*(F.count(F.when(F.col("code") == code, 1)).cast("double") for code in languages))
    total, size = rows.agg(seen.alias("seen"), F.count("*")).first()
    overall = F.array(*(F.lit((n + 1) / (sum(total) + len(total))) for n in total))
    by_suffix = rows.groupBy("suffix").agg(seen.alias("seen")).select("suffix", _smoothed("seen", overall).alias("wider"))
    by_host = rows.groupBy("host", "suffix").agg(seen.alias("seen"), F.count("*").alias("rows"))
    priors = by_host.join(by_suffix, "suffix").select(
        "host", "suffix", (F.col("rows") * BUSY_HOSTS > size).alias("busy"), _smoothed("seen", F.col("wider")).alias("prior")
    )
    scored = _with_priors(rows, stored(priors, "language"), spark.sparkContext.broadcast(models))

    names = F.array(*(F.lit(code) for code in [*languages, UNKNOWN]))
    wrong = (1 - DECLARED_RIGHT) / max(len(languages) - 1, 1)
    claim = F.transform(
        names,
        lambda name: F.when(F.col("code").isNull(), 0.0)
        .when(name == UNKNOWN, float(-np.log(len(languages))))  # says nothing about the declaration
        .when(F.col("code") == name, float(np.log(DECLARED_RIGHT)))
        .otherwise(float(np.log(wrong))),
    )
    prior = F.transform(
        F.concat(F.transform("prior", lambda p: p * (1 - UNKNOWN_SHARE)), F.array(F.lit(UNKNOWN_SHARE))), lambda p: F.log(p)
    )
    evidence = _sum(_sum(F.col("likelihood"), prior), claim)
    best = F.array_max("evidence")
    odds = F.aggregate("evidence", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - best))
    letters = F.col("triplets") > 0
    accepted = (F.col("language") != UNKNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE)
    return (
        scored.select("row", "triplets", evidence.alias("evidence"))
        .select(
            "row",
            F.when(letters, names[F.array_position("evidence", best).cast("int") - 1]).otherwise(UNKNOWN).alias("language"),
            F.when(letters, 1 / odds).otherwise(0.0).alias("confidence"),
        )
        .select("row.*", "language", "confidence", accepted.alias("accepted"))
    )


def _with_priors(rows: DataFrame, priors: DataFrame, models) -> DataFrame:
    """``rows`` with the likelihoods of their texts and the prior of their host.

    Priors of busy hosts are broadcast, so their texts stay where they are.
    Only texts of other hosts are shuffled, and no such host fills a task.
    """
    keys = ["host", "suffix"]

    def scored(part: DataFrame) -> DataFrame:
        schema = StructType(part.schema.fields[:]).add("triplets", "long").add("likelihood", ArrayType(DoubleType()))
        return part.mapInArrow(_likelihoods(models), schema)

    busy, others = F.broadcast(priors.where("busy").drop("busy")), priors.where("NOT busy").drop("busy")
    known = scored(rows.join(busy, keys).select(*rows.columns, "prior"))
    if others.isEmpty():
        return known
    rest = scored(rows.join(busy, keys, "left_anti").select(*rows.columns)).join(others, keys)
    return known.unionByName(rest)


def _sum(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _smoothed(seen: str, wider: Column) -> Column:
    """Shares of the counted languages, with ``SMOOTHING`` rows spread like the wider level's."""
    rows = F.aggregate(seen, F.lit(0.0), lambda sum_, x: sum_ + x)
    return F.zip_with(seen, wider, lambda n, share: (n + SMOOTHING * share) / (rows + SMOOTHING))


def page_language(pages: DataFrame) -> DataFrame:
    """Language of web pages with ``url`` and ``html``: markup, address and host are all evidence.

    The text is the page without scripts, styles and tags.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    host = F.lower(F.parse_url("url", F.lit("HOST")))
    return identify_language(
        pages.withColumn("text", text),
        declared=F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z_-]+)", 1),
        host=host,
        suffix=F.substring_index(host, ".", -1),
    ).drop("text")


def document_language(docs: DataFrame) -> DataFrame:
    """Language of documents with ``text``, a declared ``lang`` and a ``source`` that serves as host."""
    return identify_language(docs, declared=F.col("lang"), host=F.col("source"))


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return document_language(docs).select("doc_id", "lang", "language", "confidence", "accepted")


def pages_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return page_language(pages).select("page_id", "language", "confidence", "accepted")
