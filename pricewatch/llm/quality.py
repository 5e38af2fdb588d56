"""Text quality as a sparse ensemble of rules over simple statistics.

A small forest is trained on labelled texts. Every path from a root is a rule,
a conjunction such as "symbols above 4% and lines shorter than 60 characters".
A logistic regression with a lasso penalty gives most rules no weight; the
rest are compiled into one Spark column, so scoring a corpus needs no Python
and no model files.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.tables import stored

# Most labelled rows that a model is fitted on; a larger set is sampled by a
# hash of the id.
MAX_TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
PENALTY = 0.002
Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", threshold), all of which hold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; all are 0 for an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    n_words = F.greatest(F.size(words), F.lit(1))
    without = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars
    lines = F.greatest(F.size(F.split(text, "\n")), F.lit(1))
    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": without("[A-Z]+"),
        "digits": without("[0-9]+"),
        "symbols": without(r"[^\p{L}\p{N}\s.,;:'\"()-]+"),
        "stops": without("[.]+"),
        "line_length": F.length(text) / lines,
        "distinct_lines": F.size(F.array_distinct(F.split(text, "\n"))) / lines,
    }


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The path to every node below the root of each tree, read from a forest's debug string."""
    rules, path = {}, []
    for line in description.splitlines():
        branch = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if branch:
            depth = len(branch[1])
            path = [(d, condition) for d, condition in path if d < depth]
            path.append((depth, (names[int(branch[2])], branch[3], float(branch[4]))))
            rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where every condition of the rule holds, else 0.0."""
    holds = [F.col(name) <= cut if side == "<=" else F.col(name) > cut for name, side, cut in rule]
    return reduce(lambda a, b: a & b, holds).cast("double")


def fit_rules(labelled: DataFrame, text_col: str, label_col: str) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that tell label 1 from label 0.

    Rows without a label are ignored. With labels of one kind only there are
    no rules, and the intercept gives the share of label 1, kept off 0 and 1.
    """
    statistics = text_statistics(F.col(text_col))
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("double").alias("label"), *(column.alias(name) for name, column in statistics.items())
    )
    # Few rows come out of a scan of any size. Put together only once they are stored, they do not narrow the scan.
    rows = stored(rows, "quality").coalesce(8)
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return float(math.log((good + 1) / (bad + 1))), {}
    names = list(statistics)
    features = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=5
    ).fit(features)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return float(math.log(good / bad)), {}
    columns = [rule_column(rule).alias(f"rule{k}") for k, rule in enumerate(rules)]
    held = VectorAssembler(inputCols=[f"rule{k}" for k in range(len(rules))], outputCol="rules").transform(
        rows.select("label", *columns)
    )
    lasso = LogisticRegression(
        labelCol="label", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False
    ).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return float(lasso.intercept), weights


def score_quality(docs: DataFrame, text_col: str, intercept: float, weights: dict[Rule, float]) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1.

    Every text gets a score, null and empty ones as texts without words.
    An input column named ``score`` is replaced.
    """
    kept = [name for name in docs.columns if name != "score"]
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"),
        *(column.alias(name) for name, column in text_statistics(F.col(f"`{text_col}`")).items()),
    )
    total = sum((rule_column(rule) * weight for rule, weight in weights.items()), F.lit(intercept))
    return rows.select("row.*", (1 / (1 + F.exp(-total))).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of the ``documents`` table, learned from the ``labels`` table.

    A third of the ids, chosen by checksum, is held out: its labels are never
    used, so they can measure the scores.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = (
        spark.read.parquet(f"{tables_dir}/labels.parquet")
        .where(~held_out & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_ROWS)
    )
    # At most MAX_TRAINING_ROWS ids and labels are broadcast.
    model = fit_rules(docs.join(F.broadcast(labels), "doc_id"), "text", "quality")
    return score_quality(docs, "text", *model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
