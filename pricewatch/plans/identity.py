"""Product identity: linking titles through shared URLs, and matching
differently worded titles of the same product.

Titles that share a URL are linked, and the connected components of these
links are the products, however long a chain of title edits is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.operators.components import connected_components
from pricewatch.session import materialize, ship_code
from pricewatch.sources.tables import price_history

PRODUCT_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT product_name AS n, url AS u FROM price_history),
links AS (SELECT DISTINCT a.n AS a, b.n AS b FROM edges a JOIN edges b ON a.u = b.u),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
ident AS (SELECT a AS product_name, min(b) AS identity FROM reach GROUP BY a),
sizes AS (
    SELECT i.identity, count(DISTINCT i.product_name) AS n_names, count(DISTINCT e.u) AS n_urls
    FROM ident i JOIN edges e ON e.n = i.product_name GROUP BY i.identity)
SELECT i.product_name, i.identity, s.n_names, s.n_urls FROM ident i JOIN sizes s USING (identity)"""


def title_components(history: DataFrame) -> DataFrame:
    """``(product_name, identity, n_names, n_urls)``: identity is the smallest
    title (binary order) of the connected component of titles and URLs."""
    edges = materialize(history.select("product_name", "url").distinct())
    # Titles of one URL are linked through its smallest title: one link a title.
    smallest = edges.groupBy("url").agg(F.min("product_name").alias("first"))
    components = connected_components(edges.join(smallest, "url"), "product_name", "first")
    labels = (
        edges.select("product_name").distinct()
        .join(components.withColumnRenamed("node", "product_name"), "product_name", "left")
        .select("product_name", F.coalesce("component", "product_name").alias("label"))
    )
    labels = materialize(labels)
    with_urls = edges.join(labels, "product_name")
    sizes = with_urls.groupBy("label").agg(
        F.countDistinct("product_name").alias("n_names"), F.countDistinct("url").alias("n_urls")
    )
    return labels.join(sizes, "label").select(
        "product_name", F.col("label").alias("identity"), "n_names", "n_urls"
    )


def product_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles linked into product identities through the URLs they share."""
    return title_components(price_history(spark, tables_dir))


@F.pandas_udf(T.StringType())
def model_code(titles: pd.Series) -> pd.Series:
    """The product's model code: the first title token made of letters and
    digits joined by hyphens (``KE1Q-67L``), upper-cased; NULL when the title
    has none. Voltages (``110V``) and connector names (``USB-C``) do not
    qualify: a code needs a hyphen, a letter and a digit."""
    import re
    import unicodedata

    token = re.compile(r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+(?:-[A-Za-z0-9]+)+$")

    def code(t):
        if t is None:
            return None
        for w in unicodedata.normalize("NFKC", t).split():
            w = w.strip(".,;:()[]")
            if token.match(w):
                return w.upper()
        return None

    return titles.map(code)


def title_matches(history: DataFrame) -> DataFrame:
    """Group differently worded titles that denote the same product.

    Titles are matched on their model code (the hyphenated letters-and-digits
    token shops keep when they reword a title) and, failing that, on their
    normalized form. One row per distinct title: ``product_name, match_key,
    n_titles, n_layouts, n_obs``. No pairs are built, so a large group costs
    one row per title.
    """
    from pricewatch.plans.series import normal_title

    ship_code(history.sparkSession)
    per_title = history.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.collect_set("source_scraper").alias("_layouts"),
    )
    keyed = per_title.withColumn(
        "match_key", F.coalesce(F.concat(F.lit("code:"), model_code("product_name")), F.concat(F.lit("title:"), normal_title("product_name")))
    )
    # A title's layouts are at most the few layout names, so the set is bounded.
    sizes = keyed.groupBy("match_key").agg(F.count(F.lit(1)).alias("n_titles"))
    layouts = (
        keyed.select("match_key", F.explode("_layouts").alias("_layout"))
        .groupBy("match_key")
        .agg(F.countDistinct("_layout").alias("n_layouts"))
    )
    groups = sizes.join(layouts, "match_key", "left").fillna(0, ["n_layouts"])
    return keyed.join(groups, "match_key").select("product_name", "match_key", "n_titles", "n_layouts", "n_obs")


def product_title_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles grouped into products across wordings and shops."""
    return title_matches(price_history(spark, tables_dir))
