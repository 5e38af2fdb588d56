"""From watched URLs and stored page snapshots to candidate observations.

Each capture of a watched URL is judged once under the layout its URL is
watched with. The HTML is read only where the page is usable. It moves once, to
give every task an equal share of the parsing, and is dropped right after
extraction. Repeated deliveries of one capture (rows equal in ``capture_id``)
are removed after extraction, on the small extracted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.html import BUILTIN_LAYOUTS, Layout, layout_extractor, layouts_reader, page_surveyor
from pricewatch.functions.prices import parse_currency_price, parse_whole_price
from pricewatch.functions.times import whole_second
from pricewatch.operators.extracts import FETCH_FAILED, NAME_MISSING, PRICE_MISSING, PRICE_UNPARSEABLE
from pricewatch.operators.joins import join_checked
from pricewatch.session import materialize, ship_code

ACCEPTED = "accepted"
# Pages that one task parses: a second or two of work, and a few megabytes.
PAGES_PER_TASK = 1_000

EXTRACTED = T.StructType(
    [T.StructField("product_name", T.StringType()), T.StructField("price_text", T.StringType())]
)


def usable(status: str = "status", html: str = "html") -> Column:
    """Fetched successfully with a non-empty page: html non-NULL and non-empty,
    status NULL or below 400. White space alone counts as non-empty."""
    return (
        F.col(html).isNotNull()
        & (F.length(F.col(html)) > 0)
        & (F.col(status).isNull() | (F.col(status) < 400))
    )


def filter_usable_pages(captures: DataFrame) -> DataFrame:
    """Captures worth extracting; the predicate reaches the Parquet scan."""
    return captures.where(usable())


def watched_pairs(targets: DataFrame, layout: str | None = None) -> DataFrame:
    """Distinct ``(url, source_scraper)`` of the watchlist, optionally of one layout."""
    pairs = targets.select("url", "source_scraper")
    if layout is not None:
        pairs = pairs.where(F.col("source_scraper") == layout)
    return pairs.distinct()


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per ``capture_id``; rows sharing one are identical copies.

    The ids alone tell which captures came more than once. Only the pages of
    those are shuffled; all others pass straight through.
    """
    repeated = captures.groupBy("capture_id").count().where("count > 1").select("capture_id")
    repeated = materialize(repeated)
    once = join_checked(captures, repeated, "capture_id", "left_anti")
    copies = join_checked(captures, repeated, "capture_id", "left_semi")
    return once.unionByName(copies.dropDuplicates(["capture_id"]))


def watchlist_pages(targets: DataFrame, captures: DataFrame) -> DataFrame:
    """Every watched pair with every distinct capture of its URL, plus one
    all-NULL capture row for each pair whose URL has no capture."""
    pairs = watched_pairs(targets)
    matched = join_checked(distinct_captures(captures), pairs, "url")
    matched = matched.select("url", "source_scraper", "capture_id", "fetched_at", "status", "html")
    # Captured URLs are reduced to distinct values before the anti-join, so a
    # URL with a huge number of captures costs one row per map task.
    captured = captures.select("url").distinct()
    missing = pairs.join(captured, "url", "left_anti").select(
        "url",
        "source_scraper",
        F.lit(None).cast("long").alias("capture_id"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("html"),
    )
    return matched.unionByName(missing)


def spread(pages: DataFrame, rows: int) -> DataFrame:
    """Deal ``pages``, taken from about ``rows`` captures, out to tasks of some ``PAGES_PER_TASK`` each.

    Parsing a page costs far more than moving it. A snapshot file may hold
    all its pages in one row group, which a single task reads, so the file
    splits alone say nothing about the load. Small tasks also bound how many
    pages a Python worker holds at once. Call it after the join with the
    watchlist, so only watched pages move. Copies of a capture meet in one
    task, which later saves the shuffle that removes them.
    """
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, -(-rows // PAGES_PER_TASK))
    return pages.repartition(tasks, "capture_id")


def extract_udf(spark, layouts: dict[str, Layout]):
    """The vectorized extraction UDF for ``layouts``, with the package shipped to the workers."""
    ship_code(spark)
    return F.pandas_udf(layout_extractor(layouts), EXTRACTED)


def price_for_layouts(layouts: dict[str, Layout], layout: Column, text: Column) -> Column:
    """The price rule of each layout applied to its price text."""
    expr = None
    for lay in layouts.values():
        rule = parse_currency_price(text) if lay.price_rule == "currency" else parse_whole_price(text)
        expr = F.when(layout == lay.name, rule) if expr is None else expr.when(layout == lay.name, rule)
    return expr if expr is not None else F.lit(None).cast("int")


def judge_matched(matched: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """Judge capture rows already paired with a layout (``source_scraper``):
    extract, parse the price and name the outcome. Narrow: no shuffle."""
    ok = usable()
    extract = extract_udf(matched.sparkSession, layouts)
    # Unusable pages reach the extractor as NULL and cost nothing to judge.
    extracted = matched.select(
        "url",
        "source_scraper",
        "capture_id",
        "fetched_at",
        "status",
        ok.alias("usable"),
        extract(F.col("source_scraper"), F.when(ok, F.col("html"))).alias("x"),
    ).select(
        "url", "source_scraper", "capture_id", "fetched_at", "status", "usable",
        "x.product_name", "x.price_text",
    )
    price = price_for_layouts(layouts, F.col("source_scraper"), F.col("price_text"))
    judged = extracted.withColumn("product_price", price)
    outcome = (
        F.when(~F.col("usable"), F.lit(FETCH_FAILED))
        .when(F.col("product_name").isNull(), F.lit(NAME_MISSING))
        .when(F.col("price_text").isNull(), F.lit(PRICE_MISSING))
        .when(F.col("product_price").isNull(), F.lit(PRICE_UNPARSEABLE))
        .otherwise(F.lit(ACCEPTED))
    )
    return judged.withColumn("outcome", outcome).drop("usable")


def judge_captures(
    targets: DataFrame,
    captures: DataFrame,
    layouts: dict[str, Layout] | None = None,
) -> DataFrame:
    """One row per watched pair and distinct capture, plus one per pair without
    captures: ``url, source_scraper, capture_id, fetched_at, status,
    product_name, price_text, product_price, outcome``.

    ``outcome`` is ``accepted`` or the first reject reason: ``fetch_failed``,
    ``name_missing``, ``price_missing``, ``price_unparseable``.
    """
    pairs = watched_pairs(targets)
    matched = spread(join_checked(captures, pairs, "url"), captures.count())
    judged = judge_matched(matched, layouts or BUILTIN_LAYOUTS).dropDuplicates(["capture_id", "source_scraper", "url"])
    return judged.unionByName(judged_missing(pairs, captures))


def judged_missing(pairs: DataFrame, captures: DataFrame) -> DataFrame:
    """The judged rows of watched pairs whose URL has no capture."""
    captured = captures.select("url").distinct()
    return pairs.join(captured, "url", "left_anti").select(
        "url",
        "source_scraper",
        F.lit(None).cast("long").alias("capture_id"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("string").alias("price_text"),
        F.lit(None).cast("int").alias("product_price"),
        F.lit(FETCH_FAILED).alias("outcome"),
    )


def judge_unread(
    targets: DataFrame,
    captures: DataFrame,
    stored: DataFrame | None,
    rejected: DataFrame | None,
    layouts: dict[str, Layout] | None = None,
) -> DataFrame:
    """``judge_captures`` without the captures that an earlier run has dealt with.

    A capture is known if the history ``stored`` has a row of its URL, layout
    and second, or if ``rejected`` lists it. Known ones are found by their
    ids and times alone, so their pages are neither moved nor parsed.
    """
    pairs = watched_pairs(targets)
    listed = join_checked(captures.select("capture_id", "url", "fetched_at"), pairs, "url")
    listed = listed.withColumn("created_at", whole_second("fetched_at"))
    if stored is not None:
        known = join_checked(stored, pairs.select("url").distinct(), "url", "left_semi")
        listed = listed.join(
            known.select("url", "source_scraper", "created_at"), ["url", "source_scraper", "created_at"], "left_anti"
        )
    if rejected is not None:
        listed = listed.join(rejected.select("capture_id", "source_scraper"), ["capture_id", "source_scraper"], "left_anti")
    unread = materialize(listed.select("capture_id", "source_scraper").distinct())
    matched = spread(join_checked(captures, unread, "capture_id"), unread.count())
    judged = judge_matched(matched, layouts or BUILTIN_LAYOUTS).dropDuplicates(["capture_id", "source_scraper", "url"])
    return judged.unionByName(judged_missing(pairs, captures))


def compare_layouts(targets: DataFrame, captures: DataFrame, present: Layout, proposed: Layout) -> DataFrame:
    """Pages that two layouts read differently.

    One row per usable, distinct capture of a URL watched under ``present``
    whose name or price differs: ``capture_id, url, fetched_at, old_name,
    new_name, old_price, new_price``. NULL differs from every value. Each page
    is parsed once for both layouts.
    """
    urls = watched_pairs(targets, present.name).select("url").distinct()
    pages = spread(join_checked(filter_usable_pages(captures), urls, "url"), captures.count())
    ship_code(pages.sparkSession)
    read = F.pandas_udf(
        layouts_reader([present, proposed]), "title0 string, price0 string, title1 string, price1 string"
    )
    texts = pages.select("capture_id", "url", "fetched_at", read("html").alias("x")).select(
        "capture_id", "url", "fetched_at", "x.*"
    )
    both = texts.dropDuplicates(["capture_id"]).select(
        "capture_id",
        "url",
        "fetched_at",
        F.col("title0").alias("old_name"),
        F.col("title1").alias("new_name"),
        price_for_layouts({present.name: present}, F.lit(present.name), F.col("price0")).alias("old_price"),
        price_for_layouts({proposed.name: proposed}, F.lit(proposed.name), F.col("price1")).alias("new_price"),
    )
    same = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_price").eqNullSafe(F.col("new_price"))
    return both.where(~same)


def suggest_selectors(targets: DataFrame, captures: DataFrame, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """How well every class and id of the stored pages gives the name and the price that their layout finds.

    One row per ``source_scraper``, ``field`` (``name`` or ``price``), ``kind``
    (``class`` or ``id``) and ``selector`` that is right on at least one page:
    ``n_right`` pages where its first element gives the layout's value,
    ``n_wrong`` where it gives another or none, and ``n_rescued`` where only
    the selector gives a value. Pages without the selector count nowhere.

    A page's text leaves the parser once, with the part that each selector
    holds; only the outcomes are exploded and counted, with partial counts
    before the shuffle.
    """
    layouts = layouts or BUILTIN_LAYOUTS
    pairs = watched_pairs(targets).where(F.col("source_scraper").isin(*layouts))
    pages = spread(join_checked(distinct_captures(filter_usable_pages(captures)), pairs, "url"), captures.count())
    ship_code(pages.sparkSession)
    survey = F.pandas_udf(
        page_surveyor(layouts),
        "title string, price_text string, text string, "
        "kind array<string>, selector array<string>, start array<int>, size array<int>",
    )
    surveyed = pages.select("source_scraper", survey("source_scraper", "html").alias("x")).select("source_scraper", "x.*")
    price = lambda text: price_for_layouts(layouts, F.col("source_scraper"), text)
    surveyed = surveyed.withColumn("price", price(F.col("price_text")))

    def outcome(expected: Column, value: Column) -> Column:
        return (
            F.when(expected.isNull() & value.isNull(), F.lit(None))
            .when(expected.isNull(), F.lit("rescued"))
            .when(expected.eqNullSafe(value), F.lit("right"))
            .otherwise(F.lit("wrong"))
        )

    def judge(part: Column) -> Column:
        text = F.substring(F.col("text"), part["start"] + 1, part["size"])
        return F.struct(
            part["kind"].alias("kind"),
            part["selector"].alias("selector"),
            outcome(F.col("title"), text).alias("name"),
            outcome(F.col("price"), price(text)).alias("price"),
        )

    judged = surveyed.select(
        "source_scraper", F.explode(F.transform(F.arrays_zip("kind", "selector", "start", "size"), judge)).alias("part")
    ).select("source_scraper", "part.*")
    fields = F.expr("stack(2, 'name', name, 'price', price) AS (field, outcome)")
    counts = judged.select("source_scraper", "kind", "selector", fields).groupBy("source_scraper", "field", "kind", "selector")
    return counts.agg(
        *(F.count_if(F.col("outcome") == what).alias(f"n_{what}") for what in ("right", "wrong", "rescued"))
    ).where("n_right > 0")


def extract_layout_pages(targets: DataFrame, captures: DataFrame, layout: Layout) -> DataFrame:
    """``capture_id, url, fetched_at, product_name, price_text`` for the usable,
    distinct captures of URLs watched under ``layout``."""
    urls = watched_pairs(targets, layout.name).select("url").distinct()
    pages = spread(join_checked(filter_usable_pages(captures), urls, "url"), captures.count())
    extract = extract_udf(pages.sparkSession, {layout.name: layout})
    out = pages.select(
        "capture_id", "url", "fetched_at", extract(F.lit(layout.name), F.col("html")).alias("x")
    ).select("capture_id", "url", "fetched_at", "x.product_name", "x.price_text")
    return out.dropDuplicates(["capture_id"])


def build_observations(judged: DataFrame) -> DataFrame:
    """Observation rows of the usable captures: whole-second ``created_at``,
    extracted name, parsed price, URL and layout; NULL fields are kept."""
    usable_rows = judged.where(F.col("capture_id").isNotNull() & (F.col("outcome") != FETCH_FAILED))
    return usable_rows.select(
        "capture_id",
        whole_second("fetched_at").alias("created_at"),
        "product_name",
        "product_price",
        "url",
        "source_scraper",
    )


def accepted_observations(judged: DataFrame) -> DataFrame:
    """The observations that can enter the history, with their capture id."""
    return build_observations(judged.where(F.col("outcome") == ACCEPTED))


def rejected_observations(judged: DataFrame) -> DataFrame:
    """Every candidate that yields no observation, with its reason."""
    return judged.where(F.col("outcome") != ACCEPTED).select(
        "url", "source_scraper", "capture_id", "fetched_at", "price_text",
        F.col("outcome").alias("reject_reason"),
    )
