"""Page extraction: selection cases on small hand-written pages, and the Spark
jobs checked against a plain Python pass over the stored snapshots."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pricewatch.functions.html import CLASS_LAYOUT, ID_LAYOUT, Layout, select_text
from pricewatch.operators.pages import PAGES_PER_TASK, extract_layout_pages, judge_captures, suggest_selectors
from pricewatch.plans import ingest

CLASS_PAGE = (
    '<div class="sticky__page_title"> Monitor 27 </div>\n'
    '<div class="ps-dell-price ps-simplified"><span class="label">Preço</span><span>R$ 2.899,00</span></div>'
)
ID_PAGE = (
    '<span id="productTitle">  Leitor 16 GB  </span>\n'
    '<span class="a-price-whole">1.299<span class="sep">,</span></span><span>90</span>'
)


@pytest.mark.parametrize(
    "page,expected",
    [
        (CLASS_PAGE, ("Monitor 27", "R$ 2.899,00")),
        (CLASS_PAGE.replace(" Monitor 27 ", "Monitor <b>27</b> 4K"), ("Monitor274K", "R$ 2.899,00")),
        (CLASS_PAGE.replace(" Monitor 27 ", "A &amp; B"), ("A & B", "R$ 2.899,00")),
        (CLASS_PAGE.replace(" Monitor 27 ", ""), ("", "R$ 2.899,00")),
        (CLASS_PAGE.replace('"sticky__page_title"', '"big sticky__page_title"'), ("Monitor 27", "R$ 2.899,00")),
        (CLASS_PAGE.replace("sticky__page_title", "other"), (None, "R$ 2.899,00")),
        (CLASS_PAGE.replace('ps-simplified"', 'ps-simplified extra"'), ("Monitor 27", None)),
        (CLASS_PAGE.replace("ps-dell-price ps-simplified", "ps-simplified ps-dell-price"), ("Monitor 27", None)),
        (CLASS_PAGE.replace("<span>R$", '<span class="v">R$'), ("Monitor 27", None)),
        (CLASS_PAGE + '<div class="ps-dell-price ps-simplified"><span>R$ 1,00</span></div>', ("Monitor 27", "R$ 2.899,00")),
        ("<!-- " + CLASS_PAGE + " -->", (None, None)),
        ("<script>var a='" + CLASS_PAGE + "';</script>", (None, None)),
        ('<p>x<div class="sticky__page_title"><p>A<p>B</div>', ("AB", None)),
    ],
)
def test_class_layout_cases(page, expected):
    assert select_text(page, CLASS_LAYOUT) == expected


@pytest.mark.parametrize(
    "page,expected",
    [
        (ID_PAGE, ("Leitor 16 GB", "1.299,")),
        (ID_PAGE.replace("  Leitor 16 GB  ", "Monitor <b>27</b> 4K"), ("Monitor 27 4K", "1.299,")),
        (ID_PAGE.replace("  Leitor 16 GB  ", "A &amp; B"), ("A & B", "1.299,")),
        (ID_PAGE.replace("  Leitor 16 GB  ", ""), ("", "1.299,")),
        (ID_PAGE.replace("productTitle", "other"), (None, "1.299,")),
        (ID_PAGE.replace("a-price-whole", "a-price-whole extra"), ("Leitor 16 GB", "1.299,")),
        (ID_PAGE.replace("  Leitor 16 GB  ", "  Leitor  16  "), ("Leitor  16", "1.299,")),
        ("<!-- " + ID_PAGE + " -->", (None, None)),
        (ID_PAGE + '<span class="a-price-whole">9</span>', ("Leitor 16 GB", "1.299,")),
    ],
)
def test_id_layout_cases(page, expected):
    assert select_text(page, ID_LAYOUT) == expected


def _expected_extraction(tables, layout):
    targets = pq.read_table(os.path.join(tables, "watch_targets.parquet")).to_pylist()
    captures = pq.read_table(os.path.join(tables, "page_captures.parquet")).to_pylist()
    urls = {t["url"] for t in targets if t["source_scraper"] == layout.name}
    out = {}
    for c in captures:
        if c["url"] not in urls or not c["html"] or (c["status"] is not None and c["status"] >= 400):
            continue
        out[c["capture_id"]] = (c["url"],) + select_text(c["html"], layout)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("layout", [CLASS_LAYOUT, ID_LAYOUT], ids=["class", "id"])
def test_layout_jobs_match_plain_python(spark, scale, layout):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job = ingest.extract_class_layout if layout is CLASS_LAYOUT else ingest.extract_id_layout
    got = {r.capture_id: (r.url, r.product_name, r.price_text) for r in job(spark, tables).collect()}
    assert got == _expected_extraction(tables, layout)
    assert len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_candidate_is_accepted_or_rejected(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pairs = ingest.watchlist_pages(spark, tables)
    judged = ingest.judged_captures(spark, tables)
    rejected = ingest.rejected_observations(spark, tables)
    n_pairs = pairs.count()
    assert judged.count() == n_pairs
    accepted = judged.where("outcome = 'accepted'").count()
    assert accepted + rejected.count() == n_pairs
    assert accepted > 0
    observations = ingest.build_observations(spark, tables)
    usable = pairs.where("html is not null and length(html) > 0 and (status is null or status < 400)").count()
    assert observations.count() == usable


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_custom_layout_matches_plain_python(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    targets = pq.read_table(os.path.join(tables, "watch_targets.parquet")).to_pylist()
    caps = pq.read_table(os.path.join(tables, "page_captures.parquet")).to_pylist()
    urls = {t["url"] for t in targets}
    expected = {}
    for c in caps:
        if c["url"] in urls and c["html"] and (c["status"] is None or c["status"] < 400):
            name, text = select_text(c["html"], ingest.TITLE_TAG_LAYOUT)
            expected[c["capture_id"]] = (name, text is not None)
    got = ingest.extract_custom_layout(spark, tables).collect()
    assert {r.capture_id: (r.product_name, r.product_price is not None or None) for r in got}.keys() == expected.keys()
    assert all(r.source_scraper == "title_tag_layout" for r in got)
    assert {r.capture_id: r.product_name for r in got} == {k: v[0] for k, v in expected.items()}


def test_title_tag_layout_reads_both_shops():
    page = "<html><head><title>Monitor 27 | Loja</title></head><body>" + CLASS_PAGE + "</body></html>"
    assert select_text(page, ingest.TITLE_TAG_LAYOUT) == ("Monitor 27", "R$ 2.899,00")
    page = "<html><head><title>Leitor | Loja</title></head><body>" + ID_PAGE + "</body></html>"
    assert select_text(page, ingest.TITLE_TAG_LAYOUT) == ("Leitor", "1.299,")


def test_union_batches_keeps_every_row(spark, sf001):
    from pricewatch.plans import batches

    out = ingest.union_batches(spark, sf001)
    a = ingest.build_observations(spark, sf001).count()
    b = batches.validate_observations(spark, sf001).count()
    assert out.count() == a + b
    assert out.where("capture_id is null and extract_id is null").count() == 0
    assert out.where("capture_id is not null and extract_id is not null").count() == 0


@pytest.mark.parametrize(
    "body, title",
    [
        ("Cabo < 2 m", "Cabo < 2 m"),
        ("Cabo <!-- cor --> azul", "Caboazul"),
        ("Cabo </b> azul", "Cabo  azul"),
        ("<svg><path d='M0 0'/></svg>Monitor", "Monitor"),
        ("<template>Antigo</template>Monitor", "Monitor"),
    ],
)
def test_text_nodes_of_a_title_are_those_of_a_browser(body, title):
    page = f'<div class="sticky__page_title">{body}</div><p>fim</p>'
    assert select_text(page, CLASS_LAYOUT)[0] == title


@pytest.mark.parametrize(
    "page, title",
    [
        ('<span id="productTitle"/>Kindle</span> fim', "Kindle"),
        ('<template><i id="productTitle">Antigo</i></template><i id="productTitle">Kindle</i> fim', "Kindle"),
        ('<div><span id="productTitle">Kindle<div> 11</span> preto</div></span> fim</div>', "Kindle 11 preto"),
        # A block ends an open paragraph with all inside it.
        ('<p><span id="productTitle">Kindle<div> 11</span> preto</div></span> fim</p>', "Kindle"),
        ('<div id="productTitle">Kindle<table><tr><td></div> 11</td></tr></table></div> fim', "Kindle 11"),
        ('<script/>var x = "<i id=productTitle>Antigo</i>"</script><i id="productTitle">Kindle</i>', "Kindle"),
    ],
)
def test_elements_open_and_close_as_in_a_browser(page, title):
    assert select_text(page, ID_LAYOUT)[0] == title


@pytest.mark.parametrize(
    "page, title, price",
    [
        ('<table><tr><td id="productTitle">TV 50<td class="a-price-whole">2.899<td>12 x 241</table>', "TV 50", "2.899"),
        ('<table><tr><th class="a-price-whole">99<tr><td>12 x 9<table><tr><td>1</table></table>', None, "99"),
        ('<table><tr><td class="a-price-whole">7<table><tr><td>8</table>9<td>10</table>', None, "789"),
        ('<ul><li id="productTitle">TV 50<li>Frete <b class="a-price-whole">5</b></ul>', "TV 50", "5"),
        ('<ul><li id="productTitle">TV<ul><li>50<li>4K</ul> preta<li>Frete</ul>', "TV504K preta", None),
        ('<p id="productTitle">TV <b>50</b><p class="a-price-whole">10<div>fim</div>', "TV 50", "10"),
        ('<p id="productTitle">TV <button>50<p>4K</p></button> preta<h2>fim</h2>', "TV 504K preta", None),
        ('<p id="productTitle">TV<table><tr><td>50</table>', "TV50", None),
        ('<!DOCTYPE html><p id="productTitle">TV<table><tr><td>50</table>', "TV", None),
        ('<dl><dt id="productTitle">TV<dd class="a-price-whole">10<dt>fim</dl>', "TV", "10"),
        ('<select><option id="productTitle">TV<option class="a-price-whole">10<option>11</select>', "TV", "10"),
    ],
)
def test_optional_end_tags_end_where_the_next_element_begins(page, title, price):
    assert select_text(page, ID_LAYOUT) == (title, price)


def test_pages_of_one_partition_are_parsed_in_many_tasks(spark):
    """One file split may hold all pages, with others empty."""

    def task_of(html):
        return str(TaskContext.get().partitionId()), "1"

    layout = Layout("by_task", title=None, price=None, code=task_of)
    n = 4 * PAGES_PER_TASK
    captures = spark.range(0, n, 1, 1).selectExpr(
        "id AS capture_id", "'u' AS url", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS fetched_at", "200 AS status", "'<p>' AS html"
    )
    captures = captures.unionByName(spark.range(0, 32, 1, 32).where("id < 0").join(captures.limit(0), how="cross").drop("id"))
    targets = spark.createDataFrame([("u", "by_task")], "url string, source_scraper string")
    for read in (extract_layout_pages(targets, captures, layout), judge_captures(targets, captures, {"by_task": layout})):
        sizes = [row["count"] for row in read.groupBy("product_name").count().collect()]
        assert sum(sizes) == n
        assert max(sizes) < 2 * PAGES_PER_TASK


def test_custom_layout_and_selectors_are_read_in_many_tasks(spark):
    def task_of(html):
        return str(TaskContext.get().partitionId()), "1"

    layout = Layout("by_task", title=None, price=None, code=task_of)
    n = 4 * PAGES_PER_TASK
    # Class t<k> holds the text k, so it is right on the pages that task k reads.
    page = "".join(f'<p class="t{k}">{k}</p>' for k in range(64))
    captures = spark.range(0, n, 1, 1).select(
        F.col("id").alias("capture_id"), F.lit("u").alias("url"), F.expr("TIMESTAMP_NTZ '2025-01-01 00:00:00'").alias("fetched_at"),
        F.lit(200).alias("status"), F.lit(page).alias("html"),
    )
    captures = captures.unionByName(spark.range(0, 32, 1, 32).where("id < 0").join(captures.limit(0), how="cross").drop("id"))
    targets = spark.createDataFrame([("u", "by_task")], "url string, source_scraper string")
    read = ingest.apply_layout(targets, captures, layout).groupBy("product_name").count().collect()
    right = suggest_selectors(targets, captures, {"by_task": layout}).where("field = 'name'").collect()
    for sizes in ([row["count"] for row in read], [row["n_right"] for row in right]):
        assert sum(sizes) == n
        assert max(sizes) < 2 * PAGES_PER_TASK
