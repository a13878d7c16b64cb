"""Jobs run again, on later days and after failures, over made-up batches."""

import datetime as dt
import json

import pytest
from test_jobs import HOST, NS, PAGE, _store

from shopflow.operators import extract as X
from shopflow.operators import merge as M
from shopflow.plans import catalog as C
from shopflow.plans import jobs
from shopflow.sources import landing, sitemaps
from shopflow.sources import sinks as SK

# Lines, pages and sitemaps below are made up for the tests.


def _lines(spark, rows, source="alpha", ingest_id="20260101"):
    return spark.createDataFrame([(source, ingest_id, r if isinstance(r, str) else json.dumps(r)) for r in rows],
                                 "source string, ingest_id string, line string")


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_landing_one_source_keeps_the_other(spark, tmp_dir):
    for source in ("alpha", "beta", "alpha"):
        SK.write_text_lines(_lines(spark, [{"from": source}], source), tmp_dir, partition_by=("source", "ingest_id"), mode="overwrite")
    assert sorted(r.source for r in landing.read_landing_files(spark, tmp_dir).collect()) == ["alpha", "beta"]


def test_publishing_again_and_late_gives_the_same_table(spark, sf001, tmp_dir):
    wh = jobs.Warehouse(tmp_dir)
    rows = [{"product_id": "p", "category": c, "crawled_at": "2026-01-01 01:00:00", "price_present": p}
            for c, p in (("tủ", "1"), ("tô", "2"))]
    rows[1]["product_id"] = "q"
    snap = jobs.normalize_and_store(spark, _lines(spark, rows), "alpha", "20260101", "2026-01-02", wh)
    target = spark.read.parquet(f"{sf001}/catalog_products.parquet").limit(2)
    first = jobs.publish_common_batch(spark, snap, target, "alpha", "20260101", "2026-01-03", wh)
    before = _sorted(first)
    again = jobs.publish_common_batch(spark, snap, jobs.latest_table(spark, wh.common, target), "alpha", "20260101", "2026-01-03", wh)
    assert _sorted(again) == before == _sorted(first)
    assert {r.updated_at for r in again.where("product_id in ('p', 'q')").collect()} == {"2026-01-03 00:00:00"}
    for _ in range(2):
        tables = jobs.publish_categories(spark, snap, "alpha", "20260101", "2026-01-03", wh).collect()
    assert {r.category for r in tables} == {"tủ", "tô"}
    for category, product in (("tủ", "p"), ("tô", "q")):
        table = spark.read.parquet(jobs.latest_version(spark, wh.category(category)))
        assert [r.product_id for r in table.collect()] == [product]


def test_an_unfinished_version_is_never_read(spark, tmp_dir):
    good = SK.write_next_version(spark.range(2), tmp_dir, "day1")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        SK.version_path(tmp_dir, "00000002_broken"))
    assert SK.latest_version(spark, tmp_dir) == good
    assert SK.write_next_version(spark.range(3), tmp_dir, "day2").endswith("v=00000003_day2")


def test_equal_crawl_times_are_decided_by_the_line(spark, sf001, tmp_dir):
    rows = [{"product_id": "p", "crawled_at": "2026-01-01 01:00:00", "url": u, "price_present": p} for u, p in (("b", "1"), ("a", "2"))]
    lines = _lines(spark, [json.dumps({"a_first": 1} | rows[0]), json.dumps({"b_first": 1} | rows[1])])
    snap = jobs.normalize_and_store(spark, lines, "alpha", "20260101", "2026-01-02", jobs.Warehouse(tmp_dir))
    assert C.batch_latest(snap).first().price_present == 2.0


def test_an_empty_batch_writes_nothing_and_gives_no_rows(spark, tmp_dir):
    wh = jobs.Warehouse(tmp_dir)
    assert jobs.normalize_and_store(spark, _lines(spark, []), "alpha", "20260101", "2026-01-02", wh).count() == 0
    assert jobs.latest_version(spark, wh.normalized) is None


def test_the_second_day_starts_where_the_first_ended(spark, sf001, tmp_dir):
    root = f"{tmp_dir}/store"
    _store(spark, root)
    spark.read.parquet(f"{sf001}/catalog_products.parquet").limit(2).write.parquet(f"{root}/catalog_products.parquet")
    wh = jobs.Warehouse(f"{tmp_dir}/warehouse")
    first = jobs.run_day(spark, root, "alpha", "2026-12-31 06:00:00", 0, wh)
    assert first.where("product_id = 'new-phone'").count() == 1
    t = dt.datetime(2027, 1, 2, 3, tzinfo=dt.timezone.utc)
    later = (f'<urlset xmlns="{NS}"><url><loc>{HOST}/dien-thoai/later</loc><lastmod>2027-01-02</lastmod></url></urlset>')
    spark.createDataFrame([(3, f"{HOST}/s2.xml", "application/xml", t, later)],
                          "doc_id long, url string, content_type string, fetched_at timestamp, xml string"
                          ).write.mode("append").parquet(f"{root}/sitemap_docs.parquet")
    spark.createDataFrame([(20, f"{HOST}/dien-thoai/later", 200, t, PAGE)],
                          "page_id long, url string, status int, fetched_at timestamp, html string"
                          ).write.mode("append").parquet(f"{root}/product_pages.parquet")
    second = jobs.run_day(spark, root, "alpha", "2027-01-02 06:00:00", 0, wh)
    landed = landing.read_landing_files(spark, wh.landing).where("ingest_id = '20270102'").collect()
    assert [json.loads(r.line)["product_id"] for r in landed] == ["later"]
    assert second.where("product_id in ('new-phone', 'later')").count() == 2


def test_master_table_is_created_and_takes_another_key(spark, tmp_dir):
    products = spark.createDataFrame([("s1", "Shelf", "gamma"), (None, "lost", "gamma")], "sku string, title string, source string")
    mapping = {"product_id": "src.sku", "product_name": "src.title", "source": "src.source"}
    for _ in range(2):
        out = jobs.publish_into_master(spark, products, tmp_dir, "2026-01-01", mapping, "product_id", "sku").collect()
    assert [(r.product_id, r.product_name, len(r.uuid)) for r in out] == [("s1", "Shelf", 36)]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_a_batch_row_without_key_is_left_out(spark, strategy):
    schema = "product_id string, price double, created_at string"
    target = spark.createDataFrame([("a", 1.0, "x"), (None, 5.0, "y")], schema)
    batch = spark.createDataFrame([("a", 2.0), (None, 9.0)], "product_id string, price double")
    out = M.upsert_coalesce(target, batch, "product_id", {"created_at": None}, strategy=strategy)
    assert sorted(map(str, out.collect())) == sorted(map(str, spark.createDataFrame([("a", 2.0, "x"), (None, 5.0, "y")], schema).collect()))


def test_a_line_with_a_repeated_key_is_kept(spark):
    out = landing.scan_json_batch(_lines(spark, ['{"product_id": "a", "price": 1, "price": 2}'])).collect()
    assert [(r.product_id, r.price) for r in out] == [("a", 2.0)]


def test_commented_elements_and_signs_in_attributes(spark):
    page = ('<!-- <input id="PriceOriginGTM" value="1"><script id="productld">{"name": "old"}</script> -->'
            '<input title="a > b" id="PriceOriginGTM" value="2"><script data-x="1 > 0" id="productld">{"name": "<!-- new -->"}</script>')
    row = spark.createDataFrame([(page,)], "html string").select(X.html_price_attrs("html")[0].alias("p"), X.jsonld_text("html").alias("j")).first()
    assert (row.p, row.j) == ("2", '{"name": "<!-- new -->"}')


def test_sitemaps_with_a_prefix(spark):
    docs = spark.createDataFrame([
        (1, f'<s:urlset xmlns:s="{NS}"><s:url><s:loc>u</s:loc></s:url></s:urlset>'),
        (2, '<s:urlset xmlns:s="other"><s:url><s:loc>no</s:loc></s:url></s:urlset>'),
        (3, f'<s:sitemapindex xmlns:s="{NS}"><s:sitemap><s:loc>i</s:loc></s:sitemap></s:sitemapindex>')], "doc_id long, xml string")
    assert [(r.doc_id, r.loc) for r in sitemaps.sitemap_url_entries(docs).collect()] == [(1, "u")]
    assert [(r.doc_id, r.child_url) for r in sitemaps.sitemap_index_expand(docs).collect()] == [(3, "i")]
