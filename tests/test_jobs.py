"""End-to-end daily run over a small store of made-up sitemaps and pages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.plans import jobs
from shopflow.sources import landing
from shopflow.sources import sinks as SK

NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
HOST = "https://www.alpha-shop.example"
UTC = dt.timezone.utc

# Everything below is made up for the test.
PAGE = """<html><body><script id="productld" type="application/ld+json">
{"name": "Điện thoại Mẫu", "description": "Mô tả", "image": ["i1.jpg"], "brand": {"name": "Mau"},
 "offers": {"price": 900, "priceValidUntil": "2026-12-31"},
 "review": {"author": {"name": ["An", "Bình"]}, "reviewRating": {"ratingValue": ["4,5", 5]}}}
</script><input id="PriceOriginGTM" value="1000"><input id="DisPriceGTM" value="900">
<div class="box-specifi"><a><h3>Cấu hình &amp; Bộ nhớ</h3></a><ul>
<li><aside><strong>RAM:</strong></aside><aside><span>8 GB</span></aside></li></ul></div>
<div class="box-specifi"><ul><li><aside><strong>Màu</strong></aside><aside><span>Đen.</span></aside></li></ul></div>
</body></html>"""


def _store(spark, root):
    urlset = (f'<urlset xmlns="{NS}">'
              f'<url><loc>{HOST}/dien-thoai/new-phone</loc><lastmod>2026-12-30</lastmod></url>'
              f'<url><loc>{HOST}/dien-thoai/broken</loc><lastmod>2026-12-30</lastmod></url>'
              f'<url><loc>{HOST}/dien-thoai/no-page</loc><lastmod>2026-12-30</lastmod></url>'
              f'<url><loc>{HOST}/dien-thoai/old</loc><lastmod>2026-01-01</lastmod></url></urlset>')
    index = f'<sitemapindex xmlns="{NS}"><sitemap><loc>{HOST}/s.xml</loc></sitemap></sitemapindex>'
    t = dt.datetime(2026, 12, 30, 10, tzinfo=UTC)
    spark.createDataFrame([(1, f"{HOST}/index.xml", "application/xml", t, index),
                           (2, f"{HOST}/s.xml", "application/xml", t, urlset)],
                          "doc_id long, url string, content_type string, fetched_at timestamp, xml string"
                          ).write.parquet(f"{root}/sitemap_docs.parquet")
    spark.createDataFrame([(10, f"{HOST}/dien-thoai/new-phone", 200, t, PAGE),
                           (11, f"{HOST}/dien-thoai/broken", 404, t, "<html>404</html>"),
                           (12, f"{HOST}/dien-thoai/old", 200, t, PAGE)],
                          "page_id long, url string, status int, fetched_at timestamp, html string"
                          ).write.parquet(f"{root}/product_pages.parquet")
    spark.createDataFrame([("alpha", dt.date(2026, 12, 20), t), ("beta", None, None)],
                          "source string, last_mod date, written_at timestamp").write.parquet(f"{root}/watermarks.parquet")


def _catalog(spark, sf001):
    return spark.read.parquet(f"{sf001}/catalog_products.parquet").limit(3)


def test_daily_run_lands_publishes_and_advances(spark, sf001, tmp_dir):
    root = f"{tmp_dir}/store"
    _store(spark, root)
    wh = jobs.Warehouse(f"{tmp_dir}/warehouse")
    target = _catalog(spark, sf001).cache()
    marks = spark.read.parquet(f"{root}/watermarks.parquet")
    as_of = "2026-12-31 06:00:00"
    common = jobs.run_day(spark, root, "alpha", as_of, 1, wh, target, marks)

    # The landed line round-trips the record, specification groups included.
    lines = landing.read_landing_files(spark, wh.landing).collect()
    assert len(lines) == 1 and (lines[0].source, lines[0].ingest_id) == ("alpha", "20261231")
    obj = json.loads(lines[0].line)
    assert obj["updated_at"] == "2026-12-30" and obj["price_valid_ultil"] == "2026-12-31"
    assert obj["cau_hinh_bo_nho"] == {"ram": "8 GB"} and obj["thong_so_ky_thuat"] == {"mau": "Đen"}
    assert obj["image"] == ["i1.jpg"] and obj["brand"] == ["Mau"]

    row = common.where(F.col("product_id") == "new-phone").first()
    assert row.price_origin == 1000.0 and row.discount_percent == "10.00" and row.is_sale_off
    assert row.brand == ["MAU"] and row.reviews_count == 2 and row.review_rating_value == [4.5, 5.0]
    assert row.created_at == "2026-12-31 06:00:00" and row.updated_at == "2026-12-31 06:00:00"
    assert common.count() == target.count() + 1

    rejects = {r.url: r.reason for r in spark.read.parquet(wh.rejects).collect()}
    assert rejects == {f"{HOST}/dien-thoai/broken": "http_error"}
    missing = {r.url for r in spark.read.parquet(wh.missing).collect()}
    assert missing == {f"{HOST}/dien-thoai/no-page"}
    stats = spark.read.parquet(wh.run_stats).first()
    assert (stats.records, stats.rejects, stats.incomplete_pairs) == (1, 1, 0)

    mark = {r.source: r.last_mod for r in spark.read.parquet(jobs.latest_version(spark, wh.watermarks)).collect()}
    assert mark == {"alpha": dt.date(2026, 12, 31), "beta": None}
    tables = SK.list_versions(spark, f"{wh.root}/category/dien-thoai")
    assert tables == ["00000001_20261231_alpha"]


def test_daily_run_without_changes_leaves_tables_alone(spark, sf001, tmp_dir):
    root = f"{tmp_dir}/store"
    _store(spark, root)
    spark.createDataFrame([("alpha", dt.date(2027, 1, 1), None)], "source string, last_mod date, written_at timestamp"
                          ).write.mode("overwrite").parquet(f"{root}/watermarks.parquet")
    wh = jobs.Warehouse(f"{tmp_dir}/warehouse")
    target = _catalog(spark, sf001).cache()
    marks = spark.read.parquet(f"{root}/watermarks.parquet")
    common = jobs.run_day(spark, root, "alpha", "2027-01-02 00:00:00", 1, wh, target, marks)
    assert sorted(map(tuple, common.collect())) == sorted(map(tuple, target.collect()))
    moved = spark.read.parquet(jobs.latest_version(spark, wh.watermarks)).where("source = 'alpha'").first()
    assert moved["last_mod"] == dt.date(2027, 1, 2)
    assert jobs.latest_version(spark, wh.common) is None


def test_full_extract_takes_every_listed_url(spark, tmp_dir):
    root = f"{tmp_dir}/store"
    _store(spark, root)
    out = jobs.extract_batch(spark, root, "alpha", "2026-12-31 00:00:00", "full", 0)
    assert {r.product_id for r in out["records"].collect()} == {"new-phone", "old"}
    early = jobs.extract_batch(spark, root, "alpha", "2026-12-30 09:00:00", "full", 0)
    assert early["records"].count() == 0 and early["missing"].count() == 4


def test_category_tables_prune_flatten_and_merge(spark, tmp_dir):
    from shopflow.operators.normalize import normalized_lines

    # Landed lines below are made up for the test.
    day1 = [
        {"product_id": "p1", "category": "phone", "crawled_at": "2026-01-01 01:00:00", "price_present": "10",
         "cau_hinh": {"ram": "8 GB", "price": "x"}, "pin": {"ram": "ignored-later"}},
        {"product_id": "t1", "category": "tv", "crawled_at": "2026-01-01 01:00:00", "description": "big"},
    ]
    day2 = [
        {"product_id": "p1", "category": "phone", "crawled_at": "2026-01-02 01:00:00", "price_present": None,
         "cau_hinh": {"ram": "12 GB"}},
        {"product_id": "p2", "category": "phone", "crawled_at": "2026-01-02 01:00:00", "price_present": "5"},
    ]
    wh = jobs.Warehouse(tmp_dir)

    def publish(ingest_id, rows):
        lines = spark.createDataFrame([("alpha", ingest_id, json.dumps(r)) for r in rows],
                                      "source string, ingest_id string, line string")
        snap = normalized_lines(lines, "2026-01-03 00:00:00", source_tag="alpha")
        return {r.category: r for r in jobs.publish_categories(spark, snap, "alpha", ingest_id, "2026-01-03", wh).collect()}

    first = publish("20260101", day1)
    assert set(first) == {"phone", "tv"}
    tv = spark.read.parquet(jobs.latest_version(spark, wh.category("tv")))
    assert "description" in tv.columns and "ram" not in tv.columns and "price_present" not in tv.columns
    publish("20260102", day2)
    phone = {r.product_id: r for r in spark.read.parquet(jobs.latest_version(spark, wh.category("phone"))).collect()}
    # The label shared by two groups takes the later group's value by name; a core
    # name becomes group_label; a NULL in the later batch keeps the old price.
    assert phone["p1"].ram == "12 GB" and phone["p1"].cau_hinh_price == "x" and phone["p1"].price_present == 10.0
    assert phone["p2"].price_present == 5.0 and phone["p2"].ram is None
    assert SK.list_versions(spark, wh.category("phone")) == ["00000001_20260101_alpha", "00000002_20260102_alpha"]
