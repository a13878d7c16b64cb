import datetime as dt

from pyspark.sql import functions as F

from shopflow.operators import extract as X

# Product pages below are made up for the test.
MINIMAL = """<script id="productld" type="application/ld+json">
{"name": "Phone One", "description": "A phone", "brand": {"name": ["Acme"]},
 "offers": {"price": 8750000, "priceValidUntil": "2025-04-01"}, "review": null}
</script>
<input id="PriceOriginGTM" value="10000000"><input value='8750000' id='DisPriceGTM'>
<div class="box-specifi"><a><h3>Cấu hình &amp; Bộ nhớ</h3></a><ul>
  <li><aside><strong>RAM:</strong></aside><aside><span>8 GB.</span></aside></li>
  <li><aside><strong>Pin:</strong></aside><aside></aside></li>
</ul></div>"""

BOXES = """
<div class="box-specifi active"><ul><li><aside><strong>Ignored</strong></aside><aside><span>x</span></aside></li></ul></div>
<div class="box-specifi"><ul>
  <li><aside><a href="/q">Công nghệ màn hình</a></aside><aside><span>OLED</span></aside>
  <li><aside><strong> RAM :</strong></aside><aside><span>8 GB</span><span>16 GB</span></aside>
  <li><aside><strong>RAM</strong></aside><aside><span>12 GB</span></aside></li>
</ul></div>
<div class="box-specifi"><a><h3>Thông số kỹ thuật</h3></a><ul><li><aside><strong>Hãng</strong></aside><aside><span>Acme</span></aside></li></ul></div>
<div class='box-specifi'><a><h3>Empty box</h3></a><ul></ul></div>
"""


def test_minimal_page_record(spark):
    t = dt.datetime(2026, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([(1, "https://shop.example.com/phones/phone-one", 200, t, MINIMAL)],
                                  "page_id long, url string, status int, fetched_at timestamp, html string")
    fields = X.page_fields(pages, keep_html=True)
    rec = X.records(X.with_boxes(fields)).first()
    assert (rec.category, rec.product_id) == ("phones", "phone-one")
    assert (rec.price_origin, rec.price_present, rec.price) == ("10000000", "8750000", 8750000.0)
    assert rec.brand == ["Acme"] and rec.crawled_at == "2026-03-01 01:02:03"
    assert rec.specs == {"cau_hinh_bo_nho": {"ram": "8 GB"}}
    assert rec.review is None


def test_spec_maps_merge_groups_and_keep_last_label(spark):
    df = spark.createDataFrame([(1, BOXES)], "page_id long, html string")
    got = X.add_spec_maps(X.with_boxes(df), "boxes", "m").select("m", X.incomplete_pairs(F.col("boxes")).alias("d")).first()
    assert got.m == {"thong_so_ky_thuat": {"cong_nghe_man_hinh": "OLED", "ram": "12 GB", "hang": "Acme"},
                     "empty_box": {}}
    assert got.d == 0


def _page(pid, url, status, html):
    return (pid, url, status, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), html)


def test_reject_reasons_in_order(spark):
    ok_ld = '<script id="productld">{"name": "x", "offers": {"price": "12"}, "brand": {"name": "B"}}</script>'
    rows = [
        _page(1, "https://www.alpha-shop.example/c/p", 500, None),
        _page(2, "https://www.alpha-shop.example/c/p", 404, ok_ld),
        _page(3, "https://www.alpha-shop.example/listing", 200, ok_ld),
        _page(4, "https://www.alpha-shop.example/c/p?x=1", 200, "<p>no json</p>"),
        _page(5, "https://www.alpha-shop.example/c/p/", 200, '<script id="productld">{"name": "x", </script>'),
        _page(6, "https://www.alpha-shop.example/c/p", 200, '<script id="productld">{"offers": null}</script>'),
        _page(7, "https://www.alpha-shop.example/c/p", 200, '<script id="productld">{"brand": ["B"]}</script>'),
        _page(8, "https://www.alpha-shop.example/c/p", 200, ok_ld),
        _page(9, "https://www.alpha-shop.example/c/p", 200, '<script id="productld">[1]</script>'),
        _page(10, "https://www.alpha-shop.example/c/p", 200, '<script id="productld">{"brand": "B"}</script>'),
        _page(11, "https://www.alpha-shop.example/c/p", 200, '<script id="productld">{"name": "n"}</script>'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, status int, fetched_at timestamp, html string")
    got = {r.page_id: r.reason for r in X.page_fields(pages).collect()}
    assert got == {1: "http_error", 2: "http_error", 3: "bad_url", 4: "no_jsonld", 5: "bad_jsonld",
                   6: "bad_shape", 7: "bad_shape", 8: None, 9: "bad_jsonld", 10: "bad_shape", 11: None}
    rec = X.page_fields(pages).where("page_id = 8").first()
    assert rec.brand == ["B"] and rec.price == 12.0 and rec.product_id == "p"
    assert X.page_fields(pages).where("page_id = 11").first().brand == []
    q = X.page_fields(pages).where("page_id = 4").first()
    assert (q.category, q.product_id) == ("c", "p")


def test_price_inputs_any_attribute_order_and_quotes(spark):
    html = ("<input data-id=\"PriceOriginGTM\" value=\"1\"><input type='hidden' value='' id='PriceOriginGTM'>"
            "<input id=\"DisPriceGTM\" class=\"x\">")
    df = spark.createDataFrame([(html,)], "html string")
    o, p = X.html_price_attrs("html")
    r = df.select(o.alias("o"), p.alias("p")).first()
    assert (r.o, r.p) == ("", None)
