import datetime as dt
from shopflow.sources import sitemaps as S

NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
# Sitemap documents below are made up for the test.
INDEX = f'<?xml version="1.0"?>\n<sitemapindex xmlns="{NS}"><sitemap><loc> https://a.example/s1.xml </loc></sitemap>' \
        f'<sitemap><loc>https://a.example/never-stored.xml</loc></sitemap></sitemapindex>'
URLSET = f"""<?xml version="1.0" encoding="UTF-8"?>
<urlset xmlns="{NS}">
<url><loc>https://www.alpha-shop.example/dien-thoai/p1</loc><lastmod>2026-12-01</lastmod></url>
<url><loc>https://www.alpha-shop.example/dien-thoai/p1#reviews</loc><lastmod>2026-12-05T10:00:00+07:00</lastmod></url>
<url><loc>https://m.alpha-shop.example/tu-lanh/p2</loc></url>
<url><loc>https://www.notalpha-shop.example/x/p3</loc><lastmod>2026-12-01</lastmod></url>
<url><loc>	https://www.beta-mart.example/laptop/p4  </loc><lastmod>2026-11-30</lastmod></url>
<url><loc>https://www.alpha-shop.example/dien-thoai/p5</loc><lastmod>2026-13-45</lastmod></url>
<url><loc>ftp://www.alpha-shop.example/dien-thoai/p6</loc><lastmod>2026-12-01</lastmod></url>
</urlset>"""
OTHER_NS = '<urlset xmlns="http://example.com/other"><url><loc>https://www.alpha-shop.example/a/b</loc></url></urlset>'
DOCS = [(1, INDEX), (2, URLSET), (3, ""), (4, "<html><body><h1>502 Bad Gateway</h1></body></html>"), (5, OTHER_NS),
        (6, f'<urlset xmlns="{NS}"><url><loc>broken')]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, xml string")


def test_index_expand(spark):
    got = [tuple(r) for r in S.sitemap_index_expand(_docs(spark)).orderBy("doc_id", "pos").collect()]
    assert got == [(1, 1, "https://a.example/s1.xml"), (1, 2, "https://a.example/never-stored.xml")]


def test_url_entries(spark):
    got = S.sitemap_url_entries(_docs(spark)).orderBy("doc_id", "pos").collect()
    assert [r.doc_id for r in got] == [2] * 7
    assert got[2].lastmod is None
    assert got[4].loc == "https://www.beta-mart.example/laptop/p4"
