import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.operators import merge as M
from shopflow.plans.catalog import replay_common
from shopflow.streaming import ingest, latest

# Landed lines below are made up for the test.
CATALOG = "product_id string, product_name string, price_present double, created_at string"


def _line(pid, crawled, name, price):
    return json.dumps({"product_id": pid, "crawled_at": crawled, "product_name": name, "price_present": price})


BATCHES = [
    ("alpha", "20260101", [_line("p1", "2026-01-01 01:00:00", "One", "10"), _line("p2", "2026-01-01 02:00:00", "Two", "")]),
    ("alpha", "20260102", [_line("p1", "2026-01-02 01:00:00", None, "9"), _line("p3", "2026-01-02 01:00:00", "Three", "5")]),
    ("beta", "20260102", [_line("p1", "2026-01-02 03:00:00", "Uno", None), _line(" ", "2026-01-02 03:00:00", "blank", "1")]),
    ("alpha", "20260103", [_line("p2", "2026-01-03 01:00:00", "Deux", "7"), _line("p2", "2026-01-03 00:00:00", "old", "6")]),
]


def _lines_df(spark, batches):
    rows = [(s, i, line) for s, i, ls in batches for line in ls]
    return spark.createDataFrame(rows, "source string, ingest_id string, line string")


def _table(df):
    return sorted((r.product_id, r.product_name, r.price_present, r.created_at)
                  for r in df.select("product_id", "product_name", "price_present", "created_at").collect())


def test_stream_equals_replay_across_restart(spark, tmp_dir):
    initial = spark.createDataFrame([("p1", "Zero", 11.0, "2025-12-01 00:00:00")], CATALOG)
    as_of = "2026-01-04 00:00:00"
    want = _table(replay_common(initial, _lines_df(spark, BATCHES), as_of))
    landing, manifests = f"{tmp_dir}/landing", f"{tmp_dir}/manifests"
    args = dict(initial=initial, table_root=f"{tmp_dir}/common", checkpoint=f"{tmp_dir}/ckpt", as_of=as_of,
                batches_per_trigger=1)
    # Later batches land first; the stream stops and restarts in between.
    ingest.land_batches(_lines_df(spark, BATCHES[2:]), landing, manifests)
    first = ingest.incremental_ingest(spark, manifests, landing, **args)
    assert M.ORDER_COL not in first.columns
    ingest.land_batches(_lines_df(spark, BATCHES[:2]), landing, manifests)
    final = ingest.incremental_ingest(spark, manifests, landing, **args)
    assert _table(final) == want
    again = ingest.incremental_ingest(spark, manifests, landing, **args)
    assert _table(again) == want
    got = {r[0]: r for r in want}
    assert got["p1"][1:3] == ("Uno", 9.0) and got["p1"][3] == "2025-12-01 00:00:00"
    assert got["p2"][1:] == ("Deux", 7.0, "2026-01-04 00:00:00")


def test_replay_is_idempotent(spark):
    initial = spark.createDataFrame([("p1", "Zero", 11.0, None)], CATALOG)
    lines = _lines_df(spark, BATCHES)
    once = replay_common(initial, lines, "2026-01-04")
    twice = replay_common(spark.createDataFrame(once.collect(), once.schema), lines, "2026-01-04")
    assert _table(once) == _table(twice)


def test_sitemap_stream_counts_a_document_once(spark, tmp_dir):
    ns = "http://www.sitemaps.org/schemas/sitemap/0.9"
    # Sitemap documents below are made up for the test.
    def doc(i, d):
        return (i, f'<urlset xmlns="{ns}"><url><loc>https://www.alpha-shop.example/c/p</loc>'
                   f'<lastmod>{d}</lastmod></url></urlset>', dt.datetime(2026, 1, i, tzinfo=dt.timezone.utc))
    schema = "doc_id long, xml string, fetched_at timestamp"
    spark.createDataFrame([doc(2, "2026-01-05")], schema).write.parquet(f"{tmp_dir}/docs")
    spark.createDataFrame([doc(1, "2026-01-09"), doc(2, "2026-01-05")], schema).write.mode("append").parquet(f"{tmp_dir}/docs")
    out = latest.sitemap_latest_stream(spark, f"{tmp_dir}/docs", schema, f"{tmp_dir}/t", f"{tmp_dir}/c", 1).collect()
    assert [(r.url, r.lastmod, r.entries) for r in out] == [
        ("https://www.alpha-shop.example/c/p", dt.date(2026, 1, 9), 2)]


def test_page_stream_keeps_latest_fetch_whatever_the_arrival(spark, tmp_dir):
    ld = '<script id="productld">{{"name": "{n}"}}</script><input id="DisPriceGTM" value="{p}">'
    def t(d):
        return dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)

    schema = "page_id long, url string, status int, fetched_at timestamp, html string"
    url = "https://www.alpha-shop.example/c/p"
    spark.createDataFrame([(1, url, 200, t(9), ld.format(n="new", p="5"))], schema).write.parquet(f"{tmp_dir}/pages")
    spark.createDataFrame([(2, url, 200, t(3), ld.format(n="late", p="7"))], schema).write.mode("append").parquet(
        f"{tmp_dir}/pages")
    out = latest.page_latest_stream(spark, f"{tmp_dir}/pages", schema, f"{tmp_dir}/t", f"{tmp_dir}/c", 1).collect()
    assert [(r.page_id, r.product_name, r.price_present) for r in out] == [(1, "new", 5.0)]


def test_latest_offers_match_reference_sql(spark, sf001):
    from compare import diff

    from shopflow.plans import pages as P

    assert diff(latest.latest_offers(P.pages(spark, sf001)), P.PAGE_LATEST_STREAM_SQL, sf001) is None


def test_a_relanded_day_wins_over_its_earlier_landing(spark, tmp_dir):
    initial = spark.createDataFrame([("p1", "Zero", 11.0, None)], CATALOG)
    as_of = "2026-01-04 00:00:00"
    landing, manifests = f"{tmp_dir}/landing", f"{tmp_dir}/manifests"
    args = dict(initial=initial, table_root=f"{tmp_dir}/common", checkpoint=f"{tmp_dir}/ckpt", as_of=as_of,
                batches_per_trigger=2)
    ingest.land_batches(_lines_df(spark, BATCHES), landing, manifests)
    ingest.incremental_ingest(spark, manifests, landing, **args)
    # The crawler runs again on 2026-01-02 and lands a later line for p3.
    again = [("alpha", "20260102", [_line("p3", "2026-01-02 09:00:00", "Three v2", "4")])]
    ingest.land_batches(_lines_df(spark, again), landing, manifests)
    final = ingest.incremental_ingest(spark, manifests, landing, **args)
    everything = _lines_df(spark, BATCHES).unionByName(_lines_df(spark, again))
    assert _table(final) == _table(replay_common(initial, everything, as_of))
    assert {r[0]: r[1:3] for r in _table(final)}["p3"] == ("Three v2", 4.0)
