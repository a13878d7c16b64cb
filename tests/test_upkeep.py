"""Planning of the next crawl, batches left behind and contradicting discounts, on rows written by hand."""

import datetime as dt
import json

from shopflow.plans import upkeep as U


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_urls_to_fetch_name_the_first_reason(spark):
    frontier = spark.createDataFrame(
        [(u, "a", d) for u, d in [("new", None), ("down", dt.date(2026, 1, 1)), ("never good", None), ("same day", dt.date(2026, 1, 5)),
                                  ("undated", None), ("fresh", dt.date(2026, 1, 4)), ("mended", dt.date(2025, 12, 31))]],
        "url string, source string, lastmod date")
    tries = [("down", 1, at(1), True), ("down", 2, at(2), False), ("down", 3, at(2), False), ("never good", 4, at(1), False),
             ("same day", 5, at(5, 23), True), ("undated", 6, at(5), True), ("fresh", 7, at(5), True),
             ("mended", 8, at(1), False), ("mended", 9, at(1), True), ("unlisted", 10, at(1), False)]
    pages = spark.createDataFrame(tries, "url string, page_id long, fetched_at timestamp, good boolean")
    got = {r.url: (r.reason, r.last_good and r.last_good.day, r.failures)
           for r in U.urls_to_fetch(frontier, pages.drop("good"), pages.where("good").drop("good")).collect()}
    assert got == {
        "new": ("never_fetched", None, 0), "down": ("failed", 1, 2), "never good": ("failed", None, 1),
        "same day": ("changed", 5, 0), "undated": ("changed", 5, 0),
    }


def test_unpublished_batches_count_products_without_later_news(spark, tmp_dir):
    def line(product):
        return json.dumps({"product_id": product})

    spark.createDataFrame([
        ("a", "20260101", line("1")), ("a", "20260101", line("1")), ("a", "20260101", line("2")), ("a", "20260101", "[]"),
        ("a", "20260101", line(" ")), ("b", "20260102", line("1")), ("b", "20260101", line("2")), ("a", "20260103", "{broken"),
    ], "source string, ingest_id string, line string").write.parquet(f"{tmp_dir}/landing_records.parquet")
    spark.createDataFrame([
        ("a", "20260101", None), ("a", "20260101", None), ("b", "20260102", at(2)), ("b", "20260102", None), ("b", "20260101", at(1)),
    ], "source string, ingest_id string, published_at timestamp").write.parquet(f"{tmp_dir}/crawl_runs.parquet")
    assert sorted(map(tuple, U.unpublished_batches(spark, tmp_dir).collect())) == [
        ("a", "20260101", 2, 5, 2, 1), ("a", "20260103", 0, 1, 0, 0)]


def test_repaired_discounts_leave_nothing_to_repair(spark):
    products = spark.createDataFrame([
        ("right", 200.0, 150.0, 50.0, "25.00", True), ("old discount", 200.0, 100.0, 50.0, "25.00", True),
        ("no price", None, 100.0, 50.0, None, None), ("infinite", float("inf"), 1.0, 0.0, None, None),
        ("not a number", 1.0, float("nan"), 0.0, None, None), ("nothing", None, None, None, None, None),
    ], "product_id string, price_origin double, price_present double, discount double, discount_percent string, is_sale_off boolean")
    assert sorted(map(tuple, U.wrong_discounts(products).collect())) == [
        ("no price", None, 100.0, 50.0, None, None, None, None, None),
        ("old discount", 200.0, 100.0, 50.0, 100.0, "25.00", "50.00", True, True)]
    repaired = U.with_right_discounts(products)
    assert U.wrong_discounts(repaired).count() == 0
    untouched = products.where("product_id IN ('right', 'infinite', 'not a number', 'nothing')")
    assert untouched.exceptAll(repaired).count() == 0
