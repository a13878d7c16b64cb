"""Reports over specifications, runs and columns, against results written by hand."""

import datetime as dt
import json

import pytest

from shopflow.plans import jobs as Jb
from shopflow.plans import landed as L
from shopflow.plans import pages as P

HOST = "https://www.alpha-shop.example.com"


def page(name: str | None, *items: tuple[str, str], group: str = "Memory") -> str:
    """A made-up product page with one specification box; without a name it has no product data."""
    ld = "" if name is None else f'<script id="productld" type="application/ld+json">{json.dumps({"name": name})}</script>'
    rows = "".join(f"<li><aside><strong>{label}</strong></aside><aside><span>{value}</span></aside></li>" for label, value in items)
    return f'{ld}<div class="box-specifi"><a><h3>{group}</h3></a><ul>{rows}</ul></div>'


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))

    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)

    spark.createDataFrame([
        (1, f"{HOST}/fan/a", 200, at(1), page("A", ("RAM", "4 GB"), ("Old", "x"))),
        (2, f"{HOST}/fan/a", 200, at(2), page("A", (" RAM :", "8 GB. "), ("Pin", " . "), (":", "y"))),
        (3, f"{HOST}/fan/a", 404, at(3), page(None, ("RAM", "16 GB"))),
        (4, f"{HOST}/fan/b", 200, at(2, 23), page("B", ("RAM", "8 GB"), ("Size", "M"))),
        (5, f"{HOST}/fan/c", 200, at(2), page("C")),
        (6, f"{HOST}/tv/a", 200, at(2), page("A", ("RAM", "8 GB"), group="Mémoire, more")),
    ], "page_id long, url string, status int, fetched_at timestamp, html string").write.parquet(f"{root}/product_pages.parquet")
    lines = [{"product_id": "1", "category": "fan", "product_name": "", "memory": {"ram": "8", "pin": None}},
             {"product_id": "1", "category": "fan", "product_name": "", "memory": {"ram": "8", "pin": None}},
             {"product_id": "2", "category": "tv", "price_origin": "5"}, {"product_id": "3"}]
    spark.createDataFrame(
        [("alpha", "20260101", 0, json.dumps({"product_id": "0", "category": "old"}))]
        + [("alpha", "20260102", 0, json.dumps(r)) for r in lines],
        "source string, ingest_id string, chunk_index int, line string").write.parquet(f"{root}/landing_records.parquet")
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_pairs_are_stripped_slugged_and_complete(spark, store):
    got = P.spec_pairs_clean(spark, store).select("page_id", "spec_group", "label", "value")
    assert rows(got) == [
        (1, "memory", "old", "x"), (1, "memory", "ram", "4 GB"), (2, "memory", "ram", "8 GB"), (3, "memory", "ram", "16 GB"),
        (4, "memory", "ram", "8 GB"), (4, "memory", "size", "M"), (6, "memoire_more", "ram", "8 GB")]


def test_coverage_counts_latest_records_only(spark, store):
    assert rows(P.spec_coverage_by_category(spark, store)) == [
        ("fan", "memory", "ram", 2, 2 / 3), ("fan", "memory", "size", 1, 1 / 3), ("tv", "memoire_more", "ram", 1, 1.0)]


def test_value_counts_take_latest_records_only(spark, store):
    assert rows(P.spec_value_counts(spark, store)) == [
        ("fan", "memory", "ram", "8 GB", 2), ("fan", "memory", "size", "M", 1), ("tv", "memoire_more", "ram", "8 GB", 1)]


def test_run_stats_count_pages_records_and_dropped_items(spark, store):
    got = P.ingest_run_stats(spark, store).select("ingest_id", "pages", "records", "rejected", "products", "incomplete_pairs")
    assert rows(got) == [("20260101", 1, 1, 0, 1, 0), ("20260102", 4, 4, 0, 3, 2), ("20260103", 1, 0, 1, 0, 0)]


def test_category_filter_takes_one_category_of_the_latest_batch(spark, store):
    assert rows(L.filter_category(spark, store).select("product_id", "category")) == [("1", "fan")] * 2
    assert rows(L.filter_category(spark, store, "tv").select("product_id")) == [("2",)]
    assert L.filter_category(spark, store, "old").count() == 0


def test_profile_counts_values_that_are_present(spark, store):
    got = {(r.category, r.column_name): r.non_null for r in Jb.non_null_profile(spark, store).collect()}
    assert {c for c, _ in got} == {"fan", "tv"} and ("fan", "category") not in got
    assert got["fan", "product_name"] == got["fan", "memory.ram"] == 2
    assert got["fan", "price_origin"] == 0 and got["tv", "price_origin"] == 1 and got["tv", "product_name"] == 0
