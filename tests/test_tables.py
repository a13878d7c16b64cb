"""Queries over the stored sf0.01 tables: reference SQL and invariants."""

import pytest
from compare import diff
from pyspark.sql import functions as F

from shopflow.plans import catalog as C
from shopflow.plans import landed as L
from shopflow.plans import pages as P


def test_records_and_rejects_partition_the_pages(spark, sf001):
    pages = {r.page_id for r in P.pages(spark, sf001).select("page_id").collect()}
    recs = {r.page_id for r in P.product_records(spark, sf001).select("page_id").collect()}
    rejs = {r.page_id for r in P.page_rejects(spark, sf001).select("page_id").collect()}
    assert recs | rejs == pages and not recs & rejs


def test_page_join_and_missing_cover_the_frontier(spark, sf001):
    frontier = {r.url for r in P.frontier_dedup(spark, sf001).collect()}
    joined = {r.url for r in P.frontier_page_join(spark, sf001).collect()}
    missing = {r.url for r in P.frontier_missing_pages(spark, sf001).collect()}
    assert joined | missing == frontier and not joined & missing


def test_replay_keys_and_created_at(spark, sf001):
    table = C.replay_batches_common(spark, sf001)
    assert table.count() == table.select("product_id").distinct().count()
    catalog_keys = {r.product_id for r in C.catalog(spark, sf001).select("product_id").collect()}
    assert catalog_keys <= {r.product_id for r in table.select("product_id").collect()}
    new = table.where(~F.col("product_id").isin(*catalog_keys)).select("created_at").distinct().collect()
    assert [r.created_at for r in new] == [r.created_at for r in new[:1]]


def test_upsert_strategies_agree_on_tables(spark, sf001):
    a = C.upsert_coalesce(spark, sf001, strategy="broadcast")
    b = C.upsert_coalesce(spark, sf001, strategy="shuffle")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quantile_estimates_within_tolerance(spark, sf001):
    est = {r.category: r for r in C.approx_price_quantiles_by_category(spark, sf001).collect()}
    prices = C.catalog(spark, sf001).where("category IS NOT NULL AND price_present IS NOT NULL")
    by_cat = {}
    for r in prices.select("category", "price_present").collect():
        by_cat.setdefault(r.category, []).append(r.price_present)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, est[cat].p50), (0.9, est[cat].p90)):
            exact = values[max(1, -(-int(q * n * 1000) // 1000)) - 1]
            assert abs(got - exact) <= 0.05 * abs(exact)
        assert est[cat].n == n


def test_distinct_estimate_within_tolerance(spark, sf001):
    est = {r.ingest_id: r.products_est for r in L.approx_distinct_products_per_day(spark, sf001).collect()}
    exact = {r.ingest_id: r.n for r in L.price_history(spark, sf001).groupBy("ingest_id")
             .agg(F.count_distinct("product_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_publishing_a_batch_again_changes_nothing(spark, sf001, tmp_dir):
    from shopflow.plans import jobs as Jb
    from shopflow.plans.common import batch_or_latest, default_as_of, lines

    all_lines = lines(spark, sf001)
    source, ingest_id = batch_or_latest(all_lines, None, None)
    as_of = default_as_of(all_lines)
    wh = Jb.Warehouse(tmp_dir)
    snap = Jb.normalize_and_store(spark, all_lines, source, ingest_id, as_of, wh)
    once = Jb.publish_common_batch(spark, snap, C.catalog(spark, sf001), source, ingest_id, as_of, wh)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = C.merge_batch_into_common(once, snap, as_of)
    assert _rows(once) == _rows(twice.select(*once.columns))


def test_master_publish_is_idempotent(spark, sf001):
    from shopflow.plans.common import default_as_of, lines

    as_of = default_as_of(lines(spark, sf001))
    once = C.master_after_publish(C.catalog(spark, sf001), C.master(spark, sf001), as_of)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = C.master_after_publish(C.catalog(spark, sf001), once, as_of)
    assert _rows(once) == _rows(twice.select(*once.columns))
