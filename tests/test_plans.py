"""Physical plan checks: no Python where none is needed, no needless shuffle,
filters and projections reaching the scan."""

from shopflow.operators import normalize as N
from shopflow.plans import catalog as C
from shopflow.plans import pages as P
from shopflow.sources import landing
from shopflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_is_one_map_stage_without_python(spark, sf001):
    lines = read_table(spark, sf001, "landing_records")
    df = N.normalize_batch(lines, "alpha", "20261231", "2027-01-01")
    p = plan(df)
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p
    assert "PushedFilters: [IsNotNull(source), IsNotNull(ingest_id), EqualTo(source,alpha)" in p


def test_replay_has_no_python(spark, sf001):
    p = plan(C.replay_batches_common(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan(C.top_discounts_per_category(spark, sf001))
    assert "WindowGroupLimit" in p


def test_page_reports_prune_the_html_column(spark, sf001):
    p = plan(P.urls_per_product(spark, sf001))
    assert "ReadSchema: struct<url:string,fetched_at:timestamp>" in p


def test_spec_parse_runs_after_choosing_pages(spark, sf001):
    p = plan(P.latest_records(spark, sf001))
    # Parents print first: the parse sits above the per-product aggregation,
    # whose partial half runs before the exchange.
    assert p.index("MapInArrow") < p.index("Aggregate(") < p.index("Exchange")


def test_batch_filter_reaches_the_scan(spark, sf001):
    lines = read_table(spark, sf001, "landing_records")
    p = plan(landing.scan_json_batch(landing.batch_lines(lines, "beta", "20261226")))
    assert "EqualTo(ingest_id,20261226)" in p


def test_publish_plans_have_no_python(spark, sf001):
    from shopflow.plans import catalog as C
    from shopflow.plans.common import default_as_of, lines

    as_of = default_as_of(lines(spark, sf001))
    for df in (C.upsert_coalesce(spark, sf001, strategy="shuffle"),
               C.master_after_publish(C.catalog(spark, sf001), C.master(spark, sf001), as_of)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "MapInArrow" not in p


def test_broadcast_upsert_does_not_shuffle_the_table(spark, sf001):
    p = plan(C.upsert_coalesce(spark, sf001, strategy="broadcast"))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "catalog_products" in line]
    assert scans and "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning(product_id" not in p.split("BroadcastExchange")[0]


def test_specification_maps_are_not_built_again_by_a_filter(spark, sf001):
    plan = P.spec_value_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "map_from_arrays" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "map_from_arrays" in line]
