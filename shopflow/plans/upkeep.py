"""Jobs that keep the crawl complete and the published tables right.

They answer what an operator asks after some weeks of daily runs: which URLs
to fetch next, which landed batches never reached the common table, and which
stored values contradict each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J
from shopflow.functions import prices as P
from shopflow.functions.times import utc_date
from shopflow.operators import merge as M
from shopflow.plans import catalog as C
from shopflow.plans import jobs
from shopflow.plans import pages as PG
from shopflow.plans.common import default_as_of, lines
from shopflow.session import work_dir
from shopflow.sources import landing
from shopflow.sources import sinks as SK
from shopflow.sources.tables import read_table

# ------------------------------------------------------------ the next crawl


def urls_to_fetch(frontier: DataFrame, pages: DataFrame, good_pages: DataFrame) -> DataFrame:
    """Frontier URLs that were never fetched, failed last time or may have changed since.

    ``good_pages`` are the ``pages`` that gave a product record. Each URL's last good
    page is found first, so that counting the failures after it is a plain aggregation:
    no URL's pages are sorted or gathered, however often it was fetched. A URL whose
    change date is the day of its last fetch counts as changed, since the change may
    have followed the fetch.
    """
    fetch = F.struct("fetched_at", "page_id")
    last_good = good_pages.groupBy("url").agg(F.max(fetch).alias("_good"))
    tried = pages.select("url", fetch.alias("_fetch")).join(last_good, "url", "left").groupBy("url").agg(
        F.max("_fetch").alias("_latest"), F.max("_good").alias("_good"),
        F.count_if(F.col("_good").isNull() | (F.col("_fetch") > F.col("_good"))).alias("failures"))
    changed = F.col("lastmod").isNull() | (F.col("lastmod") >= utc_date(F.col("_latest.fetched_at")))
    reason = (F.when(F.col("_latest").isNull(), "never_fetched")
              .when(F.col("failures") > 0, "failed")
              .when(changed, "changed"))
    plan = frontier.select("url", "source", "lastmod").join(tried, "url", "left")
    return plan.select("url", "source", "lastmod", reason.alias("reason"), F.col("_good.fetched_at").alias("last_good"),
                       F.coalesce("failures", F.lit(0)).alias("failures")).where("reason IS NOT NULL")


def recrawl_plan(spark: SparkSession, root: str) -> DataFrame:
    """The next crawl: every listed product URL worth fetching, with the first reason that applies."""
    good = PG.fields(spark, root).where("reason IS NULL")
    return urls_to_fetch(PG.frontier(spark, root), PG.pages(spark, root), good.select("url", "page_id", "fetched_at"))


# ------------------------------------------------------------ batches left behind


def unpublished_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches that no crawl run published, and the products still waiting for news.

    A product is stuck when no published batch of a later day holds it, from whichever
    storefront. Products are reduced to one row per batch before they are compared, so
    a product's window holds at most one row per landed batch.
    """
    batch = ["source", "ingest_id"]
    all_lines = lines(spark, root)
    runs = read_table(spark, root, "crawl_runs").groupBy(*batch).agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.col("published_at").isNotNull()).alias("published"))
    published = F.coalesce("published", F.lit(False))
    landed = M.non_blank_key(landing.with_parsed(all_lines).select(
        *batch, J.text(F.col("_v"), "$.product_id").alias("product_id"))).distinct()
    last_news = F.max(F.when(published, F.col("ingest_id"))).over(Window.partitionBy("product_id"))
    waiting = landed.join(runs, batch, "left").select(*batch, last_news.alias("_news"))
    products = waiting.groupBy(*batch).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_news").isNull() | (F.col("_news") <= F.col("ingest_id"))).alias("stuck"))
    sizes = all_lines.groupBy(*batch).agg(F.count(F.lit(1)).alias("lines"))
    return sizes.join(runs, batch, "left").where(~published).join(products, batch, "left").select(
        *batch, F.coalesce("runs", F.lit(0)).alias("runs"), "lines",
        F.coalesce("products", F.lit(0)).alias("products"), F.coalesce("stuck", F.lit(0)).alias("stuck"))


# ------------------------------------------------------------ contradicting discounts


def right_discounts() -> dict[str, Column]:
    """The discount columns as they follow from a row's own prices."""
    amount = P.discount_amount("price_origin", "price_present")
    return {"discount": amount, "discount_percent": P.discount_percent("price_origin", "price_present"),
            "is_sale_off": P.sale_flag(amount)}


def _repairable() -> Column:
    """Rows whose prices are finite or missing."""
    return ~F.greatest(*[F.coalesce(F.abs(c), F.lit(0.0)) for c in ("price_origin", "price_present")]).isin(
        float("inf"), float("nan"))


def with_right_discounts(products: DataFrame) -> DataFrame:
    """The table with its discount columns recomputed; rows with an infinite or NaN price stay as they are."""
    return products.withColumns({c: F.when(_repairable(), right).otherwise(F.col(c))
                                 for c, right in right_discounts().items()})


def wrong_discounts(products: DataFrame) -> DataFrame:
    """Products whose stored discount columns contradict their prices: stored and right values."""
    right = right_discounts()
    differs = F.lit(False)
    for c, value in right.items():
        differs = differs | ~F.col(c).eqNullSafe(value)
    pairs = [col for c, value in right.items() for col in (F.col(c).alias("old_" + c), value.alias(c))]
    return products.where(_repairable() & differs).select("product_id", "price_origin", "price_present", *pairs)


def repair_discounts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Correct the common table's discounts and report every corrected product.

    Merges keep an old value where a batch has none, so a new price can stand beside an
    old discount. The replayed table is written as one version and the corrected table as
    the next; the report compares the first with its own prices.
    """
    warehouse = jobs.Warehouse(work_dir(spark, "repair"))
    as_of = as_of or default_as_of(lines(spark, root))
    stored = spark.read.parquet(
        SK.write_next_version(C.replay_batches_common(spark, root, as_of), warehouse.common, "replayed"))
    SK.write_next_version(with_right_discounts(stored), warehouse.common, "right_discounts")
    return wrong_discounts(stored)


# ------------------------------------------------------------ reference SQL (DuckDB)
# Each statement reads the stored tables as views named after them and states
# what the query of the same name returns; tests compare the two.

RECRAWL_PLAN_SQL = f"""
WITH f AS ({PG.FRONTIER_DEDUP_SQL}), rejects AS ({PG.PAGE_REJECTS_SQL}),
tries AS (
    SELECT url, fetched_at, page_id NOT IN (SELECT page_id FROM rejects) AS good,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS back
    FROM product_pages
),
u AS (
    SELECT url, max(fetched_at) AS latest, max(fetched_at) FILTER (good) AS last_good,
           coalesce(min(back) FILTER (good) - 1, count(*)) AS failures
    FROM tries GROUP BY url
),
r AS (
    SELECT f.url, f.source, f.lastmod,
           CASE WHEN u.url IS NULL THEN 'never_fetched' WHEN u.failures > 0 THEN 'failed'
                WHEN f.lastmod IS NULL OR f.lastmod >= CAST(u.latest AS DATE) THEN 'changed' END AS reason,
           u.last_good, coalesce(u.failures, 0) AS failures
    FROM f LEFT JOIN u USING (url)
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

UNPUBLISHED_BATCHES_SQL = """
WITH published AS (SELECT DISTINCT source, ingest_id FROM crawl_runs WHERE published_at IS NOT NULL),
products AS (
    SELECT DISTINCT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id FROM landing_records
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND trim(json_extract_string(line, '$.product_id')) <> ''
),
news AS (SELECT p.* FROM products p SEMI JOIN published USING (source, ingest_id))
SELECT l.source, l.ingest_id,
       (SELECT count(*) FROM crawl_runs r WHERE r.source = l.source AND r.ingest_id = l.ingest_id) AS runs,
       count(*) AS lines,
       (SELECT count(*) FROM products p WHERE p.source = l.source AND p.ingest_id = l.ingest_id) AS products,
       (SELECT count(*) FROM products p WHERE p.source = l.source AND p.ingest_id = l.ingest_id AND NOT EXISTS (
            SELECT 1 FROM news n WHERE n.product_id = p.product_id AND n.ingest_id > p.ingest_id)) AS stuck
FROM landing_records l ANTI JOIN published USING (source, ingest_id)
GROUP BY l.source, l.ingest_id
"""

REPAIR_DISCOUNTS_SQL = f"""
WITH t AS ({C.REPLAY_BATCHES_COMMON_SQL}),
r AS (
    SELECT product_id, price_origin, price_present, discount AS old_discount,
           price_origin - price_present AS discount, discount_percent AS old_discount_percent,
           CASE WHEN price_origin <> 0
                THEN format('{{:,.2f}}', (price_origin - price_present) / price_origin * 100) END AS discount_percent,
           is_sale_off AS old_is_sale_off, price_origin - price_present > 0 AS is_sale_off
    FROM t WHERE coalesce(isfinite(price_origin), true) AND coalesce(isfinite(price_present), true)
)
SELECT * FROM r WHERE old_discount IS DISTINCT FROM discount OR old_is_sale_off IS DISTINCT FROM is_sale_off
    OR old_discount_percent IS DISTINCT FROM discount_percent
"""
