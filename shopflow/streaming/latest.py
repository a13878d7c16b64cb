"""Streaming current-state views: sitemap change dates and latest offers.

Both are keyed streaming aggregations in update mode whose per-key state is
the answer itself (greatest date and entry count per URL; latest offer per
product), so the state grows with the number of URLs or products, not with
the number of rows. Aggregates are order-insensitive (``max``, ``count``,
``max_by`` on a total order), so late and out-of-order arrivals give the same
result as a batch run. Updated keys of every micro-batch replace their rows in
a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import prices as P
from shopflow.operators import extract as X
from shopflow.operators import frontier as FR
from shopflow.profile import DEFAULT_PROFILE, StoreProfile
from shopflow.sources import sinks as SK
from shopflow.sources import sitemaps as S
from shopflow.streaming import versioned as V


def _run_keyed(spark: SparkSession, updates: DataFrame, key: list[str], table_root: str, checkpoint: str) -> DataFrame:
    def apply(micro: DataFrame, epoch_id: int) -> None:
        if micro.isEmpty():
            return
        prev = V.read_before(spark, table_root, epoch_id)
        SK.write_version(V.replace_rows(prev, micro, key), table_root, V.epoch_version(epoch_id))

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return V.read_latest(spark, table_root)


def sitemap_latest(docs: DataFrame, profile: StoreProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per allowed URL: storefront, latest known change date and entry count.

    ``docs`` may be a stream; a document delivered twice (same ``doc_id``)
    counts once.
    """
    unique = docs.dropDuplicates(["doc_id"])
    entries = FR.domain_filter(S.sitemap_url_entries(unique), profile)
    return FR.dedup(entries)


def sitemap_latest_stream(spark: SparkSession, docs_dir: str, schema, table_root: str, checkpoint: str,
                          docs_per_trigger: int = 4) -> DataFrame:
    """Run ``sitemap_latest`` over stored documents arriving as files; return the table."""
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", docs_per_trigger).parquet(docs_dir)
    return _run_keyed(spark, sitemap_latest(docs), ["url"], table_root, checkpoint)


def latest_offers(pages: DataFrame, profile: StoreProfile = DEFAULT_PROFILE, late: str = "10 days") -> DataFrame:
    """Per (category, product_id), the offer of its latest usable page.

    Latest is the greatest ``fetched_at``, ties by greatest ``page_id``. Rows
    are accepted up to ``late`` behind the newest fetch seen.
    """
    usable = X.page_fields(pages.withWatermark("fetched_at", late), profile).where("reason IS NULL")
    offer = F.struct("page_id", "url", "fetched_at", "product_name",
                     P.cast_price("price_origin").alias("price_origin"),
                     P.cast_price("price_present").alias("price_present"))
    agg = usable.groupBy("category", "product_id").agg(
        F.max_by(offer, F.struct("fetched_at", "page_id")).alias("o"))
    return agg.select("category", "product_id", "o.page_id", "o.url", "o.fetched_at", "o.product_name",
                      "o.price_origin", "o.price_present")


def page_latest_stream(spark: SparkSession, pages_dir: str, schema, table_root: str, checkpoint: str,
                       files_per_trigger: int = 4) -> DataFrame:
    """Run ``latest_offers`` over stored pages arriving as files; return the table."""
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(pages_dir)
    return _run_keyed(spark, latest_offers(pages), ["category", "product_id"], table_root, checkpoint)
