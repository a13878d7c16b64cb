"""Jobs over the current-state tables: the common table, the master table and
crawl bookkeeping.

Publishing reads a normalised batch, reduces it to one row per product and
merges it into the common table (keep-old-on-NULL). Replaying every landed
batch applies them in ``(ingest_id, source)`` order as one aggregation rather
than one full-table rewrite per batch, which keeps the cost linear in the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J
from shopflow.functions import times as T
from shopflow.functions.text import fold_diacritics as fold_col
from shopflow.functions.text import DELETED_MARKS, FOLD_FROM, FOLD_TO, slugify
from shopflow.operators import merge as M
from shopflow.operators import normalize as N
from shopflow.plans.common import batch_or_latest, default_as_of, lines
from shopflow.sources import landing
from shopflow.sources.tables import read_table

# The master table's column mapping: each of the first 15 common columns from
# the same-named source column.
MASTER_MAPPING = {c: f"src.{c}" for c in N.COMMON_COLUMNS[:15]}

COMMON_TABLE_COLUMNS = N.COMMON_COLUMNS + ["created_at"]


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_products")


def master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "master_products")


# ------------------------------------------------------------ batch -> common table


def batch_latest(normalized: DataFrame) -> DataFrame:
    """One row per non-blank product of a normalised batch, in common columns.

    The most recent line wins (crawl time, then line text when present).
    """
    order = ["crawled_at", "line"] if "line" in normalized.columns else ["crawled_at"] + [
        c for c in ("url", "product_name", "description") if c in normalized.columns]
    cols = N.COMMON_COLUMNS + [c for c in order if c not in N.COMMON_COLUMNS]
    rows = M.non_blank_key(normalized).select(*cols)
    return M.latest_per_key(rows, "product_id", order).select(*N.COMMON_COLUMNS)


def merge_batch_into_common(
    target: DataFrame, normalized: DataFrame, as_of: _dt.datetime | str, strategy: str = "auto",
    insert_created_at: bool = True,
) -> DataFrame:
    """The common table after applying one normalised batch (not written)."""
    src = batch_latest(normalized).withColumn("updated_at", F.lit(T.as_of_text(as_of)))
    created = F.lit(T.as_of_text(as_of)) if insert_created_at else None
    return M.upsert_coalesce(target, src, "product_id", {"created_at": created}, strategy=strategy)


def _batch_rows(spark: SparkSession, root: str, source: str | None, ingest_id: str | None, as_of):
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, source, ingest_id)
    as_of = as_of or default_as_of(all_lines)
    rows = N.normalized_lines(landing.batch_lines(all_lines, s, i), as_of, source_tag=s, keep_line=True)
    return rows, as_of


def upsert_coalesce(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None,
                    as_of=None, strategy: str = "auto") -> DataFrame:
    """Common table after merging the most recent batch; new keys get NULL created_at."""
    rows, as_of = _batch_rows(spark, root, source, ingest_id, as_of)
    return merge_batch_into_common(catalog(spark, root), rows, as_of, strategy, insert_created_at=False)


def upsert_insert_only_columns(spark: SparkSession, root: str, source: str | None = None,
                               ingest_id: str | None = None, as_of=None) -> DataFrame:
    """created_at of every product after publishing the most recent batch."""
    rows, as_of = _batch_rows(spark, root, source, ingest_id, as_of)
    return merge_batch_into_common(catalog(spark, root), rows, as_of).select("product_id", "created_at")


def align_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """The most recent batch's common columns padded to the common table's schema."""
    rows, _ = _batch_rows(spark, root, None, None, None)
    return M.align_to_schema(N.project_common(rows), catalog(spark, root).schema)


def batch_change_kinds(spark: SparkSession, root: str, source: str | None = None,
                       ingest_id: str | None = None) -> DataFrame:
    """new / changed / unchanged for each product of a batch against the common table."""
    rows, _ = _batch_rows(spark, root, source, ingest_id, None)
    src = batch_latest(rows).select("product_id", "product_name", "price_origin", "price_present", "description")
    tgt = catalog(spark, root).select(
        "product_id", *[F.col(c).alias("t_" + c) for c in ("product_name", "price_origin", "price_present", "description")],
        F.lit(True).alias("_in_target"))
    j = src.join(tgt, "product_id", "left")
    differs = None
    for c in ("product_name", "price_origin", "price_present", "description"):
        d = F.col(c).isNotNull() & (F.col("t_" + c).isNull() | (F.col(c) != F.col("t_" + c)))
        differs = d if differs is None else (differs | d)
    kind = (F.when(F.col("_in_target").isNull(), F.lit("new"))
            .when(differs, F.lit("changed")).otherwise(F.lit("unchanged")))
    return j.select("product_id", kind.alias("kind"))


def replay_common(target: DataFrame, all_lines: DataFrame, as_of, columns: list[str] | None = None) -> DataFrame:
    """The common table after applying every batch of ``all_lines`` in order.

    Batches apply in ascending ``(ingest_id, source)``. Each batch is first
    reduced to its latest row per product (the rows a sequential publish would
    merge), then all batches merge in one ``apply_batches`` aggregation. The
    merge works column by column, so ``columns`` may restrict the replay to the
    columns a report needs (with ``product_id``) without changing their values.
    """
    keep = N.COMMON_COLUMNS if columns is None else ["product_id"] + [c for c in columns if c != "product_id"]
    rows = M.non_blank_key(N.normalized_lines(all_lines, as_of, keep_line=True))
    per_batch = M.latest_per_key(
        rows.select(*dict.fromkeys(keep + ["source", "ingest_id", "crawled_at", "line"])),
        ["source", "ingest_id", "product_id"], ["crawled_at", "line"])
    seq = per_batch.select(*keep, F.struct("ingest_id", "source").alias("__order"))
    table = target if columns is None else target.select(*keep, *[c for c in ("created_at",) if c in target.columns])
    return M.apply_batches(table, seq, "product_id", "__order", {"created_at": F.lit(T.as_of_text(as_of))})


def replay_batches_common(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Common table rebuilt by applying every landed batch, oldest first."""
    all_lines = lines(spark, root)
    as_of = as_of or default_as_of(all_lines)
    return replay_common(catalog(spark, root), all_lines, as_of).select(*COMMON_TABLE_COLUMNS)


def sale_summary_by_category(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Products, products on sale and their total discount per category, after replay."""
    all_lines = lines(spark, root)
    as_of = as_of or default_as_of(all_lines)
    table = replay_common(catalog(spark, root), all_lines, as_of, ["category", "discount", "is_sale_off"])
    on_sale = F.col("is_sale_off") == F.lit(True)
    return table.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(on_sale).alias("on_sale"),
        F.coalesce(F.sum(F.when(on_sale, F.col("discount"))), F.lit(0.0)).alias("total_discount"),
    )


# ------------------------------------------------------------ common-table reports


def stale_products(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Products of the common table not crawled in the last ``days`` days."""
    all_lines = lines(spark, root)
    as_of = T.as_utc(as_of or default_as_of(all_lines))
    cutoff = (as_of - _dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
    v = F.col("_v")
    landed = landing.with_parsed(all_lines).select(
        J.text(v, "$.product_id").alias("product_id"), J.text(v, "$.crawled_at").alias("crawled_at"))
    seen = landed.where("product_id IS NOT NULL").groupBy("product_id").agg(F.max("crawled_at").alias("landed_at"))
    cat = catalog(spark, root).select("product_id", "category", "crawled_at")
    j = cat.join(seen, "product_id", "left")
    last = F.greatest(F.col("crawled_at"), F.col("landed_at"))
    return j.select("product_id", "category", last.alias("last_seen")).where(F.col("last_seen") < F.lit(cutoff))


def stale_products_by_source(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Per storefront of the common table: products, products not crawled in the
    last ``days`` days (as ``stale_products`` decides), and the oldest last-seen
    time among them, for planning re-crawls."""
    all_lines = lines(spark, root)
    as_of = T.as_utc(as_of or default_as_of(all_lines))
    cutoff = (as_of - _dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
    v = F.col("_v")
    landed = landing.with_parsed(all_lines).select(
        J.text(v, "$.product_id").alias("product_id"), J.text(v, "$.crawled_at").alias("crawled_at"))
    seen = landed.where("product_id IS NOT NULL").groupBy("product_id").agg(F.max("crawled_at").alias("landed_at"))
    cat = catalog(spark, root).select("product_id", "source", "crawled_at").join(seen, "product_id", "left")
    last = F.greatest(F.col("crawled_at"), F.col("landed_at"))
    stale = last < F.lit(cutoff)
    return cat.groupBy("source").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(stale).alias("stale"),
        F.min(F.when(stale, last)).alias("oldest_last_seen"),
    )


def top_discounts_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` deepest discounts per category.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a large category sends at most ``k`` rows per task.
    """
    df = catalog(spark, root).where(
        F.col("category").isNotNull() & (F.col("price_origin") > 0) & F.col("price_present").isNotNull())
    pct = (F.col("price_origin") - F.col("price_present")) / F.col("price_origin") * 100.0
    df = df.select("category", "product_id", pct.alias("pct"))
    w = Window.partitionBy("category").orderBy(F.col("pct").desc(), F.col("product_id").asc())
    return df.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int"), "product_id", "pct")


def approx_price_quantiles_by_category(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Approximate median and 90th percentile of selling prices per category."""
    df = catalog(spark, root).where(F.col("category").isNotNull() & F.col("price_present").isNotNull())
    agg = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_present", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def fold_diacritics(spark: SparkSession, root: str) -> DataFrame:
    """Every product name lower-cased and folded to ASCII letters."""
    return catalog(spark, root).select("product_id", "product_name", fold_col("product_name").alias("folded"))


def slugify_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every product name as an underscore slug."""
    return catalog(spark, root).select("product_id", "product_name", slugify("product_name").alias("slug"))


def same_name_products(spark: SparkSession, root: str) -> DataFrame:
    """Products sharing one name slug (case, accents and punctuation ignored)."""
    named = catalog(spark, root).select("product_id", slugify("product_name").alias("name_slug")).where(
        F.col("name_slug").isNotNull() & (F.col("name_slug") != ""))
    sizes = named.groupBy("name_slug").agg(F.count_distinct("product_id").alias("group_size")).where("group_size > 1")
    return named.join(sizes, "name_slug").select("product_id", "name_slug", "group_size")


# ------------------------------------------------------------ master table


def project_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The common table mapped onto the master columns."""
    return M.project_mapping(catalog(spark, root), MASTER_MAPPING)


def upsert_mapped(spark: SparkSession, root: str) -> DataFrame:
    """The master table after a mapped upsert of the common table."""
    return M.upsert_mapped(master(spark, root), catalog(spark, root), MASTER_MAPPING, "product_id")


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """The master table's columns after adding the common table's new ones."""
    evolved = M.evolve_schema(master(spark, root), catalog(spark, root))
    rows = [(p, n, t) for p, n, t, _ in M.schema_rows(evolved.schema)]
    return spark.createDataFrame(rows, "pos int, name string, data_type string")


def surrogate_id_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every master row with an id: kept when present, name-based when missing."""
    return M.surrogate_id_backfill(master(spark, root)).select("product_id", "uuid")


def master_after_publish(common: DataFrame, target: DataFrame, as_of, mapping: dict[str, str] | None = None,
                         key: str = "product_id", source_key: str | None = None) -> DataFrame:
    """The master table after publishing a product table through a mapping (not written).

    ``key`` and ``source_key`` name the product id on either side.
    """
    source = common.withColumn("updated_at", F.lit(T.as_of_text(as_of)))
    evolved = M.evolve_schema(target, source)
    merged = M.upsert_mapped(evolved, source, mapping or MASTER_MAPPING, key, source_key)
    return M.surrogate_id_backfill(merged, parts=("source", key))


#: The stored parts of another retailer as master columns.
PARTS_MAPPING = {
    "product_id": "cast(p_partkey as string)",
    "product_name": "p_name",
    "category": "p_type",
    "brand": "CASE WHEN p_brand IS NOT NULL THEN array(p_brand) END",
    "price": "cast(p_retailprice as double)",
    "source": "'parts'",
    "updated_at": "updated_at",
}


# ------------------------------------------------------------ crawl runs


def ingest_batch_id(spark: SparkSession, root: str) -> DataFrame:
    """Each crawl run's batch id from its start date, and whether it matches."""
    runs = read_table(spark, root, "crawl_runs")
    bid = T.batch_id_of("started_at")
    return runs.select("run_id", bid.alias("ingest_id_from_start"),
                       F.coalesce(bid == F.col("ingest_id"), F.lit(False)).alias("matches"))


def watermark_advance(spark: SparkSession, root: str) -> DataFrame:
    """Each storefront's next incremental bound from its finished, published runs."""
    runs = read_table(spark, root, "crawl_runs")
    marks = read_table(spark, root, "watermarks").select("source", F.col("last_mod").alias("stored"))
    counting = (F.col("close_reason") == "finished") & F.col("published_at").isNotNull()
    latest = runs.groupBy("source").agg(F.max(F.when(counting, T.utc_date("started_at"))).alias("ran"))
    j = marks.join(latest, "source", "full_outer")
    return j.select("source", F.greatest("stored", "ran").alias("last_mod"))


# ------------------------------------------------------------ reference SQL (DuckDB)
# Each statement reads the stored tables as views named after them and states
# what the query of the same name returns; tests compare the two.

_FOLD_SQL = "translate(lower({x}), '" + FOLD_FROM + DELETED_MARKS + "', '" + FOLD_TO + "')"
_SLUG_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(" + _FOLD_SQL
    + ", '(?s)\\(.*?\\)|[&,\\-. ]', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g')"
)

FOLD_DIACRITICS_SQL = f"""
SELECT product_id, product_name, {_FOLD_SQL.format(x="product_name")} AS folded FROM catalog_products
"""

SLUGIFY_LABELS_SQL = f"""
SELECT product_id, product_name, {_SLUG_SQL.format(x="product_name")} AS slug FROM catalog_products
"""

SAME_NAME_PRODUCTS_SQL = f"""
WITH s AS (SELECT product_id, {_SLUG_SQL.format(x="product_name")} AS name_slug FROM catalog_products),
g AS (SELECT name_slug, count(DISTINCT product_id) AS group_size FROM s
      WHERE name_slug IS NOT NULL AND name_slug <> '' GROUP BY name_slug HAVING count(DISTINCT product_id) > 1)
SELECT s.product_id, s.name_slug, g.group_size FROM s JOIN g USING (name_slug)
"""

TOP_DISCOUNTS_PER_CATEGORY_SQL = """
WITH d AS (SELECT category, product_id, (price_origin - price_present) / price_origin * 100 AS pct
           FROM catalog_products
           WHERE category IS NOT NULL AND price_origin > 0 AND price_present IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY pct DESC, product_id ASC) AS rank FROM d)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, pct FROM r WHERE rank <= 10
"""

PROJECT_MAPPING_SQL = """
SELECT product_id, product_name, category, url, brand, description, price, price_origin, price_present,
       crawled_at, updated_at, discount_percent, discount, is_sale_off, source
FROM catalog_products
"""

UPSERT_MAPPED_SQL = """
SELECT coalesce(s.product_id, t.product_id) AS product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE t.product_name END AS product_name,
       CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE t.category END AS category,
       CASE WHEN s.product_id IS NOT NULL THEN s.url ELSE t.url END AS url,
       CASE WHEN s.product_id IS NOT NULL THEN s.brand ELSE t.brand END AS brand,
       CASE WHEN s.product_id IS NOT NULL THEN s.description ELSE t.description END AS description,
       CASE WHEN s.product_id IS NOT NULL THEN s.price ELSE t.price END AS price,
       CASE WHEN s.product_id IS NOT NULL THEN s.price_origin ELSE t.price_origin END AS price_origin,
       CASE WHEN s.product_id IS NOT NULL THEN s.price_present ELSE t.price_present END AS price_present,
       CASE WHEN s.product_id IS NOT NULL THEN s.crawled_at ELSE t.crawled_at END AS crawled_at,
       CASE WHEN s.product_id IS NOT NULL THEN s.updated_at ELSE t.updated_at END AS updated_at,
       CASE WHEN s.product_id IS NOT NULL THEN s.discount_percent ELSE t.discount_percent END AS discount_percent,
       CASE WHEN s.product_id IS NOT NULL THEN s.discount ELSE t.discount END AS discount,
       CASE WHEN s.product_id IS NOT NULL THEN s.is_sale_off ELSE t.is_sale_off END AS is_sale_off,
       CASE WHEN s.product_id IS NOT NULL THEN s.source ELSE t.source END AS source,
       t.uuid AS uuid
FROM master_products t FULL OUTER JOIN catalog_products s ON t.product_id = s.product_id
"""

INGEST_BATCH_ID_SQL = """
SELECT run_id, strftime(timezone('UTC', started_at), '%Y%m%d') AS ingest_id_from_start,
       coalesce(strftime(timezone('UTC', started_at), '%Y%m%d') = ingest_id, false) AS matches
FROM crawl_runs
"""

WATERMARK_ADVANCE_SQL = """
WITH ran AS (SELECT source, max(CASE WHEN close_reason = 'finished' AND published_at IS NOT NULL
                                     THEN CAST(timezone('UTC', started_at) AS DATE) END) AS ran
             FROM crawl_runs GROUP BY source)
SELECT coalesce(w.source, r.source) AS source,
       CASE WHEN w.last_mod IS NULL THEN r.ran WHEN r.ran IS NULL THEN w.last_mod
            ELSE greatest(w.last_mod, r.ran) END AS last_mod
FROM watermarks w FULL OUTER JOIN ran r ON w.source = r.source
"""

_AS_OF_SQL = "(strptime((SELECT max(ingest_id) FROM landing_records), '%Y%m%d') + INTERVAL 1 DAY)"

STALE_PRODUCTS_SQL = f"""
WITH seen AS (SELECT json_extract_string(line, '$.product_id') AS product_id,
                     max(json_extract_string(line, '$.crawled_at')) AS landed_at
              FROM landing_records WHERE json_valid(line) AND json_type(line) = 'OBJECT'
              GROUP BY 1),
j AS (SELECT c.product_id, c.category,
             CASE WHEN s.landed_at IS NULL OR c.crawled_at >= s.landed_at THEN c.crawled_at
                  ELSE s.landed_at END AS last_seen
      FROM catalog_products c LEFT JOIN seen s USING (product_id))
SELECT product_id, category, last_seen FROM j
WHERE last_seen < strftime({_AS_OF_SQL} - INTERVAL 30 DAY, '%Y-%m-%d %H:%M:%S')
"""

# Replay of every landed batch onto the common table, reduced to the columns
# the sale summary needs: per batch the latest line of each product, then per
# column the value of the latest batch where it is not NULL.
SALE_SUMMARY_BY_CATEGORY_SQL = """
WITH lines AS (
    SELECT source, ingest_id, line FROM landing_records
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
parsed AS (
    SELECT source, ingest_id, line,
           json_extract_string(line, '$.product_id') AS product_id,
           json_extract_string(line, '$.crawled_at') AS crawled_at,
           json_extract_string(line, '$.category') AS category,
           CASE WHEN regexp_full_match(trim(json_extract_string(line, '$.price_origin')), '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(json_extract_string(line, '$.price_origin')) AS DOUBLE) END AS o,
           CASE WHEN regexp_full_match(trim(json_extract_string(line, '$.price_present')), '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(json_extract_string(line, '$.price_present')) AS DOUBLE) END AS p
    FROM lines
),
per_batch AS (
    SELECT product_id, category, o - p AS discount, (o - p) > 0 AS is_sale_off, ingest_id || '|' || source AS ord,
           row_number() OVER (PARTITION BY source, ingest_id, product_id
                              ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
    FROM parsed WHERE product_id IS NOT NULL AND trim(product_id) <> ''
),
rows AS (
    SELECT product_id, category, discount, is_sale_off, '' AS ord FROM catalog_products
    UNION ALL
    SELECT product_id, category, discount, is_sale_off, ord FROM per_batch WHERE rn = 1
),
final AS (
    SELECT product_id,
           arg_max(category, ord) FILTER (WHERE category IS NOT NULL) AS category,
           arg_max(discount, ord) FILTER (WHERE discount IS NOT NULL) AS discount,
           arg_max(is_sale_off, ord) FILTER (WHERE is_sale_off IS NOT NULL) AS is_sale_off
    FROM rows GROUP BY product_id
)
SELECT category, count(*) AS products, count(*) FILTER (WHERE is_sale_off) AS on_sale,
       coalesce(sum(discount) FILTER (WHERE is_sale_off), 0.0) AS total_discount
FROM final GROUP BY category
"""

# The most recent batch reduced to its latest line per product.
_BATCH_LATEST_SQL = """
lines AS (SELECT source, ingest_id, line FROM landing_records
          WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
latest_batch AS (SELECT ingest_id, source FROM landing_records ORDER BY ingest_id DESC, source DESC LIMIT 1),
k AS (SELECT json_extract_string(line, '$.product_id') AS product_id,
             json_extract_string(line, '$.crawled_at') AS crawled_at,
             json_extract_string(line, '$.product_name') AS product_name,
             json_extract_string(line, '$.description') AS description,
             CASE WHEN regexp_full_match(trim(json_extract_string(line, '$.price_origin')), '[+-]?[0-9]+([.][0-9]+)?')
                  THEN CAST(trim(json_extract_string(line, '$.price_origin')) AS DOUBLE) END AS price_origin,
             CASE WHEN regexp_full_match(trim(json_extract_string(line, '$.price_present')), '[+-]?[0-9]+([.][0-9]+)?')
                  THEN CAST(trim(json_extract_string(line, '$.price_present')) AS DOUBLE) END AS price_present,
             line
      FROM lines JOIN latest_batch USING (source, ingest_id)),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                                  ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
                     FROM k WHERE product_id IS NOT NULL AND trim(product_id) <> '') WHERE rn = 1)"""

BATCH_CHANGE_KINDS_SQL = f"""
WITH {_BATCH_LATEST_SQL}
SELECT b.product_id,
       CASE WHEN c.product_id IS NULL THEN 'new'
            WHEN (b.product_name IS NOT NULL AND (c.product_name IS NULL OR b.product_name <> c.product_name))
              OR (b.price_origin IS NOT NULL AND (c.price_origin IS NULL OR b.price_origin <> c.price_origin))
              OR (b.price_present IS NOT NULL AND (c.price_present IS NULL OR b.price_present <> c.price_present))
              OR (b.description IS NOT NULL AND (c.description IS NULL OR b.description <> c.description))
            THEN 'changed' ELSE 'unchanged' END AS kind
FROM b LEFT JOIN catalog_products c ON c.product_id = b.product_id
"""

UPSERT_INSERT_ONLY_COLUMNS_SQL = f"""
WITH {_BATCH_LATEST_SQL}
SELECT product_id, created_at FROM catalog_products
UNION ALL
SELECT b.product_id, strftime({_AS_OF_SQL}, '%Y-%m-%d %H:%M:%S') AS created_at
FROM b WHERE b.product_id NOT IN (SELECT product_id FROM catalog_products)
"""

STALE_PRODUCTS_BY_SOURCE_SQL = f"""
WITH seen AS (SELECT json_extract_string(line, '$.product_id') AS product_id,
                     max(json_extract_string(line, '$.crawled_at')) AS landed_at
              FROM landing_records WHERE json_valid(line) AND json_type(line) = 'OBJECT'
              GROUP BY 1),
j AS (SELECT c.source,
             CASE WHEN s.landed_at IS NULL OR c.crawled_at >= s.landed_at THEN c.crawled_at
                  ELSE s.landed_at END AS last_seen
      FROM catalog_products c LEFT JOIN seen s USING (product_id)),
f AS (SELECT source, last_seen,
             last_seen < strftime({_AS_OF_SQL} - INTERVAL 30 DAY, '%Y-%m-%d %H:%M:%S') AS stale FROM j)
SELECT source, count(*) AS products, count(*) FILTER (WHERE stale) AS stale,
       min(last_seen) FILTER (WHERE stale) AS oldest_last_seen
FROM f GROUP BY source
"""


_NUM_SQL = ("CASE WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string({j}, '$') AS DOUBLE) "
            "WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match(trim({s}), '[+-]?[0-9]+([.][0-9]+)?') "
            "THEN CAST(trim({s}) AS DOUBLE) END")
_CAST_PRICE_SQL = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim({x}) AS DOUBLE) END"
_LATEST_BATCH_JOIN_SQL = ("JOIN (SELECT ingest_id, source FROM landing_records ORDER BY ingest_id DESC, source DESC LIMIT 1) "
                          "USING (source, ingest_id)")
_AS_OF_TEXT_SQL = f"strftime({_AS_OF_SQL}, '%Y-%m-%d %H:%M:%S')"


def _str_list_sql(j: str) -> str:
    return (f"CASE json_type({j}) WHEN 'ARRAY' THEN CAST({j} AS VARCHAR[]) "
            f"WHEN 'VARCHAR' THEN [json_extract_string({j}, '$')] END")


def _normalized_lines_sql(latest_batch_only: bool) -> str:
    """CTEs ending in ``p``: every distinct JSON-object line normalised, and
    ``all_lines``: every such line, repeats kept."""
    batch_filter = _LATEST_BATCH_JOIN_SQL if latest_batch_only else ""

    def field(path: str) -> str:
        return (f"CASE WHEN par AND json_type(rv, '{path}') = 'ARRAY' "
                f"THEN json_extract(rv, '{path}[' || i || ']') ELSE json_extract(rv, '{path}') END")

    rating = _NUM_SQL.format(j="{j}", s="replace(json_extract_string({j}, '$'), ',', '.')")
    return f"""
all_lines AS (
    SELECT source, ingest_id, line FROM landing_records {batch_filter}
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
lines AS (SELECT DISTINCT source, ingest_id, line FROM all_lines),
r AS (SELECT source, ingest_id, line, json_type(line, '$.review') AS t,
             coalesce(json_type(line, '$.review.author.name') = 'ARRAY', false) AS par,
             CASE WHEN json_type(line, '$.review') = 'ARRAY' THEN json_array_length(line, '$.review')
                  WHEN json_type(line, '$.review') = 'OBJECT' AND json_type(line, '$.review.author.name') = 'ARRAY'
                  THEN json_array_length(line, '$.review.author.name')
                  WHEN json_type(line, '$.review') = 'OBJECT' THEN 1 ELSE 0 END AS n
      FROM lines),
idx AS (SELECT source, ingest_id, line, t, par, unnest(range(CAST(n AS BIGINT))) AS i FROM r WHERE n > 0),
rev AS (SELECT source, ingest_id, line, i, par,
               CASE WHEN t = 'ARRAY' THEN json_extract(line, '$.review[' || i || ']')
                    ELSE json_extract(line, '$.review') END AS rv FROM idx),
vals AS (SELECT source, ingest_id, line, i,
                json_extract_string({field('$.author.name')}, '$') AS a,
                json_extract_string({field('$.datePublished')}, '$') AS d,
                json_extract_string({field('$.description')}, '$') AS ds,
                json_extract_string({field('$.reviewBody')}, '$') AS b,
                CAST(trunc({rating.format(j=field('$.reviewRating.bestRating'))}) AS INTEGER) AS best,
                CAST({rating.format(j=field('$.reviewRating.ratingValue'))} AS FLOAT) AS rating,
                {_str_list_sql(field('$.image'))} AS img
         FROM rev),
reviews AS (SELECT source, ingest_id, line,
                   list(struct_pack(review_author_name := coalesce(a, ''), review_date := coalesce(d, ''),
                                    review_description := coalesce(ds, ''), review_body := coalesce(b, ''),
                                    review_best_rating := best, review_rating_value := rating,
                                    review_image := img) ORDER BY i) AS reviews,
                   list(a ORDER BY i) AS review_author_name, list(d ORDER BY i) AS review_date,
                   list(ds ORDER BY i) AS review_description, list(b ORDER BY i) AS review_body,
                   list(best ORDER BY i) AS review_best_rating, list(rating ORDER BY i) AS review_rating_value,
                   list(img ORDER BY i) AS review_image, CAST(count(*) AS INTEGER) AS reviews_count
            FROM vals GROUP BY source, ingest_id, line),
p0 AS (SELECT l.source, l.ingest_id, l.line,
             json_extract_string(l.line, '$.product_id') AS product_id,
             json_extract_string(l.line, '$.product_name') AS product_name,
             json_extract_string(l.line, '$.category') AS category,
             json_extract_string(l.line, '$.url') AS url,
             {_str_list_sql("json_extract(l.line, '$.brand')")} AS raw_brand,
             json_extract_string(l.line, '$.description') AS description,
             {_NUM_SQL.format(j="json_extract(l.line, '$.price')", s="json_extract_string(l.line, '$.price')")} AS price,
             {_CAST_PRICE_SQL.format(x="json_extract_string(l.line, '$.price_origin')")} AS price_origin,
             {_CAST_PRICE_SQL.format(x="json_extract_string(l.line, '$.price_present')")} AS price_present,
             json_extract_string(l.line, '$.crawled_at') AS crawled_at,
             json_extract_string(l.line, '$.updated_at') AS sitemap_date,
             coalesce(rv.review_author_name, []) AS review_author_name, coalesce(rv.review_date, []) AS review_date,
             coalesce(rv.review_description, []) AS review_description, coalesce(rv.review_body, []) AS review_body,
             coalesce(rv.review_best_rating, []) AS review_best_rating,
             coalesce(rv.review_rating_value, []) AS review_rating_value,
             coalesce(rv.review_image, []) AS review_image, coalesce(rv.reviews_count, 0) AS reviews_count,
             coalesce(rv.reviews, []) AS reviews
      FROM lines l LEFT JOIN reviews rv USING (source, ingest_id, line)),
p AS (SELECT *, list_transform(raw_brand, lambda x: upper(x)) AS brand,
             price_origin - price_present AS discount,
             CASE WHEN price_origin <> 0
                  THEN format('{{:,.2f}}', (price_origin - price_present) / price_origin * 100) END AS discount_percent,
             (price_origin - price_present) > 0 AS is_sale_off,
             {_AS_OF_TEXT_SQL} AS updated_at
      FROM p0)"""


def _common_merge_sql(latest_batch_only: bool, new_created_at: str) -> str:
    """Reference SQL of the common table after merging landed batches.

    Every line is normalised (``_normalized_lines_sql``), reduced to its latest
    line per batch and product, and merged column by column: the value of the
    latest batch where it is not NULL, else the table's. ``new_created_at`` is
    the created_at of inserted keys.
    """
    return f"""
WITH {_normalized_lines_sql(latest_batch_only)},
per_batch AS (
    SELECT *, ingest_id || '|' || source AS ord,
           row_number() OVER (PARTITION BY source, ingest_id, product_id
                              ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
    FROM p WHERE product_id IS NOT NULL AND trim(product_id) <> ''
),
rows AS (
    SELECT {", ".join(N.COMMON_COLUMNS)}, '' AS ord, true AS in_target, created_at FROM catalog_products
    UNION ALL
    SELECT {", ".join(N.COMMON_COLUMNS)}, ord, false AS in_target, NULL AS created_at FROM per_batch WHERE rn = 1
)
SELECT product_id,
       {", ".join(f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in N.COMMON_COLUMNS[1:])},
       CASE WHEN bool_or(in_target) THEN arg_max(created_at, in_target) ELSE {new_created_at} END AS created_at
FROM rows GROUP BY product_id
"""


_PER_LINE_SQL = "FROM all_lines a JOIN p USING (source, ingest_id, line)"

PROJECT_COMMON_SQL = f"""
WITH {_normalized_lines_sql(True)}
SELECT {", ".join("p." + c for c in N.COMMON_COLUMNS)} {_PER_LINE_SQL}
"""

ALIGN_TO_SCHEMA_SQL = f"""
WITH {_normalized_lines_sql(True)}
SELECT {", ".join("p." + c for c in N.COMMON_COLUMNS)}, CAST(NULL AS VARCHAR) AS created_at {_PER_LINE_SQL}
"""

BRAND_UPPERCASE_SQL = f"""
WITH {_normalized_lines_sql(False)}
SELECT source, ingest_id, p.product_id, p.raw_brand AS brand, p.brand AS brand_upper {_PER_LINE_SQL}
"""

REVIEW_COLUMNS_SQL = f"""
WITH {_normalized_lines_sql(False)}
SELECT source, ingest_id, p.product_id, p.review_author_name, p.review_date, p.review_description, p.review_body,
       p.review_best_rating, p.review_rating_value, p.review_image {_PER_LINE_SQL}
"""

ZIP_REVIEWS_SQL = f"""
WITH {_normalized_lines_sql(False)}
SELECT source, ingest_id, p.product_id, p.reviews {_PER_LINE_SQL}
"""

LINEAGE_STAMPS_SQL = f"""
WITH {_normalized_lines_sql(True)}
SELECT p.product_id, p.crawled_at, source, p.updated_at,
       CASE WHEN regexp_full_match(p.sitemap_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(p.sitemap_date, '%Y-%m-%d')::DATE END AS lastmod
{_PER_LINE_SQL}
"""


REPLAY_BATCHES_COMMON_SQL = _common_merge_sql(False, f"strftime({_AS_OF_SQL}, '%Y-%m-%d %H:%M:%S')")
PUBLISH_COMMON_SQL = _common_merge_sql(True, f"strftime({_AS_OF_SQL}, '%Y-%m-%d %H:%M:%S')")
UPSERT_COALESCE_SQL = _common_merge_sql(True, "NULL")


def _name_uuid_sql(source: str, product_id: str) -> str:
    """RFC 4122 version-5 UUID of ``source`` U+001F ``product_id`` (lower-case)."""
    d = f"sha1(unhex('{M.PRODUCT_ID_NAMESPACE.hex}') || encode(coalesce({source}, '') || chr(31) || coalesce({product_id}, '')))"
    return (f"(SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-' || "
            f"lower(printf('%x', (CAST(('0x' || substr(d, 17, 1)) AS INTEGER) & 3) | 8)) || substr(d, 18, 3) || '-' || "
            f"substr(d, 21, 12) FROM (SELECT {d} AS d))")


SURROGATE_ID_BACKFILL_SQL = f"""
SELECT product_id, coalesce(uuid, {_name_uuid_sql("source", "product_id")}) AS uuid FROM master_products
"""

_MASTER_UNMAPPED_SQL = {
    "review_author_name": "VARCHAR[]", "review_date": "VARCHAR[]", "review_description": "VARCHAR[]",
    "review_body": "VARCHAR[]", "review_best_rating": "INTEGER[]", "review_rating_value": "FLOAT[]",
    "review_image": "VARCHAR[][]", "reviews_count": "INTEGER", "created_at": "VARCHAR",
}

PUBLISH_MASTER_SQL = f"""
WITH j AS (
    SELECT coalesce(c.product_id, m.product_id) AS product_id,
           {", ".join(
               f"CASE WHEN c.product_id IS NOT NULL THEN {'%s' % (_AS_OF_TEXT_SQL if col == 'updated_at' else 'c.' + col)} "
               f"ELSE m.{col} END AS {col}" for col in N.COMMON_COLUMNS[1:15])},
           m.uuid AS old_uuid
    FROM master_products m FULL OUTER JOIN catalog_products c ON m.product_id = c.product_id
)
SELECT {", ".join(N.COMMON_COLUMNS[:15])},
       coalesce(old_uuid, {_name_uuid_sql("source", "product_id")}) AS uuid,
       {", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in _MASTER_UNMAPPED_SQL.items())}
FROM j
"""

#: The master table after the parts were onboarded at the start of 2027.
ONBOARD_RETAILER_MASTER_SQL = f"""
WITH parts AS (
    SELECT p_partkey::VARCHAR AS product_id, p_name AS product_name, p_type AS category,
           CASE WHEN p_brand IS NOT NULL THEN [p_brand] END AS brand, p_retailprice AS price, 'parts' AS source,
           '2027-01-01 00:00:00' AS updated_at
    FROM part WHERE p_partkey IS NOT NULL),
j AS (
    SELECT coalesce(p.product_id, m.product_id) AS product_id,
           {", ".join(f"CASE WHEN p.product_id IS NOT NULL THEN p.{c} ELSE m.{c} END AS {c}"
                      if c in PARTS_MAPPING else f"m.{c}" for c in N.COMMON_COLUMNS[1:15])}, m.uuid AS old_uuid
    FROM master_products m FULL OUTER JOIN parts p ON m.product_id = p.product_id)
SELECT {", ".join(N.COMMON_COLUMNS[:15])}, coalesce(old_uuid, {_name_uuid_sql("source", "product_id")}) AS uuid,
       NULL::BIGINT AS p_partkey, NULL AS p_name, NULL AS p_brand, NULL AS p_type, NULL::INT AS p_size, NULL::DOUBLE AS p_retailprice
FROM j
"""
