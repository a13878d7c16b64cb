"""Jobs over stored sitemaps and product pages.

``root`` holds the stored tables. Page jobs read only the columns they need
(the HTML only where it is parsed); the specification parse runs after every
cheaper filter, and for per-product reports only on the one page kept per
product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import times as T
from shopflow.operators import extract as X
from shopflow.operators import frontier as FR
from shopflow.operators import merge as M
from shopflow.operators.boundary import evaluate_once
from shopflow.profile import DEFAULT_PROFILE, StoreProfile
from shopflow.sources import sitemaps as S
from shopflow.sources.tables import read_table


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_pages")


def docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sitemap_docs")


# ------------------------------------------------------------ sitemaps and frontier


def sitemap_index_expand(spark: SparkSession, root: str) -> DataFrame:
    """Every child sitemap listed by the stored sitemap indexes."""
    return S.sitemap_index_expand(docs(spark, root))


def sitemap_url_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every (loc, lastmod) entry of the stored URL sets."""
    return S.sitemap_url_entries(docs(spark, root))


def frontier_domain_filter(spark: SparkSession, root: str, profile: StoreProfile = DEFAULT_PROFILE) -> DataFrame:
    """URL-set entries on an allowed storefront domain, tagged with their storefront."""
    return FR.domain_filter(S.sitemap_url_entries(docs(spark, root)), profile)


def frontier(spark: SparkSession, root: str, profile: StoreProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per frontier URL: storefront, latest known change date, entries."""
    return FR.dedup(frontier_domain_filter(spark, root, profile))


def frontier_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Repeated sitemap entries merged into one frontier URL each."""
    return frontier(spark, root)


def frontier_incremental(spark: SparkSession, root: str, mode: str = "daily", lookback_days: int = 0) -> DataFrame:
    """Frontier URLs changed after their storefront's stored watermark."""
    return FR.incremental(frontier(spark, root), read_table(spark, root, "watermarks"), mode, lookback_days)


def frontier_page_join(spark: SparkSession, root: str) -> DataFrame:
    """Each frontier URL with its latest stored page."""
    return FR.page_join(frontier(spark, root), pages(spark, root).select("url", "page_id", "fetched_at", "status"))


def frontier_missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Frontier URLs with no stored page at all."""
    return FR.missing_pages(frontier(spark, root), pages(spark, root))


def watermark_skipped_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changed URLs a strict watermark test misses (change date = watermark date)."""
    return FR.skipped_changes(frontier(spark, root), read_table(spark, root, "watermarks"))


def crawl_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each URL's sitemap change date to its first fetch."""
    return FR.crawl_lag(frontier(spark, root), pages(spark, root).select("url", "fetched_at"))


def delisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Common-table products whose URL no longer appears in any stored sitemap."""
    listed = frontier(spark, root).select(FR.comparable_url(F.col("url")).alias("_u"))
    cat = read_table(spark, root, "catalog_products").select(
        "product_id", "category", "url", FR.comparable_url(F.col("url")).alias("_u"))
    return cat.join(listed, "_u", "left_anti").select("product_id", "category", "url")


# ------------------------------------------------------------ page extraction


def url_product_key(spark: SparkSession, root: str) -> DataFrame:
    """Category and product id of each stored page from its URL path."""
    cat, pid = X.url_product_key("url")
    return pages(spark, root).select("page_id", "url", cat.alias("category"), pid.alias("product_id"))


def html_price_attrs(spark: SparkSession, root: str) -> DataFrame:
    """List and selling price texts of each stored page with a body."""
    o, p = X.html_price_attrs("html")
    return pages(spark, root).where("html IS NOT NULL").select("page_id", o.alias("price_origin"), p.alias("price_present"))


def jsonld_product(spark: SparkSession, root: str) -> DataFrame:
    """Product fields of each stored page whose JSON-LD is a JSON object."""
    from shopflow.functions import jsonvals as J
    ld = J.parse_object(X.jsonld_text("html"))
    df = pages(spark, root).select("page_id", ld.alias("_ld")).where("_ld IS NOT NULL")
    fields = X.jsonld_fields(F.col("_ld"))
    order = ["product_name", "description", "price", "price_valid_until", "image", "review", "brand", "bad_shape"]
    return df.select("page_id", *[fields[n].alias(n) for n in order])


def _parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    return X.with_boxes(pages(spark, root).where("html IS NOT NULL").select("page_id", "html"))


def spec_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Group, label and value of every item of every specification box."""
    return X.explode_pairs(_parsed_pages(spark, root))


def spec_pairs_clean(spark: SparkSession, root: str) -> DataFrame:
    """Specification pairs stripped, slugged and without incomplete ones."""
    return X.clean_pairs(spec_pairs(spark, root))


def spec_group_maps(spark: SparkSession, root: str) -> DataFrame:
    """Each page's specification groups as a map of label maps."""
    df = _parsed_pages(spark, root).where(F.size("boxes") > 0)
    return X.add_spec_maps(df, "boxes", "specs").select("page_id", "specs")


def fields(spark: SparkSession, root: str, keep_html: bool = False) -> DataFrame:
    return X.page_fields(pages(spark, root), keep_html=keep_html)


def product_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw product record of every usable stored page."""
    usable = fields(spark, root, keep_html=True).where("reason IS NULL")
    return X.records(X.with_boxes(usable)).select(*X.RECORD_COLUMNS)


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page that yields no record, with the first reason that applies."""
    return fields(spark, root).where("reason IS NOT NULL").select("page_id", "url", "reason")


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected pages and distinct URLs per storefront and reason."""
    rej = fields(spark, root).where("reason IS NOT NULL")
    return rej.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("url").alias("urls"))


def ingest_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Pages, records, rejects, products and dropped spec items per storefront and day."""
    f = fields(spark, root, keep_html=True).select("source", "fetched_at", "product_id", "reason", "html")
    parsed = X.with_boxes(f)
    per_page = parsed.select(
        "source", T.batch_id_of("fetched_at").alias("ingest_id"), "reason",
        F.when(F.col("reason").isNull(), F.col("product_id")).alias("record_product"),
        F.coalesce(X.incomplete_pairs(F.col("boxes")), F.lit(0)).alias("dropped"),
    )
    return per_page.groupBy("source", "ingest_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNull()).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_distinct("record_product").alias("products"),
        F.sum("dropped").cast("bigint").alias("incomplete_pairs"),
    )


def urls_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Products reached through several stored URLs, and their fetch counts."""
    cat, pid = X.url_product_key("url")
    df = pages(spark, root).select("url", "fetched_at", cat.alias("category"), pid.alias("product_id"))
    return df.where("product_id IS NOT NULL").groupBy("category", "product_id").agg(
        F.count_distinct("url").alias("urls"), F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    """Per (category, product_id), the record of its latest usable page.

    The page is chosen before any HTML is parsed: ``max_by`` carries the
    chosen page's body, so only one page per product reaches the parser.
    """
    usable = fields(spark, root, keep_html=True).where("reason IS NULL").select(
        "category", "product_id", "page_id", "fetched_at", "html")
    chosen = M.latest_per_key(usable, ["category", "product_id"], ["fetched_at", "page_id"])
    parsed = X.add_spec_maps(X.with_boxes(chosen), "boxes", "_specs")
    specs = F.coalesce(F.col("_specs"), F.create_map().cast("map<string,map<string,string>>"))
    # Exploding a map filters on it first, which would build the map again for every step within it.
    return evaluate_once(parsed.select("category", "product_id", "page_id", "fetched_at", specs.alias("specs")))


def _spec_rows(recs: DataFrame) -> DataFrame:
    g = recs.select("category", "product_id", F.explode("specs").alias("spec_group", "labels"))
    return g.select("category", "product_id", "spec_group", F.explode("labels").alias("label", "value"))


def spec_coverage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """How often each specification label is filled per category, on latest pages.

    One ``rollup`` over the exploded records gives both the per-label counts
    and the records per category (records without specs stay in through
    ``explode_outer``); a window over that small result attaches the category
    total, so the pages are parsed once.
    """
    recs = latest_records(spark, root)
    g = recs.select("category", "product_id", F.explode_outer("specs").alias("spec_group", "_labels"))
    rows = g.select("category", "product_id", "spec_group", F.explode_outer("_labels").alias("label", "value"))
    agg = rows.rollup("category", "spec_group", "label").agg(
        F.count("label").alias("products"), F.count_distinct("product_id").alias("_records"),
        F.grouping_id().alias("_level"))
    per_category = F.max(F.when(F.col("_level") == 3, F.col("_records"))).over(Window.partitionBy("category"))
    out = agg.where(F.col("_level").isin(0, 3)).select("*", per_category.alias("_kept"))
    return out.where((F.col("_level") == 0) & F.col("label").isNotNull()).select(
        "category", "spec_group", "label", "products", (F.col("products") / F.col("_kept")).alias("share"))


def spec_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per distinct specification value, label and category, on latest pages."""
    return _spec_rows(latest_records(spark, root)).groupBy("category", "spec_group", "label", "value").agg(
        F.count(F.lit(1)).alias("products"))


# ------------------------------------------------------------ reference SQL (DuckDB)
# Each statement reads the stored tables as views named after them and states
# what the query of the same name returns; tests compare the two.

_PATH_SQL = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_SEGMENTS_SQL = f"list_filter(string_split({_PATH_SQL}, '/'), lambda s: s <> '')"

URL_PRODUCT_KEY_SQL = f"""
SELECT page_id, url, {_SEGMENTS_SQL}[1] AS category, {_SEGMENTS_SQL}[2] AS product_id FROM product_pages
"""

URLS_PER_PRODUCT_SQL = f"""
WITH k AS (SELECT url, fetched_at, {_SEGMENTS_SQL}[1] AS category, {_SEGMENTS_SQL}[2] AS product_id
           FROM product_pages)
SELECT category, product_id, count(DISTINCT url) AS urls, count(*) AS fetches,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM k WHERE product_id IS NOT NULL GROUP BY category, product_id
"""

_TAG_SQL = (
    "regexp_extract(html, '<[A-Za-z][^>]*?\\sid\\s*=\\s*(?:\"{v}\"|''{v}'')[^>]*>', 0)"
)
_VALUE_SQL = "regexp_extract({tag}, '\\svalue\\s*=\\s*(\"[^\"]*\"|''[^'']*'')', 1)"

HTML_PRICE_ATTRS_SQL = f"""
WITH t AS (SELECT page_id, {_TAG_SQL.format(v="PriceOriginGTM")} AS o_tag,
                  {_TAG_SQL.format(v="DisPriceGTM")} AS p_tag
           FROM product_pages WHERE html IS NOT NULL),
v AS (SELECT page_id, {_VALUE_SQL.format(tag="o_tag")} AS o, {_VALUE_SQL.format(tag="p_tag")} AS p FROM t)
SELECT page_id,
       CASE WHEN o <> '' THEN substr(o, 2, length(o) - 2) END AS price_origin,
       CASE WHEN p <> '' THEN substr(p, 2, length(p) - 2) END AS price_present
FROM v
"""

# Sitemap URL sets read with regular expressions: documents whose root is a
# urlset in the sitemap namespace, one row per <url> element.
_URL_ELEMENTS_SQL = """
docs AS (
    SELECT doc_id, xml FROM sitemap_docs
    WHERE regexp_matches(xml, '^\\s*(<\\?xml[^>]*\\?>\\s*)?<urlset\\s[^>]*xmlns\\s*=\\s*["'']http://www\\.sitemaps\\.org/schemas/sitemap/0\\.9["'']')
),
elements AS (
    SELECT doc_id, generate_subscripts(els, 1) AS pos, unnest(els) AS el
    FROM (SELECT doc_id, regexp_extract_all(xml, '(?s)<url>(.*?)</url>', 1) AS els FROM docs)
),
entries AS (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos,
           nullif(trim(regexp_extract(el, '(?s)<loc>(.*?)</loc>', 1), ' \t\n\r'), '') AS loc,
           CASE WHEN regexp_matches(el, '<lastmod>')
                THEN trim(regexp_extract(el, '(?s)<lastmod>(.*?)</lastmod>', 1), ' \t\n\r') END AS lastmod
    FROM elements
)"""

_FRONTIER_SQL = _URL_ELEMENTS_SQL + """,
allowed AS (
    SELECT *, lower(regexp_extract(loc, '^https?://([^/?#:]+)', 1)) AS host FROM entries
    WHERE regexp_matches(lower(loc), '^https?://')
),
tagged AS (
    SELECT *, CASE WHEN host = 'alpha-shop.example' OR host LIKE '%.alpha-shop.example' THEN 'alpha'
                   WHEN host = 'beta-mart.example' OR host LIKE '%.beta-mart.example' THEN 'beta' END AS source
    FROM allowed
),
frontier AS (
    SELECT split_part(loc, '#', 1) AS url, max(source) AS source,
           max(CASE WHEN regexp_matches(lastmod, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(substr(lastmod, 1, 10), '%Y-%m-%d')::DATE END) AS lastmod,
           count(*) AS entries
    FROM tagged WHERE source IS NOT NULL GROUP BY 1
)"""

SITEMAP_URL_ENTRIES_SQL = f"""
WITH {_URL_ELEMENTS_SQL}
SELECT doc_id, pos, loc, lastmod FROM entries
"""

FRONTIER_DEDUP_SQL = f"""
WITH {_FRONTIER_SQL}
SELECT url, source, lastmod, entries FROM frontier
"""

FRONTIER_MISSING_PAGES_SQL = f"""
WITH {_FRONTIER_SQL}
SELECT url, source, lastmod FROM frontier f
WHERE NOT EXISTS (SELECT 1 FROM product_pages p WHERE p.url = f.url)
"""

WATERMARK_SKIPPED_CHANGES_SQL = f"""
WITH {_FRONTIER_SQL}
SELECT f.url, f.source, f.lastmod FROM frontier f JOIN watermarks w ON w.source = f.source
WHERE w.last_mod IS NOT NULL AND f.lastmod = w.last_mod
"""

FRONTIER_INCREMENTAL_SQL = f"""
WITH {_FRONTIER_SQL}
SELECT f.url, f.source, f.lastmod FROM frontier f LEFT JOIN watermarks w ON w.source = f.source
WHERE w.last_mod IS NULL OR f.lastmod IS NULL OR f.lastmod > w.last_mod
"""

FRONTIER_PAGE_JOIN_SQL = f"""
WITH {_FRONTIER_SQL},
ranked AS (
    SELECT f.url, f.source, f.lastmod, p.page_id, p.fetched_at, p.status,
           row_number() OVER (PARTITION BY f.url ORDER BY p.fetched_at DESC, p.page_id DESC) AS rn
    FROM frontier f JOIN product_pages p ON p.url = f.url
)
SELECT url, source, lastmod, page_id, fetched_at, status FROM ranked WHERE rn = 1
"""

CRAWL_LAG_SQL = f"""
WITH {_FRONTIER_SQL},
firsts AS (
    SELECT f.url, f.source, f.lastmod, min(p.fetched_at) AS first_fetch
    FROM frontier f JOIN product_pages p ON p.url = f.url
    WHERE f.lastmod IS NOT NULL AND p.fetched_at >= timezone('UTC', CAST(f.lastmod AS TIMESTAMP))
    GROUP BY f.url, f.source, f.lastmod
)
SELECT url, source, lastmod, first_fetch,
       (epoch_us(first_fetch) - epoch_us(timezone('UTC', CAST(lastmod AS TIMESTAMP)))) / 3600000000.0 AS lag_hours
FROM firsts
"""

DELISTED_PRODUCTS_SQL = f"""
WITH {_FRONTIER_SQL},
listed AS (SELECT DISTINCT regexp_replace(split_part(url, '?', 1), '/$', '') AS u FROM frontier)
SELECT c.product_id, c.category, c.url FROM catalog_products c
WHERE c.url IS NULL OR regexp_replace(split_part(c.url, '?', 1), '/$', '') NOT IN (SELECT u FROM listed)
"""

SITEMAP_INDEX_EXPAND_SQL = """
WITH docs AS (
    SELECT doc_id, xml FROM sitemap_docs
    WHERE regexp_matches(xml, '^\\s*(<\\?xml[^>]*\\?>\\s*)?<sitemapindex\\s[^>]*xmlns\\s*=\\s*["'']http://www\\.sitemaps\\.org/schemas/sitemap/0\\.9["'']')
),
elements AS (
    SELECT doc_id, generate_subscripts(els, 1) AS pos, unnest(els) AS el
    FROM (SELECT doc_id, regexp_extract_all(xml, '(?s)<sitemap>(.*?)</sitemap>', 1) AS els FROM docs)
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, trim(regexp_extract(el, '(?s)<loc>(.*?)</loc>', 1), ' \t\n\r') AS child_url
FROM elements WHERE regexp_matches(el, '<loc>')
"""

FRONTIER_DOMAIN_FILTER_SQL = f"""
WITH {_FRONTIER_SQL}
SELECT doc_id, pos, loc, lastmod, source FROM tagged WHERE source IS NOT NULL
"""

# Reject reasons of stored pages. The JSON-LD element is matched by its tag
# name, as the pattern language has no back-references.
_REASONS_SQL = """
reasons AS (
    SELECT page_id, url, html,
           CASE WHEN regexp_matches(lower(url), '^https?://([^/?#:]+)(:[0-9]+)?/')
                THEN CASE WHEN lower(regexp_extract(url, '^https?://([^/?#:]+)', 1)) IN ('alpha-shop.example')
                            OR lower(regexp_extract(url, '^https?://([^/?#:]+)', 1)) LIKE '%.alpha-shop.example' THEN 'alpha'
                          WHEN lower(regexp_extract(url, '^https?://([^/?#:]+)', 1)) IN ('beta-mart.example')
                            OR lower(regexp_extract(url, '^https?://([^/?#:]+)', 1)) LIKE '%.beta-mart.example' THEN 'beta'
                     END END AS source,
           list_filter(string_split(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/'),
                       lambda s: s <> '') AS segs,
           CASE WHEN regexp_matches(html, '<[A-Za-z][^<>]*\\sid\\s*=\\s*(?:"productld"|''productld'')')
                THEN regexp_extract(html, '(?s)<(?:script|SCRIPT)[^<>]*\\sid\\s*=\\s*(?:"productld"|''productld'')[^<>]*>(.*?)</script\\s*>', 1)
           END AS ld,
           status
    FROM product_pages
),
valid AS (
    SELECT *, CASE WHEN json_valid(ld) THEN ld END AS ldj FROM reasons
),
shaped AS (
    SELECT *, CASE WHEN json_type(ldj) = 'OBJECT' THEN ldj END AS obj FROM valid
),
classified AS (
    SELECT page_id, url, source,
           CASE WHEN html IS NULL OR status < 200 OR status > 299 THEN 'http_error'
                WHEN segs[2] IS NULL THEN 'bad_url'
                WHEN ld IS NULL THEN 'no_jsonld'
                WHEN obj IS NULL THEN 'bad_jsonld'
                WHEN (json_type(obj, '$.offers') IS NOT NULL AND json_type(obj, '$.offers') <> 'OBJECT')
                  OR (json_type(obj, '$.brand') IS NOT NULL AND json_type(obj, '$.brand') <> 'OBJECT') THEN 'bad_shape'
           END AS reason
    FROM shaped
)"""

PAGE_REJECTS_SQL = f"""
WITH {_REASONS_SQL}
SELECT page_id, url, reason FROM classified WHERE reason IS NOT NULL
"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH {_REASONS_SQL}
SELECT source, reason, count(*) AS pages, count(DISTINCT url) AS urls
FROM classified WHERE reason IS NOT NULL GROUP BY source, reason
"""

PAGE_LATEST_STREAM_SQL = f"""
WITH {_REASONS_SQL},
usable AS (
    SELECT c.page_id, c.url, s.segs[1] AS category, s.segs[2] AS product_id, p.fetched_at, p.html,
           json_extract_string(s.obj, '$.name') AS product_name
    FROM classified c JOIN shaped s USING (page_id) JOIN product_pages p USING (page_id)
    WHERE c.reason IS NULL
),
tags AS (SELECT *, {_TAG_SQL.format(v="PriceOriginGTM")} AS o_tag, {_TAG_SQL.format(v="DisPriceGTM")} AS p_tag FROM usable),
vals AS (SELECT *, {_VALUE_SQL.format(tag="o_tag")} AS o, {_VALUE_SQL.format(tag="p_tag")} AS p FROM tags),
texts AS (SELECT *, CASE WHEN o <> '' THEN substr(o, 2, length(o) - 2) END AS o_text,
                    CASE WHEN p <> '' THEN substr(p, 2, length(p) - 2) END AS p_text FROM vals),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, product_id ORDER BY fetched_at DESC, page_id DESC) AS rn
           FROM texts)
SELECT category, product_id, page_id, url, fetched_at, product_name,
       CASE WHEN regexp_full_match(trim(o_text), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(o_text) AS DOUBLE) END AS price_origin,
       CASE WHEN regexp_full_match(trim(p_text), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(p_text) AS DOUBLE) END AS price_present
FROM ranked WHERE rn = 1
"""
