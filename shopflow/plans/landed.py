"""Jobs over landed crawl batches (``landing_records``).

Every function here takes ``(spark, root)``, where ``root`` holds the stored
tables, and returns a DataFrame. Per-line work is one projection over the
parsed lines; per-product reductions use ``groupBy`` with ``max_by`` so that a
product landed many times a day is reduced on the map side before shuffling.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J
from shopflow.functions import prices as P
from shopflow.functions import reviews as R
from shopflow.functions import times as T
from shopflow.functions.text import strip_runs
from shopflow.operators import merge as M
from shopflow.operators import normalize as N
from shopflow.plans.common import batch_or_latest, default_as_of, lines
from shopflow.sources import landing


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.with_parsed(lines(spark, root))


def _batch(spark: SparkSession, root: str, source: str | None, ingest_id: str | None):
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, source, ingest_id)
    return all_lines, s, i


# ------------------------------------------------------------ one batch


def scan_json_batch(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None) -> DataFrame:
    """Typed raw records of one landed batch (schema declared, not inferred)."""
    all_lines, s, i = _batch(spark, root, source, ingest_id)
    return landing.scan_json_batch(landing.batch_lines(all_lines, s, i))


def normalized(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None,
               as_of: _dt.datetime | str | None = None) -> DataFrame:
    """The normalised rows of one batch, without writing them."""
    all_lines, s, i = _batch(spark, root, source, ingest_id)
    as_of = as_of or default_as_of(all_lines)
    return N.normalize_batch(all_lines, s, i, as_of)


def latest_per_key(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None) -> DataFrame:
    """One most recent record per product of one batch."""
    all_lines, s, i = _batch(spark, root, source, ingest_id)
    rows = N.normalized_lines(landing.batch_lines(all_lines, s, i), default_as_of(all_lines), source_tag=s, keep_line=True)
    rows = M.non_blank_key(rows).select("product_id", "crawled_at", "product_name", "price_origin", "price_present", "line")
    return M.latest_per_key(rows, "product_id", ["crawled_at", "line"]).drop("line")


def lineage_stamps(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None,
                   source_tag: str | None = None, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Source tag, crawl time, processing time and sitemap date of one batch."""
    all_lines, s, i = _batch(spark, root, source, ingest_id)
    as_of = as_of or default_as_of(all_lines)
    v = F.col("_v")
    return landing.with_parsed(landing.batch_lines(all_lines, s, i)).select(
        J.text(v, "$.product_id").alias("product_id"),
        J.text(v, "$.crawled_at").alias("crawled_at"),
        F.lit(source_tag or s).alias("source"),
        F.lit(T.as_of_text(as_of)).alias("updated_at"),
        T.date_from_text(J.text(v, "$.updated_at")).alias("lastmod"),
    )


def distinct_categories(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None) -> DataFrame:
    """The distinct non-NULL categories of one batch."""
    all_lines, s, i = _batch(spark, root, source, ingest_id)
    parsed = landing.with_parsed(landing.batch_lines(all_lines, s, i))
    return parsed.select(J.text(F.col("_v"), "$.category").alias("category")).where("category IS NOT NULL").distinct()


def project_common(spark: SparkSession, root: str) -> DataFrame:
    """The 23 common columns of the most recent batch."""
    return N.project_common(normalized(spark, root))


def filter_category(spark: SparkSession, root: str, category: str | None = None) -> DataFrame:
    """One category's rows of the most recent batch (default: its first category)."""
    rows = normalized(spark, root)
    if category is None:
        first = rows.where("category IS NOT NULL").agg(F.min("category").alias("c")).first()
        category = first["c"] if first else None
    return N.filter_category(rows, category)


# ------------------------------------------------------------ every line


def _per_line(spark: SparkSession, root: str) -> DataFrame:
    v = F.col("_v")
    return _parsed_lines(spark, root).select(
        "source", "ingest_id", J.text(v, "$.product_id").alias("product_id"), "_v"
    )


def cast_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price texts of every landed line and their numeric casts."""
    v = F.col("_v")
    df = _per_line(spark, root).select(
        "source", "ingest_id", "product_id",
        J.text(v, "$.price_origin").alias("price_origin_text"),
        J.text(v, "$.price_present").alias("price_present_text"),
    )
    return df.select("*", P.cast_price("price_origin_text").alias("price_origin"),
                     P.cast_price("price_present_text").alias("price_present"))


def _prices(spark: SparkSession, root: str) -> DataFrame:
    v = F.col("_v")
    return _per_line(spark, root).select(
        "source", "ingest_id", "product_id",
        P.cast_price(J.text(v, "$.price_origin")).alias("price_origin"),
        P.cast_price(J.text(v, "$.price_present")).alias("price_present"),
    )


def discount_amount(spark: SparkSession, root: str) -> DataFrame:
    """List price minus selling price for every landed line."""
    df = _prices(spark, root)
    return df.select("*", P.discount_amount("price_origin", "price_present").alias("discount"))


def discount_percent(spark: SparkSession, root: str) -> DataFrame:
    """Discount percentage text for every landed line."""
    df = _prices(spark, root)
    return df.select("*", P.discount_percent("price_origin", "price_present").alias("discount_percent"))


def sale_flag(spark: SparkSession, root: str) -> DataFrame:
    """On-sale flag for every landed line."""
    d = P.discount_amount("price_origin", "price_present")
    return _prices(spark, root).select("source", "ingest_id", "product_id", d.alias("discount"),
                                       P.sale_flag(d).alias("is_sale_off"))


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return _per_line(spark, root).select(
        "source", "ingest_id", "product_id", R.raw_reviews(J.field(F.col("_v"), "$.review")).alias("_r")
    )


def reviews_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of reviews of every landed line, whatever the review shape."""
    return _reviews(spark, root).select("source", "ingest_id", "product_id",
                                        R.reviews_count(F.col("_r")).alias("reviews_count"))


def review_columns(spark: SparkSession, root: str) -> DataFrame:
    """The seven parallel review arrays of every landed line."""
    return _reviews(spark, root).select("source", "ingest_id", "product_id", *R.review_columns(F.col("_r")))


def zip_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One struct per review of every landed line."""
    return _reviews(spark, root).select("source", "ingest_id", "product_id", R.zip_reviews(F.col("_r")).alias("reviews"))


def review_value_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw rating value of the landed reviews and the number it means."""
    def elements(v):
        """The members of a list, or the lone value."""
        return F.explode(F.when(J.kind(v) == "ARRAY", F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v)))

    reviews = _per_line(spark, root).select(J.field(F.col("_v"), "$.review").alias("v")).select(elements(F.col("v")).alias("r"))
    ratings = reviews.select(F.explode(F.array(J.field(F.col("r"), "$.reviewRating.bestRating"),
                                               J.field(F.col("r"), "$.reviewRating.ratingValue"))).alias("v"))
    raws = ratings.select(elements(F.col("v")).alias("x"))
    valued = raws.select(F.to_json("x").alias("raw"), R.rating_number(F.col("x")).cast("float").alias("value"))
    return valued.where("raw IS NOT NULL").groupBy("raw").agg(F.first("value").alias("value"))


def brand_uppercase(spark: SparkSession, root: str) -> DataFrame:
    """Brands of every landed line, upper-cased."""
    df = _per_line(spark, root).select("source", "ingest_id", "product_id",
                                       J.string_list(F.col("_v"), "$.brand").alias("brand"))
    return df.select("*", R.brand_upper(F.col("brand")).alias("brand_upper"))


def landing_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Product keys landed more than once in a batch, and their exact repeats."""
    df = M.non_blank_key(_parsed_lines(spark, root).select(
        "source", "ingest_id", "line", J.text(F.col("_v"), "$.product_id").alias("product_id")))
    agg = df.groupBy("source", "ingest_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines"))
    return agg.where("lines > 1").select("*", (F.col("lines") - F.col("distinct_lines")).alias("exact_repeats"))


def approx_distinct_products_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct products landed per day, all storefronts."""
    df = M.non_blank_key(_parsed_lines(spark, root).select(
        "ingest_id", J.text(F.col("_v"), "$.product_id").alias("product_id")))
    return df.groupBy("ingest_id").agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("products_est"))


# ------------------------------------------------------------ across batches


def _all_normalized(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    all_lines = lines(spark, root)
    as_of = as_of or default_as_of(all_lines)
    return M.non_blank_key(N.normalized_lines(all_lines, as_of, keep_line=True))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's observed prices, one row per batch it was landed in."""
    rows = _all_normalized(spark, root).select(
        "source", "ingest_id", "product_id", "crawled_at", "price_origin", "price_present", "line")
    latest = M.latest_per_key(rows, ["source", "ingest_id", "product_id"], ["crawled_at", "line"])
    return latest.drop("line")


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of a product's selling price between consecutive observed batches.

    The window is per (source, product): at most one row per batch each, so
    even the most re-fetched product has one row per day.
    """
    hist = price_history(spark, root).where("price_present IS NOT NULL")
    w = Window.partitionBy("source", "product_id").orderBy("ingest_id")
    prev = hist.select("source", "product_id", "ingest_id", F.lag("price_present").over(w).alias("old_price"),
                       F.col("price_present").alias("new_price"))
    changed = prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return changed.select("*", (F.try_divide(F.col("new_price") - F.col("old_price"), F.col("old_price")) * 100.0)
                          .alias("change_pct"))


def price_drop_alerts(spark: SparkSession, root: str, min_drop_pct: float = 10.0) -> DataFrame:
    """Selling-price drops of at least ``min_drop_pct`` percent between a
    product's consecutive observed batches, for merchandising."""
    changes = price_changes(spark, root)
    drop = -F.col("change_pct")
    return changes.where(drop >= F.lit(min_drop_pct)).select(
        "source", "product_id", "ingest_id", "old_price", "new_price",
        (F.col("old_price") - F.col("new_price")).alias("drop_amount"), drop.alias("drop_pct"))


def _latest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per product, its latest line over all batches (crawl time, then line)."""
    rows = _all_normalized(spark, root).select(
        "product_id", "crawled_at", "line", "brand", "reviews_count", "review_rating_value", "reviews")
    return M.latest_per_key(rows, "product_id", ["crawled_at", "line"])


def brand_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, reviews and average rating per brand, on each product's latest line."""
    latest = _latest_lines(spark, root)
    ratings = F.filter("review_rating_value", lambda x: x.isNotNull())
    per_product = latest.select(
        "product_id",
        F.array_distinct(F.filter(F.transform("brand", lambda b: strip_runs(b, "")),
                                  lambda b: b.isNotNull() & (b != ""))).alias("brands"),
        "reviews_count",
        F.size(ratings).alias("rated"),
        F.aggregate(ratings, F.lit(0.0), lambda acc, x: acc + x.cast("double")).alias("rating_sum"),
    )
    exploded = per_product.select(F.explode("brands").alias("brand"), "reviews_count", "rated", "rating_sum")
    agg = exploded.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("reviews_count").cast("bigint").alias("reviews"),
        F.sum("rated").cast("bigint").alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return agg.select("brand", "products", "reviews", "rated",
                      F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating"))


def reviews_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per review of each product's latest landed line."""
    latest = _latest_lines(spark, root)
    return latest.select("product_id", F.posexplode("reviews").alias("p", "r")).select(
        "product_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("r.review_author_name").alias("author"),
        F.col("r.review_date").alias("date_published"),
        F.col("r.review_body").alias("body"),
        F.col("r.review_best_rating").alias("best_rating"),
        F.col("r.review_rating_value").alias("rating_value"),
    )


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per category and landed day: products observed, those with a selling
    price, and their mean selling price.

    Each (storefront, product) counts once a day, with its latest line of the
    batch (as ``latest_per_key`` chooses); lines without a category are left out.
    """
    rows = _all_normalized(spark, root).select(
        "source", "ingest_id", "product_id", "category", "crawled_at", "line", "price_present")
    latest = M.latest_per_key(rows, ["source", "ingest_id", "product_id"], ["crawled_at", "line"])
    return latest.where("category IS NOT NULL").groupBy("category", "ingest_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("price_present").alias("priced"),
        F.avg("price_present").alias("avg_price"),
    )


def review_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per brand and month of publication, with their mean rating, on
    each product's latest landed line; reviews whose date does not start with
    ``yyyy-MM`` are left out."""
    latest = _latest_lines(spark, root)
    brands = F.array_distinct(F.filter(F.transform("brand", lambda b: strip_runs(b, "")),
                                       lambda b: b.isNotNull() & (b != "")))
    rows = latest.select("product_id", brands.alias("brands"), F.explode("reviews").alias("r"))
    month = F.regexp_extract(F.col("r.review_date"), r"^([0-9]{4}-[0-9]{2})", 1)
    dated = rows.select(F.explode("brands").alias("brand"), month.alias("month"),
                        F.col("r.review_rating_value").cast("double").alias("rating")).where(F.col("month") != "")
    return dated.groupBy("brand", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"))


# ------------------------------------------------------------ reference SQL (DuckDB)
# Each statement reads the stored tables as views named after them and states
# what the query of the same name returns; tests compare the two.

_LINES_SQL = """
lines AS (
    SELECT source, ingest_id, line FROM landing_records
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""

_PRICE_SQL = (
    "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+([.][0-9]+)?') "
    "THEN CAST(trim({x}) AS DOUBLE) END"
)
_ORIGIN = _PRICE_SQL.format(x="json_extract_string(line, '$.price_origin')")
_PRESENT = _PRICE_SQL.format(x="json_extract_string(line, '$.price_present')")

CAST_PRICES_SQL = f"""
WITH {_LINES_SQL}
SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
       json_extract_string(line, '$.price_origin') AS price_origin_text,
       json_extract_string(line, '$.price_present') AS price_present_text,
       {_ORIGIN} AS price_origin, {_PRESENT} AS price_present
FROM lines
"""

DISCOUNT_AMOUNT_SQL = f"""
WITH {_LINES_SQL}
SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
       {_ORIGIN} AS price_origin, {_PRESENT} AS price_present, {_ORIGIN} - {_PRESENT} AS discount
FROM lines
"""

DISCOUNT_PERCENT_SQL = f"""
WITH {_LINES_SQL},
p AS (SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
             {_ORIGIN} AS price_origin, {_PRESENT} AS price_present FROM lines)
SELECT source, ingest_id, product_id, price_origin, price_present,
       CASE WHEN price_origin <> 0
            THEN format('{{:,.2f}}', (price_origin - price_present) / price_origin * 100) END AS discount_percent
FROM p
"""

SALE_FLAG_SQL = f"""
WITH {_LINES_SQL}
SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
       {_ORIGIN} - {_PRESENT} AS discount, ({_ORIGIN} - {_PRESENT}) > 0 AS is_sale_off
FROM lines
"""

REVIEWS_COUNT_SQL = f"""
WITH {_LINES_SQL}
SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
       CAST(CASE json_type(line, '$.review')
            WHEN 'ARRAY' THEN json_array_length(line, '$.review')
            WHEN 'OBJECT' THEN CASE WHEN json_type(line, '$.review.author.name') = 'ARRAY'
                                    THEN json_array_length(line, '$.review.author.name') ELSE 1 END
            ELSE 0 END AS INTEGER) AS reviews_count
FROM lines
"""

LANDING_DUPLICATES_SQL = f"""
WITH {_LINES_SQL},
k AS (SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id, line FROM lines)
SELECT source, ingest_id, product_id, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(*) - count(DISTINCT line) AS exact_repeats
FROM k
WHERE product_id IS NOT NULL AND trim(product_id) <> ''
GROUP BY source, ingest_id, product_id
HAVING count(*) > 1
"""

PRICE_HISTORY_SQL = f"""
WITH {_LINES_SQL},
k AS (SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
             json_extract_string(line, '$.crawled_at') AS crawled_at, line,
             {_ORIGIN} AS price_origin, {_PRESENT} AS price_present FROM lines),
r AS (SELECT *, row_number() OVER (PARTITION BY source, ingest_id, product_id
                                   ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
      FROM k WHERE product_id IS NOT NULL AND trim(product_id) <> '')
SELECT source, ingest_id, product_id, crawled_at, price_origin, price_present FROM r WHERE rn = 1
"""

PRICE_CHANGES_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
o AS (SELECT source, product_id, ingest_id, price_present AS new_price,
             lag(price_present) OVER (PARTITION BY source, product_id ORDER BY ingest_id) AS old_price
      FROM h WHERE price_present IS NOT NULL)
SELECT source, product_id, ingest_id, old_price, new_price,
       CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS change_pct
FROM o WHERE old_price IS NOT NULL AND old_price <> new_price
"""

_LATEST_BATCH_SQL = """
latest AS (SELECT ingest_id, source FROM landing_records ORDER BY ingest_id DESC, source DESC LIMIT 1)"""

DISTINCT_CATEGORIES_SQL = f"""
WITH {_LINES_SQL}, {_LATEST_BATCH_SQL}
SELECT DISTINCT json_extract_string(line, '$.category') AS category
FROM lines JOIN latest USING (source, ingest_id)
WHERE json_extract_string(line, '$.category') IS NOT NULL
"""

LATEST_PER_KEY_SQL = f"""
WITH {_LINES_SQL}, {_LATEST_BATCH_SQL},
k AS (SELECT json_extract_string(line, '$.product_id') AS product_id,
             json_extract_string(line, '$.crawled_at') AS crawled_at,
             json_extract_string(line, '$.product_name') AS product_name, line,
             {_ORIGIN} AS price_origin, {_PRESENT} AS price_present
      FROM lines JOIN latest USING (source, ingest_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
      FROM k WHERE product_id IS NOT NULL AND trim(product_id) <> '')
SELECT product_id, crawled_at, product_name, price_origin, price_present FROM r WHERE rn = 1
"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH {_LINES_SQL},
k AS (SELECT source, ingest_id, json_extract_string(line, '$.product_id') AS product_id,
             json_extract_string(line, '$.category') AS category,
             json_extract_string(line, '$.crawled_at') AS crawled_at, line, {_PRESENT} AS price_present
      FROM lines),
r AS (SELECT *, row_number() OVER (PARTITION BY source, ingest_id, product_id
                                   ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
      FROM k WHERE product_id IS NOT NULL AND trim(product_id) <> '')
SELECT category, ingest_id, count(*) AS products, count(price_present) AS priced, avg(price_present) AS avg_price
FROM r WHERE rn = 1 AND category IS NOT NULL GROUP BY category, ingest_id
"""


def _review_field_sql(path: str) -> str:
    """JSON value of a review field: element i of a parallel list, else the field."""
    return (f"CASE WHEN par AND json_type(rv, '{path}') = 'ARRAY' "
            f"THEN json_extract(rv, '{path}[' || i || ']') ELSE json_extract(rv, '{path}') END")


def _rating_sql(j: str) -> str:
    s = f"trim(replace(json_extract_string({j}, '$'), ',', '.'))"
    return (f"CASE WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string({j}, '$') AS DOUBLE) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN CAST({s} AS DOUBLE) END")


# Each product's latest line over all batches, one row per review (index i).
_REVIEW_CTES = f"""{_LINES_SQL},
k AS (SELECT json_extract_string(line, '$.product_id') AS product_id,
             json_extract_string(line, '$.crawled_at') AS crawled_at, line FROM lines),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                                       ORDER BY crawled_at DESC NULLS LAST, line DESC) AS rn
                          FROM k WHERE product_id IS NOT NULL AND trim(product_id) <> '') WHERE rn = 1),
r AS (SELECT product_id, line, json_type(line, '$.review') AS t,
             coalesce(json_type(line, '$.review.author.name') = 'ARRAY', false) AS par,
             CASE WHEN json_type(line, '$.review') = 'ARRAY' THEN json_array_length(line, '$.review')
                  WHEN json_type(line, '$.review') = 'OBJECT' AND json_type(line, '$.review.author.name') = 'ARRAY'
                  THEN json_array_length(line, '$.review.author.name')
                  WHEN json_type(line, '$.review') = 'OBJECT' THEN 1 ELSE 0 END AS n
      FROM latest),
idx AS (SELECT product_id, line, t, par, unnest(range(CAST(n AS BIGINT))) AS i FROM r WHERE n > 0),
rev AS (SELECT product_id, i, par,
               CASE WHEN t = 'ARRAY' THEN json_extract(line, '$.review[' || i || ']')
                    ELSE json_extract(line, '$.review') END AS rv
        FROM idx),
vals AS (SELECT product_id, i,
                {_review_field_sql('$.author.name')} AS a, {_review_field_sql('$.datePublished')} AS d,
                {_review_field_sql('$.reviewBody')} AS b,
                {_review_field_sql('$.reviewRating.bestRating')} AS best,
                {_review_field_sql('$.reviewRating.ratingValue')} AS rating
         FROM rev)"""

REVIEWS_EXPLODED_SQL = f"""
WITH {_REVIEW_CTES}
SELECT product_id, CAST(i + 1 AS INTEGER) AS pos,
       coalesce(json_extract_string(a, '$'), '') AS author,
       coalesce(json_extract_string(d, '$'), '') AS date_published,
       coalesce(json_extract_string(b, '$'), '') AS body,
       CAST(trunc({_rating_sql('best')}) AS INTEGER) AS best_rating,
       CAST({_rating_sql('rating')} AS FLOAT) AS rating_value
FROM vals
"""

BRAND_RATING_SUMMARY_SQL = f"""
WITH {_REVIEW_CTES},
ratings AS (SELECT product_id, count(x) AS rated, sum(CAST(CAST(x AS FLOAT) AS DOUBLE)) AS rating_sum
            FROM (SELECT product_id, {_rating_sql('rating')} AS x FROM vals) GROUP BY product_id),
brand_lists AS (
    SELECT product_id, n,
           CASE json_type(line, '$.brand')
                WHEN 'ARRAY' THEN CAST(json_extract(line, '$.brand') AS VARCHAR[])
                WHEN 'VARCHAR' THEN [json_extract_string(line, '$.brand')] END AS bl
    FROM r),
brands AS (SELECT DISTINCT product_id, n, trim(upper(b)) AS brand
           FROM (SELECT product_id, n, unnest(bl) AS b FROM brand_lists)
           WHERE b IS NOT NULL AND trim(b) <> '')
SELECT brand, count(*) AS products, CAST(sum(n) AS BIGINT) AS reviews,
       CAST(coalesce(sum(rated), 0) AS BIGINT) AS rated,
       CASE WHEN coalesce(sum(rated), 0) > 0 THEN sum(rating_sum) / sum(rated) END AS avg_rating
FROM brands LEFT JOIN ratings USING (product_id)
GROUP BY brand
"""

REVIEW_ACTIVITY_BY_MONTH_SQL = f"""
WITH {_REVIEW_CTES},
rated AS (SELECT product_id, regexp_extract(coalesce(json_extract_string(d, '$'), ''), '^([0-9]{{4}}-[0-9]{{2}})', 1) AS month,
                 CAST(CAST({_rating_sql('rating')} AS FLOAT) AS DOUBLE) AS rating
          FROM vals),
brand_lists AS (
    SELECT product_id,
           CASE json_type(line, '$.brand')
                WHEN 'ARRAY' THEN CAST(json_extract(line, '$.brand') AS VARCHAR[])
                WHEN 'VARCHAR' THEN [json_extract_string(line, '$.brand')] END AS bl
    FROM r),
brands AS (SELECT DISTINCT product_id, trim(upper(b)) AS brand
           FROM (SELECT product_id, unnest(bl) AS b FROM brand_lists)
           WHERE b IS NOT NULL AND trim(b) <> '')
SELECT brand, month, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating
FROM brands JOIN rated USING (product_id)
WHERE month <> ''
GROUP BY brand, month
"""

REVIEW_VALUE_CLEAN_SQL = f"""
WITH {_LINES_SQL},
r AS (SELECT line, json_type(line, '$.review') AS t,
             coalesce(json_type(line, '$.review.author.name') = 'ARRAY', false) AS par,
             CASE WHEN json_type(line, '$.review') = 'ARRAY' THEN json_array_length(line, '$.review')
                  WHEN json_type(line, '$.review') = 'OBJECT' AND json_type(line, '$.review.author.name') = 'ARRAY'
                  THEN json_array_length(line, '$.review.author.name')
                  WHEN json_type(line, '$.review') = 'OBJECT' THEN 1 ELSE 0 END AS n
      FROM lines),
idx AS (SELECT line, t, par, unnest(range(CAST(n AS BIGINT))) AS i FROM r WHERE n > 0),
rev AS (SELECT i, par, CASE WHEN t = 'ARRAY' THEN json_extract(line, '$.review[' || i || ']')
                            ELSE json_extract(line, '$.review') END AS rv FROM idx),
raws AS (SELECT {_review_field_sql('$.reviewRating.bestRating')} AS x FROM rev
         UNION ALL
         SELECT {_review_field_sql('$.reviewRating.ratingValue')} AS x FROM rev)
SELECT CAST(x AS VARCHAR) AS raw, any_value(CAST({_rating_sql('x')} AS FLOAT)) AS value
FROM raws WHERE x IS NOT NULL GROUP BY CAST(x AS VARCHAR)
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH c AS ({PRICE_CHANGES_SQL})
SELECT source, product_id, ingest_id, old_price, new_price, old_price - new_price AS drop_amount,
       -change_pct AS drop_pct
FROM c WHERE -change_pct >= 10.0
"""
