"""Normalisation of landed raw records.

Typed prices and discounts, upper-cased brands, the review shapes turned into
parallel arrays and structs, and lineage stamps, as one projection over the
parsed lines. The projection has no shuffle and no Python evaluation, so it is
a single map stage that scales with the number of lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J
from shopflow.functions import prices as P
from shopflow.functions import reviews as R
from shopflow.functions import times as T
from shopflow.sources import landing

NORMALIZED_COLUMNS = [
    "source",
    "ingest_id",
    "url",
    "lastmod",
    "crawled_at",
    "category",
    "product_id",
    "product_name",
    "price",
    "image",
    "description",
    "brand",
    "price_valid_until",
    "price_origin",
    "price_present",
    "discount",
    "discount_percent",
    "is_sale_off",
    "updated_at",
    "review_author_name",
    "review_date",
    "review_description",
    "review_body",
    "review_best_rating",
    "review_rating_value",
    "review_image",
    "reviews_count",
    "reviews",
    "specs",
]

# Columns shared by every category: the common table's columns, in order.
COMMON_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "url",
    "brand",
    "description",
    "price",
    "price_origin",
    "price_present",
    "crawled_at",
    "updated_at",
    "discount_percent",
    "discount",
    "is_sale_off",
    "source",
    "review_author_name",
    "review_date",
    "review_description",
    "review_body",
    "review_best_rating",
    "review_rating_value",
    "review_image",
    "reviews_count",
]


def normalized_lines(
    lines: DataFrame,
    as_of: _dt.datetime | str,
    source_tag: str | None = None,
    keep_line: bool = False,
) -> DataFrame:
    """Normalise every JSON-object line of ``lines`` (any number of batches).

    ``lines`` has ``source``, ``ingest_id`` and ``line``. The source column is
    ``source_tag`` when given, else the batch's own. With ``keep_line`` the
    line text is kept as ``line`` for deterministic tie-breaking.
    """
    parsed = landing.with_parsed(lines)
    v = F.col("_v")
    stage = parsed.select(
        (F.lit(source_tag) if source_tag is not None else F.col("source")).alias("source"),
        F.col("ingest_id"),
        J.text(v, "$.url").alias("url"),
        T.date_from_text(J.text(v, "$.updated_at")).alias("lastmod"),
        J.text(v, "$.crawled_at").alias("crawled_at"),
        J.text(v, "$.category").alias("category"),
        J.text(v, "$.product_id").alias("product_id"),
        J.text(v, "$.product_name").alias("product_name"),
        J.number(v, "$.price").alias("price"),
        J.json_text(v, "$.image").alias("image"),
        J.text(v, "$.description").alias("description"),
        R.brand_upper(J.string_list(v, "$.brand")).alias("brand"),
        J.text(v, "$.price_valid_ultil").alias("price_valid_until"),
        P.cast_price(J.text(v, "$.price_origin")).alias("price_origin"),
        P.cast_price(J.text(v, "$.price_present")).alias("price_present"),
        F.lit(T.as_of_text(as_of)).alias("updated_at"),
        R.raw_reviews(J.field(v, "$.review")).alias("_reviews"),
        landing.specs_of(v).alias("specs"),
        *([F.col("line")] if keep_line else []),
    )
    o, p = F.col("price_origin"), F.col("price_present")
    out = stage.select(
        "*",
        P.discount_amount(o, p).alias("discount"),
        P.discount_percent(o, p).alias("discount_percent"),
        P.sale_flag(P.discount_amount(o, p)).alias("is_sale_off"),
        *R.review_columns(F.col("_reviews")),
        R.reviews_count(F.col("_reviews")).alias("reviews_count"),
        R.zip_reviews(F.col("_reviews")).alias("reviews"),
    )
    return out.select(*NORMALIZED_COLUMNS, *(["line"] if keep_line else []))


def normalize_batch(
    lines: DataFrame, source: str, ingest_id: str, as_of: _dt.datetime | str
) -> DataFrame:
    """The normalised batch of one ``(source, ingest_id)``; repeats kept."""
    return normalized_lines(landing.batch_lines(lines, source, ingest_id), as_of, source_tag=source)


def project_common(normalized: DataFrame) -> DataFrame:
    """The 23 columns shared by all categories, in the common table's order."""
    return normalized.select(*COMMON_COLUMNS)


def filter_category(normalized: DataFrame, category: str) -> DataFrame:
    """One category's rows; a NULL category never matches."""
    return normalized.where(F.col("category") == F.lit(category))
