"""Review and brand fields of crawled product JSON.

A product's ``review`` field comes in three populated shapes:

* a list of review objects;
* one review object;
* one object whose ``author.name`` is a list, the other fields being parallel
  lists (possibly shorter, then NULL past their end) or scalars repeated for
  every author.

All three are turned, per row, into one canonical ``array<struct>`` with
higher-order functions over the parsed VARIANT, so no Python runs. The parallel
arrays, the zipped structs and the counts are projections of that array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J

REVIEW_STRUCT = (
    "struct<review_author_name:string,review_date:string,review_description:string,"
    "review_body:string,review_best_rating:int,review_rating_value:float,"
    "review_image:array<string>>"
)

REVIEW_COLUMNS = [
    ("review_author_name", "array<string>"),
    ("review_date", "array<string>"),
    ("review_description", "array<string>"),
    ("review_body", "array<string>"),
    ("review_best_rating", "array<int>"),
    ("review_rating_value", "array<float>"),
    ("review_image", "array<array<string>>"),
]

# Canonical per-review struct: texts, raw rating VARIANTs and the image list.
_RAW_FIELDS = ("author", "date", "description", "body", "best_raw", "rating_raw", "image")


def _scalar_text(x: Column) -> Column:
    return F.when(~J.is_json_null(x), F.try_variant_get(x, "$", "string"))


def _image_list(x: Column) -> Column:
    return J.string_list(x)


def _one_review(x: Column) -> Column:
    """Canonical struct of one review object (a VARIANT)."""
    return F.struct(
        _scalar_text(J.field(x, "$.author.name")).alias("author"),
        _scalar_text(J.field(x, "$.datePublished")).alias("date"),
        _scalar_text(J.field(x, "$.description")).alias("description"),
        _scalar_text(J.field(x, "$.reviewBody")).alias("body"),
        J.field(x, "$.reviewRating.bestRating").alias("best_raw"),
        J.field(x, "$.reviewRating.ratingValue").alias("rating_raw"),
        _image_list(J.field(x, "$.image")).alias("image"),
    )


def _at(rv: Column, path: str, i: Column) -> Column:
    """Element ``i`` of a parallel list, or the scalar repeated."""
    x = J.field(rv, path)
    as_list = F.try_variant_get(rv, path, "array<variant>")
    return F.when(J.kind(x) == "ARRAY", F.get(as_list, i)).otherwise(x)


def _parallel_reviews(rv: Column) -> Column:
    names = F.try_variant_get(rv, "$.author.name", "array<variant>")
    return F.transform(
        names,
        lambda nm, i: F.struct(
            _scalar_text(nm).alias("author"),
            _scalar_text(_at(rv, "$.datePublished", i)).alias("date"),
            _scalar_text(_at(rv, "$.description", i)).alias("description"),
            _scalar_text(_at(rv, "$.reviewBody", i)).alias("body"),
            _at(rv, "$.reviewRating.bestRating", i).alias("best_raw"),
            _at(rv, "$.reviewRating.ratingValue", i).alias("rating_raw"),
            _image_list(_at(rv, "$.image", i)).alias("image"),
        ),
    )


def raw_reviews(review: Column) -> Column:
    """Canonical review array of a ``review`` VARIANT; [] for no reviews.

    A list gives one review per element; an object whose ``author.name`` is a
    list gives one per author; any other object gives one; anything else none.
    """
    k = J.kind(review)
    name_is_list = J.kind(J.field(review, "$.author.name")) == "ARRAY"
    listed = F.transform(F.try_variant_get(review, "$", "array<variant>"), _one_review)
    single = F.array(_one_review(review))
    parallel = _parallel_reviews(review)
    empty = F.filter(single, lambda _: F.lit(False))
    return (
        F.when(k == "ARRAY", listed)
        .when((k == "OBJECT") & name_is_list, parallel)
        .when(k == "OBJECT", single)
        .otherwise(empty)
    )


def rating_number(raw: Column) -> Column:
    """A raw rating VARIANT as a number; a decimal comma reads as a point."""
    return J.number(raw, "$", comma_decimal=True)


def review_column(reviews: Column, name: str) -> Column:
    """One of the seven parallel review arrays of a canonical review array."""
    if name == "review_author_name":
        return F.transform(reviews, lambda r: r["author"])
    if name == "review_date":
        return F.transform(reviews, lambda r: r["date"])
    if name == "review_description":
        return F.transform(reviews, lambda r: r["description"])
    if name == "review_body":
        return F.transform(reviews, lambda r: r["body"])
    if name == "review_best_rating":
        return F.transform(reviews, lambda r: rating_number(r["best_raw"]).try_cast("int"))
    if name == "review_rating_value":
        return F.transform(reviews, lambda r: rating_number(r["rating_raw"]).cast("float"))
    if name == "review_image":
        return F.transform(reviews, lambda r: r["image"])
    raise ValueError(f"unknown review column {name}")


def review_columns(reviews: Column) -> list[Column]:
    """The seven parallel arrays, aliased, in their published order."""
    return [review_column(reviews, n).alias(n) for n, _ in REVIEW_COLUMNS]


def zip_reviews(reviews: Column) -> Column:
    """One published struct per review; NULL texts become ''."""
    return F.transform(
        reviews,
        lambda r: F.struct(
            F.coalesce(r["author"], F.lit("")).alias("review_author_name"),
            F.coalesce(r["date"], F.lit("")).alias("review_date"),
            F.coalesce(r["description"], F.lit("")).alias("review_description"),
            F.coalesce(r["body"], F.lit("")).alias("review_body"),
            rating_number(r["best_raw"]).try_cast("int").alias("review_best_rating"),
            rating_number(r["rating_raw"]).cast("float").alias("review_rating_value"),
            r["image"].alias("review_image"),
        ),
    )


def reviews_count(reviews: Column) -> Column:
    return F.coalesce(F.size(reviews), F.lit(0)).cast("int")


def brand_upper(brand: Column) -> Column:
    """Upper-case every brand; NULL elements and a NULL list stay NULL."""
    return F.transform(brand, lambda b: F.upper(b))
