import json

from pyspark.sql import functions as F

from shopflow.operators.normalize import normalized_lines

# Review and brand shapes below are made up for the test.
LINES = [
    {"product_id": "list", "brand": ["Acme", None], "review": [
        {"author": {"name": "An"}, "datePublished": "2026-01-01", "description": "Tốt, rẻ", "reviewBody": None,
         "reviewRating": {"bestRating": "5", "ratingValue": "4,5"}, "image": ["i1"]},
        {"author": {"name": "Bình"}, "reviewRating": {"bestRating": 5, "ratingValue": 3}}]},
    {"product_id": "object", "brand": "Acme", "review": {
        "author": {"name": "Chi"}, "reviewBody": "ok, good", "reviewRating": {"ratingValue": "x"}}},
    {"product_id": "parallel", "brand": [], "review": {
        "author": {"name": ["A", "B", "C"]}, "datePublished": ["d1", "d2"], "reviewBody": "same",
        "reviewRating": {"bestRating": ["5", "5", "5"], "ratingValue": [5, None, "2,5"]}}},
    {"product_id": "none", "review": None},
    {"product_id": "odd", "review": "text", "brand": None},
]


def _rows(spark):
    lines = [("alpha", "20260101", json.dumps(x, ensure_ascii=False)) for x in LINES]
    lines.append(("alpha", "20260101", "not json"))
    lines.append(("alpha", "20260101", "[1, 2]"))
    df = spark.createDataFrame(lines, "source string, ingest_id string, line string")
    out = normalized_lines(df, "2026-01-02 00:00:00")
    return {r.product_id: r for r in out.collect()}


def test_non_objects_are_left_out(spark):
    assert set(_rows(spark)) == {"list", "object", "parallel", "none", "odd"}


def test_review_shapes(spark):
    rows = _rows(spark)
    lst = rows["list"]
    assert lst.reviews_count == 2
    assert lst.review_author_name == ["An", "Bình"]
    assert lst.review_description == ["Tốt, rẻ", None]
    assert lst.review_best_rating == [5, 5]
    assert lst.review_rating_value == [4.5, 3.0]
    assert lst.review_image == [["i1"], None]
    assert lst.reviews[0].review_body == "" and lst.reviews[0].review_description == "Tốt, rẻ"
    obj = rows["object"]
    assert obj.reviews_count == 1 and obj.review_body == ["ok, good"] and obj.review_rating_value == [None]
    par = rows["parallel"]
    assert par.reviews_count == 3
    assert par.review_author_name == ["A", "B", "C"]
    assert par.review_date == ["d1", "d2", None]
    assert par.review_body == ["same", "same", "same"]
    assert par.review_rating_value == [5.0, None, 2.5]
    assert [r.review_date for r in par.reviews] == ["d1", "d2", ""]
    for k in ("none", "odd"):
        assert rows[k].reviews_count == 0 and rows[k].reviews == [] and rows[k].review_author_name == []


def test_brand_shapes(spark):
    rows = _rows(spark)
    assert rows["list"].brand == ["ACME", None]
    assert rows["object"].brand == ["ACME"]
    assert rows["parallel"].brand == []
    assert rows["none"].brand is None and rows["odd"].brand is None


def test_reviews_length_equals_count(spark):
    lines = [("alpha", "1", json.dumps(x)) for x in LINES]
    df = normalized_lines(spark.createDataFrame(lines, "source string, ingest_id string, line string"), "2026-01-01")
    bad = df.where(F.size("reviews") != F.col("reviews_count")).count()
    assert bad == 0
