"""Reading elements from long and awkward pages. All pages are made up for the test."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopflow.operators import extract as X

PRICE = '<input id="PriceOriginGTM" value="2">'
LD = '<script id="productld">{"name": "x"}</script>'


@pytest.mark.parametrize("before", [
    "<script>if (a <b " + "word " * 100_000 + "</script>",
    "<b " + "word " * 100_000,
    "<div " + "".join(f'data-{k}="{k}" ' for k in range(20_000)) + ">",
    """<script>var t = '<input id="PriceOriginGTM" value="1"><p id="productld">no</p>';</script>""",
    """<!-- <input id="PriceOriginGTM" value="1"> <script id="productld">no</script> -->""",
    """<a title='<input id="PriceOriginGTM" value="1">'>""",
    """<input value="1" id="PriceOriginGTMs"><i data-id="PriceOriginGTM" value="1">""",
    "<SCRIPT>a</SCRIPT ><script src='x'></script> 1 < 2 </p >",
])
def test_elements_are_found_after_anything(spark, before):
    page = spark.createDataFrame([(f"<html>{before}\n{PRICE}{LD}</html>",)], "html string")
    origin, present = X.html_price_attrs("html")
    row = page.select(origin.alias("origin"), present.alias("present"), X.jsonld_text("html").alias("ld")).first()
    assert tuple(row) == ("2", None, '{"name": "x"}')


def test_text_of_odd_elements(spark):
    pages = [None, "", "<p id='productld'></p>", "<div id='productld'>open", "<script>never closed " + PRICE + LD]
    rows = spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "k int, html string")
    found = rows.select(X.jsonld_text("html").alias("ld"), X.html_price_attrs(F.col("html"))[0].alias("price"), "k").orderBy("k").collect()
    assert [(r.ld, r.price) for r in found] == [(None, None), (None, None), ("", None), ("open", None), (None, None)]
