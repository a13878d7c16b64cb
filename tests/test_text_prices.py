import unicodedata

import pytest
from pyspark.sql import functions as F

from shopflow.functions import prices as P
from shopflow.functions.text import fold_diacritics, slugify, strip_runs

SLUGS = [
    ("Thông số kỹ thuật", "thong_so_ky_thuat"),
    ("Cấu hình & Bộ nhớ", "cau_hinh_bo_nho"),
    ("Chip xử lý (CPU)", "chip_xu_ly"),
    ("Độ phân giải", "do_phan_giai"),
    ("Wi-Fi 6.0", "wi_fi_6_0"),
    ("Cổng kết nối/sạc", "cong_ket_noi/sac"),
    ("(mới)", ""),
    (unicodedata.normalize("NFD", "Thông số"), "thong_so"),
    ("Tab\there: 50%", "tab\there:_50%"),
    ("a (x) (y) b", "a_b"),
    (None, None),
]


def test_slugs(spark):
    df = spark.createDataFrame(SLUGS, "s string, want string")
    got = df.select(slugify("s").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_slug_and_fold_idempotent(spark):
    df = spark.createDataFrame([(s,) for s, _ in SLUGS], "s string")
    once = df.select(slugify("s").alias("a"))
    twice = once.select("a", slugify("a").alias("b"))
    assert all(r.a == r.b for r in twice.collect())
    f = df.select(fold_diacritics("s").alias("a")).select("a", fold_diacritics("a").alias("b"))
    assert all(r.a == r.b for r in f.collect())


def test_composed_and_decomposed_fold_alike(spark):
    words = ["Điện thoại", "Tủ lạnh", "Ưu đãi", "Màn hình rộng", "Sạc nhanh"]
    rows = [(w, unicodedata.normalize("NFD", w)) for w in words]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(fold_diacritics("a").alias("x"), fold_diacritics("b").alias("y")).collect()
    assert all(r.x == r.y for r in got)
    assert got[0].x == "dien thoai"


def test_strip_runs_unicode_space(spark):
    df = spark.createDataFrame([("  RAM :\t",), (" 8 GB. ",), ("::",)], "s string")
    got = [r.a for r in df.select(strip_runs("s", ":.").alias("a")).collect()]
    assert got == ["RAM", "8 GB", ""]


PRICES = [
    ("10000000", "8750000", 1250000.0, "12.50", True),
    ("500", "500", 0.0, "0.00", False),
    ("800", "799", 1.0, "0.12", True),
    ("100", "2000", -1900.0, "-1,900.00", False),
    ("0", "100", -100.0, None, False),
    ("100", "", None, None, None),
    ("100", None, None, None, None),
    (" 100 ", "Liên hệ", None, None, None),
    ("12d", "1e3", None, None, None),
]


@pytest.mark.parametrize("o,p,discount,pct,sale", PRICES)
def test_price_rules(spark, o, p, discount, pct, sale):
    df = spark.createDataFrame([(o, p)], "o string, p string").select(
        P.cast_price("o").alias("o"), P.cast_price("p").alias("p"))
    r = df.select(
        P.discount_amount("o", "p").alias("d"),
        P.discount_percent("o", "p").alias("pct"),
        P.sale_flag(P.discount_amount("o", "p")).alias("sale"),
    ).first()
    assert (r.d, r.pct, r.sale) == (discount, pct, sale)


def test_cast_price_reads_trimmed_numerals(spark):
    df = spark.createDataFrame([(" 42 ",), ("-1.5",), ("+7",), ("1,000",), (".5",)], "s string")
    got = [r.v for r in df.select(P.cast_price("s").alias("v")).collect()]
    assert got == [42.0, -1.5, 7.0, None, None]


def test_discount_percent_rounds_half_even_on_double(spark):
    df = spark.createDataFrame([(8.0, 7.99)], "o double, p double")
    got = df.select(P.discount_percent("o", "p").alias("x")).first().x
    assert got == "0.12"
    assert F is not None
