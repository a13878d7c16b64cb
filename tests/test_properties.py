"""Property tests: slugs are idempotent and ignore Unicode composition."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.functions.text import fold_diacritics, slugify

ALPHABET = "aăâbcdđeêghiklmnoôơpqrstuưvxyÀÁẠẢÃẦẤẬẨẪẰẮẶẲẴÈÉẸẺẼỀẾỆỂỄÌÍỊỈĨÒÓỌỎÕỒỐỘỔỖỜỚỢỞỠÙÚỤỦŨỪỨỰỬỮỲÝỴỶỸĐ" \
           "0123456789 ()&,-./:%_\t"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_slug_is_idempotent_and_composition_free(spark, values):
    rows = [(v, unicodedata.normalize("NFD", v)) for v in values]
    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select(slugify("a").alias("s"), slugify("b").alias("t")).select(
        "s", "t", slugify("s").alias("ss"), fold_diacritics("s").alias("fs")).collect()
    for r in out:
        assert r.s == r.t
        assert r.s == r.ss
        assert r.s == r.fs
        assert not r.s.startswith("_") and not r.s.endswith("_") and "__" not in r.s
