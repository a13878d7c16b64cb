"""Small made-up documents, odd rows included."""

import pytest

SCHEMA = "doc_id long, text string, lang string, component_id long, id long, label string, digest string, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts; other columns have names that the operators use themselves."""
    def build(texts, first=1):
        rows = [(first + k, t, "en", None, None, None, None, None) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


#: Null, empty, white space, one sign, repeats and a long text.
ODD = [None, "", " ", "x", "x", "same words here", "same  words\there", "ü" * 3, "long word " * 20_000]


@pytest.fixture()
def odd(documents):
    return documents(ODD).union(documents(["no id"]).selectExpr("null", "text", "null", "null", "null", "null", "null", "null"))
