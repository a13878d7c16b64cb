"""Reading JSON fields of varying shape, decided per row.

Crawled JSON gives the same field different shapes on different rows: a brand
is a list or a lone string, an image a list, a string or an object, a price a
number or text. Each document is parsed once into a ``VARIANT`` and every field
is read from it with ``try_variant_get``; the shape test (``schema_of_variant``)
runs per row, so one odd row never changes the type of the whole batch the way
schema inference would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.prices import NUMERAL


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(text: Column | str) -> Column:
    """The text parsed as a VARIANT when it is a JSON object, else NULL."""
    v = F.try_parse_json(_c(text))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path (NULL when missing)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The shape of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, ... or NULL."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(True))


def text(v: Column, path: str = "$") -> Column:
    """A field as text: a JSON string as is, other values as their JSON text;
    NULL when missing or JSON null."""
    x = field(v, path)
    return F.when(~is_json_null(x), F.try_variant_get(x, "$", "string"))


def json_text(v: Column, path: str = "$") -> Column:
    """The JSON text of a field's value; NULL when missing or JSON null."""
    x = field(v, path)
    return F.when(~is_json_null(x), F.to_json(x))


def number(v: Column, path: str = "$", comma_decimal: bool = False) -> Column:
    """A field as double: a JSON number, or text that is a plain numeral.

    With ``comma_decimal`` a ',' in text reads as a decimal point ("4,5").
    """
    x = field(v, path)
    k = kind(x)
    s = F.try_variant_get(x, "$", "string")
    if comma_decimal:
        s = F.replace(s, F.lit(","), F.lit("."))
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    numeric = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return (
        F.when(numeric, F.try_variant_get(x, "$", "double"))
        .when((k == "STRING") & s.rlike(NUMERAL), s.try_cast("double"))
    )


def string_list(v: Column, path: str = "$") -> Column:
    """A list of strings as is, a lone string wrapped, else NULL."""
    x = field(v, path)
    k = kind(x)
    return (
        F.when(k == "ARRAY", F.try_variant_get(x, "$", "array<string>"))
        .when(k == "STRING", F.array(F.try_variant_get(x, "$", "string")))
    )


def object_members_as_text(v: Column, exclude: list[str]) -> Column:
    """``map<string, map<string,string>>`` of every top-level key, other than
    ``exclude``, whose value is a JSON object, with its members as text."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    objects = F.map_filter(
        members,
        lambda k, x: (~k.isin(*exclude)) & F.schema_of_variant(x).startswith("OBJECT"),
    )
    return F.transform_values(
        objects,
        lambda k, x: F.transform_values(
            F.try_variant_get(x, "$", "map<string,variant>"),
            lambda k2, y: F.when(~is_json_null(y), F.try_variant_get(y, "$", "string")),
        ),
    )
