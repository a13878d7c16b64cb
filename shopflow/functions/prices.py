"""Price casts and discount arithmetic.

Prices arrive as text scraped from hidden inputs (``"47410000"``, ``""``,
``"Liên hệ"``). They are cast only when they read as a plain decimal numeral,
so malformed text gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optional fraction.
NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_price(col: Column | str) -> Column:
    """Text to double when, trimmed of Unicode white space, it is a numeral."""
    trimmed = F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(NUMERAL), trimmed.try_cast("double"))


def discount_amount(origin: Column | str, present: Column | str) -> Column:
    """List price minus selling price; negative when the selling price is higher."""
    return _c(origin) - _c(present)


def discount_percent(origin: Column | str, present: Column | str) -> Column:
    """Discount as a percentage of the list price, two decimals, as text.

    ``format_number`` rounds half to even on the double and groups thousands,
    so -1900 reads ``-1,900.00``. A zero list price gives NULL.
    """
    o, p = _c(origin), _c(present)
    return F.format_number(F.try_divide(o - p, o) * F.lit(100.0), 2)


def sale_flag(discount: Column | str) -> Column:
    """True when the discount is positive; NULL when it is unknown."""
    return _c(discount) > F.lit(0.0)
