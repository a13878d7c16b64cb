"""Vietnamese text folding and label slugs, as JVM-side column expressions.

Specification headings and labels become identifiers (table columns and map
keys), so they are lower-cased, stripped of Vietnamese diacritics and turned
into underscore slugs. Everything here is a ``Column -> Column`` function built
from ``translate`` and ``regexp_replace``; nothing leaves whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnamese letters folded to their base letter, listed per base letter.
FOLD_A = "àáạảãâầấậẩẫăằắặẳẵ"
FOLD_E = "èéẹẻẽêềếệểễ"
FOLD_I = "ìíịỉĩ"
FOLD_O = "òóọỏõôồốộổỗơờớợởỡ"
FOLD_U = "ùúụủũưừứựửữ"
FOLD_Y = "ỳýỵỷỹ"
FOLD_D = "đ"

# Combining marks (grave, acute, circumflex, tilde, breve, hook above, horn,
# dot below) and the modifier circumflex, deleted so that decomposed (NFD)
# text folds like composed text.
DELETED_MARKS = "\u0300\u0301\u0302\u0303\u0306\u0309\u031b\u0323\u02c6"

FOLD_FROM = FOLD_A + FOLD_E + FOLD_I + FOLD_O + FOLD_U + FOLD_Y + FOLD_D
FOLD_TO = (
    "a" * len(FOLD_A)
    + "e" * len(FOLD_E)
    + "i" * len(FOLD_I)
    + "o" * len(FOLD_O)
    + "u" * len(FOLD_U)
    + "y" * len(FOLD_Y)
    + "d"
)

# Separators turned into '_' by the slug: every shortest bracketed span, and
# the characters & , - space and point.
SLUG_SEPARATORS = r"(?s)\(.*?\)|[&,\-. ]"


def fold_diacritics(col: Column | str) -> Column:
    """Lower-case and fold Vietnamese letters to ASCII; NULL stays NULL.

    ``translate`` deletes characters of its source set that have no
    counterpart, so the marks appended after the letters are removed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), FOLD_FROM + DELETED_MARKS, FOLD_TO)


def slugify(col: Column | str) -> Column:
    """Underscore slug of a label after folding; may be the empty string."""
    folded = fold_diacritics(col)
    underscored = F.regexp_replace(folded, SLUG_SEPARATORS, "_")
    collapsed = F.regexp_replace(underscored, "_+", "_")
    return F.regexp_replace(collapsed, "^_|_$", "")


def strip_runs(col: Column | str, chars: str) -> Column:
    """Remove leading and trailing runs of white space and ``chars``.

    White space is Unicode white space (tabs and no-break spaces included),
    which ``trim`` alone would leave behind.
    """
    c = F.col(col) if isinstance(col, str) else col
    cls = "[\\s" + "".join("\\" + ch for ch in chars) + "]+"
    return F.regexp_replace(c, f"(?U)^{cls}|{cls}$", "")


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL, empty or white-space-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.regexp_replace(c, r"(?U)\s+", "") != "", c)
