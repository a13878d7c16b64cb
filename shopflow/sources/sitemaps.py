"""Stored sitemap documents: sitemap indexes and URL sets.

Each stored document is one row ``(doc_id, url, content_type, fetched_at, xml)``.
Bodies are parsed with ``from_xml`` inside the JVM; a body counts only when its
root element is ``sitemapindex`` or ``urlset`` in the sitemaps.org 0.9
namespace and it parses as XML. Empty bodies and HTML error pages give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import strip_runs

SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"

# Root element after an optional XML declaration, comments and white space:
# group 1 is its name, group 2 its attributes.
_ROOT = r"(?s)^\x{FEFF}?\s*(?:<\?xml[^>]*\?>\s*)?(?:<!--.*?-->\s*)*<([A-Za-z_][\w.:-]*)([^>]*)>"
# The prefix that a root element binds to the namespace, '' for the default one.
_NS_ATTR = r"(?s)\sxmlns:?([\w.-]*)\s*=\s*[\"']" + SITEMAP_NS.replace(".", r"\.") + r"[\"']"
_PREFIXES = {"ignoreNamespace": "true"}


def root_is(xml: Column, name: str) -> Column:
    """True when the document's root is ``name`` in the sitemap namespace, with a prefix or without."""
    root = F.regexp_extract(xml, _ROOT, 1)
    attrs = F.regexp_extract(xml, _ROOT, 2)
    prefix = F.regexp_extract(attrs, _NS_ATTR, 1)
    named = F.when(prefix == "", F.lit(name)).otherwise(F.concat(prefix, F.lit(f":{name}")))
    return (root == named) & attrs.rlike(_NS_ATTR)


def sitemap_index_expand(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, child_url)`` for every ``sitemap/loc`` of every index."""
    idx = docs.where(root_is(F.col("xml"), "sitemapindex")).select(
        "doc_id",
        F.from_xml(F.col("xml"), "sitemap array<struct<loc:string>>", _PREFIXES).alias("d"),
    )
    # pos counts every sitemap element; elements without a loc give no row.
    return idx.select("doc_id", F.posexplode("d.sitemap").alias("p", "s")).where(F.col("s.loc").isNotNull()).select(
        "doc_id", (F.col("p") + 1).cast("int").alias("pos"), strip_runs(F.col("s.loc"), "").alias("child_url")
    )


def sitemap_url_entries(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, pos, loc, lastmod)`` for every ``url`` of every URL set.

    ``keep`` names extra document columns carried along (``fetched_at``).
    """
    sets = docs.where(root_is(F.col("xml"), "urlset")).select(
        "doc_id",
        *keep,
        F.from_xml(F.col("xml"), "url array<struct<loc:string,lastmod:string>>", _PREFIXES).alias("d"),
    )
    return sets.select("doc_id", *keep, F.posexplode("d.url").alias("p", "u")).select(
        "doc_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        strip_runs(F.col("u.loc"), "").alias("loc"),
        strip_runs(F.col("u.lastmod"), "").alias("lastmod"),
        *keep,
    )
