"""Product records from stored product pages.

URL keys, hidden price inputs and the product JSON-LD are read with JVM
expressions (``try_parse_url``, ``regexp_substr``, ``try_parse_json``);
specification boxes go through ``spec_boxes`` in one ``mapInArrow`` pass and
are then cleaned and folded into maps with higher-order functions, per page,
without a shuffle. Pages that yield no record go to a reject list with the
first reason that applies.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J
from shopflow.functions import times as T
from shopflow.functions.text import slugify, strip_runs
from shopflow.operators import spec_boxes
from shopflow.operators.boundary import evaluate_once
from shopflow.operators.spec_boxes import BOXES_TYPE, boxes_mapper
from shopflow.profile import DEFAULT_PROFILE, StoreProfile

RECORD_COLUMNS = [
    "page_id",
    "url",
    "source",
    "crawled_at",
    "category",
    "product_id",
    "product_name",
    "price_origin",
    "price_present",
    "price",
    "image",
    "description",
    "brand",
    "price_valid_until",
    "review",
    "specs",
]

REJECT_REASONS = ("http_error", "bad_url", "no_jsonld", "bad_jsonld", "bad_shape")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ------------------------------------------------------------ URL keys


def url_segments(url: Column | str) -> Column:
    """Non-empty path segments of a URL (query and fragment excluded)."""
    path = F.try_parse_url(_c(url), F.lit("PATH"))
    return F.filter(F.split(path, "/"), lambda s: s != "")


def url_product_key(url: Column | str) -> tuple[Column, Column]:
    """``(category, product_id)``: the first two path segments, NULL if absent."""
    segs = url_segments(url)
    return F.get(segs, 0), F.get(segs, 1)


# ------------------------------------------------------------ hidden inputs


# What stands in a tag: a quoted value may hold any sign, '>' included. Repeats are
# possessive, since others would use the stack once for each word of a long page.
_IN_TAG = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""


def _tag_with_id(element_id: str) -> str:
    """A pattern of opening tags whose id is exactly ``element_id``."""
    v = element_id.replace(".", r"\.")
    own = rf"""\sid\s*+=\s*+(?:"{v}"|'{v}')"""
    return rf"""<[A-Za-z](?:[^<>"'\s]++|(?!{own})\s|"[^"]*+"|'[^']*+')*+{own}{_IN_TAG}>"""


def _up_to(tag: str) -> str:
    """A pattern of the page before the first ``tag``, in one pass.

    Comments, scripts and tags are passed over whole, so nothing in them counts as an element.
    """
    script = rf"<(?i:script)\b{_IN_TAG}>.*?(?:</(?i:script)\s*+>|\z)"
    return rf"(?s)\A(?:[^<]++|(?!{tag})(?:<!--.*?(?:-->|\z)|{script}|</?[A-Za-z]{_IN_TAG}>|<))*+"


def element_tag(html: Column | str, element_id: str) -> Column:
    """The opening tag of the first element whose id is exactly ``element_id``; NULL when none."""
    tag = _tag_with_id(element_id)
    found = F.regexp_extract(_c(html), f"{_up_to(tag)}({tag})", 1)
    return F.when(_c(html).contains(element_id), F.nullif(found, F.lit("")))


def attr_value(tag: Column, name: str) -> Column:
    """An attribute's value within a tag, as written; NULL when absent."""
    found = F.regexp_substr(tag, F.lit(rf"""\s{name}\s*=\s*("[^"]*"|'[^']*')"""))
    quoted = F.regexp_extract(found, r"""("[^"]*"|'[^']*')$""", 1)
    return F.when(found.isNotNull(), F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def html_price_attrs(html: Column | str, profile: StoreProfile = DEFAULT_PROFILE) -> tuple[Column, Column]:
    """``(price_origin, price_present)`` texts from the hidden price inputs."""
    return (
        attr_value(element_tag(html, profile.price_origin_id), "value"),
        attr_value(element_tag(html, profile.price_present_id), "value"),
    )


# ------------------------------------------------------------ JSON-LD


def jsonld_text(html: Column | str, profile: StoreProfile = DEFAULT_PROFILE) -> Column:
    """Text content of the first element with the JSON-LD id; NULL when none.

    An element left unclosed reads to the end of the page.
    """
    tag = _tag_with_id(profile.jsonld_id)
    # The text is taken with the sign before it, which tells an empty one from none.
    element = rf"(?=<([A-Za-z][\w-]*+)){tag[:-1]}(>.*?)(?:</\1\s*+>|\z)"
    found = F.regexp_extract(_c(html), _up_to(tag) + element, 2)
    return F.when(_c(html).contains(profile.jsonld_id) & (found != ""), F.substring(found, F.lit(2), F.length(found)))


def jsonld_fields(ld: Column) -> dict[str, Column]:
    """Product fields of a parsed JSON-LD object (a VARIANT, NULL if unusable)."""
    offers = J.field(ld, "$.offers")
    brand = J.field(ld, "$.brand")
    offers_bad = offers.isNotNull() & (J.kind(offers) != "OBJECT")
    brand_bad = brand.isNotNull() & (J.kind(brand) != "OBJECT")
    name = J.field(ld, "$.brand.name")
    brand_list = F.coalesce(J.string_list(name, "$"), F.array().cast("array<string>"))
    return {
        "product_name": J.text(ld, "$.name"),
        "description": J.text(ld, "$.description"),
        "price": F.when(~offers_bad, J.number(ld, "$.offers.price")),
        "price_valid_until": F.when(~offers_bad, J.text(ld, "$.offers.priceValidUntil")),
        "image": J.json_text(ld, "$.image"),
        "review": J.json_text(ld, "$.review"),
        "brand": F.when(~brand_bad, brand_list),
        "bad_shape": offers_bad | brand_bad,
    }


# ------------------------------------------------------------ pages -> fields


def page_fields(pages: DataFrame, profile: StoreProfile = DEFAULT_PROFILE, keep_html: bool = False,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Every JVM-side field of each page plus its reject reason (NULL: usable).

    Columns: page_id, url, status, fetched_at, source, crawled_at, category,
    product_id, price_origin, price_present, the JSON-LD fields, reason, and
    the ``extra`` input columns carried along.
    """
    html = F.col("html")
    cat, pid = url_product_key("url")
    # The JSON-LD regex and parse decide the reject reason; they run once,
    # before a boundary no filter is pushed below. Everything else is derived
    # after it, so a job that does not use a field never computes it.
    stage = pages.select(
        "page_id", "url", "status", "fetched_at", "html", *extra,
        profile.source_of_url(F.col("url")).alias("source"),
        T.utc_text("fetched_at").alias("crawled_at"),
        cat.alias("category"), pid.alias("product_id"),
        jsonld_text(html, profile).alias("_ld_text"),
        (html.isNull() | (F.col("status") < 200) | (F.col("status") > 299)).alias("_http_error"),
    )
    parsed = evaluate_once(stage.select(
        *[c for c in stage.columns if c != "_ld_text"],
        F.col("_ld_text").isNull().alias("_no_ld"),
        J.parse_object(F.col("_ld_text")).alias("_ld"),
    ))
    fields = jsonld_fields(F.col("_ld"))
    prices = html_price_attrs(html, profile)
    reason = (
        F.when(F.col("_http_error"), F.lit("http_error"))
        .when(F.col("product_id").isNull(), F.lit("bad_url"))
        .when(F.col("_no_ld"), F.lit("no_jsonld"))
        .when(F.col("_ld").isNull(), F.lit("bad_jsonld"))
        .when(fields["bad_shape"], F.lit("bad_shape"))
    )
    out = parsed.select(
        "page_id", "url", "status", "fetched_at", *(["html"] if keep_html else []), *extra,
        "source", "crawled_at", "category", "product_id",
        prices[0].alias("price_origin"), prices[1].alias("price_present"),
        *[c.alias(n) for n, c in fields.items()],
        reason.alias("reason"),
    )
    return out


def with_boxes(df: DataFrame, profile: StoreProfile = DEFAULT_PROFILE, drop_html: bool = True) -> DataFrame:
    """Add the parsed specification ``boxes`` of the ``html`` column (mapInArrow)."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if not (drop_html and f.name == "html")]
    schema = ", ".join(fields + [f"boxes {BOXES_TYPE}"])
    # Ship the parser with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(spec_boxes)
    # Pages that never name the box class have no box; their text stays in the JVM.
    html = F.col("html")
    needed = df if not drop_html else df.withColumn(
        "html", F.when(html.isNull() | html.contains(profile.spec_box_class), html).otherwise(""))
    return needed.mapInArrow(
        boxes_mapper("html", profile.spec_box_class, profile.default_spec_group, drop_html), schema)


# ------------------------------------------------------------ boxes -> pairs and maps


def clean_label(label: Column) -> Column:
    return strip_runs(label, ":")


def clean_value(value: Column) -> Column:
    return strip_runs(value, ".")


def _clean_items(box: Column) -> Column:
    """The box's items as ``(item_pos, label slug, value)``, incomplete ones dropped."""
    cleaned = F.transform(
        box["items"],
        lambda it: F.struct(
            it["item_pos"].alias("item_pos"),
            slugify(clean_label(it["label"])).alias("label"),
            clean_value(it["value"]).alias("value"),
            clean_label(it["label"]).alias("_raw_label"),
        ),
    )
    return F.filter(
        cleaned,
        lambda it: it["_raw_label"].isNotNull() & (it["_raw_label"] != "") & it["value"].isNotNull()
        & (it["value"] != "") & (it["label"] != ""),
    )


def incomplete_pairs(boxes: Column) -> Column:
    """Number of items that cleaning drops, over all boxes of a page."""
    total = F.aggregate(boxes, F.lit(0), lambda acc, b: acc + F.size(b["items"]))
    kept = F.aggregate(boxes, F.lit(0), lambda acc, b: acc + F.size(_clean_items(b)))
    return F.coalesce(total - kept, F.lit(0))


def add_spec_maps(df: DataFrame, boxes: str = "boxes", out: str = "specs") -> DataFrame:
    """Add ``map<group slug, map<label slug, value>>`` of a page's boxes.

    Boxes with one group slug merge; a repeated label keeps the value of the
    later item in document order; a box without surviving pairs still gives
    its group, as an empty map when nothing else fills it. Each step is its
    own projection, so every array is computed once per page: walking the
    cleaned pairs backwards, the first value seen for a (group, label) is the
    document's last one.
    """
    s1 = df.withColumn("_sb", F.transform(
        F.col(boxes), lambda b: F.struct(slugify(b["spec_group"]).alias("g"), _clean_items(b).alias("items"))))
    s2 = s1.withColumn("_groups", F.array_distinct(F.transform("_sb", lambda b: b["g"]))).withColumn(
        "_pairs", F.flatten(F.transform("_sb", lambda b: F.transform(
            b["items"], lambda it: F.struct(F.concat(b["g"], F.lit("\u0001"), it["label"]).alias("k"),
                                            b["g"].alias("g"), it["label"].alias("label"), it["value"].alias("value"))))))
    s3 = s2.withColumn("_pairs", F.reverse("_pairs")).withColumn(
        "_keys", F.array_distinct(F.transform("_pairs", lambda e: e["k"])))
    s4 = s3.withColumn("_last", F.transform("_keys", lambda k: F.filter("_pairs", lambda e: e["k"] == k)[0]))
    folded = F.map_from_arrays(F.col("_groups"), F.transform("_groups", lambda g: F.map_from_entries(F.transform(
        F.filter("_last", lambda e: e["g"] == g), lambda e: F.struct(e["label"], e["value"])))))
    return s4.withColumn(out, folded).drop("_sb", "_groups", "_pairs", "_keys", "_last")


def explode_pairs(df: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per item: ``keep`` columns, box_pos, item_pos, spec_group, label, value."""
    b = df.select(*keep, F.explode("boxes").alias("b"))
    i = b.select(*keep, F.col("b.box_pos").alias("box_pos"), F.col("b.spec_group").alias("spec_group"),
                 F.explode("b.items").alias("i"))
    return i.select(*keep, "box_pos", F.col("i.item_pos").alias("item_pos"), "spec_group",
                    F.col("i.label").alias("label"), F.col("i.value").alias("value"))


def clean_pairs(pairs: DataFrame) -> DataFrame:
    """Strip and slug exploded pairs; drop incomplete ones."""
    raw_label = clean_label(F.col("label"))
    value = clean_value(F.col("value"))
    label = slugify(raw_label)
    out = pairs.select(
        *[c for c in pairs.columns if c not in ("spec_group", "label", "value")],
        slugify(F.col("spec_group")).alias("spec_group"), label.alias("label"), value.alias("value"),
        raw_label.alias("_raw"),
    )
    return out.where(
        F.col("_raw").isNotNull() & (F.col("_raw") != "") & F.col("value").isNotNull() & (F.col("value") != "")
        & (F.col("label") != "")
    ).drop("_raw")


def records(fields_with_boxes: DataFrame) -> DataFrame:
    """Product records of usable pages (reason NULL), with specs maps."""
    ok = add_spec_maps(fields_with_boxes.where(F.col("reason").isNull()), "boxes", "_specs")
    specs = F.coalesce(F.col("_specs"), F.create_map().cast("map<string,map<string,string>>"))
    return ok.select(*[c for c in RECORD_COLUMNS if c != "specs"], specs.alias("specs"),
                     *[c for c in ok.columns if c in ("fetched_at",)])
