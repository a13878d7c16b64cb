"""End-to-end jobs: extract, land, normalise, publish, advance the watermark.

Every job writes its outputs under a warehouse folder and the next job reads
them back, which both cuts lineage and makes each step restartable on its
own. Tables are folders of numbered versions (``v=<number>_<ingest_id>_<source>``);
a job reads the last finished version and writes the next one, never its input, so
any step can be run again, after a failure too, and an older batch can be published
later.

Warehouse layout::

    landing/source=.../ingest_id=.../part-*.txt   raw JSON lines, <= 1,000 per file
    rejects/source=.../ingest_id=...               pages without a record, with reason
    missing/source=.../ingest_id=...               frontier URLs without a stored page
    normalized/source=.../ingest_id=...            normalised batch snapshots
    quarantine/source=.../ingest_id=...            batch rows without a product key
    common/v=...                                   common table versions
    category/<category>/v=...                      wide per-category table versions
    master/v=...                                   master table versions
    watermarks/v=...                               watermark table versions
    run_stats/source=.../ingest_id=...             records, rejects and dropped spec items per run
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import times as TM
from shopflow.operators import extract as X
from shopflow.operators import frontier as FR
from shopflow.operators import merge as M
from shopflow.operators import normalize as N
from shopflow.operators import reshape as RS
from shopflow.plans import catalog as C
from shopflow.plans import pages as PG
from shopflow.plans.common import batch_or_latest, default_as_of, lines
from shopflow.profile import DEFAULT_PROFILE, StoreProfile
from shopflow.session import work_dir
from shopflow.sources import landing
from shopflow.sources import sinks as SK
from shopflow.sources.tables import path_exists, read_table

EXTRACT_COLUMNS = ["ingest_id", "lastmod"] + X.RECORD_COLUMNS


class Warehouse:
    """Paths of one warehouse root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"

    def category(self, category: str) -> str:
        return f"{self.root}/category/{safe_name(category)}"


def safe_name(text: str) -> str:
    """A folder name for a category, a different one for each."""
    return quote(text, safe="").replace(".", "%2E") or "%"


def batch_version(source: str, ingest_id: str) -> str:
    return f"{ingest_id}_{source}"


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the last finished version of a versioned table, or None."""
    return SK.latest_version(spark, table_root)


def latest_table(spark: SparkSession, table_root: str, stored: DataFrame) -> DataFrame:
    """The last version that the warehouse holds, or the ``stored`` table before the first."""
    path = latest_version(spark, table_root)
    return spark.read.parquet(path) if path else stored


# ------------------------------------------------------------ extraction


def landing_lines(records: DataFrame) -> DataFrame:
    """Records as landed JSON lines ``(source, ingest_id, line)``.

    Core keys come first (``lastmod`` as ``updated_at``, image and review as
    JSON values), then each specification group as a top-level object; a group
    named like a core key is renamed so that every key stays unique.
    """
    core_keys = list(landing.CORE_KEYS)
    core = F.to_json(F.struct(
        "url",
        F.date_format(F.col("lastmod"), "yyyy-MM-dd").alias("updated_at"),
        "crawled_at", "category", "product_id", "product_name", "price_origin", "price_present", "price",
        F.try_parse_json(F.col("image")).alias("image"),
        "description", "brand",
        F.try_parse_json(F.col("review")).alias("review"),
        F.col("price_valid_until").alias("price_valid_ultil"),
    ), {"ignoreNullFields": "false"})
    groups = F.transform_keys(
        F.col("specs"), lambda k, v: F.when(k.isin(*core_keys), F.concat(k, F.lit("_group"))).otherwise(k))
    stage = records.select("source", "ingest_id", core.alias("_core"), groups.alias("_groups"))
    head = F.expr("substring(_core, 1, length(_core) - 1)")
    tail = F.expr("substring(to_json(_groups), 2)")
    line = F.when(F.size("_groups") > 0, F.concat(head, F.lit(","), tail)).otherwise(F.col("_core"))
    return stage.select("source", "ingest_id", line.alias("line"))


def parse_pages(pages: DataFrame, profile: StoreProfile = DEFAULT_PROFILE, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fields, reject reason, specification boxes and number of dropped items of each page."""
    parsed = X.with_boxes(X.page_fields(pages, profile, keep_html=True, extra=extra), profile)
    return parsed.withColumn("_dropped", X.incomplete_pairs(F.col("boxes")))


def extract_batch(
    spark: SparkSession,
    root: str,
    source: str,
    as_of,
    mode: str = "daily",
    lookback_days: int = 1,
    warehouse: Warehouse | None = None,
    profile: StoreProfile = DEFAULT_PROFILE,
    watermarks: DataFrame | None = None,
    listed: DataFrame | None = None,
    parsed_pages: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Stored sitemaps and pages to one raw batch of ``source``.

    ``watermarks`` default to the warehouse's last ones, or else the stored table.
    A series of runs gives the frontier (``listed``) and the ``parse_pages`` rows of
    every page that its runs may choose, so that no run reads all stored pages again.

    Returns ``records``, ``rejects`` and ``missing`` frames. With a warehouse
    the records are landed as JSON lines and the side outputs written, and the
    returned frames are read back from storage.
    """
    as_of_ts = TM.as_of_literal(as_of)
    ingest_id = TM.as_of_batch_id(as_of)
    fr = (PG.frontier(spark, root, profile) if listed is None else listed).where(F.col("source") == source)
    if mode == "full":
        selected = FR.incremental(fr, None, "full")
    else:
        if watermarks is None:
            watermarks = read_table(spark, root, "watermarks")
            watermarks = latest_table(spark, warehouse.watermarks, watermarks) if warehouse else watermarks
        # A change dated after the run is left to the run of its day.
        known = fr.where(F.col("lastmod").isNull() | (F.col("lastmod") <= F.lit(TM.as_utc(as_of).date())))
        selected = FR.incremental(known, watermarks, "daily", lookback_days, profile)
    if warehouse is not None and listed is None:
        # Several outputs start from the frontier; the sitemaps are parsed for it once.
        frontier_path = work_dir(spark, "frontier")
        selected.write.parquet(frontier_path)
        selected = spark.read.schema(selected.schema).parquet(frontier_path)
    stored = (PG.pages(spark, root) if parsed_pages is None else parsed_pages).where(F.col("fetched_at") <= as_of_ts)
    missing = FR.missing_pages(selected, stored)
    if parsed_pages is None:
        chosen = FR.page_join(selected, stored.select("url", "page_id", "fetched_at", "status", "html"),
                              ("page_id", "fetched_at", "status", "html"))
        parsed = parse_pages(chosen.withColumnRenamed("lastmod", "_lastmod"), profile, extra=("_lastmod",))
    else:
        chosen = FR.page_join(selected, stored).select("page_id", F.col("lastmod").alias("_lastmod"))
        parsed = stored.join(chosen, "page_id")
    staged = parsed.withColumn("ingest_id", F.lit(ingest_id))
    if warehouse is not None:
        stage_path = f"{warehouse.root}/_extract_stage/source={source}/ingest_id={ingest_id}"
        staged.write.mode("overwrite").parquet(stage_path)
        staged = spark.read.parquet(stage_path)
    ok = X.add_spec_maps(staged.where("reason IS NULL"), "boxes", "_specs")
    specs = F.coalesce(F.col("_specs"), F.create_map().cast("map<string,map<string,string>>"))
    records = ok.select("ingest_id", F.col("_lastmod").alias("lastmod"),
                        *[c for c in X.RECORD_COLUMNS if c != "specs"], specs.alias("specs")).select(*EXTRACT_COLUMNS)
    rejects = staged.where("reason IS NOT NULL").select("page_id", "url", "reason", F.lit(source).alias("source"),
                                                          "ingest_id")
    missing = missing.select("url", "source", "lastmod", F.lit(ingest_id).alias("ingest_id"))
    if warehouse is None:
        return {"records": records, "rejects": rejects, "missing": missing}
    # Each output replaces the one of an earlier run of this batch, also when it is empty.
    SK.write_text_lines(landing_lines(records).select("line"), _part(warehouse.landing, source, ingest_id), mode="overwrite")
    _write_part(rejects, warehouse.rejects, source, ingest_id)
    _write_part(missing, warehouse.missing, source, ingest_id)
    # The run's report: records, rejects and spec items dropped as incomplete.
    stats = staged.agg(
        F.count_if(F.col("reason").isNull()).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejects"),
        F.coalesce(F.sum("_dropped"), F.lit(0)).cast("bigint").alias("incomplete_pairs"),
    ).select(F.lit(source).alias("source"), F.lit(ingest_id).alias("ingest_id"), "*")
    _write_part(stats, warehouse.run_stats, source, ingest_id)
    return {
        "records": records,
        "rejects": _read_part(spark, warehouse.rejects, source, ingest_id),
        "missing": _read_part(spark, warehouse.missing, source, ingest_id),
        "stats": _read_part(spark, warehouse.run_stats, source, ingest_id),
    }


def _part(root: str, source: str, ingest_id: str) -> str:
    """Folder of one batch within a table that is stored by batch."""
    return f"{root}/source={source}/ingest_id={ingest_id}"


def _write_part(df: DataFrame, root: str, source: str, ingest_id: str) -> None:
    df.drop("source", "ingest_id").write.mode("overwrite").parquet(_part(root, source, ingest_id))


def _read_part(spark: SparkSession, root: str, source: str, ingest_id: str) -> DataFrame | None:
    if not path_exists(spark, root):
        return None
    df = spark.read.option("basePath", root).parquet(root)
    return df.where((F.col("source") == source) & (F.col("ingest_id").cast("string") == ingest_id))


def extract_batch_incremental(spark: SparkSession, root: str, source: str | None = None, as_of=None,
                              lookback_days: int = 1) -> DataFrame:
    """One day's raw batch of a storefront: URLs changed since its watermark."""
    source = source or next(iter(DEFAULT_PROFILE.domains.values()))
    as_of = as_of or default_as_of(lines(spark, root))
    wh = Warehouse(work_dir(spark, "extract"))
    return extract_batch(spark, root, source, as_of, "daily", lookback_days, wh)["records"]


def extract_batch_full(spark: SparkSession, root: str, source: str | None = None, as_of=None) -> DataFrame:
    """A full raw batch of a storefront: every listed product URL."""
    source = source or next(iter(DEFAULT_PROFILE.domains.values()))
    as_of = as_of or default_as_of(lines(spark, root))
    wh = Warehouse(work_dir(spark, "extract"))
    return extract_batch(spark, root, source, as_of, "full", 0, wh)["records"]


# ------------------------------------------------------------ normalise and store


def normalize_and_store(spark: SparkSession, all_lines: DataFrame, source: str, ingest_id: str, as_of,
                        warehouse: Warehouse) -> DataFrame:
    """Normalise one landed batch, store its snapshot and read it back.

    The snapshot keeps each ``line``, which decides between records of one product
    crawled at the same time. An empty batch writes nothing and gives no rows.
    """
    rows = N.normalized_lines(landing.batch_lines(all_lines, source, ingest_id), as_of, source_tag=source, keep_line=True)
    if not SK.write_batch_snapshot(rows, warehouse.normalized):
        return spark.createDataFrame([], rows.schema)
    return SK.read_batch_snapshot(spark, warehouse.normalized, rows.schema, source, ingest_id)


def normalize_batch(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None,
                    as_of=None) -> DataFrame:
    """The normalised snapshot of one landed batch, written and read back."""
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, source, ingest_id)
    as_of = as_of or default_as_of(all_lines)
    return normalize_and_store(spark, all_lines, s, i, as_of, Warehouse(work_dir(spark, "normalize"))).drop("line")


def sink_batch_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recent batch's normalised snapshot, stored twice and read back once."""
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, None, None)
    wh = Warehouse(work_dir(spark, "snapshot"))
    as_of = default_as_of(all_lines)
    normalize_and_store(spark, all_lines, s, i, as_of, wh)
    return normalize_and_store(spark, all_lines, s, i, as_of, wh).drop("line")


def sink_jsonl_chunked(spark: SparkSession, root: str) -> DataFrame:
    """The most recent batch's raw records written as JSON lines; one row per file."""
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, None, None)
    path = work_dir(spark, "jsonl")
    SK.write_jsonl(landing.scan_json_batch(landing.batch_lines(all_lines, s, i)), path)
    return SK.file_line_counts(spark, path)


def create_table_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Columns of a table created (when absent) from a normalised batch's schema."""
    path = work_dir(spark, "table") + "/common"
    all_lines = lines(spark, root)
    schema = N.normalize_batch(all_lines, *batch_or_latest(all_lines, None, None), default_as_of(all_lines)).schema
    SK.create_table_if_absent(spark, schema, path)
    SK.create_table_if_absent(spark, schema, path)
    rows = M.schema_rows(spark.read.parquet(path).schema)
    return spark.createDataFrame(rows, "pos int, name string, data_type string, nullable boolean")


def sink_csv_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The crawl runs written twice as a headerless CSV data set (the second
    write replaces the first) and read back with their schema."""
    runs = read_table(spark, root, "crawl_runs")
    path = work_dir(spark, "csv")
    SK.write_csv_overwrite(runs, path)
    SK.write_csv_overwrite(runs, path)
    return spark.read.schema(runs.schema).csv(path)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """A stored table loaded by path: the common table's products on sale,
    with the filter and the projection pushed into the Parquet scan."""
    from shopflow.sources.tables import scan_table as scan, table_path

    df = scan(spark, table_path(root, "catalog_products"))
    return df.where(F.col("is_sale_off")).select("product_id", "category", "price_origin", "price_present", "discount")


# ------------------------------------------------------------ publish


def publish_common_batch(spark: SparkSession, snapshot: DataFrame, target: DataFrame | None, source: str,
                         ingest_id: str, as_of, warehouse: Warehouse, strategy: str = "auto") -> DataFrame:
    """Upsert one normalised batch into the common table and write a new version."""
    quarantined = M.blank_key_rows(snapshot)
    SK.write_batch_snapshot(quarantined, warehouse.quarantine)
    if target is None:
        table_schema = T.StructType(
            [snapshot.schema[c] for c in N.COMMON_COLUMNS] + [T.StructField("created_at", T.StringType())])
        SK.create_table_if_absent(spark, table_schema, SK.version_path(warehouse.common, "00000000_empty"))
        target = spark.read.parquet(SK.version_path(warehouse.common, "00000000_empty"))
    merged = C.merge_batch_into_common(target, snapshot, as_of, strategy)
    path = SK.write_next_version(merged, warehouse.common, batch_version(source, ingest_id))
    return spark.read.parquet(path)


def publish_common(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None,
                   as_of=None) -> DataFrame:
    """The common table after publishing one landed batch, written and read back."""
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, source, ingest_id)
    as_of = as_of or default_as_of(all_lines)
    wh = Warehouse(work_dir(spark, "common"))
    snap = normalize_and_store(spark, all_lines, s, i, as_of, wh)
    return publish_common_batch(spark, snap, C.catalog(spark, root), s, i, as_of, wh)


def publish_categories(spark: SparkSession, snapshot: DataFrame, source: str, ingest_id: str, as_of,
                       warehouse: Warehouse, parallel_tables: int = 8) -> DataFrame:
    """Upsert one batch into one wide, pruned table per category.

    One aggregation gives every category's column set and one small action
    the spec label vocabulary; the wide rows are staged once, partitioned by
    category, so each category's upsert reads only its own partition.
    """
    rows = M.non_blank_key(snapshot.where(F.col("category").isNotNull())).withColumn("updated_at", F.lit(TM.as_of_text(as_of)))
    tie = ["line"] if "line" in rows.columns else ["url", "product_name"]
    latest = M.latest_per_key(rows, ["category", "product_id"], ["crawled_at", *tie]).drop("line")
    core = [c for c in latest.columns if c != RS.SPECS]
    column_sets: dict[str, list[str]] = {}
    for r in RS.category_column_sets(latest).collect():
        column_sets.setdefault(r["category"], []).append(r["column_name"])
    pairs = RS.spec_pairs_index(latest)
    wide = RS.specs_to_columns(latest, core, pairs).withColumn("_part", F.col("category"))
    stage = f"{warehouse.root}/_category_stage/source={source}/ingest_id={ingest_id}"
    wide.write.mode("overwrite").partitionBy("_part").parquet(stage)
    staged = spark.read.parquet(stage)
    batch_rows = {r["category"]: r["n"] for r in latest.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}

    def publish_one(category: str) -> tuple[str, str, int, int]:
        wanted = set(column_sets[category])
        cols = [c for c in staged.columns if c in wanted]
        batch = staged.where(F.col("_part") == category).select(*[F.col(f"`{c}`") for c in cols])
        table_root = warehouse.category(category)
        prev = latest_version(spark, table_root)
        target = spark.read.parquet(prev).drop("v") if prev else spark.createDataFrame([], SK.nullable(batch.schema))
        # One grouped merge per category: no size-check actions inside the loop.
        merged = M.upsert_coalesce(target, batch, "product_id", insert_only={}, strategy="shuffle")
        path = SK.write_next_version(merged, table_root, batch_version(source, ingest_id))
        return (category, path, len(merged.columns), batch_rows.get(category, 0))

    # Categories are independent tables: their jobs run concurrently.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        out = list(pool.map(publish_one, sorted(column_sets)))
    return spark.createDataFrame(out, "category string, table_path string, columns int, batch_rows bigint")


def publish_by_category(spark: SparkSession, root: str, source: str | None = None, ingest_id: str | None = None,
                        as_of=None) -> DataFrame:
    """One row per category table written for the most recent batch."""
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, source, ingest_id)
    as_of = as_of or default_as_of(all_lines)
    wh = Warehouse(work_dir(spark, "category"))
    snap = normalize_and_store(spark, all_lines, s, i, as_of, wh)
    return publish_categories(spark, snap, s, i, as_of, wh)


def publish_into_master(spark: SparkSession, products: DataFrame, table_root: str, as_of, mapping: dict[str, str],
                        key: str = "product_id", source_key: str | None = None, target: DataFrame | None = None) -> DataFrame:
    """Upsert any product table into the versioned master table at ``table_root``.

    ``mapping`` gives each master column from a source expression, and the keys name
    the product id on either side. The upsert starts from ``target``, or else from
    the last version; without either, the table is created from the mapping first.
    """
    if target is None and latest_version(spark, table_root) is None:
        mapped = M.project_mapping(products, mapping).schema
        SK.create_table_if_absent(spark, T.StructType([*mapped.fields, T.StructField("uuid", T.StringType())]),
                                  SK.version_path(table_root, "00000000_empty"))
    if target is None:
        target = spark.read.parquet(latest_version(spark, table_root))
    merged = C.master_after_publish(products, target, as_of, mapping, key, source_key)
    return spark.read.parquet(SK.write_next_version(merged, table_root, TM.as_of_batch_id(as_of)))


def publish_master(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The master table after publishing the common table, written and read back."""
    as_of = as_of or default_as_of(lines(spark, root))
    wh = Warehouse(work_dir(spark, "master"))
    return publish_into_master(spark, C.catalog(spark, root), wh.master, as_of, C.MASTER_MAPPING, target=C.master(spark, root))


def onboard_retailer_master(spark: SparkSession, root: str, table: str = "part", source_key: str = "p_partkey",
                            mapping: dict[str, str] | None = None, as_of="2027-01-01 00:00:00") -> DataFrame:
    """The master table after another retailer's products came in through a mapping, written and read back.

    The retailer's table keeps its own key and column names; ``mapping`` gives each master
    column from an expression over them. By default the stored parts are onboarded.
    """
    wh = Warehouse(work_dir(spark, "master"))
    return publish_into_master(spark, read_table(spark, root, table), wh.master, as_of, mapping or C.PARTS_MAPPING,
                               source_key=source_key, target=C.master(spark, root))


# ------------------------------------------------------------ reshape reports


def non_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL counts of every column and spec pair per category of the latest batch."""
    from shopflow.plans.landed import normalized
    return RS.non_null_profile(normalized(spark, root))


def category_column_sets(spark: SparkSession, root: str) -> DataFrame:
    """Columns each category's wide table gets from the most recent batch."""
    from shopflow.plans.landed import normalized
    return RS.category_column_sets(M.non_blank_key(normalized(spark, root)))


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """The most recent normalised batch without its all-NULL columns."""
    from shopflow.plans.landed import normalized
    return RS.drop_null_columns(normalized(spark, root))


def specs_to_columns(spark: SparkSession, root: str) -> DataFrame:
    """The most recent batch with one column per specification label."""
    from shopflow.plans.landed import normalized
    rows = normalized(spark, root)
    return RS.specs_to_columns(rows, ["source", "ingest_id", "category", "product_id"])


def flatten_structs(spark: SparkSession, root: str) -> DataFrame:
    """The most recent batch in the wide raw layout, its group structs flattened."""
    from shopflow.plans.landed import normalized
    all_lines = lines(spark, root)
    s, i = batch_or_latest(all_lines, None, None)
    pairs = RS.spec_pairs_index(normalized(spark, root, s, i))
    wide = RS.wide_raw(landing.batch_lines(all_lines, s, i), WIDE_CORE_DDL, pairs, spark)
    return RS.flatten_structs(wide)


# Core fields of the wide raw layout (one struct per spec group follows).
WIDE_CORE_DDL = (
    "url string, updated_at string, crawled_at string, category string, product_id string, product_name string, "
    "price_origin string, price_present string, price double, image string, description string, brand string, "
    "review string, price_valid_ultil string"
)


# ------------------------------------------------------------ daily run


def advance_watermark(spark: SparkSession, current: DataFrame, source: str, as_of, warehouse: Warehouse) -> DataFrame:
    """Write a watermark version where ``source`` moves to as_of's UTC date."""
    day = TM.as_utc(as_of).date()
    others = current.where(F.col("source") != source).select("source", "last_mod", "written_at")
    mine = spark.createDataFrame([(source, day, TM.as_utc(as_of))], "source string, last_mod date, written_at timestamp")
    path = SK.write_next_version(others.unionByName(mine), warehouse.watermarks, batch_version(source, TM.as_of_batch_id(as_of)))
    return spark.read.parquet(path)


def run_day(spark: SparkSession, root: str, source: str, as_of, lookback_days: int, warehouse: Warehouse,
            target: DataFrame | None = None, watermarks: DataFrame | None = None, listed: DataFrame | None = None,
            parsed_pages: DataFrame | None = None) -> DataFrame:
    """Extract, land, normalise, publish common and category tables, then advance
    the watermark. Any failure propagates and leaves the watermark as it was.

    Watermarks and common table are the ones that the day before left in the
    warehouse, or on its first day the stored tables, unless they are given.
    ``listed`` and ``parsed_pages`` are those of ``extract_batch``.
    """
    ingest_id = TM.as_of_batch_id(as_of)
    if target is None:
        target = latest_table(spark, warehouse.common, C.catalog(spark, root))
    if watermarks is None:
        watermarks = latest_table(spark, warehouse.watermarks, read_table(spark, root, "watermarks"))
    extracted = extract_batch(spark, root, source, as_of, "daily", lookback_days, warehouse, watermarks=watermarks,
                              listed=listed, parsed_pages=parsed_pages)
    counts, common = extracted["stats"].first(), target
    if counts["records"]:
        landed = landing.read_landing_files(spark, warehouse.landing)
        snap = normalize_and_store(spark, landed, source, ingest_id, as_of, warehouse)
        common = publish_common_batch(spark, snap, target, source, ingest_id, as_of, warehouse)
        publish_categories(spark, snap, source, ingest_id, as_of, warehouse)
    missing, products = extracted["missing"].count(), common.count()
    bound = watermarks.where(F.col("source") == source).select("last_mod").first()
    run = (bound and bound["last_mod"], counts["records"] + counts["rejects"] + missing, counts["records"], counts["rejects"], missing,
           products - target.count(), products)
    _write_part(spark.createDataFrame([run], RUN_COLUMNS), warehouse.runs, source, ingest_id)
    advance_watermark(spark, watermarks, source, as_of, warehouse)
    return common


#: What is stored of every run, by storefront and batch.
RUN_COLUMNS = ("lower_bound date, selected bigint, records bigint, rejected bigint, missing bigint, inserted bigint, "
               "table_products bigint")


def series_pages(spark: SparkSession, root: str, listed: DataFrame, marks: DataFrame, through: dt.date,
                 lookback_days: int, folder: str) -> DataFrame:
    """The parsed pages that daily runs from ``marks`` up to ``through`` may choose, stored under ``folder``.

    Every run selects some of the URLs changed since the first watermark and takes their latest
    page of its day. The ids of these pages are stored first: Spark then knows their size, and
    moves them to the pages rather than all page texts to them when they are few.
    """
    known = listed.where(F.col("lastmod").isNull() | (F.col("lastmod") <= F.lit(through)))
    changed = FR.incremental(known, marks, "daily", lookback_days).join(F.broadcast(marks.select("source", "last_mod")), "source", "left")
    stored = PG.pages(spark, root).where(TM.utc_date(F.col("fetched_at")) <= F.lit(through))
    first_day = F.coalesce(F.date_add("last_mod", 1), F.lit(through))
    FR.pages_of_days(changed, stored, first_day).write.parquet(f"{folder}/ids")
    chosen = stored.join(spark.read.parquet(f"{folder}/ids"), "page_id", "left_semi")
    parse_pages(chosen).write.parquet(f"{folder}/parsed")
    return spark.read.parquet(f"{folder}/parsed")


def catch_up(spark: SparkSession, root: str, warehouse: Warehouse, through: dt.date, lookback_days: int = 1) -> DataFrame:
    """Run every missed day of every storefront up to ``through``, and return the stored record of runs.

    A storefront's days follow its watermark; without one it runs once, on the last day.
    Each run starts from what earlier ones stored. The first that fails ends the series
    with its error, and the next call goes on from there, as the watermark tells.
    Sitemaps and pages are read once for all runs.
    """
    marks = latest_table(spark, warehouse.watermarks, read_table(spark, root, "watermarks"))
    folder = work_dir(spark, "series")
    PG.frontier(spark, root).write.parquet(f"{folder}/frontier")
    listed = spark.read.parquet(f"{folder}/frontier")
    starts = {r["source"]: None for r in listed.select("source").distinct().collect()} | {r["source"]: r["last_mod"] for r in marks.collect()}
    days = sorted((through - dt.timedelta(days=back), source) for source, last in starts.items()
                  for back in range((through - last).days if last else 1))
    parsed = series_pages(spark, root, listed, marks, through, lookback_days, folder) if days else None
    for day, source in days:
        end = dt.datetime.combine(day, dt.time.max, tzinfo=dt.timezone.utc)
        run_day(spark, root, source, end, lookback_days, warehouse, listed=listed, parsed_pages=parsed)
    if not path_exists(spark, warehouse.runs):
        return spark.createDataFrame([], f"source string, ingest_id string, {RUN_COLUMNS}")
    runs = spark.read.schema(f"{RUN_COLUMNS}, source string, ingest_id string").parquet(warehouse.runs)
    return runs.select("source", "ingest_id", *runs.columns[:-2])


def catch_up_runs(spark: SparkSession, root: str, through: str = "2026-12-31", lookback_days: int = 1) -> DataFrame:
    """One row per missed day and storefront, after running them all over the stored tables."""
    return catch_up(spark, root, Warehouse(work_dir(spark, "catch-up")), dt.date.fromisoformat(through), lookback_days)


def daily_run(spark: SparkSession, root: str, source: str | None = None, as_of=None, lookback_days: int = 1) -> DataFrame:
    """The common table after one storefront's daily run over the stored tables."""
    source = source or next(iter(DEFAULT_PROFILE.domains.values()))
    as_of = as_of or default_as_of(lines(spark, root))
    wh = Warehouse(work_dir(spark, "daily"))
    common = run_day(spark, root, source, as_of, lookback_days, wh)
    return common.select(*C.COMMON_TABLE_COLUMNS)


# ------------------------------------------------------------ reference SQL (DuckDB)

SCAN_TABLE_SQL = """
SELECT product_id, category, price_origin, price_present, discount FROM catalog_products WHERE is_sale_off
"""

SINK_CSV_OVERWRITE_SQL = """
SELECT * FROM crawl_runs
"""
