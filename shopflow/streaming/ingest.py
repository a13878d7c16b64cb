"""Streaming ingest of landed batches into the common table.

The crawler lands each batch's JSON lines under ``source=/ingest_id=`` and
then announces the batch with a one-line manifest file. The stream reads the
manifests (so a micro-batch only ever sees complete batches), loads those
batches' lines by partition, and merges them into the common table with
``apply_batches_tracked``: every value remembers the batch it came from, so
the final table equals applying every batch once in ``(ingest_id, source)``
order, whatever order or grouping the manifests arrive in, across stops,
restarts and replays. Each micro-batch reads only the batches announced to it and
writes one table version, named after the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import times as T
from shopflow.operators import merge as M
from shopflow.operators import normalize as N
from shopflow.sources import landing
from shopflow.sources import sinks as SK
from shopflow.streaming import versioned as V

MANIFEST_SCHEMA = "source string, ingest_id string, lines bigint"


def land_batches(lines: DataFrame, landing_root: str, manifest_root: str) -> None:
    """Land lines ``(source, ingest_id, line)`` and then announce each batch.

    Lines go to ``landing_root`` as text, at most 1,000 per file; afterwards
    one manifest file per batch goes to ``manifest_root``. A rerun of a day
    appends, as the crawler does; the merge removes the repeats.
    """
    SK.write_text_lines(lines.select("source", "ingest_id", "line"), landing_root,
                        partition_by=("source", "ingest_id"), mode="append")
    manifests = lines.groupBy("source", "ingest_id").agg(F.count(F.lit(1)).alias("lines"))
    manifests.write.mode("append").option("maxRecordsPerFile", 1).json(manifest_root)


def _batch_rows(lines: DataFrame, as_of) -> DataFrame:
    """Per batch and product, the latest normalised row, with its batch order."""
    rows = M.non_blank_key(N.normalized_lines(lines, as_of, keep_line=True))
    per_batch = M.latest_per_key(rows.select(*N.COMMON_COLUMNS, "ingest_id", "line"),
                                 ["source", "ingest_id", "product_id"], ["crawled_at", "line"])
    return per_batch.select(*N.COMMON_COLUMNS, F.struct("ingest_id", "source").alias("__order"))


def merge_landed(spark: SparkSession, state: DataFrame, landing_root: str, batches: list[tuple[str, str]],
                 as_of) -> DataFrame:
    """The state table after merging the given landed batches."""
    rows = _batch_rows(landing.read_landing_files(spark, landing_root, batches), as_of)
    return M.apply_batches_tracked(state, rows, "product_id", "__order",
                                   {"created_at": F.lit(T.as_of_text(as_of))})


def incremental_ingest(
    spark: SparkSession,
    manifest_root: str,
    landing_root: str,
    initial: DataFrame,
    table_root: str,
    checkpoint: str,
    as_of,
    batches_per_trigger: int = 8,
) -> DataFrame:
    """Process every announced batch available now, then stop; return the table.

    ``initial`` is the common table the stream starts from. A stopped stream
    restarted with the same checkpoint continues where it committed.
    """

    def apply(micro: DataFrame, epoch_id: int) -> None:
        pairs = sorted({(r["source"], r["ingest_id"]) for r in micro.select("source", "ingest_id").distinct().collect()},
                       key=lambda p: (p[1], p[0]))
        if not pairs:
            return
        state = V.read_before(spark, table_root, epoch_id)
        merged = merge_landed(spark, state if state is not None else initial, landing_root, pairs, as_of)
        SK.write_version(merged, table_root, V.epoch_version(epoch_id, "_".join(reversed(pairs[-1]))))

    stream = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", batches_per_trigger)
        .json(manifest_root)
    )
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = V.read_latest(spark, table_root)
    table = latest if latest is not None else initial
    return table.drop(M.ORDER_COL) if M.ORDER_COL in table.columns else table
