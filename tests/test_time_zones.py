"""Text times, batch ids and UTC dates do not depend on the session time zone."""

import pytest

from shopflow.plans import catalog as C
from shopflow.plans import pages as P


@pytest.mark.parametrize("query", [C.ingest_batch_id, C.watermark_advance, P.crawl_lag, P.page_rejects,
                                   P.ingest_run_stats])
def test_same_result_in_any_session_time_zone(spark, sf001, query):
    results = []
    try:
        for tz in ("UTC", "Asia/Ho_Chi_Minh", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = query(spark, sf001)
            cols = [c for c, t in df.dtypes if not t.startswith("timestamp")]
            results.append(sorted(map(repr, df.select(*cols).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
