"""A series of daily runs that breaks and goes on, and reruns that replace their outputs."""

import datetime as dt
import os

import pytest

from shopflow.plans import jobs


def test_a_broken_series_goes_on_from_the_failed_day(spark, data_dir, tmp_dir, monkeypatch):
    root, wh, through = os.path.join(data_dir, "sf0.001"), jobs.Warehouse(f"{tmp_dir}/wh"), dt.date(2026, 12, 22)
    publish, started = jobs.publish_common_batch, []

    def broken(spark, batch, target, source, ingest_id, *rest):
        started.append(ingest_id)
        if ingest_id == "20261222" and started.count(ingest_id) == 1:
            raise OSError("storage is away")
        return publish(spark, batch, target, source, ingest_id, *rest)

    monkeypatch.setattr(jobs, "publish_common_batch", broken)
    with pytest.raises(OSError):
        jobs.catch_up(spark, root, wh, through)
    marks = {r["source"]: r["last_mod"] for r in spark.read.parquet(jobs.latest_version(spark, wh.watermarks)).collect()}
    assert marks["alpha"] == dt.date(2026, 12, 21) and marks["gamma"] is None
    for _ in range(2):  # the second call finds nothing to do
        runs = sorted(map(tuple, jobs.catch_up(spark, root, wh, through).collect()))
        assert [r[:3] for r in runs] == [("alpha", "20261221", dt.date(2026, 12, 20)), ("alpha", "20261222", dt.date(2026, 12, 21)),
                                         ("gamma", "20261222", None)]
        assert all(r[3] == r[4] + r[5] + r[6] for r in runs)
    assert started == ["20261221", "20261222", "20261222"]


def test_a_rerun_replaces_outputs_also_by_nothing(spark, data_dir, tmp_dir):
    root, wh = os.path.join(data_dir, "sf0.001"), jobs.Warehouse(f"{tmp_dir}/wh")
    as_of = "2026-12-31 23:00:00"
    first = jobs.extract_batch(spark, root, "alpha", as_of, "full", 0, wh)
    landed = spark.read.text(wh.landing).count()
    assert landed == first["stats"].first()["records"] > 0 < first["rejects"].count() + first["missing"].count()
    # A later bound leaves only the URLs whose change date is unknown.
    done = spark.createDataFrame([("alpha", dt.date(2027, 6, 1))], "source string, last_mod date")
    again = jobs.extract_batch(spark, root, "alpha", as_of, "daily", 0, wh, watermarks=done)
    stats = again["stats"].first()
    assert spark.read.text(wh.landing).count() == stats["records"] < landed
    assert again["rejects"].count() == stats["rejects"]
    nothing = jobs.extract_batch(spark, root, "gamma", as_of, "full", 0, wh)
    assert [nothing[k].count() for k in ("records", "rejects", "missing")] == [0, 0, 0]


def test_a_series_reads_stored_pages_once_and_lands_what_single_runs_land(spark, data_dir, tmp_dir, monkeypatch):
    root, series, single = os.path.join(data_dir, "sf0.01"), jobs.Warehouse(f"{tmp_dir}/a"), jobs.Warehouse(f"{tmp_dir}/b")
    pages, reads = jobs.PG.pages, []
    monkeypatch.setattr(jobs.PG, "pages", lambda *args: reads.append(args) or pages(*args))
    runs = sorted(map(tuple, jobs.catch_up(spark, root, series, dt.date(2026, 12, 22)).collect()))
    assert len(runs) == 3 and len(reads) == 1
    for source, day in (("alpha", 21), ("alpha", 22), ("gamma", 22)):
        end = dt.datetime(2026, 12, day, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
        jobs.run_day(spark, root, source, end, 1, single)
    for table in ("landing", "rejects", "missing", "run_stats"):
        read = spark.read.text if table == "landing" else spark.read.parquet
        one, other = (sorted(map(str, read(getattr(wh, table)).collect())) for wh in (series, single))
        assert one == other and one
