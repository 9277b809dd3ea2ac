"""Fetching, JDBC delivery, lake day reads and zone-independent time helpers."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from coinlake.functions import epoch_micros, floor_to_hour, floor_to_second, parse_logical_day, validate_day
from coinlake.operators.standardize import PROCESSED_COLUMNS, standardize
from coinlake.session import new_work_dir, shared_root
from coinlake.sources import fetch
from coinlake.sources.lake import Lake, read_day, write_days
from tests.builders import raw_frame, raw_row


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_a_task_fetches_its_requests_in_small_lots(spark):
    # Made-up responses, each within its URL.
    requests = spark.range(0, 150, 1, 1).selectExpr(
        "id as batch_id", "'2024-03-15' as run_date", "1 as page_no", "concat('data:,', repeat('x', 500000), id) as url")
    plan = fetch.fetch_pages(requests, retries=0, backoff=0)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "MapInPandas" not in plan
    fetched = fetch.fetch_pages(requests, retries=0, backoff=0)
    assert fetched.selectExpr("count(distinct page_id)", "min(length(body))").first() == (150, 500001)


def test_fetch_retries_rate_limits(monkeypatch):
    answers = iter([(429, '{"status":{"error_code":429}}'), (502, None), (200, "[]")])
    monkeypatch.setattr(fetch, "fetch_once", lambda url, timeout: next(answers))
    attempts = fetch.fetch_page(1, "2024-03-15", 1, "http://example.invalid/p1", retries=3, backoff=0)
    assert [a["http_status"] for a in attempts] == [429, 502, 200]
    assert len({a["page_id"] for a in attempts}) == 3


def test_read_day_validates_and_reports_missing_days(spark):
    lake = Lake(new_work_dir(spark, "t-lake"))
    rows = standardize(raw_frame(spark, [raw_row(1, 0, "a", "a", 1.0, 1.0, 1.0, dt.datetime(2024, 1, 1, 1),
                                                 "2024-01-01")])).select(*PROCESSED_COLUMNS)
    write_days(rows, lake.processed)
    schema = rows.schema
    assert read_day(spark, lake.processed, "2024-01-01", schema, PROCESSED_COLUMNS).count() == 1
    with pytest.raises(FileNotFoundError, match="2024-01-02"):
        read_day(spark, lake.processed, "2024-01-02", schema, PROCESSED_COLUMNS)
    with pytest.raises(ValueError):
        validate_day("2024-02-30")
    with pytest.raises(ValueError):
        validate_day("../2024-01-01")


def test_bad_logical_day_fails_the_job(spark):
    df = spark.createDataFrame([("2024-13-01",)], "d string")
    with pytest.raises(Exception, match="(?i)date"):
        df.select(parse_logical_day("d")).collect()


def test_time_helpers_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2024, 3, 10, 2, 30, 15, 250000)  # inside the local DST gap
        df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
        r = df.select(floor_to_hour("t").alias("h"), floor_to_second("t").alias("s"),
                      epoch_micros("t").alias("us")).collect()[0]
        assert r["h"] == dt.datetime(2024, 3, 10, 2) and r["s"] == dt.datetime(2024, 3, 10, 2, 30, 15)
        assert r["us"] == int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_shared_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_root(spark) == configured.rstrip("/")


def test_page_requests_and_stamp(spark):
    from coinlake.operators.standardize import stamp_ingestion

    req = fetch.page_requests(spark, "https://api.example.invalid/coins/markets", 5, "2024-03-15", 2)
    urls = [r["url"] for r in req.orderBy("page_no").collect()]
    assert urls[1].endswith("vs_currency=usd&order=market_cap_desc&per_page=250&page=2")
    now = dt.datetime(2024, 3, 15, 6, 1, 2, 999999)
    stamped = stamp_ingestion(spark.createDataFrame([("a",)], "id string"), "2024-03-15", now).collect()[0]
    assert stamped["timestamp"] == dt.datetime(2024, 3, 15, 6, 1, 2) and stamped["snapshot_date"] == "2024-03-15"


def test_page_stream_quarantines_fetches_after_the_run_closed(spark):
    # Made-up fetches: run 1 gets a page-2 retry 20 minutes after its other fetches.
    from coinlake.sources.tables import MARKET_PAGES_SCHEMA
    from coinlake.streaming.pages import PageStream, market_page_source

    t = dt.datetime(2024, 3, 15, 6)
    rec = json.dumps([{"id": "aa", "symbol": "a", "current_price": 1.0, "market_cap": 2.0, "total_volume": 3.0}])
    fetches = [(1, 1, "2024-03-15", 1, t, 200, rec), (2, 1, "2024-03-15", 2, t, 502, None),
               (3, 2, "2024-03-15", 1, t + dt.timedelta(minutes=19), 200, rec),
               (4, 1, "2024-03-15", 2, t + dt.timedelta(minutes=20), 200, rec)]
    folder = new_work_dir(spark, "t-page-stream")
    for f in fetches:
        spark.createDataFrame([f], MARKET_PAGES_SCHEMA).write.parquet(f"{folder}/f{f[0]}")
    stream = PageStream(spark, new_work_dir(spark, "t-page-stream-state"))
    rows = stream.run(market_page_source(spark, f"{folder}/*", 1)).collect()
    assert [r["batch_id"] for r in rows] == [2]
    rejected = spark.read.parquet(stream.rejected_path).collect()
    assert [(r["batch_id"], r["reason"]) for r in rejected] == [(1, "missing_page")]
    late = spark.read.parquet(f"{stream.late_path}/after_emit").collect()
    assert [r["page_id"] for r in late] == [4]


def _odd_fetches(spark) -> str:
    """Made-up fetches in one file: a repeated one, a late one, some without a run, an id or a time, and a broken page."""
    from coinlake.sources.tables import MARKET_PAGES_SCHEMA

    t, hour = dt.datetime(2024, 3, 15, 6), dt.timedelta(hours=1)
    rec = json.dumps([{"id": "aa", "symbol": "a", "current_price": 1.0, "market_cap": 2.0, "total_volume": 3.0}])
    rows = [(1, 1, 1, t, rec), (1, 1, 1, t, rec), (2, 1, 2, t, rec), (3, 1, 2, t + hour, rec), (4, None, 1, t, rec),
            (None, 1, 3, t, rec), (5, 2, 1, t, "[{"), (6, 3, 1, None, rec), (7, 4, 1, t + 2 * hour, rec)]
    folder = new_work_dir(spark, "t-odd-pages")
    (spark.createDataFrame([(page, run, "2024-03-15", no, at, 200, body) for page, run, no, at, body in rows], MARKET_PAGES_SCHEMA)
     .coalesce(1).write.parquet(f"{folder}/f"))
    return f"{folder}/*"


def test_page_stream_keeps_odd_fetches_apart(spark):
    from coinlake.streaming.pages import PageStream, market_page_source

    stream = PageStream(spark, new_work_dir(spark, "t-odd-pages-state"))
    rows = stream.run(market_page_source(spark, _odd_fetches(spark))).collect()
    assert sorted((r["batch_id"], r["ingest_seq"], r["page_no"]) for r in rows) == [(1, 0, 1), (1, 1, 2), (3, 0, 1), (4, 0, 1)]
    assert [(r["batch_id"], r["reason"], r["fetches"]) for r in spark.read.parquet(stream.rejected_path).collect()] == [(2, "invalid_json", 1)]
    assert [r["page_id"] for r in spark.read.parquet(f"{stream.late_path}/closing").collect()] == [3]
    assert {r["page_id"] for r in spark.read.parquet(f"{stream.open_path}/epoch=0").collect()} == {4, 6, 7}


def test_command_line_runs_a_job(spark, capsys):
    from coinlake.__main__ import jobs, main
    from tests.conftest import data_dir

    assert "coin_daily_metrics" in jobs() and "load_star_schema_day" in jobs()
    out = new_work_dir(spark, "t-cli")
    assert main(["top_coins_by_price", data_dir("sf0.01"), "day=2023-11-15", "k=3", "--output", out],
                spark=spark) == 0
    assert spark.read.parquet(out).count() == 3
    main(["--list"], spark=spark)
    assert "stream_raw_quotes_to_facts" in capsys.readouterr().out
