"""Streams give the same final result however the landing files are cut into micro-batches,
and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from coinlake.operators.standardize import FACT_COLUMNS
from coinlake.session import new_work_dir
from coinlake.sources.tables import RAW_QUOTES_SCHEMA
from coinlake.streaming.facts import raw_quote_source, stream_daily_market_summary, stream_raw_quotes_to_facts
from coinlake.streaming.serving import (
    stream_batch_quality_alerts,
    stream_hourly_coin_bars,
    stream_latest_quote_per_coin,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landing(spark):
    """The odd raw zone split by landing hour into several files, in landing order."""
    raw = spark.read.schema(RAW_QUOTES_SCHEMA).parquet(f"{data_dir('odd')}/raw_quotes.parquet")
    folder = new_work_dir(spark, "t-landing")
    slot = F.date_format("landed_at", "yyyyMMdd").cast("int")
    slots = sorted(r[0] for r in raw.select(slot).distinct().collect())
    for i, s in enumerate(slots[:: max(1, len(slots) // 6)]):
        nxt = slots[slots.index(s) + max(1, len(slots) // 6)] if slots.index(s) + max(1, len(slots) // 6) < len(slots) else None
        part = raw.where(slot >= s) if nxt is None else raw.where((slot >= s) & (slot < nxt))
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return raw, folder


def _multi(spark, folder):
    return raw_quote_source(spark, f"{folder}/*", max_files_per_trigger=1)


def _single(spark, raw):
    folder = new_work_dir(spark, "t-single")
    raw.coalesce(1).write.parquet(folder)
    return raw_quote_source(spark, folder)


def test_fact_stream_does_not_depend_on_micro_batches(spark, landing):
    raw, folder = landing
    base = spark.read.parquet(f"{data_dir('odd')}/price_facts.parquet")
    many = stream_raw_quotes_to_facts(spark, _multi(spark, folder), base).select(*FACT_COLUMNS)
    one = stream_raw_quotes_to_facts(spark, _single(spark, raw), base).select(*FACT_COLUMNS)
    assert_same_rows(many.collect(), one.collect(), label="facts")


def test_fact_stream_restart_repeats_nothing(spark, landing):
    raw, folder = landing
    root = new_work_dir(spark, f"t-restart-{uuid.uuid4().hex[:6]}")
    first = stream_raw_quotes_to_facts(spark, _multi(spark, folder), None, root).count()
    again = stream_raw_quotes_to_facts(spark, _multi(spark, folder), None, root).count()
    assert first == again > 0


def test_serving_streams_do_not_depend_on_micro_batches(spark, landing):
    raw, folder = landing
    for job in (stream_latest_quote_per_coin, stream_batch_quality_alerts, stream_daily_market_summary):
        many = job(spark, _multi(spark, folder)).collect()
        one = job(spark, _single(spark, raw)).collect()
        assert_same_rows(many, one, label=job.__name__)
    bars_many, late_many = stream_hourly_coin_bars(spark, _multi(spark, folder))
    bars_one, late_one = stream_hourly_coin_bars(spark, _single(spark, raw))
    assert_same_rows(bars_many.collect(), bars_one.collect(), label="bars")
    assert sorted(late_many.collect()) == sorted(late_one.collect())


def test_latest_quote_ignores_older_late_rows(spark):
    from tests.builders import raw_frame, raw_row

    t = dt.datetime(2024, 1, 1, 12)
    new = raw_row(2, 0, "a", "a", 2.0, 1.0, 1.0, t, "2024-01-01", landed_at=t)
    old_late = raw_row(1, 0, "a", "a", 1.0, 1.0, 1.0, t - dt.timedelta(hours=5), "2024-01-01",
                       landed_at=t + dt.timedelta(hours=3))
    folder = new_work_dir(spark, "t-late")
    raw_frame(spark, [new]).write.parquet(f"{folder}/p1")
    raw_frame(spark, [old_late]).write.parquet(f"{folder}/p2")
    out = stream_latest_quote_per_coin(spark, raw_quote_source(spark, f"{folder}/*", 1)).collect()
    assert [(r["coin_id"], r["price"]) for r in out] == [("a", 2.0)]


def test_alerts_are_the_same_however_runs_are_dealt_out(spark, monkeypatch):
    from coinlake.streaming import serving
    from tests.builders import batch_b1, batch_b2, raw_frame, raw_row

    ticker = raw_row(3, 0, "alpha", None, 1.0, 1.0, 1.0, dt.datetime(2024, 3, 2), "2024-03-01", feed="ticker")
    source = new_work_dir(spark, "t-dealt")
    raw_frame(spark, [*batch_b1(), *batch_b2(), ticker]).coalesce(1).write.parquet(source)
    for share in (serving.POSITIONS_PER_TASK, 2):
        monkeypatch.setattr(serving, "POSITIONS_PER_TASK", share)
        alerts = stream_batch_quality_alerts(spark, raw_quote_source(spark, source)).collect()
        assert sorted(map(tuple, alerts)) == [
            (1, "duplicate_coin", 1), (1, "few_coins", 3), (1, "null_price", 1),
            (2, "few_coins", 2), (2, "negative_price", 1), (3, "null_symbol", 1)]


def test_a_runs_alerts_are_counted_without_sorting_its_positions(spark):
    from coinlake.streaming import serving

    alerts = serving.run_alerts(spark.range(9).selectExpr(
        "id as batch_id", "string(id) as coin_id", "string(id % 2) as feed", "string(id) as symbol", "double(id) as price"))
    assert "SortAggregate" not in alerts._jdf.queryExecution().executedPlan().toString()
