"""Jobs that go on from an existing store, and streams over tables of either layout."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinlake import catalog
from coinlake.session import new_work_dir
from coinlake.streaming.pages import PageStream, market_page_source
from coinlake.streaming.serving import stream_batch_quality_alerts
from coinlake.streaming.facts import raw_quote_source
from tests.conftest import data_dir

TABLES = ("raw_quotes", "market_pages", "price_facts", "coin_dim")


@pytest.fixture(scope="module")
def parted(spark):
    """The smallest tables, each as a folder of several part files."""
    folder = new_work_dir(spark, "parted")
    for name in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_latest_quote_per_coin", "stream_raw_quotes_to_facts", "stream_market_pages_ingest",
                                 "stream_batch_quality_alerts", "stream_hourly_coin_bars", "stream_daily_market_summary"])
def test_streams_read_a_file_or_a_folder_alike(spark, parted, job):
    run = getattr(catalog, job)
    whole, parts = run(spark, data_dir("sf0.001")), run(spark, parted)
    assert whole.count() == parts.count() > 0
    if job != "stream_daily_market_summary":  # its sums depend on the order of addition
        assert whole.exceptAll(parts).count() == 0


def test_a_missing_table_stops_a_stream(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        catalog.stream_latest_quote_per_coin(spark, str(tmp_path))


def test_page_stream_goes_on_after_a_restart(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/market_pages.parquet")
    folder, root = new_work_dir(spark, "pages"), new_work_dir(spark, "page-stream")
    runs = [r[0] for r in pages.groupBy("batch_id").agg(F.min("requested_at").alias("t")).orderBy("t").collect()]
    early = F.col("batch_id").isin(runs[:len(runs) // 2])
    pages.where(early).coalesce(1).write.parquet(f"{folder}/1")
    first = PageStream(spark, root).run(market_page_source(spark, f"{folder}/*")).count()
    pages.where(~early).coalesce(1).write.parquet(f"{folder}/2")
    rows = PageStream(spark, root).run(market_page_source(spark, f"{folder}/*"))
    assert rows.count() > first > 0
    assert rows.groupBy("batch_id", "ingest_seq").count().where("count > 1").count() == 0
    assert PageStream(spark, root).run(market_page_source(spark, f"{folder}/*")).count() == rows.count()


def test_an_alert_is_written_once_when_a_run_lands_twice(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_quotes.parquet")
    folder, root = new_work_dir(spark, "twice"), new_work_dir(spark, "alerts")
    raw.coalesce(1).write.parquet(f"{folder}/1")
    raw.withColumn("landed_at", F.col("landed_at") + F.expr("interval 1 hour")).coalesce(1).write.parquet(f"{folder}/2")
    alerts = stream_batch_quality_alerts(spark, raw_quote_source(spark, f"{folder}/*", 1), root)
    assert spark.read.parquet(f"{root}/alerts").count() == alerts.count() > 0


def test_ingest_date_marts_are_stored_once(spark, parted):
    root = new_work_dir(spark, "once")
    first = catalog.materialize_ingest_date_marts(spark, data_dir("sf0.001"), root=root)
    again = catalog.materialize_ingest_date_marts(spark, data_dir("odd"), root=root)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_a_second_day_loads_on_top_of_the_first(spark):
    base, root = data_dir("sf0.01"), new_work_dir(spark, "two-days")
    first = catalog.load_star_schema_day(spark, base, "2024-03-15", root=root).count()
    both = catalog.load_star_schema_day(spark, base, "2024-03-14", root=root).count()
    assert both > first > catalog.load_star_schema_day(spark, base, "2024-03-15").where("snapshot_date < '2024-01-01'").count()
    with pytest.raises(FileNotFoundError, match="2030-01-01"):
        catalog.load_star_schema_day(spark, base, "2030-01-01", root=root)


def _store_tables(store):
    return [sorted(map(str, df.drop("ym").collect())) for df in (store.facts(), store.dimension())] + [
        store.coin_mart().count(), store.market_mart().select("snapshot_date", "total_coins").orderBy("snapshot_date").collect()
        if "total_coins" in store.market_mart().columns else store.market_mart().count(),
        sorted((str(r["day"]), r["rule"], r["passed"]) for r in store.spark.read.json(store.gates).collect())]
