"""The daily snapshot job: logical days from fetched API pages to a tested warehouse.

Steps, stopping at the first failure:

1. parse the day's fetched pages and land accepted runs in the raw zone (rejected runs go to the
   quarantine); a run belongs to the smallest day that its fetches name;
2. standardize the landed rows and write the processed day;
3. load the warehouse: validate, upsert the dimension, insert new facts;
4. run the ten-rule warehouse gate for the day;
5. publish the model views and run their ten tests;
6. run the mart gate for the day.

A failed gate raises after the load has committed, so the loaded rows stay in place, as the
published views show. On success the job returns the day's daily coin metrics. Rerunning a day
is safe: the day's raw, processed and quarantine partitions are replaced and the load adds no
rows it already holds.

``catch_up`` takes all days that a warehouse lacks through the same steps. Pages are parsed and
new rows found once for all days; each day is then published before the next.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions import validate_day
from coinlake.operators import marts, quality
from coinlake.operators.standardize import PROCESSED_COLUMNS, standardize
from coinlake.plans import views
from coinlake.plans.warehouse import Warehouse, added_by_day, backfill, finish_publishing, load_day
from coinlake.sources import lake as lake_io
from coinlake.sources import pages as page_io


def land_market_pages(spark: SparkSession, pages: DataFrame, lake: lake_io.Lake) -> DataFrame:
    """Parse pages, write accepted rows to the raw zone by logical day and rejected runs to the
    quarantine; return the raw zone read back."""
    # Both outputs need the parsed pages: parse once, keep them for the two writes.
    used = page_io.parsed_used_fetches(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw_rows, rejected = page_io.parse_market_pages(pages, used)
        lake_io.write_days(raw_rows, lake.raw)
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(f"{lake.quarantine}/market_pages"))
    finally:
        used.unpersist()
    return lake_io.read_days(spark, lake.raw, page_io.RAW_PAGE_SCHEMA, page_io.RAW_PAGE_COLUMNS)


def _land_days(spark: SparkSession, pages: DataFrame, lake: lake_io.Lake, days: list[str]) -> DataFrame:
    """Land the runs of these days, all their fetches included, and return the processed rows."""
    named = pages.where(F.col("run_date").isin(days)).select("batch_id").distinct()
    fetches = pages.join(named, "batch_id", "left_semi")
    others = fetches.groupBy("batch_id").agg(F.min("run_date").alias("run_day")).where(~F.col("run_day").isin(days))
    landed = land_market_pages(spark, fetches.join(others, "batch_id", "left_anti"), lake)
    landed = landed.where(F.col("snapshot_date").isin([validate_day(day) for day in days]))
    processed = standardize(landed.withColumn("snapshot_date", F.col("snapshot_date").cast("string")))
    lake_io.write_days(processed.select(*PROCESSED_COLUMNS), lake.processed)
    return processed


def run_daily_snapshot(spark: SparkSession, pages: DataFrame, lake: lake_io.Lake, wh: Warehouse,
                       run_date) -> DataFrame:
    """Run the daily chain for ``run_date`` over ``pages``, landing in ``lake`` and loading
    ``wh``; returns the day's coin metrics or raises at the first failed step. A day without an
    accepted run raises ``FileNotFoundError``."""
    day = validate_day(run_date)
    load_day(wh, _land_days(spark, pages, lake, [day.isoformat()]), day)
    facts, dim = wh.facts(), wh.dimension()
    quality.warehouse_quality_gate(facts, dim, day)
    views.enforce_model_tests(views.model_test_suite(spark, facts, dim))
    coin_mart = spark.table("mart_daily_coin_metrics")
    quality.mart_quality_gate(coin_mart, spark.table("mart_daily_market_summary"), day)
    return coin_mart.where(F.col("snapshot_date") == F.lit(day)).select(*marts.COIN_MART_COLUMNS)


def catch_up(spark: SparkSession, pages: DataFrame, lake: lake_io.Lake, wh: Warehouse) -> DataFrame:
    """Take every day of ``pages`` that ``wh`` hasn't loaded through the daily chain, in date order.

    Returns ``daily_run_log``. A failed day doesn't stop later ones. An interrupted call is
    finished by the next one; when nothing is missing, a call adds nothing.
    """
    finish_publishing(wh)
    runs = pages.groupBy("batch_id").agg(F.min("run_date").alias("run_date"))
    days = {r["run_date"] for r in runs.select("run_date").distinct().collect()}
    loaded = wh.progress.read().where((F.col("step") == "facts") & (F.col("status") == "written"))
    missing = sorted(days - {r["day"].isoformat() for r in loaded.select("day").distinct().collect()})
    if missing:
        backfill(wh, _land_days(spark, pages, lake, missing))
    return daily_run_log(spark, sorted(days), lake, wh)


def daily_run_log(spark: SparkSession, days: list[str], lake: lake_io.Lake, wh: Warehouse) -> DataFrame:
    """How each day went: its raw rows, the first failed step and rule, and what it added.

    ``failed_step`` is ``land`` without an accepted run, ``load`` if a row lacks its coin, symbol
    or time, else the first failed of ``warehouse_gate``, ``model_tests`` and ``mart_gate``. Gates
    judge the store as it is now; no later load changes a day's facts.
    """
    asked = spark.createDataFrame([(validate_day(day),) for day in days], "snapshot_date date")
    raw = (lake_io.read_days(spark, lake.raw, page_io.RAW_PAGE_SCHEMA, page_io.RAW_PAGE_COLUMNS)
           .groupBy("snapshot_date").agg(F.count("*").alias("raw_rows")))
    facts, dim = wh.facts(), wh.dimension()
    asked_facts = facts.where(F.col("snapshot_date").isin([validate_day(day) for day in days]))
    judged = (quality.quality_report_all_days(asked_facts, dim).groupBy("snapshot_date")
              .agg(F.max(F.when(F.col("rule") == "row_count", F.col("observed"))).alias("day_facts"),
                   F.min_by("rule", F.when(~F.col("passed"), F.col("rule_order"))).alias("rule")))
    tests_failed = not views.model_test_suite(spark, facts, dim).where("should_error").isEmpty()
    log = asked
    for part in (raw, added_by_day(wh), judged):
        log = log.join(part, "snapshot_date", "left")
    # A day whose keys were all stored under other days has no facts of its own, and no rule rows.
    rule = F.when(F.col("day_facts").isNull(), F.lit("row_count")).otherwise(F.col("rule"))
    step = (F.when(F.col("raw_rows").isNull(), "land").when(F.col("new_facts").isNull(), "load")
            .when(rule.isNotNull(), "warehouse_gate").when(F.lit(tests_failed), "model_tests"))
    count = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("raw_rows", "new_coins", "new_facts", "day_facts")}
    return (log.withColumn("failed_step", step)
            .select("snapshot_date", count["raw_rows"], "failed_step",
                    F.when(F.col("failed_step") == "warehouse_gate", rule).alias("failed_rule"),
                    count["new_coins"], count["new_facts"], count["day_facts"]))
