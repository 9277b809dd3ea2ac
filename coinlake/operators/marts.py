"""Daily, monthly and ingestion-date marts over the fact table.

Averages and sums skip missing measures (NULL, and NaN, which is turned into NULL first) and are
NULL when nothing remains. Counts include rows without a price. The market-wide average is over
rows, not over per-coin averages, and a coin captured twice in a day weighs twice.

Every mart is a single grouped aggregate: Spark adds a partial aggregate before the shuffle, so
the shuffle carries one row per group and task, whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.functions import month_key, nan_to_null, timestamp_to_date

COIN_MART_COLUMNS = ["coin_id", "snapshot_date", "avg_price", "max_price", "min_price", "avg_volume",
                     "avg_market_cap", "observations"]
MARKET_MART_COLUMNS = ["snapshot_date", "total_coins", "avg_price_all_coins", "total_volume",
                       "total_market_cap"]


def _clean(facts: DataFrame) -> DataFrame:
    return facts.select("coin_id", nan_to_null("price").alias("price"),
                        nan_to_null("volume").alias("volume"),
                        nan_to_null("market_cap").alias("market_cap"), "timestamp", "snapshot_date")


def _coin_aggs(count_name: str) -> list[Column]:
    return [F.avg("price").alias("avg_price"), F.max("price").alias("max_price"),
            F.min("price").alias("min_price"), F.avg("volume").alias("avg_volume"),
            F.avg("market_cap").alias("avg_market_cap"), F.count(F.lit(1)).alias(count_name)]


def _market_aggs() -> list[Column]:
    return [F.count_distinct("coin_id").alias("total_coins"),
            F.avg("price").alias("avg_price_all_coins"), F.sum("volume").alias("total_volume"),
            F.sum("market_cap").alias("total_market_cap")]


def coin_daily_metrics(facts: DataFrame) -> DataFrame:
    """Per coin and logical day: mean, max and min price, mean volume and market cap, rows."""
    return _clean(facts).groupBy("coin_id", "snapshot_date").agg(*_coin_aggs("observations"))


def market_daily_summary(facts: DataFrame) -> DataFrame:
    """Per logical day: exact distinct coins, mean price over rows, summed volume and market cap."""
    return _clean(facts).groupBy("snapshot_date").agg(*_market_aggs())


def coin_metrics_by_ingest_date(facts: DataFrame) -> DataFrame:
    """``coin_daily_metrics`` keyed by the calendar date of ``timestamp``; the count is
    ``price_points``. Backfilled rows fall on their ingestion date, not their logical day."""
    return (_clean(facts)
            .withColumn("snapshot_date", timestamp_to_date("timestamp"))
            .groupBy("coin_id", "snapshot_date").agg(*_coin_aggs("price_points")))


def market_summary_by_ingest_date(facts: DataFrame) -> DataFrame:
    """``market_daily_summary`` keyed by the calendar date of ``timestamp``."""
    return (_clean(facts)
            .withColumn("snapshot_date", timestamp_to_date("timestamp"))
            .groupBy("snapshot_date").agg(*_market_aggs()))


def coin_monthly_metrics(facts: DataFrame) -> DataFrame:
    """Per coin and month of the logical day: price statistics, rows and distinct days."""
    return (_clean(facts)
            .withColumn("ym", month_key("snapshot_date"))
            .groupBy("coin_id", "ym")
            .agg(F.avg("price").alias("avg_price"), F.max("price").alias("max_price"),
                 F.min("price").alias("min_price"), F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("snapshot_date").alias("days")))


def market_monthly_summary(facts: DataFrame) -> DataFrame:
    """Per month of the logical day: distinct coins, mean price over rows, sums and days."""
    return (_clean(facts)
            .withColumn("ym", month_key("snapshot_date"))
            .groupBy("ym")
            .agg(*_market_aggs(), F.count_distinct("snapshot_date").alias("days")))


def coins_tracked_per_day(facts: DataFrame) -> DataFrame:
    """Number of distinct coins loaded on each logical day."""
    return facts.groupBy("snapshot_date").agg(F.count_distinct("coin_id").alias("total_coins"))


def coin_daily_metrics_labeled(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily coin metrics with each coin's current symbol from the dimension (NULL if absent).

    The dimension grows with the number of coins, so the join is left to the planner: AQE
    broadcasts it when its measured size is under the broadcast threshold and sort-merges
    otherwise.
    """
    mart = coin_daily_metrics(facts)
    labels = dim.select("coin_id", "symbol")
    return (mart.join(labels, "coin_id", "left")
            .select("coin_id", "symbol", *COIN_MART_COLUMNS[1:]))
