"""Profiles of the raw zone: late and re-landed runs, run completeness, re-extracts, symbols.

All of them are grouped aggregates over raw or processed rows, with partial aggregation before
the shuffle; distinct counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions import nan_to_null, parse_logical_day, parse_timestamp, seconds_between, timestamp_to_date
from coinlake.operators.dedup import first_per_key


def late_batch_report(raw: DataFrame) -> DataFrame:
    """Runs filed under a logical day other than the calendar date of their ingestion time."""
    day = parse_logical_day("snapshot_date")
    ingest = timestamp_to_date("timestamp")
    return (raw.select("batch_id", "timestamp", day.alias("snapshot_date"), "feed",
                       ingest.alias("ingest_date"))
            .where(F.col("snapshot_date") != F.col("ingest_date"))
            .groupBy("batch_id", "timestamp", "snapshot_date", "ingest_date")
            .agg(F.min("feed").alias("feed"), F.count(F.lit(1)).alias("rows"))
            .select("batch_id", "timestamp", "snapshot_date", "feed", "ingest_date",
                    F.datediff("ingest_date", "snapshot_date").cast("int").alias("lag_days"),
                    "rows"))


def landing_delay_by_day(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per ingestion date: rows, rows landing over an hour late, the worst delay, re-landed runs.

    A re-landed run is a batch whose rows carry more than one distinct ``landed_at``.
    """
    delay = seconds_between("timestamp", "landed_at")
    rows = raw.select("batch_id", "landed_at", timestamp_to_date("timestamp").alias("ingest_date"),
                      delay.alias("_delay"))
    per_day = rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_rows"),
        F.floor(F.max("_delay")).cast("bigint").alias("max_delay_seconds"))
    relanded = (rows.groupBy("ingest_date", "batch_id")
                .agg(F.count_distinct("landed_at").alias("_landings"))
                .groupBy("ingest_date")
                .agg(F.count_if(F.col("_landings") > 1).alias("relanded_runs")))
    return (per_day.join(relanded, "ingest_date", "left")
            .select("ingest_date", "rows", "late_rows", "max_delay_seconds",
                    F.coalesce("relanded_runs", F.lit(0)).cast("bigint").alias("relanded_runs")))


def batch_completeness_report(raw: DataFrame, min_coins: int = 10) -> DataFrame:
    """Per run: size, distinct positions and coins, coins at several positions, missing prices."""
    base = raw.select("batch_id", "feed", "timestamp", "snapshot_date", "ingest_seq", "id",
                      nan_to_null("current_price").alias("_price"))
    per_run = base.groupBy("batch_id").agg(
        F.min("feed").alias("feed"), F.min("timestamp").alias("timestamp"),
        F.min("snapshot_date").alias("_day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingest_seq").alias("records"),
        F.count_distinct("id").alias("distinct_coins"),
        F.count_distinct(F.when(F.col("_price").isNull(), F.col("ingest_seq"))).alias("null_prices"))
    repeated = (base.where(F.col("id").isNotNull())
                .groupBy("batch_id", "id").agg(F.count_distinct("ingest_seq").alias("_positions"))
                .groupBy("batch_id").agg(F.count_if(F.col("_positions") >= 2).alias("repeated_coins")))
    return (per_run.join(repeated, "batch_id", "left")
            .select("batch_id", "feed", "timestamp",
                    parse_logical_day("_day").alias("snapshot_date"), "rows", "records",
                    "distinct_coins",
                    F.coalesce("repeated_coins", F.lit(0)).cast("bigint").alias("repeated_coins"),
                    "null_prices",
                    ((F.col("distinct_coins") < min_coins) & (F.col("feed") == "markets"))
                    .alias("below_min")))


def reextract_inflation_report(processed_with_feed: DataFrame) -> DataFrame:
    """Per logical day: ranked-market runs, coins, coins captured at several times, and the
    largest number of capture times of one coin."""
    rows = processed_with_feed.where(F.col("coin_id").isNotNull())
    runs = rows.groupBy("snapshot_date").agg(
        F.count_distinct(F.when(F.col("feed") == "markets", F.col("timestamp"))).alias("market_runs"),
        F.count_distinct("coin_id").alias("coins"))
    per_coin = (rows.groupBy("snapshot_date", "coin_id")
                .agg(F.count_distinct("timestamp").alias("_captures"))
                .groupBy("snapshot_date")
                .agg(F.count_if(F.col("_captures") >= 2).alias("multi_capture_coins"),
                     F.max("_captures").alias("max_captures")))
    return (runs.join(per_coin, "snapshot_date")
            .select("snapshot_date", "market_runs", "coins", "multi_capture_coins",
                    F.col("max_captures").cast("bigint").alias("max_captures")))


def coin_symbol_pairs(processed: DataFrame) -> DataFrame:
    """Distinct (coin, symbol) pairs with first and last capture and the first row's position."""
    from coinlake.operators.standardize import RUN_ORDER

    rows = processed.where(F.col("coin_id").isNotNull())
    stats = rows.groupBy("coin_id", "symbol").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.min(F.struct(*[F.col(c) for c in RUN_ORDER])).alias("_first"),
        F.count(F.lit(1)).alias("rows"))
    return stats.select("coin_id", "symbol", "first_seen", "last_seen",
                        F.col("_first.batch_id").alias("first_batch_id"),
                        F.col("_first.ingest_seq").alias("first_seq"), "rows")


def coins_missing_from_latest_batch(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Dimension coins absent from the latest ranked-market run, with when each was last seen.

    The latest run is found by one aggregate (a single struct); its ids are a semi-join input.
    """
    markets = raw.where(F.col("feed") == "markets")
    latest = markets.agg(F.max(F.struct("timestamp", "batch_id")).alias("_l")).select("_l.batch_id")
    latest_ids = markets.join(latest, "batch_id", "left_semi").select(F.col("id").alias("coin_id"))
    last_seen = (raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("coin_id"))
                 .agg(F.max("timestamp").alias("last_seen")))
    return (dim.join(latest_ids.distinct(), "coin_id", "left_anti")
            .join(last_seen, "coin_id", "left")
            .select("coin_id", "symbol", "last_seen"))


def market_cap_consistency_check(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Records whose market cap is more than ``tolerance`` off price times circulating supply.

    Each (batch_id, ingest_seq) is taken once, from its earliest-landed row.
    """
    firsts = first_per_key(raw, ["batch_id", "ingest_seq"], ["landed_at"],
                           ["id", "current_price", "market_cap", "circulating_supply"])
    clean = firsts.select("batch_id", "ingest_seq", "id",
                          nan_to_null("current_price").alias("current_price"),
                          nan_to_null("market_cap").alias("market_cap"),
                          nan_to_null("circulating_supply").alias("circulating_supply"))
    implied = F.col("current_price") * F.col("circulating_supply")
    checked = (clean.where((F.col("current_price") > 0) & (F.col("circulating_supply") > 0)
                           & F.col("market_cap").isNotNull())
               .withColumn("implied_market_cap", implied))
    return (checked
            .where(F.abs(F.col("market_cap") - F.col("implied_market_cap"))
                   > tolerance * F.col("implied_market_cap"))
            .select("batch_id", "ingest_seq", "id", "current_price", "market_cap",
                    "circulating_supply", "implied_market_cap",
                    ((F.col("market_cap") - F.col("implied_market_cap")) / F.col("implied_market_cap"))
                    .alias("rel_diff")))


def quote_freshness_by_day(raw: DataFrame) -> DataFrame:
    """Per logical day: how old quotes were when ingested, and quotes without a readable time.

    Each position of a run counts once, as it landed first. ``future_quotes`` were updated after
    their ingestion time; their ages are negative.
    """
    quotes = first_per_key(raw, ["batch_id", "ingest_seq"], ["landed_at"], ["last_updated", "timestamp", "snapshot_date"])
    updated = parse_timestamp("last_updated")
    age = F.col("age")
    return (quotes.select(parse_logical_day("snapshot_date").alias("snapshot_date"), "last_updated",
                          seconds_between(updated, "timestamp").alias("age"))
            .groupBy("snapshot_date").agg(
                F.count("*").alias("quotes"), F.count_if(F.col("last_updated").isNull()).alias("missing_times"),
                F.count_if(F.col("last_updated").isNotNull() & age.isNull()).alias("unreadable_times"),
                F.count_if(age < 0).alias("future_quotes"),
                F.avg("age").alias("avg_age_seconds"), F.max("age").alias("max_age_seconds")))
