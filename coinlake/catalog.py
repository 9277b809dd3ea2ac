"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding ``market_pages``, ``raw_quotes``,
``coin_dim`` and ``price_facts`` (one Parquet dataset each) and returns the job's result as a
DataFrame. Jobs that write tables keep their state under a fresh folder below the session's
shared root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions import seconds_between, timestamp_to_date, validate_day
from coinlake.operators import (
    analyses,
    anomaly,
    approx,
    clusters,
    dimension,
    extract_runs,
    forecast,
    market_index as index,
    marts,
    parity,
    profiles,
    quality,
)
from coinlake.operators.dedup import dedup_facts
from coinlake.operators.standardize import FACT_COLUMNS, PROCESSED_COLUMNS, standardize
from coinlake.plans import daily_job, olap, raw_zone, views, warehouse
from coinlake.plans.store import VersionedTable
from coinlake.session import new_work_dir
from coinlake.sources import lake as lake_io
from coinlake.sources import pages as page_io
from coinlake.sources import tables
from coinlake.sources.jdbc import JdbcWarehouse
from coinlake.sources.lake import Lake
from coinlake.streaming import facts as fact_streams
from coinlake.streaming import pages as page_streams
from coinlake.streaming import serving as serving_streams
from coinlake.streaming.common import table_stream

DEFAULT_RUN_DATE = "2024-03-15"
DEFAULT_MART_DAY = "2023-11-15"


def _processed(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return standardize(tables.raw_quotes(spark, base_dir), keep)


def _processed_day(spark: SparkSession, base_dir: str, run_date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed rows of one logical day. The day is matched on the stored ``YYYY-MM-DD`` text
    before parsing, so the filter reaches the scan (partition pruning in a day-partitioned
    lake, row-group statistics in a flat file)."""
    day = validate_day(run_date)
    raw = tables.raw_quotes(spark, base_dir).where(F.col("snapshot_date") == F.lit(day.isoformat()))
    return standardize(raw, keep).where(F.col("snapshot_date") == F.lit(day))


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.price_facts(spark, base_dir)


def _coin_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.coin_daily_metrics(_facts(spark, base_dir))


def _market_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.market_daily_summary(_facts(spark, base_dir))


def _deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_facts(_processed(spark, base_dir))


# Raw zone, processed rows and profiles

def processed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed rows: one per raw row, standard names and types, NaN measures as NULL."""
    return _processed(spark, base_dir).select(*PROCESSED_COLUMNS)


def invalid_quote_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed rows breaking a warehouse not-null rule, once per rule broken, so bad rows can be
    fixed before a load rejects their day."""
    return quality.invalid_quote_rows(_processed(spark, base_dir))


def late_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs filed under a logical day other than the date of their ingestion time (backfills),
    with how many days apart."""
    return profiles.late_batch_report(tables.raw_quotes(spark, base_dir))


def landing_delay_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingestion date: rows, rows landing over an hour late, the worst delay and runs that
    landed more than once."""
    return profiles.landing_delay_by_day(tables.raw_quotes(spark, base_dir))


def batch_completeness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract run: size, positions, distinct and repeated coins, missing prices, and
    whether a ranked run lists too few coins."""
    return profiles.batch_completeness_report(tables.raw_quotes(spark, base_dir))


def quote_freshness_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logical day: the age of the API's quotes when they were ingested, and quotes whose
    update time is missing or unreadable."""
    return profiles.quote_freshness_by_day(tables.raw_quotes(spark, base_dir))


def reextract_inflation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logical day: ranked runs and coins captured at several times, which inflate
    the warehouse's daily sums."""
    return profiles.reextract_inflation_report(_processed(spark, base_dir, ("feed",)))


def symbol_conflicts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coins seen under several symbols within a logical day, with the symbol the day's
    dimension upsert keeps."""
    return dimension.symbol_conflicts_by_day(_processed(spark, base_dir))


def dedup_facts_all_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All processed rows reduced to one fact per (coin, ingestion time), the first in run
    order, with the raw position that supplied it."""
    return _deduped(spark, base_dir)


def duplicate_keys_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logical day: processed rows and repeated (coin, ingestion time) keys before
    deduplication."""
    return quality.duplicate_keys_by_day(_processed(spark, base_dir))


def unknown_coins_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logical day: deduplicated facts and those whose coin the dimension does not hold
    yet."""
    return quality.unknown_coins_by_day(_deduped(spark, base_dir), tables.coin_dim(spark, base_dir))


def coin_symbol_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (coin, symbol) pairs of the raw zone with first and last capture and the first
    row's position."""
    return profiles.coin_symbol_pairs(_processed(spark, base_dir))


def coins_missing_from_latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension coins absent from the latest ranked run: an upsert keeps them, a
    reload would drop them."""
    return profiles.coins_missing_from_latest_batch(tables.raw_quotes(spark, base_dir),
                                                    tables.coin_dim(spark, base_dir))


def coin_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each coin first and last appeared in the raw zone, on how many runs and days."""
    return analyses.coin_first_last_seen(_processed(spark, base_dir))


def calendar_gaps_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing logical days between a coin's appearances in the raw zone."""
    return analyses.calendar_gaps_per_coin(_processed(spark, base_dir))


def coin_listing_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaks of consecutive logical days on which each coin appears."""
    return analyses.coin_listing_streaks(_processed(spark, base_dir))


def ticker_feed_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker price against the latest ranked-market price of the same coin from the
    preceding hour (an as-of join)."""
    return analyses.ticker_feed_divergence(_processed(spark, base_dir, ("feed",)))


def hourly_coin_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly open, high, low and close prices per coin from deduplicated captures."""
    return analyses.hourly_coin_bars(_deduped(spark, base_dir))


def stablecoin_peg_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily deviation from $1 of the coins that trade as stable coins, from the raw captures."""
    return analyses.stablecoin_peg_report(_deduped(spark, base_dir))


def price_outliers_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures more than 1.5 times off their coin's exact median price of the day."""
    return analyses.price_outliers_robust(_deduped(spark, base_dir))


def market_cap_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records whose market cap is more than 1% off price times circulating
    supply."""
    return profiles.market_cap_consistency_check(tables.raw_quotes(spark, base_dir))


def olap_dimension_unique_violations(spark: SparkSession, base_dir: str,
                                     run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Coin ids that the analytical store's dimension, reloaded from one day's pairs,
    would hold more than once."""
    return dimension.reload_unique_violations(_processed_day(spark, base_dir, run_date))


# Marts over the fact table

def coin_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and logical day: mean, largest and smallest price, mean volume and market cap,
    and rows, over the whole fact history."""
    return _coin_mart(spark, base_dir)


def market_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logical day: distinct coins, mean price over rows, summed volume and market cap."""
    return _market_mart(spark, base_dir)


def coin_metrics_by_ingest_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily coin metrics keyed by the date of the ingestion time instead of the logical
    day; the count is ``price_points``."""
    return marts.coin_metrics_by_ingest_date(_facts(spark, base_dir))


def market_summary_by_ingest_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market summary keyed by the date of the ingestion time instead of the
    logical day."""
    return marts.market_summary_by_ingest_date(_facts(spark, base_dir))


def coin_daily_metrics_labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily coin metrics with each coin's current symbol from the dimension."""
    return marts.coin_daily_metrics_labeled(_facts(spark, base_dir), tables.coin_dim(spark, base_dir))


def daily_symbol_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The symbol each logical day's dimension upsert keeps for each coin, with renames."""
    return dimension.daily_symbol_history(_processed(spark, base_dir))


def coin_daily_metrics_symbol_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily coin metrics labelled with the symbol in force on each day rather than today's."""
    history = dimension.daily_symbol_history(_processed(spark, base_dir))
    return dimension.symbol_as_of(_coin_mart(spark, base_dir), history)


def coin_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and month of the logical day: price statistics, rows and distinct days."""
    return marts.coin_monthly_metrics(_facts(spark, base_dir))


def market_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of the logical day: distinct coins, mean price, sums and distinct days."""
    return marts.market_monthly_summary(_facts(spark, base_dir))


def coins_tracked_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct coins loaded on each logical day."""
    return marts.coins_tracked_per_day(_facts(spark, base_dir))


def market_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index of the market, weighted by market cap, that listings and delistings don't move."""
    return index.market_index(_coin_mart(spark, base_dir))


def market_cap_dominance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each coin's share of the day's summed average market cap."""
    return analyses.market_cap_dominance(_coin_mart(spark, base_dir))


def top_coins_by_price(spark: SparkSession, base_dir: str, day: str = DEFAULT_MART_DAY,
                       k: int = 10) -> DataFrame:
    """The ``k`` coins with the highest average price on ``day``, ranked from 1."""
    return analyses.top_coins_by_price(_coin_mart(spark, base_dir), validate_day(day), k)


def market_volume_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in total market volume since the previous loaded day, absolute and relative."""
    return analyses.market_volume_change(_market_mart(spark, base_dir))


def most_volatile_coins(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per logical day, the ``k`` coins with the widest relative price range."""
    return analyses.most_volatile_coins(_coin_mart(spark, base_dir), k)


def coin_daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in each coin's average price since its previous loaded day."""
    return analyses.coin_daily_return(_coin_mart(spark, base_dir))


def top_movers_per_day(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per logical day, the ``k`` coins whose average price moved most since their previous
    loaded day."""
    return analyses.top_movers_per_day(_coin_mart(spark, base_dir), k)


def coin_price_7day_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each coin's daily average price over the seven calendar days ending
    on each day."""
    return analyses.moving_average_price(_coin_mart(spark, base_dir), 7)


def exponential_moving_average_price(spark: SparkSession, base_dir: str, alpha: float = 0.25) -> DataFrame:
    """Exponential moving average (weight ``alpha``) of each coin's daily average
    price over its loaded days."""
    return analyses.exponential_moving_average_price(_coin_mart(spark, base_dir), alpha)


def market_cap_rank_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of each coin by average market cap on each day; ties share a rank."""
    return analyses.market_cap_rank_per_day(_coin_mart(spark, base_dir))


def coin_correlation_with_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each coin's daily returns with the market's daily change in
    total market cap, over at least ten paired days."""
    facts = _facts(spark, base_dir)
    return analyses.coin_correlation_with_market(marts.coin_daily_metrics(facts),
                                                 marts.market_daily_summary(facts))


# Quality

def warehouse_quality_gate(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_MART_DAY,
                           raise_on_failure: bool = False) -> DataFrame:
    """The ten warehouse rules for one day. With ``raise_on_failure`` the first failed rule
    raises ``QualityGateError``; loaded data stays in place either way."""
    report = quality.warehouse_quality_report(_facts(spark, base_dir),
                                              tables.coin_dim(spark, base_dir), validate_day(run_date))
    return quality.enforce(report, "warehouse quality gate") if raise_on_failure else report


def quality_report_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten warehouse rules for every logical day of the fact table at once."""
    return quality.quality_report_all_days(_facts(spark, base_dir), tables.coin_dim(spark, base_dir))


def olap_quality_gate(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_MART_DAY,
                      raise_on_failure: bool = False) -> DataFrame:
    """Rows exist and no price is negative on one day of the fact table."""
    report = quality.olap_quality_report(_facts(spark, base_dir), validate_day(run_date))
    return quality.enforce(report, "analytical store quality gate") if raise_on_failure else report


def mart_quality_gate(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_MART_DAY,
                      raise_on_failure: bool = False) -> DataFrame:
    """Both daily marts have rows for one day, the coin mart judged first."""
    facts = _facts(spark, base_dir)
    report = quality.mart_quality_report(marts.coin_daily_metrics(facts),
                                         marts.market_daily_summary(facts), validate_day(run_date))
    return quality.enforce(report, "mart quality gate") if raise_on_failure else report


def daily_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logical day: what arrived in the raw zone, whether it can load, what is stored."""
    return quality.daily_load_audit(_processed(spark, base_dir), _facts(spark, base_dir))


def fact_null_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose coin, ingestion time or logical day is null, named by the first null
    column."""
    return quality.fact_null_key_rows(_facts(spark, base_dir))


def enforce_constraints_day(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                            raise_on_failure: bool = False) -> DataFrame:
    """Not-null, key and foreign-key rules for one day's processed rows, checked before any
    write. With ``raise_on_failure`` the first failed rule raises ``QualityGateError``."""
    rows = _processed_day(spark, base_dir, run_date)
    report = quality.constraint_report(rows, tables.coin_dim(spark, base_dir))
    return quality.enforce(report, "warehouse constraints") if raise_on_failure else report


# Pages, lake zones

def _lake(spark: SparkSession, label: str):
    return Lake(new_work_dir(spark, label))


def ingest_market_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse fetched API pages into raw-zone rows, landed by logical day; rejected runs go to
    the quarantine with their reason."""
    return daily_job.land_market_pages(spark, tables.market_pages(spark, base_dir), _lake(spark, "ingest"))


def rejected_market_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract runs that page ingestion rejects, with the first reason that applies."""
    return page_io.rejected_market_batches(tables.market_pages(spark, base_dir))


def page_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract run: pages, fetches, failures, pages fetched twice and the request span."""
    return page_io.page_fetch_report(tables.market_pages(spark, base_dir))


def api_schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the market API that appear, vanish or change type from one extract run to the
    next, so that a changed API is noticed before its fields are missed."""
    return extract_runs.api_schema_drift_report(tables.market_pages(spark, base_dir))


def run_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract run: the delay from its first page request to its records in the raw zone."""
    return extract_runs.run_latency_report(tables.market_pages(spark, base_dir), tables.quote_landings(spark, base_dir))


def compact_raw_zone(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the raw zone with every record once, in few files for each logical day; ``root``
    keeps the zone's versions, so that a later run compacts the last one."""
    zone = VersionedTable(spark, root or new_work_dir(spark, "raw-zone"), tables.RAW_QUOTES_SCHEMA,
                          tables.table_path(base_dir, tables.RAW_QUOTES))
    return raw_zone.compact(zone)


def write_processed_zone(spark: SparkSession, raw: DataFrame, lake) -> None:
    """Standardize raw rows and write them to the processed zone by logical day."""
    processed = standardize(raw).select(*PROCESSED_COLUMNS, "landed_at")
    lake_io.write_days(processed, lake.processed)


def standardize_raw_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardize the raw zone into processed rows (one per raw row, standard names and types,
    NaN measures as NULL), write them to the processed zone by logical day and return them
    read back. A logical day that is not a date fails the job before anything is written."""
    lake = _lake(spark, "processed")
    write_processed_zone(spark, tables.raw_quotes(spark, base_dir), lake)
    return lake_io.read_days(spark, lake.processed, lake_io.PROCESSED_ZONE_SCHEMA, PROCESSED_COLUMNS)


def read_processed_day(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                       lake_root: str | None = None) -> DataFrame:
    """One logical day of the processed zone; a day without rows raises ``FileNotFoundError``.

    ``lake_root`` names an existing lake; without it the day is first standardized from the
    raw zone in ``base_dir``."""
    day = validate_day(run_date)
    if lake_root is not None:
        return lake_io.read_day(spark, Lake(lake_root).processed, day, lake_io.PROCESSED_ZONE_SCHEMA,
                                PROCESSED_COLUMNS)
    lake = _lake(spark, "processed")
    raw = tables.raw_quotes(spark, base_dir)
    write_processed_zone(spark, raw.where(F.col("snapshot_date") == F.lit(day.isoformat())), lake)
    return lake_io.read_day(spark, lake.processed, day, lake_io.PROCESSED_ZONE_SCHEMA, PROCESSED_COLUMNS)


# Warehouse loads

def _warehouse(spark: SparkSession, base_dir: str, label: str, root: str | None = None):
    """The warehouse under ``root``, or a fresh one; a new one starts from the given tables."""
    return warehouse.Warehouse(spark, root or new_work_dir(spark, label),
                               base_dim_path=tables.table_path(base_dir, tables.COIN_DIM),
                               base_fact_path=tables.table_path(base_dir, tables.PRICE_FACTS))


def _fact_output(facts: DataFrame) -> DataFrame:
    return facts.select(*FACT_COLUMNS)


def load_star_schema_day(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                         root: str | None = None) -> DataFrame:
    """Load one logical day of the raw zone into the warehouse, on top of the given dimension
    and fact tables; returns the fact table afterwards. Raises ``LoadRejected`` (nothing
    written) when a day row has a null coin id, symbol or ingestion time."""
    wh = _warehouse(spark, base_dir, "warehouse", root=root)
    warehouse.load_day(wh, _processed_day(spark, base_dir, run_date), run_date)
    return _fact_output(wh.facts())


def upsert_coin_dimension_day(spark: SparkSession, base_dir: str,
                              run_date: str = DEFAULT_RUN_DATE,
                              root: str | None = None) -> DataFrame:
    """Upsert one day's winning symbols into the dimension; returns the new dimension."""
    wh = _warehouse(spark, base_dir, "warehouse", root=root)
    return warehouse.upsert_day_dimension(wh, _processed_day(spark, base_dir, run_date), run_date)


def new_fact_rows_day(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The fact rows one day's load inserts, with the raw position of each."""
    out = warehouse.new_fact_rows(_processed_day(spark, base_dir, run_date), _facts(spark, base_dir),
                                  run_date)
    return out.select("coin_id", "timestamp", "price", "volume", "market_cap", "snapshot_date",
                      "batch_id", "ingest_seq")


def stored_fact_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated raw captures whose key the warehouse already stores, and whether the
    measures agree."""
    return warehouse.stored_fact_conflicts(_deduped(spark, base_dir), _facts(spark, base_dir))


def dimension_changes_day(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """What one day's dimension upsert does to each coin; empty when the day fails validation."""
    rows = warehouse.day_rows(_processed_day(spark, base_dir, run_date), run_date)
    if warehouse.first_failed_rule(warehouse.null_counts(rows)):
        rows = rows.limit(0)
    return dimension.dimension_changes(tables.coin_dim(spark, base_dir), dimension.winning_symbols(rows))


def backfill_star_schema(spark: SparkSession, base_dir: str,
                         root: str | None = None) -> DataFrame:
    """Load every logical day of the raw zone in date order, skipping invalid days; returns the
    final fact table."""
    wh = _warehouse(spark, base_dir, "backfill", root=root)
    warehouse.backfill(wh, _processed(spark, base_dir))
    return _fact_output(wh.facts())


def backfill_coin_dimension(spark: SparkSession, base_dir: str,
                            root: str | None = None) -> DataFrame:
    """The coin dimension after loading every logical day in date order."""
    return warehouse.backfill_dimension(_warehouse(spark, base_dir, "backfill", root=root), _processed(spark, base_dir))


def resume_interrupted_backfill(spark: SparkSession, base_dir: str,
                                stop_day: str = "2024-02-15") -> DataFrame:
    """Stop a backfill between writing ``stop_day``'s dimension and its facts, restart it from
    its progress log without cleanup, and return the final fact table."""
    wh = _warehouse(spark, base_dir, "resume")
    processed = _processed(spark, base_dir)
    warehouse.rehearse_interruption(wh, processed, stop_day)
    warehouse.resume_backfill(wh, processed)
    return _fact_output(wh.facts())


# Analytical store

def _olap(spark: SparkSession, root: str | None = None):
    """The analytical store under ``root``, or a fresh one."""
    return olap.OlapStore(spark, root or new_work_dir(spark, "olap"))


def replace_olap_day(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                     root: str | None = None) -> DataFrame:
    """Replace one logical day of the analytical store with the day's deduplicated raw rows,
    gate it and rebuild its aggregates; returns the store's facts of the day."""
    return olap.replace_day(_olap(spark, root), _processed_day(spark, base_dir, run_date), run_date)


def reload_coin_dimension_day(spark: SparkSession, base_dir: str,
                              run_date: str = DEFAULT_RUN_DATE,
                              root: str | None = None) -> DataFrame:
    """Truncate the store's dimension and reload it from one day's distinct pairs."""
    day = validate_day(run_date)
    return olap.reload_dimension(_olap(spark, root), _processed_day(spark, base_dir, day), day)


def olap_backfill_all_days(spark: SparkSession, base_dir: str,
                           root: str | None = None) -> DataFrame:
    """Build the store's facts from the whole raw zone, replacing every logical day."""
    store = _olap(spark, root)
    olap.backfill_all_days(store, _processed(spark, base_dir))
    return _fact_output(store.facts())


def refresh_coin_daily_mart(spark: SparkSession, base_dir: str,
                            run_date: str = DEFAULT_MART_DAY,
                            root: str | None = None) -> DataFrame:
    """Recompute one day of the stored coin mart from the fact table; returns that day."""
    day = validate_day(run_date)
    store = _olap(spark, root)
    olap.refresh_coin_day(_facts(spark, base_dir), store, day)
    return store.coin_mart().where(F.col("snapshot_date") == F.lit(day))


def refresh_market_daily_mart(spark: SparkSession, base_dir: str,
                              run_date: str = DEFAULT_MART_DAY,
                              root: str | None = None) -> DataFrame:
    """Recompute one day of the stored market mart from the fact table; returns that day."""
    day = validate_day(run_date)
    store = _olap(spark, root)
    olap.refresh_market_day(_facts(spark, base_dir), store, day)
    return store.market_mart().where(F.col("snapshot_date") == F.lit(day))


def write_monthly_clustered_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the fact table partitioned by month and day, sorted by day, coin and time."""
    path = new_work_dir(spark, "clustered")
    olap.write_clustered(_facts(spark, base_dir), path)
    return spark.read.schema(olap.OLAP_FACT_SCHEMA).parquet(path).select(
        "coin_id", "price", "volume", "market_cap", "timestamp", "snapshot_date", "ym")


def materialize_ingest_date_marts(spark: SparkSession, base_dir: str,
                                  root: str | None = None) -> DataFrame:
    """Store both ingestion-date marts once; existing tables are left as they are. Returns the
    stored coin table."""
    root = root or new_work_dir(spark, "ingest-date-marts")
    facts = _facts(spark, base_dir)
    coin_path, market_path = f"{root}/coin_metrics_by_ingest_date", f"{root}/market_summary_by_ingest_date"
    marts.coin_metrics_by_ingest_date(facts).write.mode("ignore").parquet(coin_path)
    marts.market_summary_by_ingest_date(facts).write.mode("ignore").parquet(market_path)
    return spark.read.parquet(coin_path)


def mart_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily coin metrics of the warehouse against those recomputed from the raw zone."""
    return parity.mart_parity(_coin_mart(spark, base_dir),
                              marts.coin_daily_metrics(_deduped(spark, base_dir)))


# Models and the daily job

def model_test_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staging and mart models as views and run their ten tests."""
    return views.model_test_suite(spark, _facts(spark, base_dir), tables.coin_dim(spark, base_dir))


def run_daily_snapshot_job(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One logical day from fetched pages to a loaded, gated and tested warehouse; returns the
    day's coin metrics. The first failed step raises; the load stays committed."""
    return daily_job.run_daily_snapshot(spark, tables.market_pages(spark, base_dir),
                                        _lake(spark, "daily"), _warehouse(spark, base_dir, "daily"),
                                        run_date)


def catch_up_daily_runs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bring the warehouse under ``root`` up to date from the fetched pages, one logical day on top
    of another; returns one row per day with what it added and the first step that failed."""
    root = root or new_work_dir(spark, "catch-up")
    return daily_job.catch_up(spark, tables.market_pages(spark, base_dir), Lake(f"{root}/lake"),
                              _warehouse(spark, base_dir, "catch-up", root=f"{root}/warehouse"))


# Approximations, forecasts and scores

def approx_distinct_coins_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct coins per logical day (relative standard error 1%)."""
    rows = _processed(spark, base_dir).where(F.col("coin_id").isNotNull())
    return approx.approx_distinct(rows, ["snapshot_date"], "coin_id", 0.01, "approx_coins")


def approx_price_quantiles_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile of each coin's captured prices per day, within 0.5%."""
    rows = _deduped(spark, base_dir).where(F.col("price").isNotNull())
    return approx.relative_error_quantiles(rows, ["coin_id", "snapshot_date"], "price",
                                    {"p50": 0.5, "p95": 0.95})


def approx_landing_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 99th-percentile landing delay (seconds) per ingestion date, within 0.5%."""
    raw = tables.raw_quotes(spark, base_dir)
    rows = raw.select(timestamp_to_date("timestamp").alias("ingest_date"),
                      seconds_between("timestamp", "landed_at").alias("delay"))
    out = approx.relative_error_quantiles(rows, ["ingest_date"], "delay",
                                          {"p50_delay": 0.5, "p99_delay": 0.99})
    return out.select("ingest_date", "n", "p50_delay", "p99_delay")


def next_day_volume_forecast(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """Forecast each coin's average volume for the day after its last loaded day. With
    ``cutoff``, only facts of earlier logical days are used (for held-out evaluation)."""
    facts = _facts(spark, base_dir)
    if cutoff is not None:
        facts = facts.where(F.col("snapshot_date") < F.lit(validate_day(cutoff)))
    return forecast.next_day_volume_forecast(marts.coin_daily_metrics(facts))


def price_anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score raw captures against the coin's log-price distribution over its previous seven
    logical days, drawn from the warehouse facts and the raw captures together."""
    captures = _deduped(spark, base_dir)
    facts = _facts(spark, base_dir)
    # A capture that is already stored counts once.
    fresh = captures.join(facts.select("coin_id", "timestamp"), ["coin_id", "timestamp"], "left_anti")
    history = (facts.select("coin_id", "snapshot_date", "price")
               .unionByName(fresh.select("coin_id", "snapshot_date", "price")))
    return anomaly.price_anomaly_scores(captures, history)


def coin_return_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Group coins into ``k`` clusters of similar daily-return behaviour (k-means)."""
    facts = _facts(spark, base_dir)
    return clusters.coin_return_clusters(marts.coin_daily_metrics(facts),
                                         marts.market_daily_summary(facts), k)


# Streams over the landing tables

def _raw_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, tables.table_path(base_dir, tables.RAW_QUOTES), tables.RAW_QUOTES_SCHEMA)


def stream_raw_quotes_to_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert landing raw rows into the fact table as they arrive; first arrival of a key wins."""
    return fact_streams.stream_raw_quotes_to_facts(spark, _raw_stream(spark, base_dir),
                                                   _facts(spark, base_dir))


def stream_latest_quote_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving table of each coin's most recent priced quote, kept by a stateful stream."""
    return serving_streams.stream_latest_quote_per_coin(spark, _raw_stream(spark, base_dir))


def stream_hourly_coin_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly bars on the landing stream; rows landing over a day late are excluded."""
    return serving_streams.stream_hourly_coin_bars(spark, _raw_stream(spark, base_dir))[0]


def stream_batch_quality_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing data-quality rules per extract run as runs land."""
    return serving_streams.stream_batch_quality_alerts(spark, _raw_stream(spark, base_dir))


def stream_daily_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market-wide daily summary kept current as raw rows land, each capture counted once."""
    return fact_streams.stream_daily_market_summary(spark, _raw_stream(spark, base_dir))


def stream_market_pages_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest fetched pages as a stream, emitting each run's raw rows once it is closed."""
    source = table_stream(spark, tables.table_path(base_dir, tables.MARKET_PAGES), tables.MARKET_PAGES_SCHEMA)
    return page_streams.stream_market_pages_ingest(spark, source)


# External delivery

def export_warehouse_jdbc(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                          url: str | None = None) -> DataFrame:
    """Deliver the warehouse to a SQL database over JDBC: the stored dimension and facts, then
    one logical day's load with upsert and insert-if-absent semantics. Without ``url`` the
    target is a fresh in-memory Derby database inside the session's own JVM (no server, no
    port). Returns the delivered fact table read back."""


    props = {}
    if url is None:
        url = f"jdbc:derby:memory:coinlake_{uuid.uuid4().hex[:12]};create=true"
        props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    target = JdbcWarehouse(spark, url, props)
    target.export(tables.coin_dim(spark, base_dir), _facts(spark, base_dir))
    rows = warehouse.day_rows(_processed_day(spark, base_dir, run_date), run_date)
    if not warehouse.first_failed_rule(warehouse.null_counts(rows)):
        target.export(dimension.winning_symbols(rows), warehouse.rows_to_insert(rows, target.facts()))
    return target.facts()
