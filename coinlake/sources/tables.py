"""Readers for the lake and warehouse tables.

A table folder holds one Parquet dataset per table name. Readers pin the schema of the columns
coinlake uses, so a file written with a drifting type fails loudly instead of being merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKET_PAGES = "market_pages"
RAW_QUOTES = "raw_quotes"
COIN_DIM = "coin_dim"
PRICE_FACTS = "price_facts"
QUOTE_LANDINGS = "quote_landings"

ROI_TYPE = T.StructType([
    T.StructField("times", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("percentage", T.DoubleType()),
])

MARKET_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_QUOTES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_rank", T.LongType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("high_24h", T.DoubleType()),
    T.StructField("low_24h", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("max_supply", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("roi", ROI_TYPE),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

COIN_DIM_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

PRICE_FACTS_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("snapshot_date", T.DateType()),
])

QUOTE_LANDINGS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("position", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    MARKET_PAGES: MARKET_PAGES_SCHEMA,
    RAW_QUOTES: RAW_QUOTES_SCHEMA,
    COIN_DIM: COIN_DIM_SCHEMA,
    PRICE_FACTS: PRICE_FACTS_SCHEMA,
    QUOTE_LANDINGS: QUOTE_LANDINGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its pinned schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def market_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched API responses, one row per HTTP fetch."""
    return read_table(spark, base_dir, MARKET_PAGES)


def raw_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw zone: one row per API record, every field kept."""
    return read_table(spark, base_dir, RAW_QUOTES)


def coin_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coin dimension as loaded so far."""
    return read_table(spark, base_dir, COIN_DIM)


def price_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price facts as loaded so far."""
    return read_table(spark, base_dir, PRICE_FACTS)


def quote_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the records of fetched pages reached the raw zone."""
    return read_table(spark, base_dir, QUOTE_LANDINGS)
