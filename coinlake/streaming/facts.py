"""Streaming inserts of landing raw rows into the fact table, and the summaries kept on them.

Arrival order is ``landed_at``, then ``batch_id``, then ``ingest_seq``. Each micro-batch:

1. standardizes its rows; rows with a null coin id or ingestion time go to the quarantine;
2. keeps the first arrival per ``(coin_id, timestamp)`` within the batch (a map-side combined
   minimum);
3. anti-joins against the stored facts and the rows inserted by earlier micro-batches, limited
   to the batch's ingestion days (partition pruning on earlier inserts, row-group skipping on
   the stored facts);
4. writes the survivors under its own epoch, partitioned by ingestion day and logical day.

Stored rows and earlier arrivals therefore win, a re-landed run adds nothing, and the result
does not depend on how the stream is cut into micro-batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.operators import marts
from coinlake.operators.dedup import first_per_key
from coinlake.operators.standardize import FACT_COLUMNS, standardize
from coinlake.session import new_work_dir
from coinlake.sources.tables import PRICE_FACTS_SCHEMA, RAW_QUOTES_SCHEMA
from coinlake.streaming.common import file_stream, read_epochs, run_until_drained, write_epoch

ARRIVAL_ORDER = ("landed_at", "batch_id", "ingest_seq")

INSERTED_SCHEMA = T.StructType([*PRICE_FACTS_SCHEMA.fields,
                                T.StructField("batch_id", T.LongType()),
                                T.StructField("ingest_seq", T.LongType()),
                                T.StructField("ingest_day", T.DateType())])


class StreamingFactTable:
    """Fact rows inserted by a stream under ``root``, on top of an optional stored table."""

    def __init__(self, spark: SparkSession, root: str, base_facts: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_facts = base_facts
        self.inserted_path = f"{self.root}/inserted"
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"

    def inserted(self, before: int | None = None) -> DataFrame:
        return read_epochs(self.spark, self.inserted_path, INSERTED_SCHEMA, before)

    def facts(self) -> DataFrame:
        ins = self.inserted().select(*FACT_COLUMNS)
        if self.base_facts is None:
            return ins
        return self.base_facts.select(*FACT_COLUMNS).unionByName(ins)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        rows = standardize(batch)
        bad = rows.where(F.col("coin_id").isNull() | F.col("timestamp").isNull())
        write_epoch(bad.select("batch_id", "ingest_seq", "coin_id", "symbol", "timestamp", "landed_at"),
                    self.quarantine_path, epoch_id)
        good = rows.where(F.col("coin_id").isNotNull() & F.col("timestamp").isNotNull())
        firsts = first_per_key(good, ["coin_id", "timestamp"], ARRIVAL_ORDER,
                               ["price", "volume", "market_cap", "snapshot_date"])
        firsts = firsts.withColumn("ingest_day", F.to_date("timestamp"))
        days = [r["ingest_day"] for r in firsts.select("ingest_day").distinct().collect()]
        if not days:
            return
        # A key's earlier inserts share its ingestion day: only those day partitions are read.
        earlier = (self.inserted(before=epoch_id).where(F.col("ingest_day").isin(days))
                   .select("coin_id", "timestamp"))
        if self.base_facts is not None:
            bounds = F.col("timestamp").between(F.lit(min(days)), F.lit(max(days) + _dt.timedelta(days=1)))
            earlier = earlier.unionByName(self.base_facts.where(bounds).select("coin_id", "timestamp"))
        new = (firsts.join(earlier, ["coin_id", "timestamp"], "left_anti")
               .select(*FACT_COLUMNS, "batch_id", "ingest_seq", "ingest_day"))
        write_epoch(new, self.inserted_path, epoch_id, partition_by=("ingest_day", "snapshot_date"))

    def run(self, source: DataFrame) -> None:
        run_until_drained(source, self.process, self.checkpoint)


def raw_quote_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over raw-zone files landing at ``path``."""
    return file_stream(spark, path, RAW_QUOTES_SCHEMA, max_files_per_trigger)


def stream_raw_quotes_to_facts(spark: SparkSession, source: DataFrame, base_facts: DataFrame | None,
                               root: str | None = None) -> DataFrame:
    """Run the insert stream to the end of the available files; return the final fact table."""
    table = StreamingFactTable(spark, root or new_work_dir(spark, "stream-facts"), base_facts)
    table.run(source)
    return table.facts()


def stream_daily_market_summary(spark: SparkSession, source: DataFrame, root: str | None = None) -> DataFrame:
    """Market-wide daily summary over each capture's first arrival, kept current per
    micro-batch: after inserting a batch's new captures, the summary rows of the logical days
    it touched are recomputed and replaced (days partition the summary)."""
    root = (root or new_work_dir(spark, "stream-summary")).rstrip("/")
    table = StreamingFactTable(spark, f"{root}/captures")
    summary_path = f"{root}/summary"

    def process(batch: DataFrame, epoch_id: int) -> None:
        table.process(batch, epoch_id)
        touched = [r["snapshot_date"] for r in table.inserted().where(F.col("epoch") == epoch_id)
                   .select("snapshot_date").distinct().collect()]
        if not touched:
            return
        days = table.inserted().where(F.col("snapshot_date").isin(touched))
        (marts.market_daily_summary(days).hint("rebalance", "snapshot_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(summary_path))

    run_until_drained(source, process, f"{root}/_checkpoint")
    schema = T.StructType([
        T.StructField("total_coins", T.LongType()), T.StructField("avg_price_all_coins", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()), T.StructField("total_market_cap", T.DoubleType()),
        T.StructField("snapshot_date", T.DateType())])
    from coinlake.plans.store import read_or_none

    out = read_or_none(spark, summary_path, schema)
    if out is None:
        out = spark.createDataFrame([], schema)
    return out.select(*marts.MARKET_MART_COLUMNS)
