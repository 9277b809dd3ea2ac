"""Streaming jobs that keep serving tables and alerts current as raw rows land.

* ``stream_latest_quote_per_coin``: a stateful streaming aggregation keeps, per coin, the quote
  with the greatest ingestion time (first in run order among ties). Spark's state store holds
  one row per coin; each micro-batch's updated coins are upserted into a versioned serving
  table, so late rows with an older time never replace a newer quote.
* ``stream_hourly_coin_bars``: rows landing more than a day after their ingestion time are
  excluded and counted per hour in a side output. The other rows are kept as captures
  partitioned by day; each micro-batch recomputes only the (coin, hour) bars it touched, from
  their captures, and writes them under its epoch; the current bar of a (coin, hour) is the one
  of the latest epoch. A row that is not late lands within a day of its ingestion time, so a
  micro-batch only reads capture partitions of the last two days: the lateness limit bounds the
  state each batch works on.
* ``stream_batch_quality_alerts``: each run position is taken once, from its earliest landing;
  per micro-batch the alerts of the runs it touched are recomputed and only changes are written, so
  an alert is emitted once even when a run lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.functions import epoch_micros, floor_to_hour, seconds_between
from coinlake.operators.analyses import hourly_coin_bars
from coinlake.operators.dedup import dedup_facts, first_per_key
from coinlake.operators.standardize import standardize
from coinlake.plans.store import VersionedTable
from coinlake.session import new_work_dir
from coinlake.streaming.common import read_epochs, run_until_drained, write_epoch

LATEST_QUOTE_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("snapshot_date", T.DateType()),
])
LATEST_COLUMNS = [f.name for f in LATEST_QUOTE_SCHEMA.fields]


def stream_latest_quote_per_coin(spark: SparkSession, source: DataFrame, root: str | None = None) -> DataFrame:
    """Run the latest-quote stream to the end of the available files; return the
    serving table."""
    root = (root or new_work_dir(spark, "stream-latest")).rstrip("/")
    serving = VersionedTable(spark, f"{root}/serving", LATEST_QUOTE_SCHEMA)
    rows = standardize(source).where(F.col("coin_id").isNotNull() & F.col("price").isNotNull())
    # Greatest time wins; among equal times the first in run order (smallest run, position and
    # landing), hence the negated tie-breakers.
    best = F.max(F.struct(
        F.col("timestamp"), (-F.col("batch_id")).alias("nb"), (-F.col("ingest_seq")).alias("ns"),
        (-epoch_micros("landed_at")).alias("nl"),
        *[F.col(c) for c in ("symbol", "price", "market_cap", "volume", "snapshot_date")]))
    latest = rows.groupBy("coin_id").agg(best.alias("q")).select(
        "coin_id", *[F.col(f"q.{c}").alias(c) for c in LATEST_COLUMNS if c != "coin_id"])

    def upsert(updates: DataFrame, epoch_id: int) -> None:
        current = serving.read()
        merged = current.join(updates.select("coin_id"), "coin_id", "left_anti").unionByName(
            updates.select(*LATEST_COLUMNS))
        serving.replace(merged)

    run_until_drained(latest, upsert, f"{root}/_checkpoint", output_mode="update")
    return serving.read()


CAPTURE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])

BAR_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("captures", T.LongType()),
    T.StructField("day", T.DateType()),
])


def stream_hourly_coin_bars(spark: SparkSession, source: DataFrame, root: str | None = None,
                            lateness_seconds: int = 86400) -> tuple[DataFrame, DataFrame]:
    """Run the bar stream to the end of the available files.

    Returns ``(bars, late_counts)``: the final bars and, per hour, the rows excluded as late.
    """
    root = (root or new_work_dir(spark, "stream-bars")).rstrip("/")
    captures_path, bars_path, late_path = f"{root}/captures", f"{root}/bars", f"{root}/late"

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = standardize(batch)
        late = seconds_between("timestamp", "landed_at") > lateness_seconds
        write_epoch(rows.where(late).groupBy(floor_to_hour("timestamp").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("late_rows")), late_path, epoch_id)
        kept = (rows.where(~late & F.col("coin_id").isNotNull() & F.col("timestamp").isNotNull())
                .withColumn("day", F.to_date("timestamp")))
        write_epoch(kept.select(*[f.name for f in CAPTURE_SCHEMA.fields]), captures_path, epoch_id,
                    partition_by=("day",))
        touched_days = [r["day"] for r in kept.select("day").distinct().collect()]
        if not touched_days:
            return
        # Only the (coin, hour) bars this batch touched are recomputed, from all their captures
        # so far; the day filter prunes the capture partitions read.
        touched = kept.select("coin_id", floor_to_hour("timestamp").alias("hour")).distinct()
        window = (read_epochs(spark, captures_path, CAPTURE_SCHEMA).where(F.col("day").isin(touched_days))
                  .withColumn("hour", floor_to_hour("timestamp"))
                  .join(touched, ["coin_id", "hour"], "left_semi").drop("hour"))
        bars = hourly_coin_bars(dedup_facts(window)).withColumn("day", F.to_date("hour"))
        write_epoch(bars.select(*[f.name for f in BAR_SCHEMA.fields]), bars_path, epoch_id,
                    partition_by=("day",))

    run_until_drained(source, process, f"{root}/_checkpoint")
    return current_bars(spark, bars_path), late_counts(spark, late_path)


def current_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """Each (coin, hour) bar as last recomputed: the row of the latest micro-batch holding it."""
    columns = [f.name for f in BAR_SCHEMA.fields if f.name != "day"]
    written = read_epochs(spark, bars_path, BAR_SCHEMA)
    latest = written.groupBy("coin_id", "hour").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns if c not in ("coin_id", "hour")]), "epoch").alias("_b"))
    return latest.select("coin_id", "hour", *[F.col(f"_b.{c}").alias(c) for c in columns
                                              if c not in ("coin_id", "hour")])


def late_counts(spark: SparkSession, late_path: str) -> DataFrame:
    """Rows excluded as late, per hour, over all micro-batches."""
    late = read_epochs(spark, late_path, T.StructType([
        T.StructField("hour", T.TimestampNTZType()), T.StructField("late_rows", T.LongType())]))
    return late.groupBy("hour").agg(F.sum("late_rows").cast("bigint").alias("late_rows"))


POSITION_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])
#: Positions that a task judges, on average.
POSITIONS_PER_TASK = 100_000
ALERT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("rule", T.StringType()),
    T.StructField("observed", T.LongType()),
])


def run_alerts(positions: DataFrame, min_coins: int = 10) -> DataFrame:
    """Failing rules per run over its positions (one row per ``(batch_id, ingest_seq)``)."""
    # Counts and flags by run and coin, then by run: Spark sums those up without sorting the positions.
    per_coin = positions.groupBy("batch_id", "coin_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(F.col("feed") == "markets").alias("_ranked"),
        F.count_if(F.col("symbol").isNull()).alias("null_symbol"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") < 0).alias("negative_price"))
    per_run = per_coin.groupBy("batch_id").agg(
        F.bool_or("_ranked").alias("_ranked"),
        *[F.sum(c).alias(c) for c in ("null_symbol", "null_price", "negative_price")],
        F.count("coin_id").alias("few_coins"),
        F.count_if(F.col("coin_id").isNotNull() & (F.col("_n") >= 2)).alias("duplicate_coin"))
    rules = [("null_symbol", F.col("null_symbol") > 0), ("null_price", F.col("null_price") > 0),
             ("negative_price", F.col("negative_price") > 0),
             ("duplicate_coin", F.col("duplicate_coin") > 0),
             ("few_coins", F.col("_ranked") & (F.col("few_coins") < min_coins))]
    exploded = per_run.select("batch_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("observed"),
                 failed.alias("failed")) for name, failed in rules])))
    return exploded.where("failed").select("batch_id", "rule", "observed")


def stream_batch_quality_alerts(spark: SparkSession, source: DataFrame, root: str | None = None) -> DataFrame:
    """Run the alert stream to the end of the available files; return the alerts.

    An alert is written when it is new or its figure changes, so a run that lands twice raises it
    once. A rule that a run no longer breaks gets a row without a figure.
    """
    root = (root or new_work_dir(spark, "stream-alerts")).rstrip("/")
    positions_path, alerts_path = f"{root}/positions", f"{root}/alerts"

    def process(batch: DataFrame, epoch_id: int) -> None:
        # A run's rows share one ingestion time, so the day of that time partitions positions
        # and a batch reads only the days of the runs it touched.
        rows = standardize(batch, keep=("feed",)).withColumn("day", F.to_date("timestamp"))
        firsts = first_per_key(rows, ["batch_id", "ingest_seq"], ["landed_at"],
                               ["feed", "coin_id", "symbol", "price", "day"])
        write_epoch(firsts.select(*[f.name for f in POSITION_SCHEMA.fields]), positions_path, epoch_id,
                    partition_by=("day",))
        # What was just written is read back, not worked out again.
        positions = read_epochs(spark, positions_path, POSITION_SCHEMA)
        written = positions.where(F.col("epoch") == epoch_id)
        days = [r["day"] for r in written.select("day").distinct().collect()]
        of_days = positions.where(F.col("day").isin(days))
        # Runs are dealt out to as many tasks as keep each one's share small, however large the batch.
        tasks = 1 + of_days.count() // POSITIONS_PER_TASK
        touched = written.select("batch_id").repartition(tasks, "batch_id").distinct()
        all_positions = (of_days.repartition(tasks, "batch_id")
                         .join(touched.hint("shuffle_hash"), "batch_id", "left_semi"))
        earliest = first_per_key(all_positions, ["batch_id", "ingest_seq"], ["landed_at"],
                                 ["feed", "coin_id", "symbol", "price"])
        before = (current_alerts(spark, alerts_path, epoch_id).join(touched, "batch_id", "left_semi")
                  .withColumnRenamed("observed", "_before"))
        changes = (run_alerts(earliest).join(before, ["batch_id", "rule"], "full")
                   .where(~F.col("observed").eqNullSafe(F.col("_before"))))
        write_epoch(changes.select("batch_id", "rule", "observed"), alerts_path, epoch_id)

    run_until_drained(source, process, f"{root}/_checkpoint")
    return current_alerts(spark, alerts_path)


def current_alerts(spark: SparkSession, alerts_path: str, before: int | None = None) -> DataFrame:
    """Each run's alerts after all micro-batches, or after those before ``before``."""
    written = read_epochs(spark, alerts_path, ALERT_SCHEMA, before)
    latest = written.groupBy("batch_id", "rule").agg(F.max(F.struct("epoch", "observed")).alias("_a"))
    return latest.where("_a.observed is not null").select("batch_id", "rule", F.col("_a.observed").alias("observed"))
