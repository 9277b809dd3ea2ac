"""Streaming ingestion of API pages: emit a run's raw rows once the run is complete and valid.

Fetches arrive in request-time order. A run is closed once the stream's clock (the latest
request time seen) is ``close_after`` past the run's last fetch, or when the stream ends; it is
then accepted or rejected exactly as batch page ingestion does, from the fetches it had. A
fetch that arrives after its run closed (a gap of ``close_after`` or more since the run's
previous fetch) is quarantined, not merged, and so is everything the run fetches after it.

Per micro-batch, with every write under the batch's own epoch so a replay replaces itself:

1. fetches of runs already emitted go to the late-fetch quarantine; the others are kept;
2. the fetches of runs still open are kept as that epoch's open-run snapshot, which is all the
   next batch reads besides its own rows;
3. runs whose last fetch is ``close_after`` behind the clock are closed: parsed, accepted rows
   appended to the raw zone by logical day, rejected runs quarantined with their reason, and
   the run recorded as emitted.

After the stream is drained, ``flush`` closes the runs still open. Micro-batch n writes under number
2n and the flush after it under 2n + 1, so neither replaces the other when the stream goes on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.functions import epoch_micros
from coinlake.session import new_work_dir
from coinlake.sources import pages as page_io
from coinlake.sources.tables import MARKET_PAGES_SCHEMA
from coinlake.streaming.common import empty_table, file_stream, read_epochs, run_until_drained, write_epoch

RAW_SCHEMA = page_io.RAW_PAGE_SCHEMA
REJECTED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("run_date", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("pages", T.LongType()),
    T.StructField("fetches", T.LongType()),
])
EMITTED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
MARKET_PAGES_COLUMNS = [f.name for f in MARKET_PAGES_SCHEMA.fields]


def split_late_fetches(fetches: DataFrame, times: DataFrame, close_after: _dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """Split each run's fetches at its first gap of ``close_after`` or more: fetches before it
    belong to the run, the rest arrived after the run had closed. ``times`` has the ids and times
    of the runs to split; fetches of other runs are left out. The window holds one run's fetches,
    a few per page."""
    w = Window.partitionBy("batch_id").orderBy("requested_at", "page_id")
    gap_us = epoch_micros("requested_at") - epoch_micros(F.lag("requested_at").over(w))
    limit_us = int(close_after.total_seconds() * 1_000_000)
    # The window sees only ids and times; bodies join the verdict back by fetch id.
    marked = times.withColumn("_gap", F.coalesce((gap_us >= limit_us).cast("int"), F.lit(0)))
    marked = marked.select("batch_id", "page_id", F.sum("_gap").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_closed"))
    tagged = fetches.join(marked, ["batch_id", "page_id"])
    kept = tagged.where(F.col("_closed") == 0).drop("_closed")
    late = tagged.where(F.col("_closed") > 0).drop("_closed")
    return kept, late


def _kept_times(fetches: DataFrame) -> DataFrame:
    """The ids and times of fetches, kept for several uses; the caller lets go of them.

    They decide what happens to each fetch. Once they have been read, Spark knows their size: while
    they are small, joins send them to the page bodies instead of shuffling the bodies.
    """
    return fetches.select("batch_id", "page_id", "requested_at").persist(StorageLevel.MEMORY_AND_DISK)


class PageStream:
    """State and steps of the page ingestion stream under one root folder."""

    def __init__(self, spark: SparkSession, root: str, close_after: _dt.timedelta = _dt.timedelta(minutes=15)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.close_after = close_after
        self.emitted_path = f"{self.root}/emitted"
        self.raw_path = f"{self.root}/raw"
        self.rejected_path = f"{self.root}/quarantine/rejected_runs"
        self.late_path = f"{self.root}/quarantine/late_fetches"
        self.open_path = f"{self.root}/open_runs"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _open_path(self, epoch_id: int) -> str:
        return f"{self.open_path}/epoch={epoch_id}"

    def _open_fetches(self, epoch_id: int) -> DataFrame:
        """Fetches of the runs still open after micro-batch ``epoch_id`` (none before the first)."""
        from coinlake.plans.store import read_or_none

        if epoch_id < 0:
            return empty_table(self.spark, MARKET_PAGES_SCHEMA)
        df = read_or_none(self.spark, self._open_path(epoch_id), MARKET_PAGES_SCHEMA)
        return df if df is not None else empty_table(self.spark, MARKET_PAGES_SCHEMA)

    def _emitted(self, before: int | None = None) -> DataFrame:
        return read_epochs(self.spark, self.emitted_path, EMITTED_SCHEMA, before).select("batch_id")

    def _close(self, fetches: DataFrame, times: DataFrame, runs: DataFrame, epoch_id: int) -> None:
        kept, late = split_late_fetches(fetches, times.join(runs, "batch_id", "left_semi"), self.close_after)
        # Both outputs need the parsed pages: parse once, keep them for the two writes. Choosing a page's fetch
        # sorts bodies; dealt out by page before, a task sorts its share of them and not those of a whole file.
        used = page_io.parsed_used_fetches(kept.repartition("batch_id", "page_no")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            raw_rows, rejected = page_io.parse_market_pages(kept, used)
            write_epoch(raw_rows.select(*[f.name for f in RAW_SCHEMA.fields]), self.raw_path, epoch_id,
                        partition_by=("snapshot_date",))
            write_epoch(rejected, self.rejected_path, epoch_id)
        finally:
            used.unpersist()
        write_epoch(late, f"{self.late_path}/closing", epoch_id)
        write_epoch(runs.select("batch_id"), self.emitted_path, epoch_id)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Only the open runs' fetches are carried from batch to batch (a snapshot per epoch, at
        a fixed path), so a batch never re-reads the history of runs already emitted."""
        number = 2 * epoch_id
        emitted = self._emitted(before=number)
        write_epoch(batch.join(emitted, "batch_id", "left_semi"), f"{self.late_path}/after_emit", number)
        arrived = batch.join(emitted, "batch_id", "left_anti")
        still = self._open_fetches(epoch_id - 1).join(emitted, "batch_id", "left_anti")
        fetches = still.select(*MARKET_PAGES_COLUMNS).unionByName(arrived.select(*MARKET_PAGES_COLUMNS))
        times = _kept_times(fetches)
        try:
            clock = times.agg(F.max("requested_at").alias("t")).collect()[0]["t"]
            closed = empty_table(self.spark, EMITTED_SCHEMA)
            if clock is not None:
                last = times.groupBy("batch_id").agg(F.max("requested_at").alias("_last"))
                closed = last.where(F.col("_last") + F.expr(f"INTERVAL {int(self.close_after.total_seconds())} SECONDS")
                                    <= F.lit(clock)).select("batch_id")
            still_open = fetches.join(closed, "batch_id", "left_anti")
            still_open.write.mode("overwrite").parquet(self._open_path(epoch_id))
            # This comes last: it adds to the emitted runs, which all of the above read as they were before.
            if clock is not None:
                self._close(fetches, times, closed, number)
        finally:
            times.unpersist()

    def flush(self) -> None:
        """Close every run still open, as at the end of the stream; a second flush finds none."""
        snapshots = read_epochs(self.spark, self.open_path, MARKET_PAGES_SCHEMA)
        last = snapshots.agg(F.max("epoch").alias("e")).collect()[0]["e"]
        if last is None:
            return
        fetches = self._open_fetches(last).join(self._emitted(), "batch_id", "left_anti").select(*MARKET_PAGES_COLUMNS)
        times = _kept_times(fetches)
        try:
            if times.count():
                self._close(fetches, times, times.select("batch_id").distinct(), 2 * last + 1)
        finally:
            times.unpersist()

    def raw_rows(self) -> DataFrame:
        return read_epochs(self.spark, self.raw_path, RAW_SCHEMA).select(*page_io.RAW_PAGE_COLUMNS)

    def run(self, source: DataFrame) -> DataFrame:
        run_until_drained(source, self.process, self.checkpoint)
        self.flush()
        return self.raw_rows()


def market_page_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over fetched-page files landing at ``path``."""
    return file_stream(spark, path, MARKET_PAGES_SCHEMA, max_files_per_trigger)


def stream_market_pages_ingest(spark: SparkSession, source: DataFrame, root: str | None = None) -> DataFrame:
    """Run the page stream to the end of the available files; return the raw rows."""
    return PageStream(spark, root or new_work_dir(spark, "stream-pages")).run(source)
