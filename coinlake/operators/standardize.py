"""Raw zone to processed rows: standard names and types, one row per raw row.

Processed rows carry ``batch_id`` and ``ingest_seq`` so that "first" always means first in run
order: by ``timestamp``, then ``batch_id``, then ``ingest_seq``. Spark has no row order of its
own, so every "keep the first row" rule in coinlake is stated against these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions import nan_to_null, parse_logical_day

PROCESSED_COLUMNS = ["batch_id", "ingest_seq", "coin_id", "symbol", "price", "market_cap", "volume",
                     "timestamp", "snapshot_date"]
FACT_COLUMNS = ["coin_id", "price", "volume", "market_cap", "timestamp", "snapshot_date"]
# Run order: ingestion time, run, position in the run. Re-landed copies of a position can differ
# (a field lost on one landing), so the earliest landing breaks the remaining tie.
RUN_ORDER = ("timestamp", "batch_id", "ingest_seq", "landed_at")


def stamp_ingestion(records: DataFrame, run_date, now) -> DataFrame:
    """Stamp a fetched batch with one ingestion time and its logical day.

    ``now`` is read once by the caller (``current_timestamp()`` would change between actions)
    and floored to the second; ``run_date`` is validated before use.
    """
    import datetime as _dt

    from coinlake.functions import validate_day

    day = validate_day(run_date)
    stamp = now.replace(microsecond=0, tzinfo=None) if isinstance(now, _dt.datetime) else now
    return records.withColumns({"timestamp": F.lit(stamp).cast("timestamp_ntz"),
                                "snapshot_date": F.lit(day.isoformat())})


def standardize(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type the raw fields; NaN measures become NULL; text is kept exactly.

    ``landed_at`` follows the standard columns (NULL when the input has none) because it breaks
    ties in run order; ``keep`` carries further raw columns, such as ``feed``. An invalid
    ``snapshot_date`` fails the job.
    """
    landed = F.col("landed_at") if "landed_at" in raw.columns else F.lit(None).cast("timestamp_ntz")
    return raw.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
        F.col("id").alias("coin_id"),
        F.col("symbol"),
        nan_to_null("current_price").alias("price"),
        nan_to_null("market_cap").alias("market_cap"),
        nan_to_null("total_volume").alias("volume"),
        F.col("timestamp"),
        parse_logical_day("snapshot_date").alias("snapshot_date"),
        landed.alias("landed_at"),
        *[F.col(c) for c in keep if c != "landed_at"],
    )

