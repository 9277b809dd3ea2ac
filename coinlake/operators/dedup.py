"""Keep-the-first deduplication.

``first_per_key`` groups by the key and takes the minimum of a struct that starts with the
ordering columns. Spark combines the minimum on the map side before the shuffle, so many copies
of one key (a run landed several times, say) collapse to one row per task before they move;
a ranking window would instead ship every copy to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.standardize import RUN_ORDER

_PACK = "_first"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``, with ``payload`` columns.

    Ties on ``order`` between rows that differ elsewhere resolve on the payload values, so the
    result is deterministic. Output columns: keys, then order columns, then payload.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    payload = [c for c in payload if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *payload)])
    return (df.groupBy(*keys)
            .agg(F.min(packed).alias(_PACK))
            .select(*keys, *[F.col(f"{_PACK}.{c}").alias(c) for c in (*order, *payload)]))


def dedup_facts(processed: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """One fact row per ``(coin_id, timestamp)``: the first in run order.

    Rows with a null ``coin_id`` or ``timestamp`` are left out; a null symbol does not exclude a
    row. The key ignores ``snapshot_date``, so a capture filed under two days is one row.
    Output: fact columns, then the chosen row's ``batch_id`` and ``ingest_seq``.
    """
    rows = processed.where(F.col("coin_id").isNotNull() & F.col("timestamp").isNotNull())
    firsts = first_per_key(rows, ["coin_id", "timestamp"], [*RUN_ORDER, *tie_break],
                           ["price", "volume", "market_cap", "snapshot_date"])
    return firsts.select("coin_id", "price", "volume", "market_cap", "timestamp", "snapshot_date",
                         "batch_id", "ingest_seq")
