"""Small raw-zone rows built by the tests. All coins, symbols and prices are made up."""

from __future__ import annotations

import datetime as dt

from coinlake.sources.tables import RAW_QUOTES_SCHEMA

FIELDS = [f.name for f in RAW_QUOTES_SCHEMA.fields]


def raw_row(batch_id, ingest_seq, coin, symbol, price, volume, cap, ts, day, feed="markets",
            landed_at=None, supply=None):
    values = {name: None for name in FIELDS}
    values.update(batch_id=batch_id, ingest_seq=ingest_seq, feed=feed, id=coin, symbol=symbol,
                  current_price=price, total_volume=volume, market_cap=cap, timestamp=ts,
                  snapshot_date=day, landed_at=landed_at or ts + dt.timedelta(minutes=1),
                  circulating_supply=supply)
    return tuple(values[n] for n in FIELDS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_QUOTES_SCHEMA)


B1_TS = dt.datetime(2024, 3, 2, 0, 0, 5)
B2_TS = dt.datetime(2024, 3, 2, 0, 5, 5)
DAY = "2024-03-01"


def batch_b1():
    return [
        raw_row(1, 0, "alpha", "aaa", 10.0, 100.0, 1000.0, B1_TS, DAY),
        raw_row(1, 1, "beta", "bbb", 20.0, 200.0, 2000.0, B1_TS, DAY),
        raw_row(1, 2, "alpha", "aax", 11.0, 110.0, 1100.0, B1_TS, DAY),
        raw_row(1, 3, "alpha", "aaa", 12.0, 120.0, 1200.0, B1_TS, DAY),
        raw_row(1, 4, "gamma", "ggg", None, 300.0, 3000.0, B1_TS, DAY),
    ]


def batch_b2():
    return [
        raw_row(2, 0, "alpha", "aaz", 14.0, 140.0, 1400.0, B2_TS, DAY),
        raw_row(2, 1, "delta", "ddd", -1.0, 50.0, 500.0, B2_TS, DAY),
    ]
