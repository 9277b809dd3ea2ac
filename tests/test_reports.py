"""Reports with results worked out by hand, over made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from coinlake.operators.market_index import market_index
from coinlake.operators.profiles import quote_freshness_by_day

MART = "coin_id string, snapshot_date date, avg_price double, avg_market_cap double"


def _mart(spark, scale: float = 1.0):
    first, second, third, last = (dt.date(2024, 1, day) for day in (1, 2, 5, 6))
    rows = [("a", first, 10.0, 300.0), ("b", first, 4.0, 100.0), ("gone", first, 1.0, 50.0), ("unpriced", first, None, 9.0),
            ("a", second, 11.0, 330.0), ("b", second, 2.0, 50.0), ("new", second, 5.0, 900.0), ("unpriced", second, 3.0, 9.0),
            ("other", third, 7.0, 10.0), ("other", last, 14.0, None)]
    return spark.createDataFrame([(c, d, p, m and m * scale) for c, d, p, m in rows], MART)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_listings_and_scale_do_not_move_the_index(spark, scale):
    got = [tuple(r) for r in market_index(_mart(spark, scale)).orderBy("snapshot_date").collect()]
    # On the second day: (300 * 0.1 + 100 * -0.5) / 400.
    expected = [(1, None, 0, None, 100.0), (2, 1, 2, -0.05, 95.0), (5, 2, 0, None, 95.0), (6, 5, 1, 1.0, 190.0)]
    assert [(r[0].day, r[1] and r[1].day, r[2]) for r in got] == [row[:3] for row in expected]
    assert [r[3] for r in got] == [r[3] and pytest.approx(r[3]) for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected])
    assert market_index(_mart(spark).limit(0)).count() == 0


def test_ages_of_quotes(spark):
    at, late = dt.datetime(2024, 2, 29, 12, 0, 10), dt.datetime(2024, 3, 3)
    times = ["2024-02-29T12:00:00Z", "2024-02-29T12:00:09.5Z", "2024-02-29T12:00:11.000001Z", None, "2024-02-30T12:00:00Z",
             "2024-02-29t12:00:00z", " 2024-02-29T12:00:00Z", "2024-02-29T12:00:00Z\n", "2024-02-29T12:00:00", "2024-02-29T12:00:00.Z",
             "2024-02-29T12:00:00.1234567Z", "2024-02-29T24:00:00Z", "2024-02-29 12:00:00Z", ""]
    rows = [(1, i, text, at, "2024-02-29", at) for i, text in enumerate(times)]
    rows += [(1, 0, "2020-01-01T00:00:00Z", at, "2024-02-29", late), (1, 1, times[1], at, "2024-02-29", at), (2, 0, None, at, "2024-03-01", at)]
    frame = spark.createDataFrame(rows, "batch_id long, ingest_seq long, last_updated string, timestamp timestamp_ntz, "
                                        "snapshot_date string, landed_at timestamp_ntz")
    first, second = (tuple(r) for r in quote_freshness_by_day(frame).orderBy("snapshot_date").collect())
    assert first == (dt.date(2024, 2, 29), 14, 1, 10, 1, pytest.approx((10 + 0.5 - 1.000001) / 3), 10.0)
    assert second == (dt.date(2024, 3, 1), 1, 1, 0, 0, None, None)
