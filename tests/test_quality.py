"""Quality rules: each rule is seen to fail, gates raise on the first failure in order."""

from __future__ import annotations

import datetime as dt

import pytest

from coinlake.operators import marts
from coinlake.plans import views
from coinlake.sources.tables import COIN_DIM_SCHEMA, PRICE_FACTS_SCHEMA

DAY = dt.date(2023, 11, 15)
TS = dt.datetime(2023, 11, 15, 12)


def _facts(spark, rows):
    return spark.createDataFrame(rows, PRICE_FACTS_SCHEMA)


def test_model_tests_ignore_null_in_unique_but_count_in_not_null(spark):
    dim = spark.createDataFrame([(None, "x"), (None, "y"), ("a", "s"), ("a", "t")], COIN_DIM_SCHEMA)
    facts = _facts(spark, [("a", 1.0, 1.0, 1.0, TS, DAY), ("b", 1.0, 1.0, 1.0, TS, None)])
    res = {r["test"]: (r["failures"], r["should_error"])
           for r in views.model_test_suite(spark, facts, dim).collect()}
    assert res["not_null_stg_dim_coin_coin_id"] == (2, True)
    assert res["unique_stg_dim_coin_coin_id"] == (1, True)
    assert res["not_null_stg_fact_price_snapshot_date"] == (1, True)
    assert res["not_null_mart_daily_market_summary_snapshot_date"] == (1, True)
    assert len(res) == 10
    assert spark.catalog.tableExists("mart_daily_coin_metrics")
    with pytest.raises(views.ModelTestFailed):
        views.enforce_model_tests(views.run_model_tests(spark))


def test_marts_skip_nan_and_count_rows_without_price(spark):
    facts = _facts(spark, [("a", float("nan"), 1.0, 1.0, TS, DAY), ("a", 4.0, None, 1.0, TS, DAY),
                           ("a", None, 3.0, 1.0, TS, DAY)])
    r = marts.coin_daily_metrics(facts).collect()[0]
    assert (r["avg_price"], r["max_price"], r["avg_volume"], r["observations"]) == (4.0, 4.0, 2.0, 3)
