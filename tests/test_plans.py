"""Plan checks: filters reach the scan, keep-first rules combine before the shuffle, top-k per
day is limited before the shuffle, and jobs stated in SQL expressions run no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from coinlake import catalog
from coinlake.operators import analyses
from coinlake.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_day_scoped_reads_push_the_day_to_the_scan(spark, base):
    text = plan(catalog._processed_day(spark, base, "2024-03-15"))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2024-03-15)]" in text


def test_keep_first_combines_before_the_exchange(spark, base):
    text = plan(catalog.dedup_facts_all_history(spark, base))
    physical = text.split("\n\n")[0]
    assert "partial_min" in text
    lines = physical.splitlines()
    exchange = next(i for i, ln in enumerate(lines) if "Exchange" in ln)
    assert any("Aggregate" in ln for ln in lines[exchange + 1:]), physical


def test_top_k_per_day_is_limited_before_the_exchange(spark, base):
    text = plan(catalog.most_volatile_coins(spark, base))
    lines = text.split("\n\n")[0].splitlines()
    limits = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange" in ln]
    # A partial limit sits under the exchange of the day window (further down the tree).
    assert len(limits) == 2 and any(e < limits[-1] for e in exchanges)


def test_scans_read_only_needed_columns(spark, base):
    text = plan(catalog.coin_daily_metrics(spark, base))
    assert "ReadSchema: struct<coin_id:string,price:double,volume:double,market_cap:double,snapshot_date:date>" in text


@pytest.mark.parametrize("name", ["coin_daily_metrics", "market_daily_summary", "dedup_facts_all_history",
                                  "quality_report_all_days", "ticker_feed_divergence",
                                  "exponential_moving_average_price", "coin_correlation_with_market",
                                  "approx_price_quantiles_per_day", "market_cap_rank_per_day",
                                  "price_outliers_robust", "stablecoin_peg_report", "daily_load_audit",
                                  "coin_daily_metrics_symbol_as_of", "load_star_schema_day"])
def test_sql_expression_jobs_run_no_python(spark, base, name):
    text = plan(getattr(catalog, name)(spark, base))
    assert not any(node in text for node in PYTHON_NODES), name


def test_rank_needs_no_window_over_a_whole_day(spark, base):
    text = plan(analyses.market_cap_rank_per_day(catalog._coin_mart(spark, base)))
    assert "rank(" not in text.lower().replace("cap_rank", "")


def test_rules_and_model_tests_read_facts_few_times(spark, base):
    facts = "price_facts.parquet]"
    # One pass for duplicate keys, one for the other nine rules.
    assert plan(catalog.quality_report_all_days(spark, base)).count(facts) == 2
    # One pass for each model over the facts; where only nulls are looked for, the scan can skip the rest.
    tests = plan(catalog.model_test_suite(spark, base))
    assert tests.count(facts) == 3 and tests.count("PushedFilters: [Or(") == 2
