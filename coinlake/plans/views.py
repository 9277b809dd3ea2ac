"""Published models and their tests.

Four models are published as session views: the two staging models are the warehouse tables,
and the two marts are the daily aggregates defined over the fact table (computed when read, so
they always reflect the loaded facts). Ten declarative tests check them over all history: not
null on key columns and uniqueness of the dimension key and of the market mart's day. Each test
reports the number of failing rows; tests on one model share one pass over it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.operators import marts

MODEL_VIEWS = ["stg_fact_price", "stg_dim_coin", "mart_daily_coin_metrics", "mart_daily_market_summary"]

# The model tests: (model, column, kind), in the order they are reported.
MODEL_TESTS = [
    ("stg_fact_price", "coin_id", "not_null"),
    ("stg_fact_price", "timestamp", "not_null"),
    ("stg_fact_price", "snapshot_date", "not_null"),
    ("stg_dim_coin", "coin_id", "not_null"),
    ("stg_dim_coin", "symbol", "not_null"),
    ("stg_dim_coin", "coin_id", "unique"),
    ("mart_daily_coin_metrics", "coin_id", "not_null"),
    ("mart_daily_coin_metrics", "snapshot_date", "not_null"),
    ("mart_daily_market_summary", "snapshot_date", "not_null"),
    ("mart_daily_market_summary", "snapshot_date", "unique"),
]


def publish_models(spark: SparkSession, facts: DataFrame, dim: DataFrame) -> list[str]:
    """Register the staging and mart models as named views; returns their names."""
    facts.select("coin_id", "price", "volume", "market_cap", "timestamp", "snapshot_date") \
        .createOrReplaceTempView("stg_fact_price")
    dim.select("coin_id", "symbol").createOrReplaceTempView("stg_dim_coin")
    marts.coin_daily_metrics(spark.table("stg_fact_price")).createOrReplaceTempView("mart_daily_coin_metrics")
    marts.market_daily_summary(spark.table("stg_fact_price")).createOrReplaceTempView("mart_daily_market_summary")
    return list(MODEL_VIEWS)


def run_model_tests(spark: SparkSession) -> DataFrame:
    """Run the ten tests over the published views: ``(test, failures, should_warn, should_error)``.

    ``failures`` counts null rows for a not-null test, and distinct non-null values occurring
    more than once for a uniqueness test.
    """
    parts = []
    for model in dict.fromkeys(m for m, _, _ in MODEL_TESTS):
        view = spark.table(model)
        tests = [(c, k) for m, c, k in MODEL_TESTS if m == model]
        nulls = [c for c, k in tests if k == "not_null"]
        unique = [c for c, k in tests if k == "unique"]
        if unique:
            # The rows of each value are counted once, for both kinds of test.
            values = view.groupBy(F.col(unique[0]).alias("value")).agg(
                F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in nulls])
            failures = [F.coalesce(F.sum(f"null_{c}"), F.lit(0)) for c in nulls]
            failures.append(F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1)))
        else:
            # Only rows that fail go further; by its statistics the scan can skip much that holds no nulls.
            values = view.where(reduce(or_, [F.col(c).isNull() for c in nulls]))
            failures = [F.count_if(F.col(c).isNull()) for c in nulls]
        names = [f"not_null_{model}_{c}" for c in nulls] + [f"unique_{model}_{c}" for c in unique]
        agg = values.agg(*[n.alias(name) for name, n in zip(names, failures, strict=True)])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("test"), F.col(name).alias("failures")) for name in names]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test", F.col("failures").cast("bigint"),
                      (F.col("failures") != 0).alias("should_warn"),
                      (F.col("failures") != 0).alias("should_error"))


class ModelTestFailed(AssertionError):
    """Raised when a model test finds failing rows."""

    def __init__(self, failing: list[str]):
        super().__init__(f"model tests failed: {', '.join(failing)}")
        self.failing = failing


def enforce_model_tests(results: DataFrame) -> DataFrame:
    """Raise ``ModelTestFailed`` naming every failing test; else return the results."""
    failing = [r["test"] for r in results.where(F.col("should_error")).select("test").collect()]
    if failing:
        raise ModelTestFailed(failing)
    return results


def model_test_suite(spark: SparkSession, facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Publish the four models over ``facts`` and ``dim`` and run the ten tests."""
    publish_models(spark, facts, dim)
    return run_model_tests(spark)
