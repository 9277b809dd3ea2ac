"""The lake: raw and processed zones partitioned by logical day, plus a quarantine.

Writes replace only the days present in the data (dynamic partition overwrite), so rerunning a
load after a stop neither duplicates nor loses a day. Reads of one day go straight to that
day's folder and fail with ``FileNotFoundError`` naming the day when it is absent, instead of
returning an empty result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinlake.functions import validate_day

DAY_COLUMN = "snapshot_date"

# Processed rows as stored in the processed zone (partitioned by logical day).
PROCESSED_ZONE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("ingest_seq", T.LongType()),
    T.StructField("coin_id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("snapshot_date", T.DateType()),
])


class Lake:
    """Folder layout of one lake: ``raw/``, ``processed/`` and ``quarantine/`` below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def write_days(df: DataFrame, path: str, day_column: str = DAY_COLUMN) -> None:
    """Write ``df`` partitioned by day, replacing only the days it contains.

    The rebalance hint lets adaptive execution shape the write: rows of a day go together (few
    files per day folder), a large day is split over several tasks and small days share one.
    """
    (df.hint("rebalance", day_column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_column)
     .parquet(path))



def read_days(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a day-partitioned zone with a fixed schema, columns in ``columns`` order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_day(spark: SparkSession, path: str, run_date: str | _dt.date, schema: T.StructType,
             columns: list[str], day_column: str = DAY_COLUMN) -> DataFrame:
    """Read one day of a zone. The day is validated before it becomes part of a path; a
    missing day raises ``FileNotFoundError``."""
    day = validate_day(run_date)
    day_path = f"{path}/{day_column}={day.isoformat()}"
    data_schema = T.StructType([f for f in schema.fields if f.name != day_column])
    try:
        df = spark.read.schema(data_schema).parquet(day_path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no data for logical day {day.isoformat()} under {path}") from exc
        raise
    from pyspark.sql import functions as F

    return df.withColumn(day_column, F.lit(day)).select(*columns)
