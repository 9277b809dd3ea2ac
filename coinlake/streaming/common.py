"""Shared pieces of the streaming jobs.

Sources are Parquet folders into which files land; Spark's file source tracks which files it
has processed in the checkpoint, so a restarted query neither skips nor repeats a file. Sinks
use ``foreachBatch``: each micro-batch writes its output under its own ``epoch=<id>`` partition
with a partition-scoped overwrite, so a micro-batch that is replayed after a failure replaces
its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing at ``path``, a folder or a pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A streaming DataFrame over a Parquet table kept as one file or as a folder of part files.

    A missing table raises, as it does for a batch read.
    """
    spark.read.schema(schema).parquet(path)
    # A stream takes a folder or a pattern, not a single file; this pattern matches the path alone.
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def run_until_drained(stream: DataFrame, process: Callable[[DataFrame, int], None],
                      checkpoint: str, output_mode: str = "append") -> None:
    """Process every file available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(process)
             .outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``epoch=<id>``, replacing an earlier attempt.

    With further partition columns, rows are rebalanced by them first so each partition folder
    gets few files (AQE still splits a large one)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "epoch").parquet(path))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows. The limit tells the optimizer so, which then drops joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_epochs(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written by micro-batches (all, or those before epoch ``before``)."""
    from coinlake.plans.store import read_or_none

    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    df = read_or_none(spark, path, full)
    if df is None:
        df = empty_table(spark, full)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df
