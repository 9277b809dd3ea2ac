"""Stable assignment of rows to numbered shards by jump consistent hashing, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.batches import checkpointed, small_side

#: Jumps that are followed. A key makes about ln(shards) of them; more than 100 has no practical chance.
MOST_JUMPS = 100


def shard_of(key: Column, shards: int, grown: int | None = None) -> Column:
    """A struct (`shard`, `grown_shard`) of the key's shard among `shards` and among `grown`.

    Starting from shard 0, the key's random number at its current shard says at which larger number
    of shards it would move next, and where to. So with more shards a key stays or moves to a new one.
    """
    grown = grown or shards
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("grown_shard"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        following = F.floor((at + 1) / draw)
        return F.when(at >= grown, state).otherwise(F.struct(
            F.when(at < shards, at).otherwise(state["shard"]).alias("shard"), at.alias("grown_shard"), following.alias("next")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(grown, MOST_JUMPS))), start, jump,
                       lambda state: F.struct(state["shard"].cast("int").alias("shard"), state["grown_shard"].cast("int").alias("grown_shard")))


def assign_shards(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """Add `shard` (from 0), `slot` (gapless from 0 in each shard) and `grown_shard`, the shard if there were one more.

    The key and the number of shards alone decide the shard; a null key is a key like any other.
    Slots follow the order in which rows are read. They are counted per read partition, then
    shifted, so no shard is ever sorted as a whole.
    """
    placed = rows.drop("shard", "slot", "grown_shard").withColumn("__place", shard_of(F.col(key_col), shards, shards + 1))
    placed = checkpointed(placed.withColumn("shard", F.col("__place.shard")).withColumn("grown_shard", F.col("__place.grown_shard"))
                          .drop("__place").withColumn("__part", F.spark_partition_id())
                          .withColumn("__row", F.monotonically_increasing_id()))
    counts = placed.groupBy("shard", "__part").count()
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = checkpointed(counts.select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__shift")))
    own = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__row"))
    return (placed.withColumn("__own", own).join(small_side(shifts), ["shard", "__part"])
            .withColumn("slot", F.col("__shift") + F.col("__own") - 1).drop("__part", "__row", "__own", "__shift"))
