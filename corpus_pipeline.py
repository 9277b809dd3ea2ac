"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written before the next stage
reads it. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import language, leaks, packing, repeats, similarity
from coinlake.llm.batches import checkpointed, small_side
from coinlake.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: Least probability of the predicted language for a document to stay.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is in a known language and label them with it."""
    found = language.detect(docs.select(COLUMNS), language.fit(docs))
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the first read, of each group of near copies."""
    numbered = docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id())
    groups = similarity.similar_groups(numbered, id_col="row")
    return _without(numbered, groups.where("component_id <> row").select("row"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred before out of the texts; documents left without a word go."""
    left = repeats.remove_repeats(docs.select(COLUMNS), carry=COLUMNS)
    # A cut can go through a character; the broken bytes at its edges go as well.
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    return (left.withColumn("text", text).where(F.trim("text") != "")
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no benchmark item of five words or more; fewer words are in many by chance."""
    numbered = docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id())
    found = leaks.find_leaks(numbered, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row", short_items=False)
    return _without(numbered, found.select("row").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    return numbered.join(small_side(checkpointed(rows)), "row", "left_anti").select(COLUMNS)


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_near_copies),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's `documents`, writing each one's result to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
