"""Named jobs over a folder with the tables `documents`, `benchmark`, `labels` and `embeddings`.

Each takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import chat, language, leaks, packing, phrases, quality, repeats, shards, similarity, toxicity, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(rows: DataFrame) -> Column:
    """A quarter of documents, by a checksum of their id, from which no model learns."""
    return F.coalesce(F.crc32(rows["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from those not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", _held_out(documents))
    model = language.fit(documents.where("not held_out"))
    return language.detect(documents, model, carry=["doc_id", "held_out"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90% alike."""
    return similarity.similar_groups(_table(spark, folder, "documents"), words_per_shingle=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row for each piece."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those that pass the learned quality rules."""
    return quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from labels that aren't held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", _held_out(documents))
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit(documents.where("not held_out"), labels.where(~_held_out(labels)))
    return toxicity.score(documents, model, carry=["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 40 shards by id, and say where each would be with 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.assign_shards(sizes, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 100-byte string that occurred before and describe what is left."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"), carry=["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label whose cosine is 0.98 or more."""
    return vectors.near_copies(_table(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each language's phrases whose words keep company most often."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and describe turns and trained text."""
    formatted = chat.format_conversations(conversations)
    turns = formatted.withColumn("turns", chat.read_back(F.col("formatted"))).withColumn("loss", chat.trained_text(F.col("segments")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
