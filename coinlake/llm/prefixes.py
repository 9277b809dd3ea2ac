"""Prefix trie of conversations: which openings are shared, and how many words sharing them saves.

Identical conversations collapse into one weighted sequence before anything else, so a conversation
repeated a million times costs as much as one. Sequences that others continue are told from the
leaves by an anti-join. The trie's nodes are then sums over the prefixes of the weighted sequences;
nothing is walked level by level.
"""

from __future__ import annotations

import re
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.batches import checkpointed, small_side

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Conversation ids that differ only in so many low bits are joined into one piece of an end list.
ENDS_BITS = 14

#: Digest of the list of no ids.
NO_ENDS = sha256(b"").hexdigest()


def as_sequences(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Return one row per conversation: `conv_id` and `turns`, an array of (`role`, `text`).

    Turns go by number, null first; equal numbers by role and text. Null roles and texts are empty.
    Rows without an id belong to no conversation and are left out.
    """
    empty = F.lit("")
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), empty).alias("role"),
                    F.coalesce(F.col(text_col), empty).alias("text"))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _paths(sequences: DataFrame) -> DataFrame:
    """For each conversation the key of every prefix, from the empty one, and the words before its last turn."""

    def walk(batches):
        for batch in batches:
            keys, before, words = [], [], []
            for turns in batch.column(1).to_pylist():
                running, total = blake2b(digest_size=16), 0
                keys.append([running.digest()])
                before.append([0])
                for turn in turns or []:
                    role, text = ((turn[name] or "") for name in ("role", "text"))
                    for part in (role.encode(), text.encode()):
                        running.update(len(part).to_bytes(8, "little") + part)
                    keys[-1].append(running.digest())
                    before[-1].append(total)
                    total += sum(1 for _ in WORD.finditer(text))
                words.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k[-1] for k in keys], pa.binary()), pa.array(keys, pa.list_(pa.binary())),
                 pa.array(before, pa.list_(pa.int64())), pa.array(words, pa.int64())],
                names=["conv_id", "sequence", "keys", "before", "words"])

    return (sequences.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turns")
            .mapInArrow(walk, "conv_id long, sequence binary, keys array<binary>, before array<long>, words long"))


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's conversation ids, ascending and joined by commas.

    Ids are joined in ranges first. One task then reads a sequence's ranges in order, one at a time.
    """
    ranges = (paths.groupBy("sequence", F.shiftright("conv_id", ENDS_BITS).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        current, running = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if sequence == current:
                    running.update(b",")
                else:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = sequence, sha256()
                running.update(ids.encode())
            yield _digest_rows(done)
        if running:
            yield _digest_rows([(current, running.hexdigest())])

    return (ranges.repartition("sequence").sortWithinPartitions("sequence", "range").select("sequence", "ids")
            .mapInArrow(digest, "sequence binary, ends_sha256 string"))


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["sequence", "ends_sha256"])


def conversation_trie(sequences: DataFrame) -> DataFrame:
    """Return one row per node of the trie of `sequences` (`conv_id`, `turns` of (`role`, `text`)).

    A node is a distinct sequence of first turns; the root has none. Its members are the
    conversations that start with it. Columns: `conv_id`, the smallest member; `depth`;
    `parent_conv_id`, the parent's smallest member (root: null); `n_convs`, members; `n_children`;
    `n_leaves`, childless nodes in its subtree, itself included; `saved_tokens`, the words that need
    not be processed again if each node of the subtree is processed once; `ends_sha256`, a digest of
    the ids of the members that end here.

    Ids are whole numbers, one row each. A conversation without turns ends at the root; rows without
    an id are left out; null roles and texts are empty. Without conversations there is no node.
    """
    paths = checkpointed(_paths(sequences))
    weighted = (paths.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("keys").alias("keys"),
        F.any_value("before").alias("before"), F.any_value("words").alias("words"))
        .join(_end_digests(paths), "sequence"))
    weighted = checkpointed(weighted)

    continued = weighted.select(F.explode(F.slice("keys", F.lit(1), F.size("keys") - 1)).alias("sequence")).distinct()
    leaves = weighted.join(continued, "sequence", "left_anti").select("sequence", F.lit(1).alias("leaf"))

    # A node is owned by the sequence with its smallest member. A sequence owns its nodes from depth `own` on, or none.
    owners = checkpointed(weighted.select("conv_id", F.explode("keys").alias("key"))
                          .groupBy("key").agg(F.min("conv_id").alias("conv_id")))
    own = (weighted.select("conv_id", F.posexplode("keys").alias("depth", "key")).join(owners, ["key", "conv_id"])
           .groupBy("conv_id").agg(F.min("depth").alias("own")))
    placed = (weighted.join(own, "conv_id", "left").join(leaves, "sequence", "left")
              .withColumn("own", F.coalesce("own", F.size("keys")))
              .withColumn("key", F.when(F.col("own") > 0, F.get("keys", F.col("own") - 1))))
    parents = owners.select("key", F.col("conv_id").alias("branch_conv_id"))
    placed = placed.join(small_side(parents), "key", "left").drop("key")

    steps = placed.select(
        "conv_id", "n_convs", "words", "own", "leaf", "branch_conv_id", "ends_sha256",
        F.coalesce(F.get("before", "own"), "words").alias("own_before"), (F.size("keys") - 1).alias("last"),
        F.posexplode(F.arrays_zip("keys", "before")).alias("depth", "step"))
    owned, deeper = F.col("depth") >= F.col("own"), F.col("depth") > F.col("own")
    # Every member would process its words from this node on; of these, each node's count once.
    saved = (F.col("n_convs") * (F.col("words") - F.col("step.before"))
             - (F.col("words") - F.greatest("step.before", "own_before")))
    child = (F.col("depth") < F.col("last")) & (F.col("depth") + 1 >= F.col("own"))
    nodes = steps.groupBy(F.col("step.keys").alias("key"), F.col("depth").cast("long").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(deeper, F.col("conv_id")).when(owned, F.col("branch_conv_id"))).alias("parent_conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum(child.cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0)).cast("long")).alias("n_leaves"), F.sum(saved).alias("saved_tokens"),
        F.coalesce(F.max(F.when(F.col("depth") == F.col("last"), F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    return nodes.drop("key").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                    "saved_tokens", "ends_sha256")
