"""Exact set-similarity join of documents by the Jaccard similarity of their word shingles.

Each document's sorted shingle set is cut into blocks by position in the hash range. Sets that are
similar enough differ in so few shingles that at least one whole block agrees, so an index list is
read only where a whole block agrees; all other lists are skipped. For small sets that is certain;
for large ones the number of blocks is chosen so that a link is missed with a probability below
1e-12. Within a list every set is
compared with the list's first set, its leader. The answers for two members follow from what is
known then: only their differences from the leader are compared, never the sets again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.llm.batches import checkpointed, map_texts, small_side
from coinlake.llm.components import connected_components
from coinlake.llm.words import mix, shingle_sets, words

#: Natural logarithm of the probability with which a link may be missed.
MISS = -28

#: Index lists, the longest by a sample, whose members are not brought together in one task.
LONG_LISTS = 10_000

#: One in so many sets is in that sample, and so many of its sets make a list long.
SAMPLE, SAMPLED_SETS = 64, 16

#: Members of one leader that a task compares with each other at once.
GROUP_SETS = 4096


@lru_cache(maxsize=1)
def _size_limits() -> np.ndarray:
    """Smallest size of each size class; a class spans a factor of about 1.5."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(limits[-1] * 3 // 2 + 1)
    return np.array(limits)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a set."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


@lru_cache(maxsize=None)
def _blocks(size_class: int, percent: int) -> tuple[int, int]:
    """Into how many blocks the sets of a size class are cut, and in how many ways at most.

    Linked sets differ in at most `most` shingles, so of `most + 1` blocks one agrees for certain. As
    differences fall on random blocks, far fewer blocks do for large sets.
    """
    smallest, largest = (int(x) for x in _size_limits()[size_class:size_class + 2])
    most = (100 - percent) * 2 * (largest - 1) // (100 + percent)
    counts = np.arange(1, most + 1)
    # A block agrees if no difference falls on it and it isn't empty.
    agrees = np.exp(-most / counts) * (1 - np.exp(-smallest * percent / 100 / counts))
    enough = np.flatnonzero(counts * np.log1p(-agrees) <= MISS)
    return (int(counts[enough[0]]), 1) if len(enough) else (most + 1, 100 // (most + 1) + 1 if most else 0)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's blocks, such that two different sets of enough similarity share a key.

    Empty blocks have no key; a small set that has one is cut in further ways, until none is empty.
    A set also takes part in the size classes that larger partners can be in.
    """
    n, limits, keys = len(shingles), _size_limits(), []
    largest = n * 100 // percent
    size_class = int(np.searchsorted(limits, n, side="right")) - 1
    while size_class >= 0 and limits[size_class] <= largest:
        blocks, cuts = _blocks(size_class, percent)
        for cut in range(cuts):
            places, own = shingles, shingles
            if cut:
                places = mix(shingles + np.uint64(cut))
                order = np.argsort(places)
                places, own = places[order], shingles[order]
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(mix(own + np.uint64(1)), out=sums[1:])
            block = ((places >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            edges = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
            numbers = np.arange(blocks, dtype=np.uint64) + np.uint64((size_class * 128 + cut) << 32)
            filled = edges[1:] > edges[:-1]
            keys.append(mix((sums[edges[1:]] - sums[edges[:-1]]) ^ mix(numbers))[filled])
            if filled.all():
                break
        size_class += 1
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def _document_sets(documents: DataFrame, id_col: str, text_col: str, k: int, percent: int) -> DataFrame:
    schema = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()),
                           T.StructField("blocks", T.ArrayType(T.LongType()))])

    def compute(column: pa.Array) -> list:
        sizes, keys, blocks, seen = [], [], [], set()
        for found in words(column):
            for shingles in shingle_sets(found, k):
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                # Copies in one batch need their blocks once.
                blocks.append(None if keys[-1] is None or keys[-1] in seen else block_keys(shingles, percent))
                seen.add(keys[-1])
        return [sizes, keys, blocks]

    return map_texts(documents, text_col, schema, compute, carry=[id_col, "__text_hash"])


def _shingles_of(documents: DataFrame, text_col: str, k: int) -> DataFrame:
    schema = T.StructType([T.StructField("set_key", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def compute(column: pa.Array) -> list:
        sets = [s for found in words(column) for s in shingle_sets(found, k)]
        return [[set_key(s) if len(s) else None for s in sets], [s.view(np.int64) for s in sets]]

    return map_texts(documents, text_col, schema, compute).where("set_key is not null").dropDuplicates(["set_key"])


def _pairs_with_leader(blocks: DataFrame) -> DataFrame:
    """Pair each list's leader, its smallest key, with the list's other sets.

    The index is shuffled once. The longest lists stay where they are: their leaders are found by
    partial minima and sent to the members. The sample decides only which way a list goes.
    """
    longest = checkpointed(blocks.where(F.pmod("set_key", F.lit(SAMPLE)) == 0).groupBy("block").agg(F.count("*").alias("n"))
                           .where(F.col("n") >= SAMPLED_SETS).orderBy(F.desc("n"), "block").limit(LONG_LISTS).select("block"))
    leader = F.min("set_key")
    short = (blocks.join(F.broadcast(longest), "block", "left_anti")
             .select("set_key", leader.over(Window.partitionBy("block")).alias("leader")))
    leaders = blocks.join(F.broadcast(longest), "block").groupBy("block").agg(leader.alias("leader"))
    long = blocks.join(F.broadcast(leaders), "block").select("set_key", "leader")
    return short.union(long).where("set_key <> leader").select("leader", "set_key").distinct()


def _linked(differences, sizes, percent: int):
    """Whether 100 * intersection >= percent * union, from the symmetric difference and the sum of sizes."""
    return differences * (100 + percent) <= sizes * (100 - percent)


def _compare_with_leader(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add each member's size, its difference from the leader, and whether the two are linked."""
    leaders = sets.select(F.col("set_key").alias("leader"), F.col("shingles").alias("leader_shingles"))
    both = pairs.join(sets, "set_key").join(leaders, "leader").select("leader", "set_key", "leader_shingles", "shingles")

    def compare(batches):
        for batch in batches:
            sizes, linked, differences = [], [], []
            for i in range(len(batch)):
                a, b = (np.asarray(batch.column(c)[i].values) for c in (2, 3))
                differences.append(np.setxor1d(a, b, assume_unique=True))
                sizes.append(len(b))
                linked.append(bool(_linked(len(differences[-1]), len(a) + len(b), percent)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(linked, pa.bool_()),
                 pa.array(differences, pa.list_(pa.int64()))], names=["leader", "set_key", "size", "linked", "difference"])

    return both.mapInArrow(compare, "leader long, set_key long, size long, linked boolean, difference array<long>")


def _links_among_members(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between one leader's members that connect what the leader alone doesn't.

    A member linked to the leader needs no comparison with another such member. The others are
    compared with all, through an index from each difference to the members that have it.
    """
    members = members.drop_duplicates("set_key")
    keys, sizes = members["set_key"].to_numpy(), members["size"].to_numpy()
    differences = members["difference"].tolist()
    lengths = np.array([len(d) for d in differences])
    values, owners = np.concatenate(differences), np.repeat(np.arange(len(keys)), lengths)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    groups = np.where(members["linked"], -1, np.arange(len(keys)))
    links = []
    for i in np.flatnonzero(~members["linked"].to_numpy()):
        first, last = (np.searchsorted(values, differences[i], side=s) for s in ("left", "right"))
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owners[places], minlength=len(keys))
        near = _linked(lengths[i] + lengths - 2 * shared, sizes[i] + sizes, percent)
        for group in np.unique(groups[near]):
            if group != groups[i]:
                links.append((keys[i], keys[near & (groups == group)][0]))
                groups[groups == group] = groups[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5,
                   percent: int = 80) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the smallest id reachable by links.

    Texts are split at white space and A-Z lower-cased. Two documents link when their sets of
    distinct shingles have a Jaccard similarity of at least `percent` / 100. A document of fewer
    words than a shingle has one shingle, its whole sequence. One without words links with nothing
    and is its own component. Equal texts are linked; repeated ids each keep their row.
    Rows without an id link like others, but a component of such rows alone has a null id.
    """
    # Rows without an id are found again by their text.
    documents = documents.select(id_col, text_col, F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col).cast("string"))).alias("__text_hash"))
    found = checkpointed(_document_sets(documents, id_col, text_col, words_per_shingle, percent))
    blocks = found.select("set_key", F.explode("blocks").alias("block"))
    pairs = checkpointed(_pairs_with_leader(blocks))

    # Only sets that share a block are needed whole; they are made again from their texts.
    wanted = pairs.select("set_key").union(pairs.select("leader")).distinct()
    ids = checkpointed(found.join(wanted, "set_key").groupBy("set_key").agg(F.min(id_col).alias("__id"), F.min("__text_hash").alias("__hash"))
                       .select("__id", F.when(F.col("__id").isNull(), F.col("__hash")).alias("__hash")).distinct())
    same = F.col(id_col).eqNullSafe(F.col("__id")) & F.col("__text_hash").eqNullSafe(F.col("__hash"))
    sets = _shingles_of(documents.join(small_side(ids), same, "left_semi"), text_col, words_per_shingle)

    # Used three times in one query, where the shuffled sets are shared; storing differences costs more.
    compared = _compare_with_leader(pairs, sets, percent)
    open_groups = (compared.groupBy("leader").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"))
                   .where("n > 1 and not all_linked")
                   .select("leader", F.ceil(F.col("n") / GROUP_SETS).cast("int").alias("parts")))
    # A large group is cut into parts, and each pair of parts is a task's work.
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    cells = (compared.join(open_groups, "leader")
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("leader", "set_key", "size", "linked", "difference",
                     F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    among = cells.groupBy("leader", "low", "high").applyInPandas(
        lambda members: _links_among_members(members, percent), "a long, b long")
    links = compared.where("linked").select(F.col("leader").alias("a"), F.col("set_key").alias("b")).union(among)

    roots = connected_components(links)
    own = (found.where("set_key is not null").groupBy("set_key").agg(F.min(id_col).alias("own_id"))
           .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
           .withColumn("root", F.coalesce("root", "set_key")))
    smallest = own.groupBy("root").agg(F.min("own_id").alias("component_id"))
    classes = own.join(smallest, "root").select("set_key", "component_id")
    return (found.select(id_col, "n_shingles", "set_key").join(classes, "set_key", "left")
            .select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")))
