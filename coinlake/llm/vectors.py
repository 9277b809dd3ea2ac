"""Near-copies among embeddings: sign hashing finds candidates, exact cosines decide.

Each vector is cut by random hyperplanes in several tables; the signs within one table name its
bucket there. Close vectors fall into a common bucket in at least one table, almost surely. Only
vectors that share a bucket are compared. A pair that meets in several tables counts in the first of
them, so pairs are never written out, only each vector's number of links and one edge to its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.llm.batches import checkpointed, small_side
from coinlake.llm.components import connected_components

#: Vectors of a bucket that one task compares with as many others at once.
CELL = 1024

#: Hyperplanes a table has beyond those that would leave one vector in each bucket by chance.
SPARE_BITS = 2


def tables_and_bits(n: int, least_cosine: float, miss: float) -> tuple[int, int]:
    """How many tables of how many hyperplanes find a pair at the least cosine, but for a chance of `miss`."""
    bits = min(ceil(log2(max(n, 2))) + SPARE_BITS, 62)
    together = (1 - acos(least_cosine) / pi) ** bits
    return (ceil(log(miss) / log(1 - together)) if together < 1 else 1), bits


@lru_cache(maxsize=8)
def _planes(dimensions: int, n: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, n))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers don't fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_buckets(distinct: DataFrame, tables: int, bits: int) -> DataFrame:
    """Add each vector's bucket in every table."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)

    def sign(batches):
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            buckets = np.empty((len(batch), tables), dtype=np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                signs = _matrix(vectors.take(pa.array(own))) @ _planes(int(length), tables * bits) > 0
                buckets[own] = signs.reshape(len(own), tables, bits) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(buckets), pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "buckets"])

    return distinct.mapInArrow(sign, T.StructType([*distinct.schema, T.StructField("buckets", T.ArrayType(T.LongType()))]))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows where one of the first two columns changes."""
    waiting, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in (0, 1)], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for first, stop in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(keys[first])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
            waiting.append(batch.slice(first, stop - first))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n members the smallest one reachable by the pairs (a, b)."""
    group = np.arange(n)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _links(cells: DataFrame, least_cosine: float) -> DataFrame:
    """Count each vector's links within its cells and name one vector that it is connected with."""

    def compare(batches):
        for cell in _cells(batches):
            node, copies, table, upper = (cell.column(c).to_numpy() for c in ("node", "copies", "table", "upper"))
            unit = _matrix(cell.column("vector").chunk(0))
            buckets = cell.column("buckets").chunk(0).flatten().to_numpy().reshape(len(node), -1)
            if upper.any():  # two parts of a large bucket, each against the other
                low, high = np.flatnonzero(~upper), np.flatnonzero(upper)
                a, b = np.nonzero(unit[low] @ unit[high].T >= least_cosine)
                a, b = low[a], high[b]
            else:
                a, b = np.nonzero(np.triu(unit @ unit.T >= least_cosine, 1))
            for earlier in range(int(table[0])):
                new = buckets[a, earlier] != buckets[b, earlier]
                a, b = a[new], b[new]
            if len(a):
                links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[linked]), pa.array(links[linked].astype(np.int64)), pa.array(node[_groups(len(node), a, b)[linked]])],
                    names=["node", "links", "other"])

    return cells.mapInArrow(compare, "node long, links long, other long")


def near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                least_cosine: float = 0.98, miss: float = 1e-5) -> DataFrame:
    """Return one row per vector: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors with equal labels link if their cosine, in double precision, is `least_cosine` or more.
    `n_links` counts a vector's direct links to other rows; `component_id` is the smallest id
    reachable by links, its own included; `kept` marks the row with that id. A link is missed with a
    probability of `miss` at most; the closer the vectors, the less. No pair below the limit links.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite component, link with
    nothing, nor do rows without a label or vectors of different lengths. Rows without an id link
    like others; a component of such rows alone has a null id. Exact copies are compared once.
    Among near-copies that share a bucket the arithmetic grows with the square of their number; it
    is dealt to tasks in cells, and only counts leave a task.
    """
    vector, label = F.col(f"`{vector_col}`"), F.col(f"`{label_col}`")
    usable = (label.isNotNull() & (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    usable = F.coalesce(usable, F.lit(False))
    # Two hashes name a label and vector: 128 bits, so that different ones don't meet by chance.
    source = vectors.select(F.col(f"`{id_col}`").alias("vec_id"), vector.alias("vector"),
                            F.when(usable, F.xxhash64(F.size(vector), label)).alias("group"),
                            F.when(usable, F.xxhash64(vector, label)).alias("key"),
                            F.when(usable, F.xxhash64(F.lit("copy"), vector)).alias("key2"))
    tables, bits = tables_and_bits(vectors.count(), least_cosine, miss)
    distinct = (source.where("key is not null").groupBy("group", "key", "key2")
                .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
                .withColumn("node", F.monotonically_increasing_id()))
    distinct = checkpointed(_with_buckets(distinct, tables, bits))

    entries = (distinct.select("group", "node", F.posexplode("buckets").alias("table", "place"))
               .select("group", "node", "table", F.xxhash64("table", "place").alias("bucket")))
    shared = checkpointed(entries.groupBy("group", "bucket").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"))
    # Each pair of parts of a bucket is a cell.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = (entries.join(small_side(shared), ["group", "bucket"]).withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("group", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                       "node", "table", (F.col("part") > F.col("other")).alias("upper")))
    cells = (members.join(distinct.select("node", "copies", "buckets", "vector"), "node")
             .select("group", "cell", "node", "table", "upper", "copies", "buckets", "vector")
             .repartition("group", "cell").sortWithinPartitions("group", "cell"))
    found = checkpointed(_links(cells, least_cosine))

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.select("key", "key2", "group", "node", "least_id", "copies").join(links, "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = classes.join(smallest, "root").select(
        "group", "key", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (source.drop("vector").join(small_side(checkpointed(classes)), ["group", "key", "key2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
