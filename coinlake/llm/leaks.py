"""Search for benchmark items inside documents of any length, by containment of word shingles.

Items are partitioned by size. An item's signature is its smallest shingle hashes, as many as an
item of the largest size in its partition could miss and still be contained, plus one. A document
that contains the item therefore holds at least one of them, however long it is. Documents that do
are verified by exact containment.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.llm.batches import map_texts
from coinlake.llm.words import combine, shingle_sets, words

#: Bytes of item text that are searched for in one pass over the documents.
PASS_BYTES = 32_000_000

_FILTER_BITS = 22


@dataclass(frozen=True)
class Signatures:
    """The items of one pass, their whole shingle sets and the index of their signatures."""

    ids: list
    sets: list[np.ndarray]
    hashes: np.ndarray  #: sorted signature hashes
    items: np.ndarray  #: item of each
    present: np.ndarray  #: whether a signature hash has these low bits


def signature_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes in each item's signature, from the largest size of its partition, a power of two."""
    largest = (2 ** np.ceil(np.log2(np.maximum(sizes, 1)))).astype(np.int64)
    return np.minimum(sizes, largest - -(-largest * percent // 100) + 1)


def index_items(items: pa.Table, words_per_shingle: int, percent: int) -> Signatures:
    """Index items given as a table of ids and texts; items without words are left out."""
    sets = [s for found in words(items.column(1)) for s in shingle_sets(found, words_per_shingle)]
    filled = [i for i, s in enumerate(sets) if len(s)]
    sets, ids = [sets[i] for i in filled], [items.column(0)[i].as_py() for i in filled]
    sizes = signature_sizes(np.array([len(s) for s in sets], dtype=np.int64), percent)
    hashes = np.concatenate([s[:n] for s, n in zip(sets, sizes, strict=True)] or [np.empty(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[(hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
    return Signatures(ids, sets, hashes[order], owners[order], present)


def _search(documents: DataFrame, items: pa.Table, id_col: str, text_col: str, item_type: T.DataType,
            k: int, percent: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index_items(items, k, percent))
    leak = T.StructType([T.StructField("item_id", item_type), T.StructField("containment", T.DoubleType())])

    def compute(column: pa.Array) -> list:
        index, leaks = shared.value, [None] * len(column)
        for found in words(column):
            runs = combine(found.hashes, k)
            hit = np.flatnonzero(index.present[(runs & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)])
            first, last = (np.searchsorted(index.hashes, runs[hit], side=s) for s in ("left", "right"))
            hit, first, last = (x[last > first] for x in (hit, first, last))
            row = np.searchsorted(found.bounds, hit, side="right") - 1
            inside = hit + k <= found.bounds[row + 1]
            candidates: dict[int, set] = {}
            for r, a, b in zip(row[inside], first[inside], last[inside], strict=True):
                candidates.setdefault(int(r), set()).update(index.items[a:b].tolist())
            for r, items_found in candidates.items():
                own = np.unique(runs[found.bounds[r]:found.bounds[r + 1] - k + 1])
                for item in sorted(items_found):
                    shingles = index.sets[item]
                    shared_count = len(np.intersect1d(shingles, own, assume_unique=True))
                    if 100 * shared_count >= percent * len(shingles):
                        leaks[found.first_row + r] = (leaks[found.first_row + r] or []) + [
                            {"item_id": index.ids[item], "containment": shared_count / len(shingles)}]
        return [leaks]

    made = T.StructType([T.StructField("leaks", T.ArrayType(leak))])
    return (map_texts(documents, text_col, made, compute, carry=[id_col])
            .select(id_col, F.explode("leaks").alias("leak")).select(id_col, "leak.item_id", "leak.containment"))


def _by_length(items: pa.Table, k: int, short_items: bool) -> list[tuple[int, pa.Table]]:
    """Items by the length of their shingles: `k` words, or all words of an item that has fewer."""
    counts = [np.diff(found.bounds) for found in words(items.column(1))]
    lengths = np.minimum(np.concatenate(counts or [np.empty(0, np.int64)]), k)
    present = sorted({k, *lengths.tolist()} - {0}) if short_items else [k]
    return [(n, items.filter(pa.array(lengths == n))) for n in present]


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", words_per_shingle: int = 5,
               percent: int = 80, short_items: bool = True) -> DataFrame:
    """Return (document id, `item_id`, `containment`) for every item found in a document.

    An item is found if at least `percent` / 100 of its distinct shingles are in the document. An
    item shorter than a shingle is found where all its words follow each other, which can be chance;
    without `short_items` such items are left out. One without words is never found. Large benchmarks are searched for in several passes. Repeated rows each give their own.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil((size + 1) / PASS_BYTES)
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        for length, own in _by_length(part, words_per_shingle, short_items):
            leaks = _search(documents, own, id_col, text_col, items.schema["item_id"].dataType, length, percent)
            found = leaks if found is None else found.union(leaks)
    return found
