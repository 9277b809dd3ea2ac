"""Removal of long strings that occurred before, anywhere in a corpus.

Every window of `length` bytes gets a key, the smallest hash of the short strings in it, so equal
windows have equal keys wherever they lie. Neighbouring windows of one key form a run. Runs with the
same bytes are settled by their order. Where runs of one key differ, their bytes come together and
the Burrows-Wheeler transform in `suffixes` tells which windows are equal. A key with too many bytes
for one transform is split into parts; the windows that come first in their part then meet by hash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.llm.batches import BROADCAST_ROWS, checkpointed, release_memory
from coinlake.llm.suffixes import repeat_classes
from coinlake.llm.words import rolling_hashes, text_slices

#: Bytes of the short strings whose smallest hash is a window's key.
SEED_BYTES = 32

#: Text for which one group of runs is formed, and bytes of which one transform is made.
GROUP_BYTES, TRANSFORM_BYTES = 8_000_000, 700_000

#: Bytes of text whose windows are hashed at once; each byte takes about 100 bytes of memory.
HASHED_BYTES = 250_000

#: Documents cut at once.
CUT_ROWS = 1000

_RUNS = "place long, tie int, key long, content long, start long, stop long, periodic boolean"
_SPANS = "place long, tie int, start long, stop long"


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return values if done == width else np.minimum(values[:len(values) - (width - done)], values[width - done:])


def _runs(column: pa.Array, length: int):
    """Yield arrays (row, key, content hash, start, stop, periodic) of each slice's runs of windows."""
    seed = min(SEED_BYTES, max(length // 2, 1))
    for row, offsets, data in text_slices(column, HASHED_BYTES):
        whole = np.flatnonzero(offsets[1:] - offsets[:-1] >= length)
        if not len(whole):
            continue
        hashed = rolling_hashes(data)
        seeds = hashed(np.arange(len(data) - seed + 1), seed)
        keys = _smallest_ahead(seeds, length - seed + 1)
        cut = np.ones(len(keys) + 1, dtype=bool)
        cut[1:-1] = keys[1:] != keys[:-1]
        cut[offsets[whole]] = True
        cut[offsets[whole + 1] - length + 1] = True
        borders = np.flatnonzero(cut)
        first, last = borders[:-1], borders[1:] - 1
        document = np.searchsorted(offsets, first, side="right") - 1
        inside = last + length <= offsets[document + 1]
        first, last, document = first[inside], last[inside], document[inside]
        content = hashed(first, last - first + length)
        # A run that goes on after its smallest seed has that seed twice, and may hold equal windows.
        smallest = np.concatenate([[0], np.cumsum(seeds[:len(keys)] == keys)])
        yield (row + document, keys[first], content, first - offsets[document], last - offsets[document] + length,
               smallest[last] > smallest[first])


def _window_runs(documents: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row, key, content, start, stop, periodic in _runs(batch.column(2), length):
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(key.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(start), pa.array(stop), pa.array(periodic)],
                    names=["place", "tie", "key", "content", "start", "stop", "periodic"])
            release_memory()

    return documents.mapInArrow(run, _RUNS)


def _settle_equal_runs(runs: pa.Table) -> pa.Table:
    """Runs whose bytes came before (`open` false), and first runs that still need a look inside (`open` true).

    Those are periodic ones and those of keys with differing runs. `part` numbers the parts of a key
    whose open runs are too long for one transform, and is -1 for other keys.
    """
    key = runs["key"].to_numpy()
    order = np.argsort(key)
    again = np.zeros(len(key) + 1, dtype=bool)
    again[1:-1] = key[order[1:]] == key[order[:-1]]
    periodic = runs["periodic"].to_numpy()[order]
    runs = runs.take(pa.array(order[again[1:] | again[:-1] | periodic]))
    key, content, place, tie, start = (runs[c].to_numpy() for c in ("key", "content", "place", "tie", "start"))
    order = np.lexsort((start, tie, place, content, key))
    # A repeated row has the same runs again.
    own = np.ones(len(order), dtype=bool)
    own[1:] = np.any([np.diff(x[order]) != 0 for x in (key, content, place, tie, start)], axis=0)
    order = order[own]
    runs = runs.take(pa.array(order))
    key, content = key[order], content[order]
    new_key, new_content = np.ones(len(order), dtype=bool), np.ones(len(order), dtype=bool)
    new_key[1:] = key[1:] != key[:-1]
    new_content[1:] = new_key[1:] | (content[1:] != content[:-1])
    number = np.cumsum(new_key) - 1
    differing = np.bincount(number, weights=new_content)[number] > 1
    differing |= runs["periodic"].to_numpy()
    told = ~new_content | differing
    sizes = np.where(new_content & differing, runs["stop"].to_numpy() - runs["start"].to_numpy(), 0)
    before = np.cumsum(sizes) - sizes
    part = (before - before[new_key][number]) // TRANSFORM_BYTES
    part[np.bincount(number, weights=sizes)[number] <= TRANSFORM_BYTES] = -1
    return (runs.select(["place", "tie", "key", "start", "stop"]).append_column("part", pa.array(part, pa.int32()))
            .append_column("open", pa.array(new_content)).filter(pa.array(told)))


def _fragments(documents: DataFrame, asked: DataFrame) -> DataFrame:
    """The bytes of the asked runs."""
    wanted = asked.groupBy("place", "tie").agg(F.collect_list(F.struct("group", "start", "stop")).alias("runs"))
    if asked.count() <= 2 * BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    joined = documents.join(wanted, ["place", "tie"]).select("place", "tie", "text", "runs")

    def cut(batches):
        for batch in batches:
            runs = batch.column(3)
            rows = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
            group, start, stop = (x.to_numpy() for x in runs.flatten().flatten())
            texts = [t.as_py().encode() for t in batch.column(2)]
            parts = [texts[r][a:b] for r, a, b in zip(rows, start, stop, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(group),
                 pa.array(start), pa.array(parts, pa.binary())], names=["place", "tie", "group", "start", "bytes"])

    return joined.mapInArrow(cut, "place long, tie int, group long, start long, bytes binary")


def _repeated_windows(fragments: pa.Table, length: int) -> pa.Table:
    """Spans of the fragments covered by windows that start earlier in another place.

    For a part of a split key, whose group is negative, each window that comes first here follows as
    a span of its own with the window's hash.
    """
    place, tie, start = (fragments[c].to_numpy() for c in ("place", "tie", "start"))
    order = np.lexsort((start, tie, place))
    own = np.ones(len(order), dtype=bool)  # a repeated row has the same fragments again
    own[1:] = np.any([np.diff(x[order]) != 0 for x in (place, tie, start)], axis=0)
    order = order[own]
    parts = [fragments["bytes"][int(i)].as_py() for i in order]
    lengths = np.array([len(p) + 1 for p in parts])
    begins = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", dtype=np.uint8) + np.uint8(1)  # UTF-8 has no 0xFF
    classes = repeat_classes(text, length)
    windows = lengths - length
    owner = np.repeat(np.arange(len(parts)), windows)
    at = np.arange(len(owner)) + np.repeat(begins - np.cumsum(windows) + windows, windows)
    _, first = np.unique(classes[at], return_index=True)
    covered = np.ones(len(at), dtype=bool)
    covered[first] = False
    firsts, first_owner = (at[first], owner[first]) if fragments["group"][0].as_py() < 0 else (at[:0], owner[:0])
    hashes = rolling_hashes(text)(firsts, length).view(np.int64)
    at, owner = at[covered], owner[covered]
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(owner) != 0)
    one, two = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    owner = np.concatenate([owner[one], first_owner])
    fragment, offset = order[owner], start[order[owner]] - begins[owner]
    return pa.table({"place": place[fragment], "tie": pa.array(tie[fragment], pa.int32()),
                     "start": np.concatenate([at[one], firsts]) + offset,
                     "stop": np.concatenate([at[two], firsts]) + offset + length,
                     "window": pa.concat_arrays([pa.nulls(len(one), pa.int64()), pa.array(hashes)])})


def _repeated_across_parts(windows: DataFrame) -> DataFrame:
    """Spans of hashed windows that start earlier in another part. A part has each window once."""
    order = Window.partitionBy("window").orderBy("place", "tie", "start")
    return windows.withColumn("nth", F.row_number().over(order)).where("nth > 1").select("place", "tie", "start", "stop")


def merge_spans(rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join each row's overlapping or touching spans."""
    order = np.lexsort((starts, rows))
    base = rows[order].astype(np.int64) << np.int64(40)
    begin, end = base + starts[order], np.maximum.accumulate(base + stops[order])
    new = np.ones(len(order) + 1, dtype=bool)
    new[1:-1] = begin[1:] > end[:-1]
    one, two = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return rows[order][one], begin[one] - base[one], end[two] - base[two]


def _merged(spans: DataFrame) -> DataFrame:
    """One row for each document, with its spans joined."""
    listed = spans.groupBy("place", "tie").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def merge(batches):
        for batch in batches:
            lists = batch.column(2)
            rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            rows, starts, stops = merge_spans(rows, *(x.to_numpy() for x in lists.flatten().flatten()))
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            joined = pa.StructArray.from_arrays([pa.array(starts), pa.array(stops)], names=["start", "stop"])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, joined)],
                                             names=["place", "tie", "spans"])

    return listed.mapInArrow(merge, "place long, tie int, spans array<struct<start: long, stop: long>>")


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   carry: list[str] | None = None) -> DataFrame:
    """Add `removed`, the byte spans to take out, and `kept`, the remaining bytes.

    A byte goes if a string of `length` bytes that covers it also starts earlier: in a document with
    a smaller id, or further to the front of the same one. Overlaps count, and strings are judged on
    the input. A null text is empty and a null id comes first. Of documents with one id the order
    follows a hash of the text; rows alike in both count as one document.
    """
    kept_columns = [c for c in (documents.columns if carry is None else carry) if c not in ("removed", "kept")]
    lowest = F.lit(-(1 << 63)).cast("long")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = documents.select(F.coalesce(F.col(id_col).cast("long"), lowest).alias("place"), F.hash(text).alias("tie"),
                             text.alias("text"), F.struct(F.lit(0).alias("__"), *kept_columns).alias("row"))
    plain = keyed.select("place", "tie", "text")

    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil((size + 1) / GROUP_BYTES)
    settled = checkpointed(
        _window_runs(plain, length).groupBy(F.pmod("key", F.lit(groups)).alias("group"))
        .applyInArrow(_settle_equal_runs, "place long, tie int, key long, start long, stop long, part int, open boolean"))

    asked = settled.where("open")
    size = asked.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    groups = math.ceil((size + 1) / TRANSFORM_BYTES)
    group = (F.when(F.col("part") < 0, F.pmod(F.xxhash64("key"), F.lit(groups)))
             .otherwise(-1 - F.pmod(F.xxhash64("key", "part"), F.lit(1 << 62))))
    found = checkpointed(_fragments(plain, asked.withColumn("group", group)).groupBy("group")
                         .applyInArrow(lambda fragments: _repeated_windows(fragments, length), f"{_SPANS}, window long"))
    columns = ["place", "tie", "start", "stop"]
    spans = checkpointed(_merged(settled.where("not open").select(columns)
                                 .union(found.where("window is null").select(columns))
                                 .union(_repeated_across_parts(found.where("window is not null")))))

    if (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_ROWS:
        spans = F.broadcast(spans)
    # A carried text is also the one that is cut, so that no text travels twice.
    carried = text_col in kept_columns and documents.schema[text_col].dataType == T.StringType()
    joined = (keyed.drop("text") if carried else keyed).join(spans, ["place", "tie"], "left")
    return _cut(joined, kept_columns, text_col if carried else None)


def _cut(joined: DataFrame, columns: list[str], text_col: str | None) -> DataFrame:
    """Cut the spans out of the carried column `text_col`, or out of `text` if that is None."""
    source = joined.select(*[F.col("row")[c].alias(c) for c in columns],
                           *([] if text_col else [F.col("text").alias("__text")]), "spans")
    text_at = columns.index(text_col) if text_col else len(columns)
    removed = joined.schema["spans"].dataType
    schema = T.StructType([*list(source.schema)[:len(columns)], T.StructField("removed", removed), T.StructField("kept", T.BinaryType())])

    def cut(batches):
        for batch in (b.slice(first, CUT_ROWS) for b in batches for first in range(0, len(b), CUT_ROWS)):
            kept, listed = [], batch.column(batch.num_columns - 1)
            for text, spans in zip(batch.column(text_at), listed, strict=True):
                left, at, parts = (text.as_py() or "").encode(), 0, []
                for span in spans.as_py() or ():
                    parts.append(left[at:span["start"]])
                    at = span["stop"]
                kept.append(b"".join([*parts, left[at:]]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], listed, pa.array(kept, pa.binary())],
                                             names=schema.fieldNames())
            release_memory()

    return source.mapInArrow(cut, schema).withColumn("removed", F.coalesce("removed", F.array().cast(removed)))
