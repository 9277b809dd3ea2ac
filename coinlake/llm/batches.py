"""Helpers shared by the operators: Arrow batches in tasks, and joins sides of a checked size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.session import ensure_checkpoint_dir

#: A table of at most this many narrow rows (tens of bytes each) may be copied to every executor.
BROADCAST_ROWS = 1_000_000

_TEXT = "__text"
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@lru_cache(maxsize=1)
def _malloc_trim() -> Callable[[int], int]:
    """The C library's call that gives freed memory back to the system; not every C library has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give back memory that Arrow and the C library keep for later: a worker lives on and runs tasks of other kinds."""
    pa.default_memory_pool().release_unused()
    _malloc_trim()(0)


def map_texts(documents: DataFrame, text_col: str, outputs: T.StructType,
              compute: Callable[[pa.Array], list], carry: Sequence[str] = ()) -> DataFrame:
    """Add columns computed from a text column, a batch of rows at a time.

    `compute` takes the Arrow array of texts and returns one array or list for each field of
    `outputs`. The result has the `carry` columns, then `outputs`; a carried column named like an
    output gives way to it.
    """
    carried = [c for c in carry if c not in outputs.fieldNames()]
    source = documents.select(*[F.col(f"`{c}`") for c in carried],
                              F.col(f"`{text_col}`").cast("string").alias(_TEXT))
    schema = T.StructType([source.schema[c] for c in carried] + list(outputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in outputs]
        for batch in batches:
            made = compute(batch.column(len(carried)))
            made = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carried)], *made], names=schema.fieldNames())
            del batch, made
            release_memory()

    return source.mapInArrow(run, schema)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write a frame to the session's shared checkpoint folder and go on from there.

    What its query shuffled isn't read again; Spark removes it at once, not when the driver next collects garbage.
    """
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()  # the setting counts for frames made after it
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def small_side(frame: DataFrame) -> DataFrame:
    """Mark a checkpointed narrow frame for broadcast if its measured row count allows it."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def sampled_by(documents: DataFrame, id_col: str, label_col: str, rows_per_label: int) -> tuple[DataFrame, dict]:
    """About `rows_per_label` rows of each label, chosen by a hash of the id, and all labels' row counts."""
    counts = {r[0]: r[1] for r in documents.groupBy(label_col).count().collect() if r[0] is not None}
    if not counts:
        return documents.limit(0), counts
    parts = 1 << 30
    share = F.create_map(*[F.lit(x) for label, n in counts.items()
                           for x in (label, int(parts * min(1.0, rows_per_label / n)))])
    chosen = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(parts)) < share[F.col(label_col)]
    return documents.where(F.col(label_col).isNotNull() & chosen), counts
