"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.llm.batches import map_texts, sampled_by
from coinlake.llm.words import text_slices

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
UNDETERMINED = "und"

#: Text looked at once; a longer document is a slice of its own.
SLICE_BYTES = 250_000

#: A text's evidence counts as that of at most this many n-grams, because neighbouring n-grams overlap.
EVIDENCE = 60


@dataclass(frozen=True)
class LanguageModel:
    """Labels and the log-probability of each n-gram bucket under each label."""

    labels: tuple[str, ...]
    log_probs: np.ndarray  #: (BUCKETS + 1, labels); the last row, of zeros, is for n-grams that don't count
    log_priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it isn't a letter."""
    table = np.full(0x110000, 0x20, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _grams(column: pa.Array):
    """Yield (first row, document bounds, letters per document, buckets of each order)."""
    for row, offsets, data in text_slices(column, SLICE_BYTES):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
        bounds = begins[offsets]
        chars = _letters()[points]
        letters = np.concatenate([[0], np.cumsum(chars != 0x20)])
        edge = np.zeros(len(chars) + 1, dtype=bool)
        edge[bounds] = True
        mixed = (chars * np.uint32(0x9E3779B1)) ^ (chars >> np.uint32(3))
        run, crosses, orders = mixed, np.zeros(len(chars), dtype=bool), []
        for order in range(1, max(ORDERS) + 1):
            if order > 1:
                run = (run[:-1] * np.uint32(0x85EBCA6B) + mixed[order - 1:]) ^ (run[:-1] >> np.uint32(15))
                crosses = crosses[:-1] | edge[order - 1:len(chars)]
            bucket = ((run * np.uint32(0xC2B2AE35) + np.uint32(order)) >> np.uint32(16)).astype(np.int32)
            orders.append(np.where(crosses, BUCKETS, bucket))
        yield row, bounds, letters[bounds[1:]] - letters[bounds[:-1]], orders


def fit(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        rows_per_label: int = 1500) -> LanguageModel:
    """Learn from about `rows_per_label` whole texts of each label; n-grams are counted on the executors.

    Rows without a label or text teach nothing. Without any labelled row the model has no label and
    every text is undetermined.
    """
    sample, counts = sampled_by(documents.where(F.col(text_col).isNotNull()), id_col, label_col, rows_per_label)
    labels = tuple(sorted(counts))
    schema = T.StructType([T.StructField("grams", T.ArrayType(T.IntegerType())),
                           T.StructField("times", T.ArrayType(T.IntegerType()))])

    def count(column: pa.Array) -> list:
        grams, times = [None] * len(column), [None] * len(column)
        for row, bounds, _, orders in _grams(column):
            for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                found = np.bincount(np.concatenate([x[first:last] for x in orders]), minlength=BUCKETS + 1)[:-1]
                grams[row + i] = np.flatnonzero(found).astype(np.int32)
                times[row + i] = found[grams[row + i]].astype(np.int32)
        return [grams, times]

    totals = (map_texts(sample, text_col, schema, count, carry=[label_col])
              .select(F.col(label_col).cast("string").alias("label"), F.explode(F.arrays_zip("grams", "times")).alias("gram"))
              .groupBy("label", "gram.grams").agg(F.sum("gram.times").alias("times")).toPandas())
    found = np.zeros((BUCKETS + 1, len(labels)))
    for i, label in enumerate(labels):
        own = totals[totals["label"] == str(label)]
        found[own["grams"].to_numpy(), i] = own["times"].to_numpy()
    smooth = found + 0.1
    log_probs = np.log(smooth / smooth[:-1].sum(axis=0)).astype(np.float32)
    log_probs[-1] = 0
    sizes = np.array([counts[x] for x in labels], dtype=float)
    return LanguageModel(tuple(map(str, labels)), log_probs, np.log(sizes / max(sizes.sum(), 1)))


def detect(documents: DataFrame, model: LanguageModel, text_col: str = "text",
           carry: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to the `carry` columns, by default all.

    A text that is null or has no letter is `und` with score 0. Equal texts get equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def score(column: pa.Array) -> list:
        model = shared.value
        labels, scores = np.full(len(column), UNDETERMINED, dtype=object), np.zeros(len(column))
        for row, bounds, letters, orders in _grams(column):
            if not model.labels:
                break
            sums = np.zeros((len(letters), len(model.labels)))
            filled = np.flatnonzero(bounds[1:] > bounds[:-1])
            for buckets in orders:
                padded = np.append(buckets, np.full(bounds[-1] - len(buckets), BUCKETS, dtype=np.int32))
                for i in range(len(model.labels)) if len(filled) else ():
                    sums[filled, i] += np.add.reduceat(model.log_probs[:, i][padded], bounds[filled], dtype=np.float64)
            n = np.maximum(len(orders) * (bounds[1:] - bounds[:-1]), 1)
            odds = sums * np.minimum(1, EVIDENCE / n)[:, None] + model.log_priors
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            known = np.flatnonzero(letters > 0)
            labels[row + known] = np.array(model.labels, dtype=object)[odds.argmax(axis=1)[known]]
            scores[row + known] = (odds.max(axis=1) / odds.sum(axis=1))[known]
        return [labels, scores]

    return map_texts(documents, text_col, schema, score, documents.columns if carry is None else carry)
