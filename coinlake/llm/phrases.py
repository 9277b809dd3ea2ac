"""Phrase mining: runs of words that keep company more than their parts do.

Most phrases are rare, and counting them by their texts would shuffle several times the corpus. So
tasks first count small numbers made from the phrases, shortest first, and skip a longer phrase where
one of its parts is known to be rare. Then only phrases that can be frequent are counted, exactly.
The counts are kept in the order of the phrases' first words and in that of their last words. Merged
in step, these streams give each phrase the counts of its left and right parts and of the phrases
that extend it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.batches import checkpointed, release_memory
from coinlake.llm.words import mix, rolling_hashes, text_slices

SPACES, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"

#: Text counted at once; a longer document is a slice of its own. Larger slices send fewer counts, but take more memory.
SLICE_BYTES = 1_000_000

#: A filter has 16 bits or more for each frequent phrase, but never more than this (32 MB). If it
#: fills up, tasks count more rare phrases; results stay the same.
MOST_FILTER_BITS = 1 << 28

#: Language of documents without one.
UNDETERMINED = "und"


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """For every byte its lower-case form, and whether it ends a word (1) or also a piece (2)."""
    lower, kind = np.arange(256, dtype=np.uint8), np.zeros(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    kind[list(SPACES)], kind[list(STOPS)] = 1, 2
    return lower, kind


class PhraseFilter:
    """A bit set that holds the places of all frequent phrases, and a few others by chance."""

    def __init__(self, places: DataFrame):
        size = 1 << 15
        while size < MOST_FILTER_BITS and size < 16 * places.count():
            size *= 2
        bit = F.pmod("place", F.lit(size)) + 1
        rows = (places.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
        self.bits = np.zeros(size // 8, dtype=np.uint8)
        for bucket, bits in rows:
            self.bits[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)

    def holds(self, places: np.ndarray) -> np.ndarray:
        bit = places & (len(self.bits) * 8 - 1)
        return (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


class _Words:
    """The words of a slice of documents, in order."""

    def __init__(self, langs: pa.Array, offsets: np.ndarray, data: np.ndarray):
        lower, kinds = _byte_kinds()
        kind = kinds[data]
        self.inside = np.zeros(len(data) + 2, dtype=bool)
        self.inside[1:-1] = kind == 0
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        starts = np.flatnonzero(self.inside[1:] & (~self.inside[:-1] | cut))
        self.lengths = np.flatnonzero(self.inside[:-1] & (~self.inside[1:] | cut)) - starts
        document = np.searchsorted(offsets, starts, side="right") - 1
        # Equal for two words exactly if neither a stop nor a document's end lies between them.
        self.piece = np.cumsum(kind == 2)[starts] + document
        coded = langs.dictionary_encode()
        self.langs, self.lang = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[document]
        self.data = lower[data]
        self.hashes = rolling_hashes(self.data)(starts, self.lengths)
        self.lang_hashes = np.array([crc32(x.encode()) for x in self.langs.to_pylist()], dtype=np.uint64)[self.lang]

    def places(self, size: int) -> np.ndarray:
        """A number below 2**32 for the phrase of `size` words that starts at each word; only filters use it."""
        n = max(len(self.lang) - size + 1, 0)
        run = self.lang_hashes[:n]
        for j in range(size):
            run = mix(run * np.uint64(3) + self.hashes[j:n + j])
        return (run >> np.uint64(32)).astype(np.int64)

    def starts(self, size: int, filters: dict[int, PhraseFilter]) -> np.ndarray:
        """Where phrases of `size` words start of which no part, or not the whole, is known to be rare."""
        n = max(len(self.lang) - size + 1, 0)
        fits = self.piece[:n] == self.piece[size - 1:]
        part = max((s for s in filters if s <= size), default=0)
        if part:
            known = filters[part].holds(self.places(part))
            for j in range(size - part + 1):
                fits &= known[j:n + j]
        return np.flatnonzero(fits)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number and the distinct words' texts."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        letters = self.data[self.inside[1:-1]]
        texts = pa.LargeStringArray.from_buffers(len(self.lengths), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        return texts.indices.to_numpy().astype(np.int64), texts.dictionary


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1), SLICE_BYTES):
            found = _Words(batch.column(0).slice(row, len(offsets) - 1), offsets, data)
            if len(found.lang):
                yield found
        release_memory()


def _frequent_places(texts: DataFrame, sizes: tuple[int, ...], least: int, filters: dict[int, PhraseFilter]) -> PhraseFilter:
    """Find where frequent phrases can be: a place's count is that of all phrases there."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches):
        for found in _slices(batches):
            for size in sizes:
                places, times = np.unique(found.places(size)[found.starts(size, shared.value)], return_counts=True)
                # As signed numbers of 32 bits they take half the room in a shuffle.
                yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.uint32).view(np.int32)), pa.array(times.astype(np.int32))],
                                                 names=["place", "times"])

    counts = texts.mapInArrow(count, "place int, times int").groupBy("place").agg(F.sum("times").alias("times"))
    return PhraseFilter(checkpointed(counts.where(F.col("times") >= least).select(F.expr("cast(place as long) & 4294967295").alias("place"))))


def _frequent_phrases(texts: DataFrame, least: int, filters: dict[int, PhraseFilter]) -> DataFrame:
    """Count phrases, exactly and by their texts, and each language's words, as the empty phrase."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def rows(langs: pa.Array, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(times, pa.int64())],
                                          names=["lang", "phrase", "times"])

    def count(batches):
        for found in _slices(batches):
            times = np.bincount(found.lang)
            yield rows(found.langs.take(pa.array(np.flatnonzero(times))), pa.array([""] * np.count_nonzero(times)), times[times > 0])
            word, names = found.encoded()
            for size in shared.value:
                at = found.starts(size, shared.value)
                code = found.lang[at]
                for j in range(size):
                    _, first, code, times = np.unique(code * len(names) + word[at + j], return_index=True, return_inverse=True, return_counts=True)
                at = at[first]
                texts = [names.take(pa.array(word[at + j])) for j in range(size)]
                yield rows(found.langs.take(pa.array(found.lang[at])), pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string())), times)

    counts = texts.mapInArrow(count, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return checkpointed(counts.where((F.col("times") >= least) | (F.col("phrase") == "")))


def mine_phrases(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 covered_percent: int = 80, top: int = 2000, scale: int = 2_000_000) -> DataFrame:
    """Return each language's `top` phrases of two to four words.

    A-Z count as a-z. Words are separated by spaces and tabs; no phrase goes across `.,;:!?` or the
    end of a line. Columns: `lang` (`und` for null), `rank`, `phrase`, `a`, how often the phrase
    occurs, overlaps included (`least` times or more), `l` and `r`, how often its left and right
    parts do, `n`, the language's words, and `score`, `scale * a / (l + r)` rounded down. Of the ways
    to cut a phrase in two the one with the lowest score counts, then the one with the shortest left
    part. A phrase is dropped if a longer one contains it and occurs `covered_percent` as often.

    Null and empty texts have no words. Repeated rows count as often as they occur. Results are exact.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                             F.col(text_col).cast("string").alias("text"))
    filters = {}
    for sizes in ((1,), (2,), (3, 4)):
        filters |= dict.fromkeys(sizes, _frequent_places(texts, sizes, least, filters))
    counted = _frequent_phrases(texts, least, filters).withColumn("size", F.size(F.split("phrase", " ")))
    totals, stream = counted.where("phrase = ''"), counted.where("phrase <> ''")
    candidates = stream.where("size > 1")

    def part(first, size) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")

    cut = F.col("cut")
    parts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
             .withColumn("left", part(F.lit(1), cut)).withColumn("right", part(cut + 1, F.col("size") - cut)))
    lefts = stream.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    rights = stream.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    # Products of counts may pass 64 bits.
    score = F.expr(f"cast({scale} * cast(times as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    scored = (parts.join(lefts.hint("merge"), ["lang", "left"]).join(rights.hint("merge"), ["lang", "right"])
              .groupBy("lang", "phrase").agg(F.first("times").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    # No phrase is rarer than a longer one around it, so one more word on either side is enough to look at.
    extensions = (candidates.where("size > 2").select("lang", "times", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("times").alias("extended")))
    covered = F.expr(f"100 * cast(extended as decimal(20, 0)) >= {covered_percent} * cast(a as decimal(20, 0))")
    kept = scored.join(extensions.hint("merge"), ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(totals.select("lang", F.col("times").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
