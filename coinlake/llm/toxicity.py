"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton on folded text."""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.llm.batches import checkpointed, map_texts, sampled_by, small_side
from coinlake.llm.words import text_slices

#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o",
}

#: Digits and signs written for letters. I, L and 1 are one letter, because 1 stands for both.
SUBSTITUTES = {"0": "o", "1": "l", "i": "l", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b", "9": "g"}

#: Lengths of word beginnings that can be lexicon entries, besides whole words.
PREFIXES = (4, 5, 6)


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """For every code point the letter it is folded to; what isn't a letter becomes a space."""
    table = np.full(0x110000, 0x20, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum() or char in SUBSTITUTES:
            base = unicodedata.normalize("NFKD", char)[0].lower()[0]
            base = HOMOGLYPHS.get(base, base)
            table[point] = ord(SUBSTITUTES.get(base, base))
    return table


def folded_texts(column: pa.Array):
    """Yield each text folded, with a space at both ends."""
    for _, offsets, data in text_slices(column):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        text = _folding()[points].tobytes().decode("utf-32-le")
        bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield f" {text[a:b]} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded entries, exception phrases, and the curve from density to probability.

    An entry starts with a space and so matches at the beginning of a word; one that ends with a
    space matches whole words. A match inside an exception phrase doesn't count.
    """

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float = 0.0
    offset: float = -10.0


class Matcher:
    """The automaton of a model's entries and exceptions."""

    def __init__(self, model: ToxicityModel):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry in {*model.weights, *model.exceptions}:
            self.automaton.add_word(entry, (len(entry), model.weights.get(entry, 0.0), entry in model.exceptions))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, text: str) -> dict[int, float]:
        """The largest weight that matches at each place, without those inside an exception phrase."""
        best, excused = {}, []
        for end, (length, weight, exception) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end - length + 1
            if exception:
                excused.append((start, end))
            else:
                best[start] = max(best.get(start, 0.0), weight)
        return {at: w for at, w in best.items() if not any(a <= at < b for a, b in excused)} if excused else best

    def density(self, text: str) -> float:
        """Total weight for the length: it grows with the matches and falls, slowly, with the words."""
        hits = self.hits(text)
        return sum(hits.values()) / np.log2(text.count(" ") + 16) if hits else 0.0


def _entries(text: str) -> set[str]:
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n}


def _learn_weights(counts: pd.DataFrame, toxic_docs: int, clean_docs: int, size: int) -> dict[str, float]:
    toxic, clean = counts["toxic"].to_numpy(float) + 0.5, counts["clean"].to_numpy(float) + 0.5
    weight = np.log(toxic / (toxic_docs + 1)) - np.log(clean / (clean_docs + 1))
    # Of the thousands of rare words some are in toxic texts by chance; they are far from certain.
    certain = weight - 2.5 * np.sqrt(1 / toxic + 1 / clean)
    good = np.flatnonzero(certain > 1)
    good = good[np.argsort(-certain[good], kind="stable")[:size]]
    return dict(zip(counts["entry"].to_numpy()[good], weight[good].tolist(), strict=True))


def _fit_curve(density: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic curve of the probability over the density, for a corpus with this share of toxic texts."""
    x = np.column_stack([density, np.ones(len(density))])
    weights = np.where(toxic, prior / max(toxic.mean(), 1e-9), (1 - prior) / max(1 - toxic.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - 0.01 * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows_per_label: int = 2500,
        size: int = 2000, exceptions: tuple[str, ...] = ()) -> ToxicityModel:
    """Learn a lexicon of up to `size` entries from about `rows_per_label` whole texts of label 1 and of 0.

    `labels` has one row for each id.

    Phrases of a match and a neighbouring word that clean texts hold at least three times, and toxic
    ones never, become exceptions, besides those given. Null labels and texts teach nothing; without
    both labels the model scores every text close to 0.
    """
    labels = labels.select(id_col, label_col).where(F.col(label_col).isin(0, 1))
    sample, counts = sampled_by(labels, id_col, label_col, rows_per_label)
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel({}, frozenset())
    # Labels are drawn before texts are read, so that only the sample's texts move. Copies would count as evidence.
    sample = checkpointed(documents.select(id_col, text_col).where(F.col(text_col).isNotNull())
                          .join(small_side(checkpointed(sample)), id_col).select(text_col, label_col).dropDuplicates())

    schema = "entry string, toxic long, clean long"

    def count(batches):
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(folded_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                found[label].update(_entries(text))
            entries = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array([found[1][e] for e in entries], pa.int64()),
                                              pa.array([found[0][e] for e in entries], pa.int64())], names=["entry", "toxic", "clean"])

    rows = sample.groupBy(label_col).count().collect()
    drawn = {r[0]: r[1] for r in rows}
    entries = (sample.mapInArrow(count, schema).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where("toxic >= 5 and toxic > clean").orderBy(F.desc("toxic"), "entry").limit(50 * size).toPandas())
    fold = next(folded_texts(pa.array(["\n".join(exceptions)])), " ") if exceptions else ""
    phrases = frozenset(" ".join(["", *p.split(), ""]) for p in exceptions for p in folded_texts(pa.array([p]))) if fold else frozenset()
    model = ToxicityModel(_learn_weights(entries, drawn.get(1, 0), drawn.get(0, 0), size), phrases)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def contexts(batches):
        matcher = Matcher(shared.value)
        for batch in batches:
            density, phrases = [], []
            for text in folded_texts(batch.column(0)):
                density.append(matcher.density(text))
                near = set()
                for at in matcher.hits(text):
                    before, after = text[:at].rsplit(None, 1)[-1:], text[at:].split(None, 2)[:2]
                    near |= {f" {' '.join(after)} ", f" {' '.join([*before, *after[:1]])} "}
                phrases.append(sorted(p for p in near if p.count(" ") == 3))
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), pa.array(density, pa.float64()), pa.array(phrases, pa.list_(pa.string()))],
                                             names=["label", "density", "phrases"])

    scored = sample.mapInArrow(contexts, "label int, density double, phrases array<string>")
    excused = (scored.select("label", F.explode("phrases").alias("phrase")).groupBy("phrase")
               .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where("toxic = 0 and n >= 3").orderBy(F.desc("n"), "phrase").limit(size).collect())
    points = scored.select("label", "density").toPandas()
    prior = counts[1] / (counts[0] + counts[1])
    slope, offset = _fit_curve(points["density"].to_numpy(), points["label"].to_numpy() == 1, prior)
    return ToxicityModel(model.weights, phrases | {r["phrase"] for r in excused}, slope, offset)


def score(documents: DataFrame, model: ToxicityModel, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that a text is toxic; null and empty texts have no match."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        matcher = Matcher(shared.value)
        density = np.array([matcher.density(text) for text in folded_texts(column)])
        return [1 / (1 + np.exp(-np.clip(shared.value.slope * density + shared.value.offset, -30, 30)))]

    return map_texts(documents, text_col, T.StructType([T.StructField("score", T.DoubleType())]), compute,
                     documents.columns if carry is None else carry)
