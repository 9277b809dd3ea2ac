"""Phrase mining, against counts of every phrase in small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from coinlake.llm import phrases
from tests.llm.samples import ODD_TEXTS


def _texts(seed: int) -> list[tuple]:
    """Made-up texts in few words, so that phrases repeat; stops, tabs, line ends and capitals in between."""
    rng = random.Random(seed)
    words = ["new", "York", "city", "été", "a", "B", "c\x00", "İx"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    made = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 120))) for _ in range(40)]
    made += ["new york city " * 300, *ODD_TEXTS]
    return [(text, rng.choice(["en", "fr", None, "und", ""]), 1, "extra") for text in made + made[:5]]


def _expected(rows: list[tuple], least: int, percent: int, top: int) -> list[tuple]:
    times, total = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in times.items() if a >= least}
    around = Counter()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                around[lang, words[i:i + n]] = max(around[lang, words[i:i + n]], a)
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) > 1 and 100 * around[lang, words] < percent * a:
            score, k = min((2_000_000 * a // (times[lang, words[:k]] + times[lang, words[k:]]), k) for k in range(1, len(words)))
            phrase = " ".join(words)
            found[lang].append((-score, -a, phrase.encode(), phrase, a, times[lang, words[:k]], times[lang, words[k:]], total[lang], score))
    return sorted((lang, i + 1, *row[3:]) for lang, own in found.items() for i, row in enumerate(sorted(own)[:top]))


@pytest.mark.parametrize(("least", "percent", "top", "slice_bytes"), [(2, 80, 2000, 4_000_000), (5, 50, 9, 300), (1, 101, 2000, 4_000_000)])
def test_phrases_equal_counts_of_all(spark, monkeypatch, least, percent, top, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    rows = _texts(least)
    frame = spark.createDataFrame(rows, "text string, lang string, times int, phrase string").repartition(3)
    got = phrases.mine_phrases(frame, least=least, covered_percent=percent, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _expected(rows, least, percent, top)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 20


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases.PhraseFilter, "holds", lambda self, places: places >= 0)
    test_phrases_equal_counts_of_all(spark, monkeypatch, 3, 80, 2000, 4_000_000)


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None), ("a b", None)], "text string, lang string")).count() == 0
