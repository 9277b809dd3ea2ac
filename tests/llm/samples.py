"""Small invented documents and tables for the operators' tests."""

from __future__ import annotations

import random

SYLLABLES = ["an", "ber", "co", "du", "el", "fi", "gor", "ha", "in", "ka", "lo", "mi", "né", "öl", "pu", "ra", "su", "to"]

#: Made up for the tests: empty, blank, odd and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "…", "\x00 \x0b x", "é" * 150, "ab " * 400, "İ ǅ 𝒜 中文", "\\<|end|> <\\|turn|> <"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, seed: int = 1, extra: list[str | None] = ()):
    """Documents with exact and near copies, shared passages and odd texts; ids are not in order."""
    rng = random.Random(seed)
    passage, texts = sentence(rng, 40), []
    for _ in range(12):
        base = sentence(rng, rng.randint(5, 160)).split(" ")
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
        texts.append(f"{sentence(rng, 8)} {passage}\n{sentence(rng, 8)}")
    texts += [*ODD_TEXTS, *ODD_TEXTS, *extra]
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, text, "src", -1) for i, text in zip(ids, texts, strict=True)]
    # The last two columns clash with names that some operators use.
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(3)
    return frame, [(i, text or "") for i, text, *_ in rows]
