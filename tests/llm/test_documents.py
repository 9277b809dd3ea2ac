"""Operators on whole texts, against brute force over small invented rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinlake.llm import leaks, packing, quality, repeats, shards, similarity
from coinlake.llm.components import connected_components
from coinlake.llm.suffixes import repeat_classes
from tests.llm.samples import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _shingles(text: str, k: int) -> frozenset:
    found = _words(text)
    return frozenset(tuple(found[i:i + k]) for i in range(max(len(found) - k + 1, 1))) if found else frozenset()


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_all_pairs(spark, k, percent):
    frame, rows = documents(spark, seed=k)
    sets = [_shingles(text, k) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    got = similarity.similar_groups(frame, words_per_shingle=k, percent=percent).collect()
    assert sorted(map(tuple, got)) == sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def test_a_group_larger_than_one_task_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GROUP_SETS", 3)
    test_similar_groups_equal_all_pairs(spark, 3, 90)


def test_long_index_lists_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SAMPLE", 1)
    monkeypatch.setattr(similarity, "SAMPLED_SETS", 3)
    test_similar_groups_equal_all_pairs(spark, 5, 80)


def test_copies_of_a_text_without_an_id_are_linked(spark):
    import random

    rows = []
    for i in range(8):
        base = sentence(random.Random(i), 300).split(" ")
        first, last = ["changed", *base[1:]], [*base[:-1], "changed"]
        rows += [(None, " ".join(base)), (2 * i, " ".join(first)), (2 * i + 1, " ".join(last))]
    got = similarity.similar_groups(spark.createDataFrame(rows, "id long, text string"), id_col="id", percent=99).collect()
    assert Counter(r["component_id"] for r in got) == {2 * i: 3 for i in range(8)}


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(1, 40)] + [(100, 101), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100}


def test_repeat_classes_tell_equal_strings():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = np.tile(rng.integers(1, 3, rng.integers(5, 80)).astype(np.uint8), rng.integers(1, 4))
        length = int(rng.integers(1, 12))
        classes = repeat_classes(text, length)
        seen = {}
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i:i + length].tobytes(), set()).add(int(classes[i]))
        assert all(len(c) == 1 for c in seen.values()) and len(set.union(set(), *seen.values())) == len(seen)


@pytest.mark.parametrize("length", [100, 12])
def test_removed_bytes_started_earlier(spark, length):
    frame, rows = documents(spark, seed=length)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(frame, length=length).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        data = text.encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        removed = np.zeros(len(data), dtype=bool)
        for start, stop in got[doc_id]["removed"]:
            removed[start:stop] = True
        assert (removed == gone).all()
        assert bytes(got[doc_id]["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert got[doc_id]["source"] == "src"


def test_keys_too_long_for_one_transform_lose_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TRANSFORM_BYTES", 300)
    test_removed_bytes_started_earlier(spark, 100)
    test_removed_bytes_started_earlier(spark, 12)


def test_repeated_rows_keep_their_text(spark):
    import random

    text, other = (sentence(random.Random(seed), 80) for seed in (1, 2))
    rows = [(1, text), (1, text), (2, f"{other} {text}"), (2, f"{other} {text}"), (3, text), (4, "ab" * 200), (4, "ab" * 200)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got)
    assert kept == [(1, text)] * 2 + [(2, f"{other} ")] * 2 + [(3, "")] + [(4, "ab")] * 2


def test_leaks_are_items_contained_in_documents(spark):
    import random

    rng = random.Random(5)
    items = [sentence(rng, n) for n in (5, 9, 30, 60)] + ["too short", "", None]
    near = items[3].split(" ")
    near[3] = "changed"
    hidden = [f"{sentence(rng, 500)} {items[i]} {sentence(rng, 500)}" for i in range(4)] + [" ".join(near).upper()]
    frame, rows = documents(spark, extra=hidden)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    expected = []
    for doc_id, text in rows:
        for item_id, item in enumerate(items):
            need = _shingles(item, 5) if item and len(_words(item)) >= 5 else ()
            if need and 100 * len(need & _shingles(text, 5)) >= 80 * len(need):
                expected.append((doc_id, item_id))
    got = leaks.find_leaks(frame, benchmark).collect()
    assert sorted((r[0], r[1]) for r in got) == sorted(expected) and len(expected) >= 4


def test_short_items_are_found_word_for_word(spark):
    texts = ["It was Blue\nwhale season", "blue", "whale blue", "a blue whale", "bluewhale", None]
    items = ["blue whale", "season", "one two three four five", " "]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert sorted(map(tuple, leaks.find_leaks(frame, benchmark).collect())) == [(0, 0, 1.0), (0, 1, 1.0), (3, 0, 1.0)]
    assert leaks.find_leaks(frame, benchmark, short_items=False).count() == 0


def test_packing_is_a_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    frame, rows = documents(spark)
    pieces = packing.pack_documents(frame, capacity=64).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and len(texts.setdefault(p["doc_id"], [])) == p["start"]
        texts[p["doc_id"]] += ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert texts == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in rows}
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [at for at, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


def test_packed_ids_of_special_tokens_and_long_words(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up for the test: texts with a control token of the vocabulary, and two words of 2048 letters with equal sums.
    turned = ["ab"]
    for _ in range(10):
        turned = [turned[0] + turned[0].translate({97: 98, 98: 97})]
    texts = ["hello <|endoftext|> world", "hello<|endoftext|>", "<|ENDOFTEXT|>", turned[0], turned[0].translate({97: 98, 98: 97}), None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    got = {}
    for piece in sorted(packing.pack_documents(frame).collect(), key=lambda p: p["start"]):
        got.setdefault(piece["doc_id"], []).extend(np.frombuffer(piece["ids"], "<u4").tolist())
    assert got == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(texts)}
    assert 49407 in got[1]


def test_packing_evens_out_costs():
    lengths = np.random.default_rng(2).integers(1, 900, 500)
    pieces = packing.pack(lengths, 1024, 1024)
    cost = Counter()
    for _, _, n, sequence, _ in pieces:
        cost[sequence] += n + n * n / 1024
    full = [cost[s] for s in range(int(lengths.sum()) // 1024)]
    assert sum(n for _, _, n, _, _ in pieces) == lengths.sum()
    assert np.std(full) / np.mean(full) < 0.1


def test_text_measures(spark):
    frame, rows = documents(spark, extra=["x\nx\n \n \nx y", "a b c a b c a", "A! |B| <c>"])
    got = {r["doc_id"]: r for r in quality.text_measures(frame, carry=["doc_id"]).collect()}
    for doc_id, text in rows:
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)})


def test_exact_binomial_probability(spark):
    from math import comb

    cases = [(0, 10), (3, 10), (10, 10), (5, 900), (40, 2000)]
    frame = spark.createDataFrame(cases, "k long, n long")
    got = frame.select(quality.at_most_probability(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), row in zip(cases, got, strict=True):
        assert row[0] == pytest.approx(sum(comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1)))


def test_cutoffs_reject_bad_and_spare_good(spark):
    def rows(stratum, n, good, symbols):
        return [(stratum, good, symbols, 100, 0, 1, 0, 100, 0)] * n

    made = rows("x", 3000, True, 1) + rows("x", 300, False, 60) + rows("few", 30, True, 1) + rows("few", 30, False, 60)
    labelled = spark.createDataFrame(made, "lang string, good boolean, n_symbols long, word_chars long, n_dup_lines long, "
                                           "n_lines long, n_repeat_words long, n_words long, n_shouts long")
    got = {r["stratum"]: r["cutoffs"] for r in quality.learn_cutoffs(labelled, "lang", "good").collect()}
    assert set(got) == {"x"} and set(got["x"]) == {"symbols"} and 0.01 <= got["x"]["symbols"] < 0.6


def test_cutoffs_from_few_hundred_labels(spark):
    def rows(stratum, n, good, symbols, repeated):
        return [(stratum, good, symbols, 100, 0, 1, repeated, 100, 0)] * n

    made = []
    for stratum in "wxyz":
        # Good documents repeat words as bad ones do, but have no symbols.
        made += rows(stratum, 200, True, 0, 0) + rows(stratum, 30, True, 0, 20) + rows(stratum, 300, None, 0, 0) + rows(stratum, 40, None, 0, 20)
        made += rows(stratum, 20, False, 11, 0) + rows(stratum, 5, False, 35, 20)
    labelled = spark.createDataFrame(made + rows("few", 100, True, 0, 0) + rows("few", 30, False, 60, 0),
                                     "lang string, good boolean, n_symbols long, word_chars long, n_dup_lines long, "
                                     "n_lines long, n_repeat_words long, n_words long, n_shouts long")
    got = {r["stratum"]: r["cutoffs"] for r in quality.learn_cutoffs(labelled, "lang", "good").collect()}
    assert set(got) == set("wxyz")
    assert all(c["symbols"] < 0.11 and c.get("repeated_words", 1) >= 0.2 for c in got.values())


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "1 as slot").union(spark.sql("select null, 1"))
    got = shards.assign_shards(rows, "doc_id", 10).toPandas()
    assert len(got) == 3001 and set(got["grown_shard"]) == set(range(11))
    assert ((got["grown_shard"] == got["shard"]) | (got["grown_shard"] == 10)).all()
    assert (got.groupby("doc_id", dropna=False)["shard"].nunique() == 1).all()
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    spread = got[got["doc_id"] != 7]["shard"].value_counts()
    assert spread.min() > 130 and spread.max() < 280


def test_empty_tables(spark):
    frame = documents(spark)[0].limit(0)
    assert similarity.similar_groups(frame).count() == 0
    assert repeats.remove_repeats(frame).count() == 0
    assert packing.pack_documents(frame).count() == 0
    assert shards.assign_shards(frame, "doc_id", 4).count() == 0
    assert leaks.find_leaks(frame, spark.createDataFrame([], "item_id int, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(frame.withColumn("lang", F.lit("x")), labels).count() == 0


@pytest.mark.parametrize("percent", [90, 80, 60])
def test_linked_sets_share_a_block(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        size = int(np.exp(rng.uniform(1, 8)))
        changed = (100 - percent) * size // (100 + percent)  # as many as a link allows
        one = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        two = np.concatenate([one[changed:], rng.integers(0, 1 << 64, changed, dtype=np.uint64)])
        keys = [set(similarity.block_keys(np.sort(s), percent).tolist()) for s in (one, two)]
        assert not changed or keys[0] & keys[1]
