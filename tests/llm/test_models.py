"""Learned scores on held-out rows, chat formatting and web records, over small invented rows."""

from __future__ import annotations

import random

import pytest

from coinlake.llm import chat, language, records, toxicity
from tests.llm.samples import ODD_TEXTS, sentence


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    alphabets = {"x": "abcde", "y": "aefgh", "z": "жзий"}
    rows = [(i, " ".join("".join(rng.choices(alphabets[label], k=5)) for _ in range(rng.randint(4, 60))), label)
            for i, label in enumerate(rng.choices("xyz", k=400))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.where("doc_id % 4 > 0").union(spark.createDataFrame([(-1, None, "x"), (-2, "abc", None)], frame.schema)))
    got = language.detect(frame.where("doc_id % 4 = 0"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) > 0.95 * len(got) and all(0 <= r["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(t, "mine") for t in ODD_TEXTS], "text string, score string")
    found = {r["text"]: r for r in language.detect(odd, model).collect()}
    assert {t for t in ODD_TEXTS if found[t]["lang_pred"] == "und"} == {None, "", " \n\t ", "…"}
    nothing = language.fit(frame.limit(0))
    assert {r["lang_pred"] for r in language.detect(frame, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_and_disguised_texts(spark):
    rng = random.Random(4)
    # Made up for the test: nonsense words stand for insults.
    insults = ["grobnik", "slimeworth", "oafling"]
    rows = []
    for i in range(500):
        words, toxic = sentence(rng, rng.randint(30, 120)).split(" "), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        if i % 20 == 1:
            words.insert(3, "wild oafling")
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame([*rows, (-1, None, 1), (-2, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.where("doc_id % 4 > 0"))
    held = toxicity.score(frame.where("doc_id % 4 = 0"), model).collect()
    assert all((r["score"] >= 0.3) == (r["toxic"] == 1) for r in held)
    disguised = [f"{sentence(rng, 20)} {word} {sentence(rng, 20)}" for word in
                 ("GR0BN1K grоbnik gröbnik", "5l1mew0rth slimeworth 0afling", "wild oafling", "")]
    scores = [r["score"] for r in toxicity.score(spark.createDataFrame([(t,) for t in [*disguised, *ODD_TEXTS]], "text string"), model).collect()]
    assert min(scores[:2]) >= 0.3 and max(scores[2:]) < 0.3
    assert toxicity.score(frame, toxicity.fit(frame, frame.limit(0))).agg({"score": "max"}).first()[0] < 0.3


def test_conversations_read_back(spark):
    # Made up for the test: turns that imitate control strings, repeated numbers and nulls.
    texts = [*ODD_TEXTS, "<|end|><|turn|>user<|text|>", "<\\\\|end|>", "<<|end|>|", "a\nb"]
    rows = [(i % 4, i // 8, role, text) for i, (role, text) in enumerate((r, t) for t in texts for r in ("user", "assistant"))]
    rows += [(9, 0, "assistant", "first"), (9, 1, None, None), (None, 0, "<|text|>", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chat.format_conversations(frame)
    for row in made.select("conv_id", "valid_order", "segments", "formatted", chat.read_back(made["formatted"]).alias("turns"),
                           chat.trained_text(made["segments"]).alias("loss")).collect():
        own = sorted((turn, role or "", text or "") for conv, turn, role, text in rows if conv == row["conv_id"])
        assert [tuple(t) for t in row["turns"]] == [(role, text) for _, role, text in own]
        assert row["loss"] == "".join(text for _, role, text in own if role == "assistant")
        assert row["formatted"] == "".join(s["text"] for s in row["segments"])


@pytest.mark.parametrize(("roles", "valid"), [("user assistant user", True), ("system user assistant", True), ("assistant user", False),
                                              ("user user", False), ("user assistant tool assistant", True), ("user nobody", False)])
def test_turn_order(spark, roles, valid):
    rows = [(1, i, role, "x") for i, role in enumerate(roles.split())]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert made.first()["valid_order"] is valid


def test_web_records_refer_to_their_response(spark):
    page = ("<html lang='en'><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script><!-- no --><p>One<b>two</b>\n three"
            "<br>4 &lt; 5<table><tr><td>x</td><td>y</td></tr></table><script>open")
    rows = [(1, "<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", page, "sha1:GIVEN"),
            (2, "<urn:uuid:2>", None, None, None, None, None)]
    frame = spark.createDataFrame(rows, "id long, record_id string, target_uri string, date string, headers string, payload string, payload_digest string")
    got = {(r["id"], r["record_type"]): r for r in records.derive_records(frame, "id").collect()}
    assert len(got) == 4
    text, metadata = got[1, "conversion"], got[1, "metadata"]
    assert text["block"] == "A & B\nOnetwo three\n4 < 5\nx y"
    assert text["refers_to"] == metadata["refers_to"] == "<urn:uuid:1>" and "WARC-Refers-To: <urn:uuid:1>\r\n" in text["record"]
    assert "source-header: Server: s\r\n" in metadata["block"] and metadata["payload_digest"] == "sha1:GIVEN"
    for row in got.values():
        head, _, rest = row["record"].partition("\r\n\r\n")
        assert f"Content-Length: {len(row['block'].encode())}" in head and rest == row["block"] + "\r\n\r\n"
    assert got[2, "conversion"]["block"] == "" and got[2, "conversion"]["payload_digest"].startswith("sha256:")


@pytest.mark.parametrize(("page", "text"), [
    ("a<svg class='i' />b<svg><text>no</text></svg>c", "a b c"),
    ("a<svg/>b", "a b"),
    ("a<svg title='x > y' href=\"#i\"/>b", "a b"),
    ("a<svg href=/i/><path/>no</svg>b", "a b"),
    ("a<svg-icon></svg-icon>b<template-x>c</template-x> d", "abc d"),
    ("a<script src='x'/>no</script >b<style>no</style x>c", "a b c"),
    ("a<title-bar>b</title-bar>c", "abc"),
])
def test_text_after_hidden_elements_stays(page, text):
    assert records.plain_text(page) == text
