"""Each stage of the corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from tidewater.llm.word_tokens import WordTokenizer

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def run(spark, name, rows):
    """What a stage returns for ``rows`` of id, text and language, as rows of the same three."""
    schema = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], schema)
    found = STAGES[name](spark, docs, "")
    assert found.columns == COLUMNS
    return sorted(((r.doc_id, r.text, r.lang) for r in found.collect()), key=repr)


def spoken(seed, syllables, n):
    pick = random.Random(seed)
    words = ["".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(200)]
    return [" ".join(pick.choices(words, k=40)) for _ in range(n)]


def test_language_stage_names_known_languages_and_drops_the_rest(spark):
    one, two = spoken(1, ["the", "ing", "wo", "sh"], 60), spoken(2, ["ciu", "ñez", "la", "ro"], 60)
    rows = [(i, t, "one") for i, t in enumerate(one)] + [(100 + i, t, "two") for i, t in enumerate(two)]
    unknown = [(200, one[0][:-1], None), (201, "12 34 -- 56", None), (202, None, None), (203, spoken(3, ["жу", "кв", "ыф"], 1)[0], None)]
    found = run(spark, "language", rows + unknown)
    assert [r for r in found if r[0] >= 200] == [(200, one[0][:-1], "one")]
    assert len(found) >= 115


def test_copies_go_row_by_row(spark):
    rows = [(1, "a  b", "x"), (2, "a b", "x"), (3, "c", "x")]
    assert run(spark, "exact_copies", rows) == [(1, "a  b", "x"), (3, "c", "x")]
    # repeated and missing ids
    odd = [(1, "a b", "x"), (1, "a b", "x"), (1, "other", "x"), (None, "a b", "x"), (None, "new", "x"), (None, "new", "x")]
    assert sorted(r[1] for r in run(spark, "exact_copies", odd)) == ["a b", "new", "other"]


def test_near_copies_go_row_by_row(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, "x"), (6, text + " more", "x"), (7, "quite another text of six words", "x")]
    assert [r[0] for r in run(spark, "near_copies", rows)] == [5, 7]
    odd = [(5, text, "x"), (5, text + " more", "x"), (None, text, "x"), (None, "quite another text of six words", "x")]
    assert len(run(spark, "near_copies", odd)) == 2


def test_secrets_stage_keeps_every_document(spark):
    secret = "password = " + "q" * 20
    assert run(spark, "secrets", [(1, secret, "x"), (1, "clean", "x"), (None, secret, "x")]) == [
        (1, "[secret]", "x"), (1, "clean", "x"), (None, "[secret]", "x")
    ]


def test_packing_stage_places_every_token(spark):
    texts = {1: "some words", 2: "", 3: "many words " * 5000}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id LONG, text STRING")
    rows = STAGES["packing"](spark, docs, "").collect()
    encoder = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*encoder._ids(text), 2]
    assert max(r.offset + r.length for r in rows) <= 4096
