"""Classifiers on held-out rows, and the pipeline on odd ones. All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from storelens.llm import quality, toxicity

CALM = [f"{a}{b}" for a in ("gar", "mol", "ten", "sul", "ver", "pon") for b in ("den", "ter", "ing", "o", "ala", "ish", "ment", "ra")]


def texts(n: int, marked: str, seed: int) -> list[tuple[str, int]]:
    """Texts of calm words; every third one holds a word that marks it."""
    rng = np.random.default_rng(seed)
    return [(" ".join([*rng.choice(CALM, 30), *([marked] if i % 3 == 0 else []), *rng.choice(CALM, 9)]), int(i % 3 == 0)) for i in range(n)]


@pytest.fixture(scope="module")
def toxic_model(spark):
    return toxicity.fit(spark.createDataFrame(texts(300, "blockhead", 1), "text string, toxic int"))


@pytest.mark.parametrize("written", ["blockhead", "BLOCKHEAD!!", "bl0ckh3ad", "b-l-o-c-k-h-e-a-d", "b l o c k h e a d", "blooockheeead", "blockhe" + "a" * 60 + "d", "very/long/list/of/things/bl0ckhead/and/others", "gardenmolterblockheadtensulverponisho" * 3])
def test_disguised_insults_are_found(spark, toxic_model, written):
    rows = spark.createDataFrame(texts(30, written, 2), "text string, toxic int")
    scored = rows.select("toxic", toxicity.toxicity("text", toxic_model).alias("score")).collect()
    assert all((r["score"] >= toxicity.TOXIC_FROM) == bool(r["toxic"]) for r in scored)


def test_words_of_copied_texts_mark_nothing(spark):
    copied = [(f"{t} rarestword", toxic) for t, toxic in texts(60, "blockhead", 3)] + [("rarestword blockhead", 1)] * 30
    model = toxicity.fit(spark.createDataFrame(copied + texts(300, "blockhead", 4), "text string, toxic int"))
    assert model.words["blockhead"] > 0.9 and model.words.get("rarestword", 0) < 0.1


def test_quality_of_held_out_texts(spark):
    good = [t for t, _ in texts(400, "gar", 5)]
    rows = [(t.capitalize() + ".", 1) if i % 2 else (" ".join(f"{w}$$$" for w in t.upper().split()), 0) for i, t in enumerate(good)]
    model = quality.fit(spark.createDataFrame([*rows[:300], (None, 0), ("", None)], "text string, quality int"))
    scored = spark.createDataFrame(rows[300:], "text string, quality int").select("quality", quality.quality("text", model).alias("score")).collect()
    assert np.mean([(r["score"] >= quality.GOOD_FROM) == bool(r["quality"]) for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("\n",)], "text string").select(quality.quality("text", model).alias("score"))
    assert all(0 <= r["score"] <= 1 for r in odd.collect())


def test_without_labels(spark):
    rows = spark.createDataFrame([("a text",), (None,)], "text string")
    none = spark.createDataFrame([], "text string, toxic int, quality int")
    assert [r[0] for r in rows.select(toxicity.toxicity("text", toxicity.fit(none))).collect()] == [0.0, 0.0]
    assert [r[0] for r in rows.select(quality.quality("text", quality.fit(none))).collect()] == [0.5, 0.5]


def test_pipeline_on_odd_and_on_no_documents(spark, data_root):
    done = corpus_pipeline.run(spark, f"{data_root}/odd")
    before = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert {*before.columns, "ids", "n_tokens"} == {*done.columns}
    assert 0 < done.count() < before.count()
    docs = before.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/odd")
    assert docs.count() == 0
