"""Language shares: held-out accuracy, mixed texts, and the chosen sets against all sets."""

import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.language_mixture import PENALTY, count_trigrams, document_languages, identify, learn, mixtures, shares
from orderlens.llm.storage import read_table

DOCS = "doc_id long, text string, lang string, readable string"


def test_trigram_counts(spark):
    rows = [(1, "Ab é", "x", ""), (2, "ab", "x", ""), (3, "ab\nc1", "y", ""), (4, "", "y", ""), (5, "12", "z", "")]
    got = {(r.lang, r.n) for r in count_trigrams(spark.createDataFrame(rows, DOCS)).collect()}
    # x: " ab" and "ab " twice, the two bytes of é once each; y: all once.
    assert got == {("x", 2), ("x", 1), ("y", 1)}


def test_held_out_documents(spark, sf001):
    known = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(known, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right >= 0.98 and 0 < low and high <= 1


def test_mixed_and_unreadable_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = learn(docs)
    text = {r.lang: r.text for r in docs.where("doc_id < 50 and length(text) > 500").select("lang", "text").collect()}
    mixed = text["en"][:500] + "\n" + text["fr"][:250]
    rows = [(1, mixed, "de", ""), (2, None, "de", ""), (3, "", "de", ""), (4, "12 € ?", "de", ""), (5, text["de"] * 200, "en", ""), (5, text["de"] * 200, "en", "")]
    got = identify(spark.createDataFrame(rows, DOCS), model).collect()
    assert [r.lang_pred for r in got] == ["en", "und", "und", "und", "de", "de"]
    assert [m.lang for m in got[0].languages] == ["en", "fr"] and 0.5 < got[0].score < 0.8
    assert all(r.score == 0 and r.languages == [] for r in got[1:4])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, "")], DOCS)
    assert [(r.lang_pred, r.score) for r in identify(docs, learn(docs)).collect()] == [("und", 0.0)]
    assert identify(docs.limit(0), learn(docs)).collect() == []


def test_chosen_set_is_the_best_of_the_nested_sets():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 120, 60)
    first = np.cumsum(sizes) - sizes
    likely = np.repeat(rng.dirichlet([0.3] * 4, 60), sizes, axis=0)
    spoken = (likely.cumsum(axis=1) > rng.random((len(likely), 1))).argmax(axis=1)
    chances = np.where(np.arange(4) == spoken[:, None], 1.0, rng.uniform(1e-4, 0.3, (len(likely), 4)))
    got = mixtures(chances, first)
    for i, (low, size) in enumerate(zip(first, sizes)):
        own, start = chances[low : low + size], np.zeros(1, np.int64)
        order = np.argsort(-shares(own, start, np.ones((1, 4)))[0][0], kind="stable")
        price = PENALTY + 0.5 * np.log(size)
        value = {}
        for chosen in (frozenset(order[:k].tolist()) for k in range(1, 5)):
            value[chosen] = shares(own, start, np.isin(np.arange(4), list(chosen))[None].astype(float))[1][0] - (len(chosen) - 1) * price
        assert {k for k in range(4) if got[i, k] > 0} <= max(value, key=value.get)
    assert np.allclose(got.sum(axis=1), 1) and any((got > 0).sum(axis=1) > 1)
