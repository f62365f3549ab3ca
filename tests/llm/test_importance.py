"""Importance weights and the drawn documents against a plain computation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from orderlens.llm.importance import importance_weights, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", "\n\n", "?! 12", "Alpha beta\nbeta Gamma\n\nalpha beta", "alpha beta", "a\nb\nc\nd", "ÉTÉ été Straße",
    "alpha beta\n" * 40, "one two three four\r\nfive " * 30, "x" * 30_000, "beta " * 5_000, "a b", "a b", "tie", "tie",
]
TARGET = ["beta gamma\nalpha beta", "été 12", None, ""]


def features(text, max_words):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_words", [1, 3])
def test_weights_equal_those_of_whole_texts(spark, max_words):
    buckets = 50
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, line string, n long")
    got = importance_weights(docs.union(docs.where("doc_id = 4")), spark.createDataFrame([(t,) for t in TARGET], "text string"), max_words, buckets)
    own = {i: features(t, max_words) for i, t in enumerate(TEXTS)}
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    source = Counter(bucket(f) for i in [*own, 4] for f in own[i][1])
    target = Counter(bucket(f) for t in TARGET for f in features(t, max_words)[1])
    s_all, t_all = source.total() + buckets, target.total() + buckets
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(buckets)}
    want = [(i, len(own[i][0]), len(own[i][1]), sum(gain[bucket(f)] for f in own[i][1]) // max(1, len(own[i][1]))) for i in [*own, 4]]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_draw_takes_the_highest_scores(spark):
    rows = [(i, 5 + i % 40, 1, -(i % 7) * 300) for i in range(500)]
    got = {r.doc_id: r for r in resample(spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long"), 10, 20, 7).collect()}

    def score(doc_id, weight):
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        return weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))

    long = sorted((-score(i, w), i) for i, n, _, w in rows if n >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(long[: len(long) * 10 // 100])}
    assert {i: (r.score, r["rank"]) for i, r in got.items()} == {i: (score(i, w), ranks.get(i)) for i, _, _, w in rows}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(importance_weights(docs, docs)).collect() == []
