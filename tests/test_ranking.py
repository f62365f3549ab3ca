"""Exact AUC, global ranks and alternating tiles against direct computations."""

import random

from pyspark.sql import functions as F

from orderlens.operators.ranking import alternating_tile, global_rank, roc_auc


def _scores(n=2000, seed=5):
    rnd = random.Random(seed)
    return [(f"{rnd.getrandbits(64):016x}", float(rnd.choice([0.1, 0.2, 0.2, 0.3, 0.5, 0.9])), rnd.random() < 0.3) for _ in range(n)]


def test_auc_equals_pair_count(spark):
    rows = _scores(600)
    pos = [s for _, s, y in rows if y]
    neg = [s for _, s, y in rows if not y]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "order_id string, risk double, is_late boolean")
    assert abs(roc_auc(df, "risk", "is_late").first()["auc"] - want) < 1e-12


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([("a", 0.1, False), ("b", 0.2, False)], "order_id string, risk double, is_late boolean")
    assert roc_auc(df, "risk", "is_late").first()["auc"] is None


def test_global_rank_and_tiles_match_sort(spark):
    rows = _scores()
    df = spark.createDataFrame(rows, "order_id string, risk double, is_late boolean")
    n = len(rows)
    ranked = global_rank(df, "risk", "order_id").withColumn("decile", alternating_tile(F.col("rank"), F.lit(n)))
    got = {r.order_id: (r["rank"], r.decile) for r in ranked.collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for i, (oid, _, _) in enumerate(ordered, start=1):
        assert got[oid] == (i, 1 if n == 1 else max(1, ((i - 1) * 10 + n - 2) // (n - 1)))


def test_tile_sizes_alternate():
    n = 52775
    sizes = [0] * 10
    for r in range(1, n + 1):
        sizes[max(1, ((r - 1) * 10 + n - 2) // (n - 1)) - 1] += 1
    assert sizes == [5278, 5277, 5278, 5277, 5278, 5277, 5277, 5278, 5277, 5278]
