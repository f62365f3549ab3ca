"""Distributed medians against Python's."""

import random
from statistics import median

from orderlens.operators.median import grouped_median


def test_medians_with_ties_gaps_and_nulls(spark):
    rnd = random.Random(3)
    groups = {
        "one": [4.25],
        "two": [-7.0, 9.5],
        "far apart": [0.001, 0.002, 50.0, 51.0],
        "ties": [1.5] * 7 + [2.5] * 7,
        "dense": [rnd.gauss(-20, 0.02) for _ in range(501)],
        "wide": [round(rnd.uniform(-70, 5), 2) for _ in range(400)],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    rnd.shuffle(rows)
    got = grouped_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", step=0.01)
    found = {r.k: r["median"] for r in got.collect()}
    assert found.keys() == groups.keys()
    assert all(abs(found[k] - median(v)) < 1e-12 for k, v in groups.items())
