"""Payload validation and payment body equality on hand-made bodies.

All request bodies below are made up for the tests.
"""

from pyspark.sql import functions as F
from orderlens.plans import events as E


def test_required_field_rules(spark):
    bodies = [
        ('{"item": "lamp", "quantity": 2}', True, None),
        ('{"item": " ", "quantity": 1}', True, None),
        ('{"item": "", "quantity": 1}', False, "missing:item"),
        ('{"item": "x", "quantity": 0}', False, "missing:quantity"),
        ('{"item": "x", "quantity": 0.00}', False, "missing:quantity"),
        ('{"item": "x", "quantity": "0"}', True, None),
        ('{"item": false, "quantity": 1}', False, "missing:item"),
        ('{"item": null, "quantity": 1}', False, "missing:item"),
        ('{"quantity": 1}', False, "missing:item"),
        ('{"item": "x"}', False, "missing:quantity"),
        ("{}", False, "missing:item"),
        ('{"item": "x", "quantity": 1, "extra": 0}', True, None),
        ('{"item": "x", "quan', False, "invalid_json"),
        ("[1, 2]", False, "invalid_json"),
        (None, False, "invalid_json"),
    ]
    rows = [(i, "order-service", "POST", "/orders", b) for i, (b, _, _) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "event_id long, service string, method string, route string, body string")
    got = {r.event_id: (r.accepted, r.reason) for r in E.payload_validation(df).collect()}
    assert got == {i: (ok, why) for i, (_, ok, why) in enumerate(bodies)}


def test_payment_classes_and_responses(spark):
    import datetime as dt

    t = dt.datetime(2018, 10, 1)
    rows = [
        (1, t, "k1", '{"amount": 12.50, "currency": "GHS"}'),
        (2, t + dt.timedelta(seconds=1), "k1", '{"currency": "GHS", "amount": 12.5}'),
        (3, t + dt.timedelta(seconds=2), "k1", '{"amount": 13, "currency": "GHS"}'),
        (0, t + dt.timedelta(seconds=1), "k2", '{"amount": 100.00, "currency": "USD"}'),
        (9, t + dt.timedelta(seconds=1), "k2", '{"amount": 100, "currency": "USD"}'),
        (5, t, "k3", "{not json"),
    ]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, idempotency_key string, body string").select(
        "*", F.lit("POST").alias("method"), F.lit("/process-payment").alias("route")
    )
    got = {r.event_id: (r.outcome, r.response, r.first_event_id) for r in E.payment_retry_classes(df).collect()}
    assert got[1] == ("processed", "Charged 12.5 GHS", 1)
    assert got[2] == ("replayed", "Charged 12.5 GHS", 1)
    assert got[3] == ("conflict", E.CONFLICT_RESPONSE, 1)
    assert got[0] == ("processed", "Charged 100 USD", 0)
    assert got[9] == ("replayed", "Charged 100 USD", 0)
    assert got[5][0] == "processed" and got[5][1] is None
