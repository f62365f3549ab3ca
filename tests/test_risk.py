"""The late-risk model and its figures against NumPy, and its saved result read back."""

import numpy as np
import pytest

from helpers import duckdb_rows
from orderlens.functions.regions import REGION_STATES
from orderlens.plans import risk
from orderlens.plans.commerce import build_commerce_frame, saved_commerce_summary
from orderlens.session import new_output_dir
from orderlens.sources.saved import load_saved_commerce
from orderlens.sources.tables import Tables


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return risk.risk_features(Tables(spark, sf001)).toPandas()


@pytest.fixture(scope="module")
def saved_result(spark, sf001):
    out = new_output_dir(spark, "test_risk")
    return out, risk.late_risk_evaluation_job(spark, sf001, out).first().asDict()


def design(rows):
    return np.column_stack([np.ones(len(rows)), *(rows.region == r for r in risk.INDICATOR_REGIONS), rows.promised_lead_days]).astype(float)


def newton(x, y):
    """Minimise the summed log-loss plus half the squared norm of all weights but the first."""
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ weights)
    return weights


def auc(score, late):
    both = score[late][:, None] - score[~late][None, :]
    return ((both > 0) + 0.5 * (both == 0)).mean()


def test_figures_match_numpy(spark, sf001, rows, saved_result):
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    weights = newton(design(train), train.is_late.to_numpy(float))
    score = np.round(1 / (1 + np.exp(-design(test) @ weights)), 12)
    late = test.is_late.to_numpy(bool)
    rates = train.groupby("region").is_late.mean()
    baseline = test.region.map(rates).fillna(train.is_late.mean()).to_numpy(float)
    flagged = score >= np.quantile(score, 0.9) - 1e-9
    expected = {
        "train_orders": len(train), "test_orders": len(test), "test_late_rate": late.mean(), "auc": auc(score, late),
        "baseline_auc": auc(baseline, late), "precision": late[flagged].mean(), "recall": flagged[late].mean(),
        "lift": late[flagged].mean() / late.mean(),
    }
    assert saved_result[1] == pytest.approx(expected, abs=1e-9)
    loaded = {(r.section, r.name, r.measure): r.value for r in risk.load_late_risk_result(spark, saved_result[0]).collect()}
    assert len(loaded) == 43
    assert {k: loaded["metrics", k, "value"] for k in expected} == pytest.approx(expected, abs=1e-9)
    assert [loaded["factors", f, "odds"] for f in risk.ODDS_FACTORS] == pytest.approx(np.exp(weights[1:]).tolist(), rel=1e-5)
    assert sum(loaded["deciles", str(d), "orders"] for d in range(1, 11)) == len(test)


def test_missing_result_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved late-risk result"):
        risk.load_late_risk_result(spark, str(tmp_path / "absent"))


def test_saved_commerce_summary(spark, sf0001):
    saved = load_saved_commerce(spark, build_commerce_frame(spark, sf0001)[0])
    frame, items, payments = saved.frame.collect(), saved.items.collect(), saved.payments.collect()
    late = [r.is_late for r in frame]
    assert [tuple(r) for r in saved_commerce_summary(saved).collect()] == [
        ("commerce_frame", len(frame), sum(r.price for r in frame), late.count(True), late.count(False)),
        ("commerce_items", len(items), sum(r.price for r in items), None, None),
        ("commerce_payments", sum(r.payment_type not in (None, "not_defined") for r in payments), None, None, None),
    ]


def test_open_orders_are_scored_by_the_saved_model(spark, sf001, tmp_path, monkeypatch):
    """Scoring reads the model's file alone, and takes only orders on their way."""
    path = str(tmp_path / "model")
    saved = risk.RiskModel(-2.0, [0.5, 0.25, -0.5, 1.0, 0.01], 100)
    risk.save_model(spark, saved, path)
    assert risk.load_model(spark, path) == saved
    monkeypatch.setattr(risk, "fit_late_risk", None)
    got = {r.order_id: r for r in risk.open_order_risk_job(spark, sf001, path, as_of="2018-06-01 12:00:00").collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT order_id, customer_state, date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) AS lead,
               date_diff('day', DATE '2018-06-01', order_estimated_delivery_date::DATE) AS days_left
        FROM (SELECT DISTINCT * FROM purchases) LEFT JOIN buyers USING (customer_id)
        WHERE order_delivered_customer_date IS NULL AND order_status NOT IN ('delivered', 'canceled', 'unavailable')
          AND order_purchase_timestamp <= TIMESTAMP '2018-06-01 12:00:00' AND lead BETWEEN 0 AND 120""")
    assert rows and set(got) == {r[0] for r in rows}
    weights = dict(zip(risk.INDICATOR_REGIONS, saved.weights))
    for order_id, state, lead, days_left in rows:
        region = next((name for name, states in REGION_STATES.items() if state in states), "Other")
        chance = 1 / (1 + np.exp(2 - weights.get(region, 0) - 0.01 * lead))
        r = got[order_id]
        assert (r.region, r.promised_lead_days, r.days_left, r.overdue) == (region, lead, days_left, days_left < 0)
        assert abs(r.risk - chance) < 1e-12
