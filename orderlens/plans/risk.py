"""Late-delivery risk: a regularised logistic regression of lateness on region and
promised lead time, trained on earlier orders and checked on a later holdout
against a regional-rate baseline."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import delivery as D
from orderlens.functions.regions import OTHER_REGION, REGIONS, region_of
from orderlens.operators.ranking import alternating_tile, global_rank, roc_auc
from orderlens.plans import orders as O
from orderlens.session import new_output_dir
from orderlens.sources.paths import try_read
from orderlens.sources.tables import Tables

TRAIN_END = "2018-01-01 00:00:00"
TEST_END = "2018-09-01 00:00:00"
INDICATOR_REGIONS = REGIONS[1:]  # Southeast is the reference level; 'Other' is all zeros too
FEATURES = [f"is_{r}" for r in INDICATOR_REGIONS] + ["promised_lead_days"]


def risk_features(tables: Tables, train_end: str = TRAIN_END, test_end: str = TEST_END, extra: tuple[str, ...] = ()) -> DataFrame:
    """Delivered orders of both periods; ``extra`` names further columns of the order facts."""
    buyers = tables("buyers", ["customer_id", "customer_state"])
    facts = O.order_facts(tables("purchases", O.ORDER_COLS), None, buyers, delivered_only=True)
    ts = F.col(D.PURCHASE)
    split = F.when(ts < F.lit(train_end).cast("timestamp_ntz"), F.lit("train")).when(
        ts < F.lit(test_end).cast("timestamp_ntz"), F.lit("test")
    )
    return (
        facts.select(
            "order_id",
            ts.alias("purchase_ts"),
            region_of("customer_state", OTHER_REGION).alias("region"),
            F.col("promised_lead_days").cast("int").alias("promised_lead_days"),
            (F.col("days_difference") < 0).alias("is_late"),
            split.alias("split"),
            *extra,
        )
        .where(F.col("promised_lead_days").between(0, 120) & F.col("split").isNotNull())
    )


def _with_indicators(df: DataFrame) -> DataFrame:
    return df.select("*", *[(F.col("region") == r).cast("double").alias(f"is_{r}") for r in INDICATOR_REGIONS])


@dataclass
class RiskModel:
    intercept: float
    weights: list[float]  # in FEATURES order
    train_orders: int

    def risk(self) -> Column:
        """Probability of being late as a JVM-side column expression."""
        z = F.lit(self.intercept)
        for name, w in zip(FEATURES, self.weights):
            feature = (F.col("region") == name[3:]).cast("double") if name.startswith("is_") else F.col(name).cast("double")
            z = z + F.lit(w) * feature
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_late_risk(train: DataFrame) -> RiskModel:
    """Minimise total log-loss plus half the squared norm of the non-intercept weights.

    Training rows are first counted per distinct (region, lead, label) — at most
    6 x 121 x 2 rows whatever the data size — and the fit runs on those counts as
    instance weights. MLlib averages the weighted loss, so regParam = 1/n gives
    exactly the summed objective; no standardisation so the penalty applies to
    the raw weights.
    """
    grouped = train.groupBy("region", "promised_lead_days", "is_late").agg(F.count(F.lit(1)).alias("weight"))
    grouped = _with_indicators(grouped).withColumn("label", F.col("is_late").cast("double")).withColumn(
        "weight", F.col("weight").cast("double")
    )
    n = grouped.agg(F.sum("weight")).first()[0] or 0
    if n == 0:
        raise ValueError("no training orders")
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        grouped.withColumn("promised_lead_days", F.col("promised_lead_days").cast("double"))
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    model = lr.fit(vec)
    return RiskModel(float(model.intercept), [float(x) for x in model.coefficients], int(n))


MODEL_SCHEMA = "intercept double, weights array<double>, train_orders long"


def save_model(spark: SparkSession, model: RiskModel, path: str) -> None:
    row = (model.intercept, model.weights, model.train_orders)
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.json(path)


def load_model(spark: SparkSession, path: str) -> RiskModel:
    doc = try_read(spark, "json", path, MODEL_SCHEMA)
    if doc is None:
        raise FileNotFoundError(f"no saved late-risk model in {path}")
    return RiskModel(**doc.first().asDict())


ENDED = ["delivered", "canceled", "unavailable"]


def open_order_risk(tables: Tables, model: RiskModel, as_of: str | None = None) -> DataFrame:
    """Orders on their way at ``as_of`` (default: the latest purchase) with their chance to be late."""
    purchases = tables("purchases", O.ORDER_COLS)
    if as_of is None:
        now = purchases.agg(F.max(D.PURCHASE).alias("as_of"))
    else:
        now = tables.spark.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("as_of"))
    waiting = purchases.where(F.col(D.ARRIVAL).isNull() & F.col(D.PROMISED).isNotNull() & ~F.col("order_status").isin(ENDED))
    rows = O.distinct_orders(waiting).join(tables("buyers", ["customer_id", "customer_state"]), "customer_id", "left")
    # One row, so the cross join only adds a column.
    dated = rows.crossJoin(F.broadcast(now)).where(F.col(D.PURCHASE) <= F.col("as_of"))
    facts = dated.select(
        "order_id",
        region_of("customer_state", OTHER_REGION).alias("region"),
        D.days_between(D.PURCHASE, D.PROMISED).alias("promised_lead_days"),
        D.days_between("as_of", D.PROMISED).alias("days_left"),
    ).where(F.col("promised_lead_days").between(0, 120))
    return facts.select("*", (F.col("days_left") < 0).alias("overdue"), model.risk().alias("risk"))


def score_test(features: DataFrame, model: RiskModel) -> DataFrame:
    test = features.where(F.col("split") == "test")
    return test.select("order_id", "region", "promised_lead_days", "is_late", model.risk().alias("risk"))


def region_baseline_risk(features: DataFrame) -> DataFrame:
    """Each test order scored by its region's training late share (overall share if unseen)."""
    train = features.where(F.col("split") == "train")
    by_region = train.groupBy("region").agg(D.rate(F.col("is_late")).alias("_region_rate"))
    overall = train.agg(D.rate(F.col("is_late")).alias("_overall_rate"))
    test = features.where(F.col("split") == "test")
    # Both lookups are bounded: one row per region of the fixed map plus 'Other', and one row.
    scored = test.join(F.broadcast(by_region), "region", "left").crossJoin(F.broadcast(overall))
    return scored.select(
        "order_id", "region", "is_late", F.coalesce("_region_rate", "_overall_rate").alias("baseline_risk")
    )


def region_baseline_auc(baseline: DataFrame) -> DataFrame:
    counts = baseline.agg(F.count(F.lit(1)).alias("test_orders"), F.count_if(F.col("is_late")).alias("test_late_orders"))
    return counts.crossJoin(roc_auc(baseline, "baseline_risk", "is_late").withColumnRenamed("auc", "baseline_auc"))


def risk_deciles(scored: DataFrame, tiles: int = 10) -> DataFrame:
    ranked = global_rank(scored, "risk", "order_id")
    n = scored.agg(F.count(F.lit(1)).alias("_n"))
    with_tile = ranked.crossJoin(F.broadcast(n)).withColumn("decile", alternating_tile(F.col("rank"), F.col("_n"), tiles))
    return with_tile.groupBy("decile").agg(
        F.count(F.lit(1)).alias("orders"), D.rate(F.col("is_late")).alias("late_rate"), F.avg("risk").alias("mean_risk")
    )


def top_risk_lift(scored: DataFrame, q: float = 0.9) -> DataFrame:
    """Flag risk >= the interpolated q-quantile (ties included) and measure the flag."""
    cutoff = scored.agg(F.percentile(F.col("risk"), F.lit(q)).alias("cutoff"))
    flagged = scored.crossJoin(F.broadcast(cutoff)).withColumn("flag", F.col("risk") >= F.col("cutoff"))
    agg = flagged.agg(
        F.first("cutoff").alias("cutoff"),
        F.count_if(F.col("flag")).alias("flagged_orders"),
        F.count_if(F.col("flag") & F.col("is_late")).alias("_hits"),
        F.count_if(F.col("is_late")).alias("_late"),
        F.count(F.lit(1)).alias("_n"),
    )
    precision = F.try_divide(F.col("_hits"), F.col("flagged_orders")).cast("double")
    base = F.try_divide(F.col("_late"), F.col("_n")).cast("double")
    return agg.select(
        "cutoff",
        "flagged_orders",
        precision.alias("precision"),
        F.try_divide(F.col("_hits"), F.col("_late")).cast("double").alias("recall"),
        base.alias("base_rate"),
        F.when(base == 0, F.lit(0.0)).otherwise(precision / base).alias("lift"),
    )


ODDS_FACTORS = [f"{r} versus Southeast" for r in INDICATOR_REGIONS] + ["Each extra day promised"]


def risk_odds_ratios(spark: SparkSession, model: RiskModel) -> DataFrame:
    rows = [(name, math.exp(w)) for name, w in zip(ODDS_FACTORS, model.weights)]
    return spark.createDataFrame(rows, "factor string, odds double")


def late_risk_evaluation(spark: SparkSession, features: DataFrame, model: RiskModel, q: float = 0.9) -> DataFrame:
    scored = score_test(features, model)
    counts = features.agg(
        F.count_if(F.col("split") == "train").alias("train_orders"),
        F.count_if(F.col("split") == "test").alias("test_orders"),
        D.rate(F.when(F.col("split") == "test", F.col("is_late"))).alias("test_late_rate"),
    )
    auc = roc_auc(scored, "risk", "is_late")
    base = roc_auc(region_baseline_risk(features), "baseline_risk", "is_late").withColumnRenamed("auc", "baseline_auc")
    lift = top_risk_lift(scored, q).select("precision", "recall", "lift")
    return counts.crossJoin(auc).crossJoin(base).crossJoin(lift)


METRICS = {
    "train_orders": "long", "test_orders": "long", "test_late_rate": "double", "auc": "double",
    "baseline_auc": "double", "precision": "double", "recall": "double", "lift": "double",
}
DECILE_MEASURES = ["orders", "late_rate", "mean_risk"]
RESULT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in METRICS.items()) + (
    ", deciles array<struct<decile int, orders long, late_rate double, mean_risk double>>"
    ", odds_ratios array<struct<factor string, odds double>>"
)


def load_late_risk_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every number of a saved evaluation: section, name, measure, value.

    Reads only the document that ``late_risk_evaluation_job`` wrote below ``out_dir``.
    """
    path = os.path.join(out_dir, "result")
    doc = try_read(spark, "json", path, RESULT_SCHEMA)
    if doc is None:
        raise FileNotFoundError(f"no saved late-risk result in {path}")

    def number(section: str, name: Column, measure: str, value: Column) -> Column:
        parts = {"section": F.lit(section), "name": name, "measure": F.lit(measure), "value": value.cast("double")}
        return F.struct(*(column.alias(part) for part, column in parts.items()))

    metrics = F.array(*(number("metrics", F.lit(m), "value", F.col(m)) for m in METRICS))
    factors = F.transform("odds_ratios", lambda o: number("factors", o["factor"], "odds", o["odds"]))
    deciles = F.flatten(
        F.transform("deciles", lambda d: F.array(*(number("deciles", d["decile"].cast("string"), m, d[m]) for m in DECILE_MEASURES)))
    )
    return doc.select(F.inline(F.concat(metrics, factors, deciles)))


# ---------------------------------------------------------------- jobs
def _saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, written once for all that read it."""
    path = new_output_dir(spark, "risk_features")
    computed = risk_features(Tables(spark, data_dir))
    computed.write.parquet(path)
    return spark.read.schema(computed.schema).parquet(path)


def _features_and_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RiskModel]:
    features = _saved_features(spark, data_dir)
    return features, fit_late_risk(features.where(F.col("split") == "train"))


def risk_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_features(Tables(spark, data_dir))


def late_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features, model = _features_and_model(spark, data_dir)
    return score_test(features, model)


def open_order_risk_job(spark: SparkSession, data_dir: str, model_dir: str | None = None, as_of: str | None = None) -> DataFrame:
    """Score open orders with the model saved in ``model_dir``; without one, fit and save it first."""
    if model_dir is None:
        model_dir = os.path.join(new_output_dir(spark, "late_risk_model"), "model")
        save_model(spark, _features_and_model(spark, data_dir)[1], model_dir)
    return open_order_risk(Tables(spark, data_dir), load_model(spark, model_dir), as_of)


def region_baseline_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_baseline_risk(_saved_features(spark, data_dir))


def region_baseline_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_baseline_auc(region_baseline_risk(_saved_features(spark, data_dir)))


def risk_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features, model = _features_and_model(spark, data_dir)
    return risk_deciles(score_test(features, model))


def top_risk_lift_job(spark: SparkSession, data_dir: str, q: float = 0.9) -> DataFrame:
    features, model = _features_and_model(spark, data_dir)
    return top_risk_lift(score_test(features, model), q)


def risk_odds_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_odds_ratios(spark, _features_and_model(spark, data_dir)[1])


def late_risk_evaluation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline metrics; also writes metrics, odds ratios and deciles as one JSON document."""
    features, model = _features_and_model(spark, data_dir)
    metrics = late_risk_evaluation(spark, features, model)
    deciles = risk_deciles(score_test(features, model))
    odds = risk_odds_ratios(spark, model)
    # All three are bounded (one row, ten rows, five rows), so the document is assembled in Spark and written once.
    doc = metrics.crossJoin(
        deciles.agg(F.sort_array(F.collect_list(F.struct("decile", "orders", "late_rate", "mean_risk"))).alias("deciles"))
    ).crossJoin(odds.agg(F.collect_list(F.struct("factor", "odds")).alias("odds_ratios")))
    out_dir = out_dir or new_output_dir(spark, "late_risk")
    doc.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(os.path.join(out_dir, "result"))
    return metrics


def late_risk_result_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and save, then answer from the saved document only."""
    out_dir = new_output_dir(spark, "late_risk")
    late_risk_evaluation_job(spark, data_dir, out_dir)
    return load_late_risk_result(spark, out_dir)
