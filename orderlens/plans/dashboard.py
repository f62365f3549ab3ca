"""Dashboard entry points: one selection's result pack, the 72-cell cube with
its saved JSON documents, and lookups of saved slices when order data is absent."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import orders as O
from orderlens.plans import slices as S
from orderlens.plans.commerce import build_commerce_frame
from orderlens.session import new_output_dir
from orderlens.sources import slice_store
from orderlens.sources.saved import load_saved_commerce
from orderlens.sources.tables import Tables

DOCUMENTS = "slice_documents"


def slice_tables(t: S.Tagged, items: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Every table of a slice, keyed by name, each still carrying the filter keys."""
    regions = S.slice_regions(t)
    return {
        "slice_kpis": S.slice_kpis(t),
        "slice_regions": regions,
        "slice_top_states": S.slice_top_states(t),
        "slice_promise_split": S.slice_promise_split(t),
        "slice_by_year": S.slice_by_year(t),
        "slice_trip_length": S.slice_trip_length(t),
        "slice_region_scores": S.slice_region_scores(t),
        "slice_weak_reviews": S.slice_weak_reviews(t),
        "slice_monthly": S.slice_monthly(t),
        "slice_trend": S.slice_trend(t),
        "slice_top_categories": S.slice_top_categories(t, items),
        "slice_late_categories": S.slice_late_categories(t),
        "slice_score_histogram": S.slice_score_histogram(t),
        "slice_payment_mix": S.slice_payment_mix(t, payments),
        "slice_payment_late_rate": S.slice_payment_late_rate(t, payments),
        "slice_highlights": S.slice_highlights(regions),
    }


def _selection(spark: SparkSession, data_dir: str, region: str, year: str, delivery: str):
    """The selected orders, saved once: every table needs them in two passes or more."""
    tables = Tables(spark, data_dir)
    selected = S.tag_scoped(O.commerce_frame(tables), region, year).drop(*S.R)
    path = new_output_dir(spark, "slice_orders")
    selected.write.parquet(path)
    return tables, S.tagged(spark.read.schema(selected.schema).parquet(path), region, year, delivery)


def _one_table(name: str):
    def job(
        spark: SparkSession,
        data_dir: str,
        region: str = S.ALL_REGIONS,
        year: str = S.ALL_YEARS,
        delivery: str = S.ALL_ORDERS,
    ) -> DataFrame:
        tables, t = _selection(spark, data_dir, region, year, delivery)
        if name == "slice_top_categories":
            df = S.slice_top_categories(t, O.enriched_lines(tables))
        elif name in ("slice_payment_mix", "slice_payment_late_rate"):
            df = getattr(S, name)(t, tables("order_payments", ["order_id", "payment_type"]))
        elif name == "slice_highlights":
            df = S.slice_highlights(S.slice_regions(t))
        else:
            df = getattr(S, name)(t)
        return df.drop(*S.K)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"{name} for one region, year and delivery selection, read from raw tables."
    return job


slice_kpis_job = _one_table("slice_kpis")
slice_regions_job = _one_table("slice_regions")
slice_top_states_job = _one_table("slice_top_states")
slice_promise_split_job = _one_table("slice_promise_split")
slice_by_year_job = _one_table("slice_by_year")
slice_trip_length_job = _one_table("slice_trip_length")
slice_region_scores_job = _one_table("slice_region_scores")
slice_weak_reviews_job = _one_table("slice_weak_reviews")
slice_monthly_job = _one_table("slice_monthly")
slice_trend_job = _one_table("slice_trend")
slice_top_categories_job = _one_table("slice_top_categories")
slice_late_categories_job = _one_table("slice_late_categories")
slice_score_histogram_job = _one_table("slice_score_histogram")
slice_payment_mix_job = _one_table("slice_payment_mix")
slice_payment_late_rate_job = _one_table("slice_payment_late_rate")
slice_highlights_job = _one_table("slice_highlights")


def dashboard_slice(frame: DataFrame, items: DataFrame, payments: DataFrame, region: str, year: str, delivery: str) -> DataFrame:
    """The whole result pack of one selection as a single row of nested tables.

    Every table is small (per region, month, state top-k, category top-k), so
    each is gathered into an array column; an empty view gives no row.
    """
    t = S.tagged(frame, region, year, delivery)
    packed = [
        slice_store.finite_only(df).groupBy(*S.K).agg(
            F.collect_list(F.struct(*[c for c in df.columns if c not in S.K])).alias(name)
        )
        for name, df in slice_tables(t, items, payments).items()
    ]
    out = F.broadcast(t.nonempty)
    for p in packed:
        out = out.join(p, S.K, "left")
    return out


def dashboard_slice_job(
    spark: SparkSession,
    data_dir: str,
    region: str = S.ALL_REGIONS,
    year: str = S.ALL_YEARS,
    delivery: str = S.ALL_ORDERS,
) -> DataFrame:
    """The result pack of one selection. All its tables read one saved order frame."""
    saved = load_saved_commerce(spark, build_commerce_frame(spark, data_dir)[0])
    return dashboard_slice(saved.frame, saved.items, saved.payments, region, year, delivery)


def _saved(totals: DataFrame) -> DataFrame:
    """``totals`` written to a folder of their own and read back."""
    path = new_output_dir(totals.sparkSession, "slice_totals")
    totals.coalesce(1).write.parquet(path)
    return totals.sparkSession.read.schema(totals.schema).parquet(path)


def export_slice_documents(spark: SparkSession, frame: DataFrame, items: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Compute every cell's headline and tables in grouped passes and write the documents."""
    t = S.with_saved_totals(S.tagged(frame), _saved)
    headlines = S.cube_headlines(spark, t)
    docs = headlines
    for name, table in slice_tables(t, items, payments).items():
        if name == "slice_highlights":
            continue
        docs = docs.join(slice_store.nest_table(table, name, S.K), S.K, "left")
    slice_store.write_documents(slice_store.finite_only(docs), path)
    return headlines


def dashboard_cube_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """72 headline rows; the saved frame and the slice documents are written under ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "dashboard_cube")
    saved_dir, _ = build_commerce_frame(spark, data_dir, os.path.join(out_dir, "commerce"))
    saved = load_saved_commerce(spark, saved_dir)
    export_slice_documents(spark, saved.frame, saved.items, saved.payments, os.path.join(out_dir, DOCUMENTS))
    docs = slice_store.load_documents(spark, os.path.join(out_dir, DOCUMENTS))
    return docs.select(*S.K, "is_empty", *S.CUBE_MEASURES)


def saved_slice_lookup(spark: SparkSession, documents_dir: str, region: str, year: str, delivery: str) -> DataFrame:
    one = slice_store.load_slice(spark, documents_dir, region, year, delivery)
    return one.select("is_empty", *S.CUBE_MEASURES)


def saved_slice_lookup_job(
    spark: SparkSession,
    data_dir: str,
    region: str = S.ALL_REGIONS,
    year: str = S.ALL_YEARS,
    delivery: str = S.ALL_ORDERS,
) -> DataFrame:
    """Write the documents from these tables, then answer from the saved copy only."""
    out_dir = new_output_dir(spark, "dashboard_cube")
    dashboard_cube_job(spark, data_dir, out_dir)
    return saved_slice_lookup(spark, os.path.join(out_dir, DOCUMENTS), region, year, delivery)
