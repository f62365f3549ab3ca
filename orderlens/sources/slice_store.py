"""Saved dashboard slices: one JSON document per (region, year, delivery) cell.

Each document holds the cell's headline row and its small tables (no order
rows). NaN and infinite values are written as null. Documents are read back with
a declared schema so that every value round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from orderlens.sources.paths import try_read

KEYS_DDL = "region_filter string, year_filter string, delivery_filter string"

HEADLINE_DDL = (
    "is_empty boolean, revenue decimal(28,2), orders bigint, customers bigint, avg_order_value double, "
    "avg_review double, avg_delivery_days double, repeat_rate double, late_rate double"
)

# Columns of each saved table, in document order.
TABLE_DDL = {
    "slice_kpis": "revenue decimal(28,2), orders bigint, customers bigint, avg_order_value double, avg_review double, "
    "avg_delivery_days double, repeat_rate double, on_time_score double, late_score double, late_rate double",
    "slice_regions": "region string, revenue decimal(28,2), orders bigint, delivered_orders bigint, late_rate double",
    "slice_top_states": "rank int, customer_state string, delivered_orders bigint, late_rate double",
    "slice_promise_split": "promise string, revenue decimal(28,2), orders bigint",
    "slice_by_year": "year int, orders bigint, revenue decimal(28,2)",
    "slice_trip_length": "region string, avg_days double, orders bigint",
    "slice_region_scores": "region string, avg_review double, orders bigint",
    "slice_weak_reviews": "region string, weak_rate double, orders bigint",
    "slice_monthly": "month string, orders bigint, revenue decimal(28,2)",
    "slice_trend": "month string, late_rate double, weak_share double",
    "slice_top_categories": "rank int, category_english string, revenue decimal(28,2)",
    "slice_late_categories": "rank int, category string, orders bigint, late_rate double, avg_review double",
    "slice_score_histogram": "stars int, orders bigint",
    "slice_payment_mix": "payment_type string, records bigint",
    "slice_payment_late_rate": "payment_type string, records bigint, late_rate double",
}


def document_ddl() -> str:
    tables = ", ".join(f"{name} array<struct<{ddl}>>" for name, ddl in TABLE_DDL.items())
    return f"{KEYS_DDL}, {HEADLINE_DDL}, {tables}"


def document_schema() -> StructType:
    return StructType.fromDDL(document_ddl())


def _finite(col: F.Column, dtype) -> F.Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)
    return col


def finite_only(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles by null."""
    return df.select(*[_finite(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def nest_table(table: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per cell with the cell's rows of ``table`` as a sorted array of structs."""
    cols = StructType.fromDDL(TABLE_DDL[name]).fieldNames()
    clean = finite_only(table.select(*keys, *cols))
    return clean.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the (at most 72) documents as JSON lines into ``path``."""
    docs.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


class MissingSliceError(LookupError):
    """Raised when saved slice documents or a requested slice are absent."""


def load_documents(spark: SparkSession, path: str) -> DataFrame:
    docs = try_read(spark, "json", path, schema=document_schema())
    if docs is None:
        raise MissingSliceError(f"saved slice documents not found: {path}")
    return docs


def load_slice(spark: SparkSession, path: str, region: str, year: str, delivery: str) -> DataFrame:
    """The saved document of one cell; fails naming the slice when it is absent."""
    docs = load_documents(spark, path)
    one = docs.where(
        (F.col("region_filter") == region) & (F.col("year_filter") == year) & (F.col("delivery_filter") == delivery)
    )
    if one.limit(1).count() == 0:
        raise MissingSliceError(f"saved slice missing: region={region!r}, year={year!r}, delivery={delivery!r} in {path}")
    return one
