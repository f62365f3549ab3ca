"""Declared schemas of the raw exports and readers for them.

Every reader applies the declared schema, so a job never depends on inference,
and selects only what the caller needs so that Parquet scans are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "purchases": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "buyers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "order_lines": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "catalog_products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", LongType()),
    ),
    "category_names": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", StringType()),
        ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    "food_products": _schema(
        ("code", StringType()),
        ("product_name", StringType()),
        ("categories_tags", StringType()),
        ("ingredients_text", StringType()),
        ("sugars_100g", DoubleType()),
        ("proteins_100g", DoubleType()),
        ("fat_100g", DoubleType()),
        ("carbohydrates_100g", DoubleType()),
    ),
    "shipments": _schema(
        ("shipment_id", StringType()),
        ("status", StringType()),
        ("location", StringType()),
        ("seeded_at", TimestampType()),
    ),
    "api_requests": _schema(
        ("event_id", LongType()),
        ("ts", TimestampType()),
        ("received_at", TimestampType()),
        ("service", StringType()),
        ("instance", StringType()),
        ("method", StringType()),
        ("route", StringType()),
        ("status", IntegerType()),
        ("latency_ms", IntegerType()),
        ("idempotency_key", StringType()),
        ("body", StringType()),
        ("log_line", StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema, optionally pruned to ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __call__(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)
