"""Saved order-level tables: the commerce frame, its item rows and payment rows.

They let dashboards run when the raw exports are not available. Booleans saved
as text ('true'/'false') by other tools are read back as nullable booleans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.sources.paths import try_read
from orderlens.sources.tables import SCHEMAS

FRAME, ITEMS, PAYMENTS = "commerce_frame", "commerce_items", "commerce_payments"

FRAME_COLUMNS = [
    "order_id", "month", "year", "region", "customer_state", "customer_unique_id", "price", "is_late",
    "actual_days", "review_score", "category",
]

ITEMS_SCHEMA = (
    "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2),"
    " freight_value decimal(18,2), category_english string"
)
#: ``is_late`` is a boolean, or text in tables that came from CSV.
FRAME_SCHEMA = (
    "order_id string, month string, year int, region string, customer_state string, customer_unique_id string,"
    " price decimal(28,2), is_late {is_late}, actual_days int, review_score double, category string"
)


def declared_schemas(spark: SparkSession, saved_dir: str) -> dict:
    """Schema per saved table. The frame's file says which of its two forms it has."""
    frame = try_read(spark, "parquet", os.path.join(saved_dir, FRAME))
    kind = "boolean" if frame is None else frame.schema["is_late"].dataType.simpleString()
    return {FRAME: FRAME_SCHEMA.format(is_late=kind), ITEMS: ITEMS_SCHEMA, PAYMENTS: SCHEMAS["order_payments"]}


@dataclass
class SavedCommerce:
    frame: DataFrame
    items: DataFrame
    payments: DataFrame


def save_commerce(out_dir: str, frame: DataFrame, items: DataFrame, payments: DataFrame) -> None:
    """Write the three tables; the frame is partitioned by purchase year for pruning."""
    frame.write.mode("errorifexists").partitionBy("year").parquet(os.path.join(out_dir, FRAME))
    items.write.mode("errorifexists").parquet(os.path.join(out_dir, ITEMS))
    payments.write.mode("errorifexists").parquet(os.path.join(out_dir, PAYMENTS))


def _as_boolean(df: DataFrame, col: str) -> DataFrame:
    if isinstance(df.schema[col].dataType, StringType):
        return df.withColumn(col, F.lower(F.trim(F.col(col))).try_cast("boolean"))
    return df


def load_saved_commerce(spark: SparkSession, saved_dir: str) -> SavedCommerce:
    """Read the three saved tables; one error names every missing table."""
    found = {n: try_read(spark, "parquet", os.path.join(saved_dir, n), schema) for n, schema in declared_schemas(spark, saved_dir).items()}
    missing = [n for n, df in found.items() if df is None]
    if missing:
        raise FileNotFoundError(f"saved commerce tables missing in {saved_dir}: {', '.join(missing)}")
    frame = _as_boolean(found[FRAME], "is_late")
    frame = frame.select(*FRAME_COLUMNS)
    return SavedCommerce(frame=frame, items=found[ITEMS], payments=found[PAYMENTS])
