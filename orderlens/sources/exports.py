"""Loading the raw CSV exports of the order tables into typed Parquet tables.

Exports are comma-separated with a header line; quotes in text are doubled, and text may span
lines. Columns are found by their header name. Rows that don't fit the declared types go to a
rejects table with their line as it stands in the file, so that nothing turns null unseen.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.sources.tables import SCHEMAS

EXPORTS = [
    "purchases", "buyers", "order_reviews", "order_lines", "order_payments", "catalog_products", "category_names", "geo_points",
]
RAW_LINE = "_raw_line"
CSV = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
REJECTS = "table_name string, raw_line string"


def export_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """Declared types in the order of the file's header. Unknown columns are read as text."""
    header = spark.read.options(**CSV).csv(path).columns
    types = {field.name: field.dataType for field in SCHEMAS[name]}
    missing = [column for column in types if column not in header]
    if missing:
        raise ValueError(f"the export of {name} in {path} has no column {', '.join(missing)}")
    return StructType([StructField(column, types.get(column, StringType())) for column in header] + [StructField(RAW_LINE, StringType())])


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The export of table ``name`` in its declared types, plus the raw line of unreadable rows.

    All files of one export need the same header; Spark stops at one that differs.
    """
    reader = spark.read.schema(export_schema(spark, path, name)).options(**CSV)
    rows = reader.option("enforceSchema", False).option("columnNameOfCorruptRecord", RAW_LINE).csv(path)
    return rows.select(*SCHEMAS[name].names, RAW_LINE)


def load_export(spark: SparkSession, path: str, name: str, out_dir: str) -> int:
    """Write the readable rows to ``<out_dir>/<name>.parquet`` and the others to its rejects.

    Returns the number of rejected rows. The export is parsed a second time only if there are any.
    """
    rows, seen = read_export(spark, path, name), Observation()
    counted = rows.observe(seen, F.count_if(F.col(RAW_LINE).isNotNull()).alias("rejected"))
    counted.where(F.col(RAW_LINE).isNull()).drop(RAW_LINE).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    rejected = seen.get["rejected"]
    if rejected:
        # Spark can't read the raw line alone, hence the filter over whole rows.
        bad = rows.where(F.coalesce(*(F.col(c).cast("string") for c in rows.columns)).isNotNull() & F.col(RAW_LINE).isNotNull())
        bad = bad.select(F.lit(name).alias("table_name"), F.col(RAW_LINE).alias("raw_line"))
    else:
        bad = spark.createDataFrame([], REJECTS)
    bad.write.mode("append").parquet(os.path.join(out_dir, "rejects"))
    return rejected


def load_order_exports(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load ``<export_dir>/<table>.csv`` (a file or a folder of files) for every order table.

    One row per table: rows, filled_values (neither null nor empty text), text_characters and
    rejected_rows.
    """
    reports = []
    for name in EXPORTS:
        rejected = load_export(spark, os.path.join(export_dir, f"{name}.csv"), name, out_dir)
        loaded = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(out_dir, f"{name}.parquet"))
        texts = [f.name for f in SCHEMAS[name] if isinstance(f.dataType, StringType)]
        filled = [F.count_if(F.col(c) != "") if c in texts else F.count(c) for c in loaded.columns]
        characters = [F.coalesce(F.sum(F.char_length(c)), F.lit(0)) for c in texts]
        total = lambda parts: reduce(lambda a, b: a + b, parts, F.lit(0)).cast("bigint")
        reports.append(
            loaded.agg(F.count("*").alias("rows"), total(filled).alias("filled_values"), total(characters).alias("text_characters"))
            .withColumn("rejected_rows", F.lit(rejected).cast("bigint"))
            .select(F.lit(name).alias("table_name"), "rows", "filled_values", "text_characters", "rejected_rows")
        )
    return reduce(DataFrame.unionByName, reports)
