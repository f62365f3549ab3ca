"""Checks of every link between the order tables before anything joins them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_output_dir
from orderlens.sources.tables import Tables

#: Child column and the table whose column of the same name it refers to.
LINKS = {
    "purchases.customer_id": "buyers",
    "order_reviews.order_id": "purchases",
    "order_lines.order_id": "purchases",
    "order_payments.order_id": "purchases",
    "order_lines.product_id": "catalog_products",
    "order_lines.seller_id": "sellers",
    "catalog_products.product_category_name": "category_names",
}
#: Columns in which only exact copies agree. Other tables are compared by whole rows.
ROW_KEYS = {
    "purchases": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "catalog_products": ["product_id"],
}


def links_of(table: str) -> dict[str, str]:
    """Link and column for each link that starts in ``table``."""
    return {link: link.split(".")[1] for link in LINKS if link.split(".")[0] == table}


def distinct_rows(tables: Tables, table: str) -> DataFrame:
    """The key columns of ``table`` without its exact copies."""
    needed = sorted({*links_of(table).values(), *(link.split(".")[1] for link, parent in LINKS.items() if parent == table)})
    keys = ROW_KEYS.get(table)
    if keys:
        return tables(table, sorted({*needed, *keys})).dropDuplicates(keys)
    rows = tables(table)
    whole = F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in rows.columns])))
    return rows.select(*needed, whole.alias("_row")).distinct()


def link_values(tables: Tables) -> DataFrame:
    """Every value at either end of every link: link, value, children and parents (0 or 1)."""

    def end(link: str, column: str, child: int) -> Column:
        return F.struct(F.lit(link).alias("link"), F.col(column).alias("value"), F.lit(child).alias("children"), F.lit(1 - child).alias("parents"))

    parts = []
    for table in dict.fromkeys([*(link.split(".")[0] for link in LINKS), *LINKS.values()]):
        ends = [end(link, column, 1) for link, column in links_of(table).items()]
        ends += [end(link, link.split(".")[1], 0) for link, parent in LINKS.items() if parent == table]
        parts.append(distinct_rows(tables, table).select(F.inline(F.array(*ends))))
    return reduce(DataFrame.union, parts)


def link_audit(per_value: DataFrame) -> DataFrame:
    """Orphans, childless parents and repeated parents per link; all links in one pass."""
    known, parent = F.col("value").isNotNull(), F.col("parents") > 0
    orphan = known & ~parent
    sums = per_value.groupBy("link").agg(
        F.sum("children").alias("child_rows"),
        F.sum(F.when(~known, F.col("children")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(orphan, F.col("children")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(known & parent & (F.col("children") == 0)).alias("childless_parents"),
        F.count_if(known & parent & (F.col("children") > 1)).alias("repeated_parents"),
    )
    every = per_value.sparkSession.createDataFrame([(link,) for link in LINKS], "link string")
    counts = sums.columns[1:]
    return every.join(sums, "link", "left").fillna(0, counts).select("link", *counts, (F.col("repeated_parents") == 0).alias("one_to_one"))


def orphaned_rows(tables: Tables, per_value: DataFrame) -> DataFrame:
    """Each distinct child row without a parent: link, value and the row as JSON."""
    orphans = per_value.where("value is not null and parents = 0").select("link", "value")
    parts = []
    for link in LINKS:
        table, column = link.split(".")
        rows = tables(table)
        text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in rows.columns]))
        lost = orphans.where(F.col("link") == link)
        parts.append(rows.withColumn("value", F.col(column)).join(lost, "value").select("link", "value", text.alias("row")).distinct())
    return reduce(DataFrame.unionByName, parts)


def table_link_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit all links, and write the orphaned rows to ``<out_dir>/quarantine``."""
    out_dir = out_dir or new_output_dir(spark, "table_links")
    tables = Tables(spark, data_dir)
    values = link_values(tables).groupBy("link", "value").agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    path = os.path.join(out_dir, "values")
    values.write.parquet(path)
    per_value = spark.read.schema(values.schema).parquet(path)
    orphaned_rows(tables, per_value).write.partitionBy("link").parquet(os.path.join(out_dir, "quarantine"))
    return link_audit(per_value)
