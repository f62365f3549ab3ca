"""Reading corpus tables and cutting lineage through tables in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_output_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a reread, not a recompute.
    """
    path = new_output_dir(df.sparkSession, f"llm/{label}")
    df.write.parquet(path)
    release_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(docs: DataFrame) -> DataFrame:
    """Add _file and _row, by which the rows sort as they lie in the Parquet files of ``docs``.

    Anything but a plain read is saved first, since only files have a lasting order.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = saved(docs, "places")
    name = F.col("_metadata.file_name")
    # Part numbers have five digits or more; names with more digits come later.
    file = F.concat(F.lpad(F.length(name).cast("string"), 4, "0"), name)
    return docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns of a row), doc_id and text, with _file and _row to tell rows apart.

    Inside ``doc``, columns of ``docs`` can have any name.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return with_places(docs).select(whole, "doc_id", "text", "_file", "_row")


def repeats(rows: DataFrame, key: str) -> DataFrame:
    """_file and _row of all but the first of the rows that share a ``key``. Null keys share nothing."""
    place = F.struct("_file", "_row")
    firsts = rows.groupBy(key).agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    return rows.join(firsts, key).where(place > F.col("_first")).select("_file", "_row")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``numbered_rows`` less those at ``dropped`` (_file, _row).

    The list is saved first: if it is short, Spark sees that and leaves the texts in place.
    """
    return rows.join(saved(dropped, "dropped_rows"), ["_file", "_row"], "left_anti").select("doc.*")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver's JVM collects the plans that own them, which by itself may
    take half an hour, while a chain of steps fills the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
