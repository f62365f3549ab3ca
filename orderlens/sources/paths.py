"""File-system checks that work on any Hadoop-compatible store."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def try_read(spark: SparkSession, fmt: str, path: str, schema=None) -> DataFrame | None:
    """Read ``path`` in ``fmt``, or None when it does not exist."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        if schema is not None:
            df.limit(0).collect()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
