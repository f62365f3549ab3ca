"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.exact_dedup import drop_exact_copies
from orderlens.llm.host_quality import keep_good_documents
from orderlens.llm.mixing import in_mixed_order
from orderlens.llm.near_dedup import drop_near_copies
from orderlens.llm.packing import pack, token_lengths
from orderlens.llm.storage import read_table, saved, with_places
from orderlens.llm.tokenizing import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules for texts, which are stricter in bad hosts."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources by target weight."""
    return in_mixed_order(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the documents to training batches of similar lengths, in the order of their files."""
    return pack(token_lengths(with_places(docs).select("doc_id", "text", "_file", "_row"), tokenizer_file()))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each from the saved output of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
