"""Exact duplicates through an extendible-hash index in the shared folder.

Every text is known by a 64-bit key, its SHA-256 digest and its length. Tasks first merge
the copies they read, so a text costs one entry per task however often it occurs. A
directory over the leading key bits doubles until no bucket holds more than its capacity.
The owner of a bucket chains the entries that share a key and compares their digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import numbered_rows, read_table, repeats, saved, without

BUCKET_ENTRIES = 50_000
MAX_DEPTH = 20
ENTRY = "key long, digest binary, n_bytes long, keep_id long, copies long"


def fingerprints(docs: DataFrame, *extra: str) -> DataFrame:
    """doc_id and ``extra`` with key, digest and length of the text; a null text is an empty one."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.xxhash64(text).alias("key"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        *extra,
    )


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text of each batch: its largest doc_id and number of copies."""
    for batch in batches:
        table = pa.table({"key": batch["key"], "digest": batch["digest"], "n_bytes": batch["n_bytes"], "keep_id": batch["doc_id"]})
        merged = table.append_column("copies", pa.array([1] * len(batch), pa.int64()))
        yield from chain_entries(merged).to_batches()


def chain_entries(entries: pa.Table) -> pa.Table:
    """Chain the entries of each key; those with equal digest and length become one."""
    merged = entries.group_by(["key", "digest", "n_bytes"]).aggregate([("keep_id", "max"), ("copies", "sum")])
    return merged.rename_columns({"keep_id_max": "keep_id", "copies_sum": "copies"}).select(["key", "digest", "n_bytes", "keep_id", "copies"])


def split_buckets(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """Directory of 2 ** depth cells: (cell, bucket) pairs.

    A bucket starts as the whole key space and splits in two while it is overfull. Cells
    of one bucket share the leading bits by which it was last split.
    """
    out, todo = [], [(0, 1 << depth)]
    while todo:
        low, high = todo.pop()
        if high - low > 1 and sum(counts.get(c, 0) for c in range(low, high)) > capacity:
            middle = (low + high) // 2
            todo += [(low, middle), (middle, high)]
        else:
            out += [(cell, low) for cell in range(low, high)]
    return out


def build_directory(entries: DataFrame, capacity: int) -> tuple[int, list[tuple[int, int]]]:
    """Double the directory until every bucket fits. Returns its depth and its cells.

    At MAX_DEPTH a bucket keeps what it has as a longer chain. Only counts per cell reach
    the driver, at most 2 ** MAX_DEPTH of them.
    """
    depth = 1
    while True:
        cells = entries.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("cell")).count()
        counts = {r["cell"]: r["count"] for r in cells.collect()}
        fullest = max(counts.values(), default=0)
        if fullest <= capacity or depth == MAX_DEPTH:
            return depth, split_buckets(counts, depth, capacity)
        depth = min(MAX_DEPTH, depth + max(1, (fullest // capacity).bit_length()))


def build_index(prints: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Index of distinct texts: key, digest, n_bytes, keep_id and copies, saved as files."""
    entries = saved(prints.mapInArrow(merge_copies, ENTRY), "dedup_entries")
    depth, cells = build_directory(entries, capacity)
    directory = entries.sparkSession.createDataFrame(cells, "cell long, bucket long")
    placed = entries.withColumn("cell", F.shiftrightunsigned("key", 64 - depth)).join(directory, "cell").drop("cell")

    def own(bucket: pa.Table) -> pa.Table:
        return chain_entries(bucket.drop_columns("bucket"))

    return saved(placed.groupBy("bucket").applyInArrow(own, ENTRY), "dedup_index")


def exact_groups(docs: DataFrame, capacity: int = BUCKET_ENTRIES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per document the copy that stays: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the largest doc_id stays. Null texts equal empty ones. Rows
    that agree in doc_id and text share one verdict; a null doc_id counts as the smallest.
    Other columns of ``docs`` are ignored, except those in ``extra``, which are returned too.
    """
    prints = saved(fingerprints(docs, *extra), "dedup_prints")
    index = build_index(prints, capacity)
    return prints.join(index, ["key", "digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *extra,
    )


def drop_exact_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """``docs`` with one row of each text, that of the largest doc_id; all columns stay.

    Of repeated rows, the first in the files stays.
    """
    rows = numbered_rows(docs)
    judged = saved(exact_groups(rows, capacity, ("_file", "_row")), "dedup_judged")
    dropped = judged.where("not kept").select("_file", "_row")
    return without(rows, dropped.unionByName(repeats(judged.where("kept"), "text_sha256")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one word for word, and which copy stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
