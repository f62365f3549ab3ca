"""Corpora as binary token files: Simple-8b words with per-block offsets.

A file is a run of chunks. A chunk is: the magic number, the numbers of documents, ids,
blocks and words (five little-endian 64-bit integers); the documents' keys (int64) and
lengths (uint32); each block's first word and the end (uint32); the words (uint64); and a
line feed. Spark's text writer stores the chunks, so files appear only once complete and
lie on any store that Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import simple8b
from orderlens.llm.storage import read_table, saved
from orderlens.llm.tokenizing import encoder, tokenizer_file
from orderlens.session import new_output_dir

MAGIC = 0x31306E656B6F7438
CHUNK_IDS = 1 << 20
#: Key of documents whose doc_id is null.
NO_KEY = -(1 << 63)


def pack_chunk(keys: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One chunk with the ids of some documents, without its line feed."""
    joined = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
    words, starts = simple8b.encode(joined)
    head = np.array([MAGIC, len(keys), len(joined), len(starts) - 1, len(words)], "<i8")
    key_row = np.array([NO_KEY if k is None else k for k in keys], "<i8")
    lengths = np.array([len(x) for x in ids], "<u4")
    return b"".join(x.tobytes() for x in (head, key_row, lengths, starts.astype("<u4"), words.astype("<u8")))


def unpack_chunks(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's key and ids, in file order."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    while at < len(data):
        magic, docs, n, blocks, words = take("<i8", 5).tolist()
        if magic != MAGIC:
            raise ValueError(f"no chunk begins at byte {at - 40}")
        keys, lengths, starts = take("<i8", docs), take("<u4", docs), take("<u4", blocks + 1)
        ids = simple8b.decode(take("<u8", words), starts, n).astype(np.uint32)
        at += 1
        ends = np.cumsum(lengths, dtype=np.int64)
        for key, length, end in zip(keys.tolist(), lengths.tolist(), ends.tolist()):
            yield None if key == NO_KEY else key, ids[end - length : end]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending doc_id order.

    ``docs`` has doc_id and text; other columns are ignored. A null text is empty, and
    ``end_id`` closes each document. A null doc_id comes first. Parts of the doc_id range
    are sorted and coded separately; the names of the files sort in the same order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, size = [], [], 0
        close = np.array([end_id], np.uint32)
        texts = encoder(tokenizer)
        for batch in batches:
            for key, coded in zip(batch["doc_id"].to_pylist(), texts.encode(batch["text"])):
                keys.append(key)
                ids.append(np.append(coded, close))
                size += len(ids[-1])
                if size >= CHUNK_IDS:
                    yield pa.record_batch({"chunk": [pack_chunk(keys, ids)]})
                    keys, ids, size = [], [], 0
        if keys:
            yield pa.record_batch({"chunk": [pack_chunk(keys, ids)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(encode, "chunk binary")
    chunks.select(F.col("chunk").cast("string")).write.option("maxRecordsPerFile", 16).option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Start positions come from counts per file; the ids themselves stay in the tasks.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                keys, starts, sizes, sums, at = [], [], [], [], 0
                for key, ids in unpack_chunks(data.as_buffer()):
                    keys.append(key)
                    starts.append(at)
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    at += len(ids)
                yield pa.record_batch(
                    {
                        "file": pa.array([name] * len(keys), pa.string()),
                        "doc_id": pa.array(keys, pa.int64()),
                        "before": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(sizes, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    docs = saved(files.mapInArrow(decode, "file string, doc_id long, before long, n_tokens long, ids_crc32 long"), "token_index")
    totals = docs.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return docs.join(offsets, "file").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back from them."""
    path = new_output_dir(spark, "llm/token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_files(spark, path)
