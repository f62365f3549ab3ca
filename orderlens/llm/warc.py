"""Web pages as WARC archives: segmented, chunked responses and revisits, and back again.

Spark's text writer ends each record with the blank lines that WARC asks for, so archives
appear only once complete and lie on any store that Spark can write.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, release_shuffles, saved
from orderlens.session import new_output_dir

RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 16384
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
#: Written when a record has no better date.
NO_DATE = "1970-01-01T00:00:00Z"


def to_chunks(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked transfer coding."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?", body[at:line]) if line >= 0 else None
        if not size:
            return None
        n, at = int(size[1], 16), line + 2
        if not n:
            return b"".join(out)
        if body[at + n : at + n + 2] != b"\r\n":
            return None
        out.append(body[at : at + n])
        at += n + 2


def record_id(page_id: int | None, sha1: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{sha1}>"


def make_record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    target = re.sub(r"\s", lambda m: "%%%02X" % ord(m[0]), url or "")
    common = [("WARC-Target-URI", target), ("WARC-Date", NO_DATE), ("WARC-Payload-Digest", f"sha1:{sha1}")]
    own = record_id(page_id, sha1)
    if refers_to is not None:
        yield make_record([("WARC-Type", "revisit"), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id(refers_to, sha1)), *common], b"")
        return
    block = HTTP_HEAD + to_chunks(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    numbered = [("WARC-Segment-Number", 1)] if len(parts) > 1 else []
    yield make_record([("WARC-Type", "response"), ("WARC-Record-ID", own), *common, *numbered], parts[0])
    for number, part in enumerate(parts[1:], 2):
        fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{own[:-1]}:{number}>"), ("WARC-Segment-Origin-ID", own), ("WARC-Segment-Number", number)]
        yield make_record(fields + [("WARC-Segment-Total-Length", len(block))] * (number == len(parts)), part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html; null html is empty).

    Of pages with the same payload of MIN_REVISIT_BYTES or more, the one with the largest
    page_id is stored and the others are revisits of it. Other columns are ignored. The
    files are compressed with gzip.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"), F.sha2(html, 256).alias("sha2"))
    large = keyed.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    kept = large.groupBy("sha2").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Saved, so that Spark sees how few they are and leaves the pages in place.
    kept = saved(kept, "warc_kept")
    linked = keyed.join(kept, "sha2", "left").select(
        "page_id", "url", "html", "sha1", F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("kept_id")), F.col("kept_id")).alias("refers_to")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                rows = batch.slice(low, 200).to_pylist()
                records = [x for r in rows for x in page_records(r["page_id"], r["url"], r["html"].encode(), r["sha1"], r["refers_to"])]
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    records = linked.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    release_shuffles(pages.sparkSession)


def parse_records(data: memoryview | bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of each record."""
    data, at = bytes(data), 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record begins at byte {at}")
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]
        at += len(RECORD_END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives: record type, ids, segment fields and block."""
    schema = "origin string, type string, refers string, number int, total long, block binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for f, block in parse_records(gzip.decompress(content.as_buffer())):
                    total = f.get("warc-segment-total-length")
                    number = int(f.get("warc-segment-number", 1))
                    origin = f.get("warc-segment-origin-id", f["warc-record-id"])
                    rows.append((origin, f["warc-type"], f.get("warc-refers-to"), number, total and int(total), block))
                    if len(rows) == 200:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, schema)


def join_segments(numbers: list[int], blocks: list[bytes], total: int | None) -> bytes | None:
    """The whole block from its ordered segments; None if one is missing or cut short."""
    parts = dict(zip(numbers, blocks))  # a segment that was stored twice counts once
    whole = b"".join(parts[n] for n in sorted(parts))
    complete = sorted(parts) == list(range(1, len(parts) + 1)) and (total == len(whole) or total is None and len(parts) == 1)
    return whole if complete else None


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Reassemble the pages of the archives.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type, refers_to and
    complete. Revisits get the figures of the response they refer to. Where segments are
    missing or the framing is broken, complete is false and the figures are null. Rows
    that agree in page_id and payload are one record.
    """
    segments = F.sort_array(F.collect_list(F.struct("number", "block")))
    grouped = (
        read_records(spark, path)
        .groupBy("origin")
        .agg(F.min(F.when(F.col("number") == 1, F.col("type"))).alias("type"), F.max("refers").alias("refers"), F.max("total").alias("total"), segments.alias("s"))
        .select("origin", "type", "refers", "total", F.col("s.number").alias("numbers"), F.col("s.block").alias("blocks"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for row in range(len(batch)):
                numbers, blocks, total = (batch.column(c)[row].as_py() for c in ("numbers", "blocks", "total"))
                whole = join_segments(numbers, blocks, total) if batch.column("type")[row].as_py() == "response" else None
                head, gap, body = (whole or b"").partition(b"\r\n\r\n")
                payload = from_chunks(body) if gap and b"chunked" in head else body if gap else None
                sizes.append(None if payload is None else len(payload))
                digests.append(None if payload is None else hashlib.sha1(payload).hexdigest())
            yield pa.record_batch([batch["origin"], batch["type"], batch["refers"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["origin", "type", "refers", "size", "sha1"])

    decoded = saved(grouped.mapInArrow(decode, "origin string, type string, refers string, size long, sha1 string"), "warc_pages")
    stored = decoded.where("type = 'response'").select(F.col("origin").alias("refers"), F.col("size").alias("old_size"), F.col("sha1").alias("old_sha1"))
    page = lambda record: F.regexp_extract(record, "^<urn:page:(-?[0-9]*):", 1).try_cast("long")
    size, sha1 = F.coalesce("size", "old_size"), F.coalesce("sha1", "old_sha1")
    return decoded.join(stored, "refers", "left").select(
        page(F.col("origin")).alias("page_id"),
        size.alias("payload_bytes"),
        sha1.alias("payload_digest"),
        F.col("type").alias("record_type"),
        page(F.col("refers")).alias("refers_to"),
        size.isNotNull().alias("complete"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and describe each one as read back from them."""
    path = new_output_dir(spark, "llm/warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_pages(spark, path)
