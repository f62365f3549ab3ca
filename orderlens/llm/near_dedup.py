"""Near duplicates: MinHash bands propose, odd sketches sift, full shingle sets decide.

Documents with equal sets form one class, and only classes are compared. Bands of MinHash
values put similar classes into common buckets. Each class is first compared with the most
similar leader of its buckets, which joins most copies at the cost of one comparison each.
Buckets that still hold separate components are then searched in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.storage import numbered_rows, read_table, repeats, saved, without
from orderlens.llm.words import mix, split_words, windows

SAMPLES = 128
BAND_ROWS = 4
#: Chance that a pair right at the threshold shares no band.
MISSED = 1e-5
SKETCH_LONGS = 4
#: Sketches of pairs at a similarity of 0.8 differ in 41 of 256 bits on average and in more
#: than this many with a chance below one in a billion.
MAX_ODD_BITS = 92
#: Members of a bucket that one task compares with each other or with another block.
BLOCK_MEMBERS = 1000

_rng = np.random.default_rng(7)
FACTORS = _rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SALTS = _rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)


def bands_for(percent: int) -> int:
    """Bands that miss a pair at the threshold with a chance of at most MISSED."""
    found = (percent / 100) ** BAND_ROWS
    return min(SAMPLES // BAND_ROWS, int(np.ceil(np.log(MISSED) / np.log(1 - found)))) if found < 1 else 1


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words has all of them as one shingle; one without words has none.
    """
    for _, words in split_words(column, lower=True):
        hashes = words.hashes()
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            own = hashes[low:high]
            yield np.unique(windows(own, min(size, len(own)))) if len(own) else own


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of SAMPLES hash functions over the set."""
    least = np.full(SAMPLES, ~np.uint64(0))
    for low in range(0, len(shingles), 256):
        np.minimum(least, np.multiply.outer(shingles[low : low + 256], FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parity bitmap: each sample flips the bit that its value hashes to."""
    bits = np.bincount((mix(least ^ SALTS) >> np.uint64(56)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that identify the set."""
    return np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))], np.uint64).tobytes()


def signatures(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Per document: number of shingles, set key, band values and odd sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, rows, sketches = [], [], [], []
            for shingles in shingle_sets(batch["text"], size):
                counts.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                least = min_hashes(shingles)
                banded = least[: bands * BAND_ROWS].reshape(bands, BAND_ROWS)
                value = np.arange(bands, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    value = mix(value ^ banded[:, k]) + np.uint64(k)
                rows.append(value.view(np.int64))
                sketches.append(odd_sketch(least).view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(counts, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "bands": pa.array(rows, pa.list_(pa.int64())),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def odd_bits(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ: few for similar sets."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, SKETCH_LONGS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The whole shingle set of each class in ``wanted`` (node, set_key), as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                found = list(shingle_sets(part["text"], size))
                yield pa.record_batch(
                    {
                        "node": part["doc_id"],
                        "set_key": pa.array([set_key(s) if len(s) else None for s in found], pa.binary()),
                        "shingles": pa.array([s.tobytes() for s in found], pa.binary()),
                    }
                )

    chosen = docs.select("doc_id", "text").join(wanted.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = chosen.mapInArrow(collect, "node long, set_key binary, shingles binary")
    return sets.join(wanted, ["node", "set_key"], "left_semi").dropDuplicates(["node"])


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch[c]] for c in ("x", "y"))
            good = pa.array([similar(x, y, percent) for x, y in zip(left, right)], pa.bool_())
            yield batch.select(["a", "b"]).filter(good)

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def links_to_leaders(classes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each class with that leader of its buckets whose sketch is nearest."""
    leaders = members.groupBy("bucket").agg(F.min("node").alias("a"))
    pairs = members.join(leaders, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    left = classes.select(F.col("node").alias("a"), F.col("sketch").alias("p"))
    right = classes.select(F.col("node").alias("b"), F.col("sketch").alias("q"))
    rated = pairs.join(left, "a").join(right, "b").select("a", "b", odd_bits(F.col("p"), F.col("q")).alias("bits"))
    nearest = rated.where(F.col("bits") <= MAX_ODD_BITS).groupBy("b").agg(F.min(F.struct("bits", "a"))["a"].alias("a"))
    return confirm(nearest, sets, percent)


def links_between_components(classes: DataFrame, members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Search the buckets that hold several components for links between these.

    Large buckets are cut into blocks, and each pair of blocks is a task's group. A pair of
    classes is compared only in the first band that it shares.
    """
    placed = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low < high")
        .select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    grid = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = placed.join(mixed, "bucket").withColumn("own", own).select("*", grid)
    rows = rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    rows = rows.join(classes.select("node", "bands", "sketch"), "node").join(sets.select("node", "shingles"), "node")

    def search(group: pa.Table) -> pa.Table:
        table = group.sort_by("node").combine_chunks()
        bucket, first, second = (table[c][0].as_py() for c in ("bucket", "i", "j"))
        node, own_block = (table[c].to_numpy() for c in ("node", "own"))
        label = table["component"].to_numpy().copy()
        bands, sketch = (np.array(table[c].to_pylist(), np.int64) for c in ("bands", "sketch"))
        sketch = sketch.view(np.uint64)  # bits of negative numbers would count by absolute value
        sets_of = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].chunk(0)]
        size = np.array([len(s) for s in sets_of])
        found = []
        for k in range(len(node) - 1):
            rest = np.flatnonzero(label[k + 1 :] != label[k]) + k + 1
            if first != second:
                rest = rest[own_block[rest] != own_block[k]]
            rest = rest[100 * np.minimum(size[rest], size[k]) >= percent * np.maximum(size[rest], size[k])]
            rest = rest[np.bitwise_count(sketch[rest] ^ sketch[k]).sum(axis=1) <= MAX_ODD_BITS]
            common = bands[rest] == bands[k]
            rest = rest[bands[k][common.argmax(axis=1)] == bucket] if len(rest) else rest
            for other in rest.tolist():
                if label[other] != label[k] and similar(sets_of[k], sets_of[other], percent):
                    found.append((int(node[k]), int(node[other])))
                    label[label == label[other]] = label[k]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    rows = rows.select("bucket", "i", "j", "own", "node", "component", "bands", "sketch", "shingles")
    return rows.groupBy("bucket", "i", "j").applyInArrow(search, "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share ``percent`` of their union; a
    group is everything that links reach, named after its smallest doc_id, which stays.
    Texts without words, nulls among them, are linked with nothing. Rows with a null doc_id
    link only to texts with the same set. Other columns of ``docs`` are ignored.
    """
    signed = saved(signatures(docs, shingle_words, bands_for(percent)), "near_signatures")
    classes = saved(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "near_classes",
    )
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = saved(banded.join(shared, "bucket"), "near_members")
    wanted = classes.select("node", "set_key").join(members.select("node").distinct(), "node", "left_semi")
    sets = saved(full_sets(docs, wanted, shingle_words), "near_sets")
    links = saved(links_to_leaders(classes, members, sets, percent), "near_links")
    labels = components(links)
    more = saved(links_between_components(classes, members, labels, sets, percent), "near_links")
    labels = components(links.union(more)).withColumnRenamed("component", "component_id")
    grouped = signed.select("doc_id", "n_shingles", "set_key").join(classes.select("set_key", "node"), "set_key", "left")
    named = grouped.join(labels, "node", "left")
    group = F.coalesce("component_id", "node", "doc_id")
    return named.select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; all columns stay.

    Rows that share a doc_id are one document, of which the first in the files stays. Rows
    without a doc_id all stay.
    """
    rows = numbered_rows(docs)
    places = rows.select("doc_id", "_file", "_row")
    copies = near_groups(rows, shingle_words, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    dropped = places.join(saved(copies, "near_copies"), "doc_id").select("_file", "_row")
    return without(rows, dropped.union(repeats(places, "doc_id")).distinct())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
