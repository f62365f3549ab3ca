"""Removal of passages that an earlier document already has.

Each window of words picks an anchor, its five-word run with the smallest hash, so equal
windows pick equal anchors wherever they stand. Only stretches around anchors that several
documents share can repeat. Equal stretches are merged; what differs around an anchor goes
to a shard, where a suffix automaton of the earlier documents' stretches gives the matching
statistics of the later ones. The automata hold references of bounded size, and each
stretch meets only the shard of its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, release_shuffles, saved
from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.words import IS_SPACE, Words, mix, split_words, windows

WINDOW = 13
ANCHOR = 5
SHARD_STRETCHES = 5000
#: An anchor with more different surroundings has them cut into single windows, which
#: spread over the shards by their own hash.
CROWDED = 500


def stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first word, windows, anchor and word hashes."""
    hashes, none = words.hashes(), np.zeros(0, np.int64)
    n = len(hashes) - window + 1
    if n <= 0:
        return none, none, none, none, hashes
    runs = windows(hashes, ANCHOR)
    least, place = runs[:n].copy(), np.arange(n)
    for shift in range(1, window - ANCHOR + 1):
        other = runs[shift : shift + n]
        smaller = other < least
        least[smaller] = other[smaller]
        place[smaller] = np.flatnonzero(smaller) + shift
    text = np.searchsorted(words.first, np.arange(n), "right") - 1
    inside = np.flatnonzero(words.first[text + 1] >= np.arange(n) + window)
    if not len(inside):
        return none, none, none, none, hashes
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(place[inside]) != 0) | (np.diff(text[inside]) != 0)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(inside)))
    at = inside[begin]
    return text[at], at - words.first[text[at]], size, least[at].view(np.int64), hashes


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, first word and anchor of every stretch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for low, words in split_words(batch["text"]):
                text, start, _, anchor, _ = stretches(words, window)
                yield pa.record_batch({"doc_id": ids[low + text], "start": start.astype(np.int32), "anchor": anchor})

    return docs.mapInArrow(find, "doc_id long, start int, anchor long")


def shared_stretches(docs: DataFrame, window: int) -> DataFrame:
    """The stretches around anchors that two documents or more have, with their words.

    ``reading`` is a hash of the words; ``words`` holds 32 bits of each word's hash.
    """
    shared = anchors(docs, window).groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = saved(shared.select("anchor"), "passage_anchors")
    hits = anchors(docs, window).join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    hits = saved(hits, "passage_hits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            wanted = [x.values.to_numpy() for x in batch["starts"]]
            for low, words in split_words(batch["text"]):
                text, start, size, anchor, hashes = stretches(words, window)
                keys = np.concatenate([np.zeros(0, np.int64), *[(i << 32) + w.astype(np.int64) for i, w in enumerate(wanted[low : low + len(words.first) - 1])]])
                rows = np.flatnonzero(np.isin((text << 32) + start, keys))
                begin = words.first[text[rows]] + start[rows]
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                content = [short[b : b + n + window - 1].tobytes() for b, n in zip(begin.tolist(), size[rows].tolist())]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(windows(hashes, window)), dtype=np.uint64)])
                yield pa.record_batch(
                    {
                        "doc_id": ids[low + text[rows]],
                        "start": start[rows].astype(np.int32),
                        "size": size[rows].astype(np.int32),
                        "anchor": anchor[rows],
                        "reading": (sums[begin + size[rows]] - sums[begin]).view(np.int64),
                        "words": pa.array(content, pa.binary()),
                    }
                )

    joined = docs.join(hits, "doc_id").select("doc_id", "text", "starts")
    return joined.mapInArrow(cut, "doc_id long, start int, size int, anchor long, reading long, words binary")


def match_earlier(group: pa.Table, window: int) -> pa.Table:
    """Mark the windows of each stretch that a smaller doc_id has, as bits of ``seen``."""
    table = group.sort_by("first_id").combine_chunks()
    ids = table["first_id"].to_numpy()
    words = [np.frombuffer(x.as_buffer(), np.uint32).tolist() for x in table["words"].chunk(0)]
    known, seen = SuffixAutomaton(), []
    bounds = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1, append=ids[-1] + 1)).tolist()
    for low, high in zip(bounds, bounds[1:]):
        for sequence in words[low:high]:
            ends = known.matches(sequence)[window - 1 :]
            seen.append(sum(1 << i for i, length in enumerate(ends) if length >= window))
        for sequence, mask in zip(words[low:high], seen[low:high]):
            if mask != (1 << len(sequence) - window + 1) - 1:
                known.add(sequence)
    bits = np.array(seen, np.int64) << table["offset"].to_numpy()
    return table.select(["anchor", "reading"]).append_column("seen", pa.array(bits))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, first word and bits of the windows that a smaller doc_id has too."""
    # Each step's shuffle files can go once nothing here refers to its plan any more.
    found = saved(shared_stretches(docs, window), "passage_stretches")
    release_shuffles(docs.sparkSession)
    distinct = saved(found.groupBy("anchor", "reading", "words").agg(F.min("doc_id").alias("first_id")), "passage_readings")
    release_shuffles(docs.sparkSession)
    readings = distinct.groupBy("anchor").count().where("count > 1")
    several = distinct.join(readings, "anchor")
    whole = several.where(F.col("count") <= CROWDED).select("anchor", "reading", "first_id", "words", F.lit(0).alias("offset"), F.xxhash64("anchor").alias("key"))
    offsets = F.explode(F.sequence(F.lit(0), (F.octet_length("words") / 4 - window).cast("int"))).alias("offset")
    single = several.where(F.col("count") > CROWDED).select("anchor", "reading", "first_id", "words", offsets)
    single = single.withColumn("words", F.substr("words", F.col("offset") * 4 + 1, F.lit(4 * window))).withColumn("key", F.xxhash64("words"))
    shards = 1 + distinct.count() // SHARD_STRETCHES
    routed = whole.union(single).withColumn("shard", F.pmod("key", F.lit(shards))).drop("key")
    matched = routed.groupBy("shard").applyInArrow(lambda group: match_earlier(group, window), "anchor long, reading long, seen long")
    masks = matched.groupBy("anchor", "reading").agg(F.bit_or("seen").alias("seen"))
    firsts = distinct.select("anchor", "reading", "first_id").join(masks, ["anchor", "reading"], "left")
    every = F.expr("shiftleft(1L, size) - 1")
    bits = F.when(F.col("doc_id") > F.col("first_id"), every).otherwise(F.coalesce("seen", F.lit(0)))
    return found.drop("words").join(firsts, ["anchor", "reading"]).select("doc_id", "start", bits.alias("bits")).where("bits <> 0")


def join_kept(words: Words, keep: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each text's kept words, joined by single spaces, and how many they are."""
    total = np.concatenate([[0], np.cumsum(keep)])[words.first]
    kept = np.flatnonzero(keep)
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start[kept]] = 1
    np.subtract.at(edges, words.end[kept], 1)
    inner = np.ones(len(kept), bool)
    inner[total[1:][np.diff(total) > 0] - 1] = False
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    chosen[words.end[kept[inner]]] = True
    out = np.where(IS_SPACE[words.data], np.uint8(32), words.data)[chosen]
    ends = np.concatenate([[0], np.cumsum(chosen)])[np.append(words.start, len(words.data))[words.first]]
    offsets = pa.py_buffer(ends.astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(ends) - 1, offsets, pa.py_buffer(out)).cast(pa.string()), np.diff(total)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word in a window that also starts in a document with a smaller doc_id.

    Returns doc_id, text (the kept words, joined by spaces), n_words and n_removed. Windows
    are judged on the input. A null text is empty; a null doc_id neither loses words nor
    counts as earlier. Rows that share a doc_id are one document and should agree in text.
    """
    if not ANCHOR <= window <= 40:
        raise ValueError(f"a window has {ANCHOR} to 40 words")
    docs = docs.select("doc_id", "text")
    marks = repeated_windows(docs.where("doc_id is not null"), window)
    marks = marks.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("bits").alias("bits"))
    marks = saved(marks, "passage_marks")
    release_shuffles(docs.sparkSession)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, words in split_words(batch["text"]):
                keep = np.ones(len(words.start), bool)
                bounds = words.first.tolist()
                for i, first in enumerate(bounds[:-1]):
                    if batch["starts"][low + i].is_valid:
                        bits = batch["bits"][low + i].values.to_numpy()
                        starts = batch["starts"][low + i].values.to_numpy() + first
                        for k in range(int(bits.max()).bit_length()):
                            for at in starts[(bits >> k) & 1 == 1].tolist():
                                keep[at + k : min(at + k + window, bounds[i + 1])] = False
                texts, left = join_kept(words, keep)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(low, len(texts)),
                        "text": texts,
                        "n_words": pa.array(np.diff(words.first)),
                        "n_removed": pa.array(np.diff(words.first) - left),
                    }
                )

    joined = docs.join(marks, "doc_id", "left").select("doc_id", "text", "starts", "bits")
    return joined.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are gone."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
