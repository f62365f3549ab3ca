"""Importance resampling of a corpus towards a target collection.

Features are runs of consecutive words, hashed into buckets. A text counts as the sum of
its lines: newlines separate words anyway, so each distinct line has its features hashed
once, and its counts are multiplied by how often the line occurs. Only runs that cross a
line end are taken from the documents themselves.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.numbering import number_rows
from orderlens.llm.storage import read_table, saved

#: Everything in ASCII but digits and lower-case letters; other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A line with more than this share of all occurrences is looked up apart from the others.
COMMON_SHARE = 1 / 1000
SEED = 2024


def lines_of(text: Column) -> Column:
    """The lines of a text that are not empty."""
    return F.filter(F.split(text, "\n"), lambda line: line != "")


def words_of(text: Column) -> Column:
    """Words of a text after A-Z become a-z."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, SEPARATORS), lambda word: word != "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, though functions inside ``use`` read it repeatedly."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def runs(words: Column, n: int, keep: Callable[[Column], Column] = lambda at: F.lit(True)) -> Column:
    """Each run of ``n`` words, joined by a space, whose 1-based start passes ``keep``. Bind ``words`` first."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(F.filter(starts, keep), lambda at: F.array_join(F.slice(words, at, n), " "))


def buckets_of(features: Column, buckets: int) -> Column:
    return F.transform(features, lambda f: (F.crc32(f) % buckets).cast("int"))


def line_features(docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """Distinct lines: line (digest), n (occurrences), n_words and features (bucket of each)."""
    lines = docs.select(F.explode(lines_of(F.col("text"))).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    split = lines.select(F.unhex(F.md5("line")).alias("line"), "n", words_of(F.col("line")).alias("words"))
    inside = bind(F.col("words"), lambda words: F.concat(words, *(runs(words, n) for n in range(2, max_words + 1))))
    return split.select("line", "n", F.size("words").alias("n_words"), buckets_of(inside, buckets).alias("features"))


def crossing_features(text: Column, max_words: int, buckets: int) -> Column:
    """Buckets of the runs that begin in one line and end in a later one."""

    def numbers(lines: Column) -> Column:
        return F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(line))))

    def cross(words: Column, line_no: Column) -> Column:
        def parted(n: int) -> Callable[[Column], Column]:
            return lambda at: F.element_at(line_no, at) != F.element_at(line_no, at + n - 1)

        return F.concat(*(runs(words, n, parted(n)) for n in range(2, max_words + 1)))

    lines = F.transform(lines_of(text), words_of)
    found = bind(lines, lambda lines: bind(F.flatten(lines), lambda words: bind(numbers(lines), lambda line_no: cross(words, line_no))))
    return buckets_of(found, buckets)


def totals(features: DataFrame, buckets: int) -> list[int]:
    """Occurrences per bucket over rows of (features, n)."""
    counts = features.select(F.explode("features").alias("bucket"), "n").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = [0] * buckets
    for row in counts.collect():  # bounded by ``buckets`` rows
        out[row["bucket"]] = row["n"]
    return out


def gains(source: list[int], target: list[int]) -> list[int]:
    """Per bucket 1000 times the log of how much likelier it is in the target, smoothed by one."""
    spare = len(source)
    s_all, t_all = float(sum(source) + spare), float(sum(target) + spare)
    return [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source, target)]


def with_gain(features: DataFrame, per_bucket: list[int]) -> DataFrame:
    """Replace ``features`` by their number and the sum of their gains."""
    table = F.split(F.lit(",".join(map(str, per_bucket))), ",").cast("array<bigint>")
    gain = F.aggregate("features", F.lit(0).cast("bigint"), lambda total, bucket: total + F.get(table, bucket))
    return features.withColumn("gain", gain).withColumn("n_features", F.size("features")).drop("features")


def line_gains(places: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the line of each place. Places without a line get nulls.

    Common lines, fewer than 1 / COMMON_SHARE, are broadcast, so that none of them brings
    all its places into one task.
    """
    total = lines.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > total * COMMON_SHARE
    often = F.broadcast(lines.where(common).drop("n"))
    return places.join(often, "line").unionByName(
        places.join(often.select("line"), "line", "left_anti").join(lines.where(~common).drop("n"), "line", "left")
    )


def importance_weights(docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = 10_000) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight, its mean gain rounded down.

    ``target`` has a column text. Null and empty texts have no features and the weight 0.
    A repeated row counts, and comes back, each time. Other columns are ignored.
    """
    one, cross = F.lit(1).cast("bigint").alias("n"), F.array().cast("array<int>")
    if max_words > 1:
        cross = crossing_features(F.col("text"), max_words, buckets)
    digests = F.transform(lines_of(F.col("text")), lambda line: F.unhex(F.md5(line)))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", digests.alias("lines"), cross.alias("features"))
    rows = saved(numbered, "importance_rows")
    lines = saved(line_features(docs, max_words, buckets), "importance_lines")
    wanted, counted = line_features(target, max_words, buckets).select("features", "n"), lines.select("features", "n")
    if max_words > 1:
        wanted, counted = wanted.union(target.select(cross, one)), counted.union(rows.select("features", one))
    per_bucket = gains(totals(counted, buckets), totals(wanted, buckets))
    places = rows.select("row", "doc_id", F.explode_outer("lines").alias("line"))
    parts = line_gains(places, saved(with_gain(lines, per_bucket), "importance_gains")).drop("line")
    if max_words > 1:
        parts = parts.unionByName(with_gain(rows.drop("lines"), per_bucket).withColumn("n_words", F.lit(0)))
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    sums = parts.groupBy("row", "doc_id").agg(count("n_words"), count("n_features"), count("gain"))
    mean = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(F.lit(0))
    return sums.select("doc_id", "n_words", "n_features", mean.cast("bigint").alias("weight"))


def resample(weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, without replacement.

    Adds score, the weight with Gumbel noise from a hash of ``seed`` and doc_id, and rank:
    1, 2, 3, … among the drawn, null for all others. Ties go to the smaller doc_id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighted.withColumn("score", F.col("weight") + noise)
    ready = saved(scored.withColumn("_long", F.col("n_words") >= min_words).withColumn("_down", -F.col("score")), "importance_scores")
    drawn = ready.where("_long").count() * percent // 100
    numbered = number_rows(ready, ["_long"], ["_down", "doc_id"], "_place", cell=F.col("_down"))
    rank = F.when(F.col("_long") & (F.col("_place") < drawn), F.col("_place") + 1).cast("bigint")
    return numbered.withColumn("rank", rank).drop("_long", "_down", "_place")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that the corpus resembles the benchmark texts."""
    weighted = importance_weights(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return resample(weighted).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
