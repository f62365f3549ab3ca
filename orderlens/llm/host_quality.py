"""Quality rules per document and per host, in DataFrame functions only.

Fixed rules judge each text. Limits on symbols and duplicate lines hold everywhere, and the
share of failures of a host, shrunk towards that of all hosts, decides how strict they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: From this shrunk share of failing documents on, a host is judged by the strictest limits.
MAX_HOST_FAILURES = 0.5
#: The strictest limits, and those for a host without failures. Between them they fall evenly.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
CLEAN_HOST_SYMBOLS_PER_WORD = 0.3
CLEAN_HOST_DUPLICATE_LINES = 0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column, triples: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    ``triples`` holds a hash for each window. Windows are sorted by hash, those with an
    equal neighbour are put back in text order, and each adds the words up to the next.
    """
    placed = F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, j: (x["h"] == F.get(ordered, j - 1)["h"]) | (x["h"] == F.get(ordered, j + 1)["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        spans = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x)

    one = lambda value, body: F.get(F.transform(F.array(value), body), F.lit(0))  # names a value, so it is computed once
    return F.when(F.size(F.array_distinct(triples)) == F.size(triples), F.lit(0).cast("long")).otherwise(
        one(placed, lambda ordered: one(repeats(ordered), covered))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add MEASURES and base_failed. A null text has no words and fails."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    split = docs.withColumn("_words", F.array_remove(F.split(text, "[ \t-\r]+"), "")).withColumn("_lines", lines)
    words = F.col("_words")
    triples = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    windows = F.when(F.size(words) < 3, F.array().cast("array<long>")).otherwise(F.slice(triples, 1, F.greatest(F.size(words) - 2, F.lit(0))))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    out = (
        split.withColumn("_windows", windows)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", symbols.cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(words, F.col("_windows")))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_words", "_lines", "_windows")


def host_of(source: Column) -> Column:
    """Lower-case host of a URL, or the source itself where it isn't one."""
    host = F.regexp_extract(source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.when(host == "", source).otherwise(host))


def breaks_limits(failure_rate: Column) -> Column:
    """Whether a document has too many symbols or duplicate lines for a host of this rate."""
    strictness = F.least(F.lit(1.0), failure_rate / MAX_HOST_FAILURES)
    symbols = CLEAN_HOST_SYMBOLS_PER_WORD - (CLEAN_HOST_SYMBOLS_PER_WORD - MAX_SYMBOLS_PER_WORD) * strictness
    lines = CLEAN_HOST_DUPLICATE_LINES - (CLEAN_HOST_DUPLICATE_LINES - MAX_DUPLICATE_LINES) * strictness
    return (F.col("n_symbols") > symbols * F.col("n_words")) | (F.col("n_dup_lines") > lines * F.col("n_lines"))


def judge_hosts(measured: DataFrame) -> DataFrame:
    """Failing documents per host, with the share shrunk by an empirical beta prior.

    Those that break the limits of a host without failures count as well.

    The prior has the mean and variance of the hosts' shares (method of moments), so a host
    with few documents stays near the mean. Documents without a source belong to no host.
    """
    failed = F.col("base_failed") | breaks_limits(F.lit(0.0))
    hosts = (
        measured.where("_host is not null")
        .groupBy("_host")
        .agg(F.count("*").alias("host_docs"), F.sum(failed.cast("long")).alias("host_failed"))
    )
    share = F.col("host_failed") / F.col("host_docs")
    prior = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"))
    room = F.col("mean") * (1 - F.col("mean"))
    weight = F.when((F.col("spread") > 0) & (F.col("spread") < room), room / F.col("spread") - 1).otherwise(F.lit(1.0))
    prior = prior.select((F.col("mean") * weight).alias("alpha"), ((1 - F.col("mean")) * weight).alias("beta"))
    rate = (F.col("host_failed") + F.col("alpha")) / (F.col("host_docs") + F.col("alpha") + F.col("beta"))
    return hosts.join(F.broadcast(prior)).select("_host", rate.alias("host_failure_rate"))


def apply_verdicts(measured: DataFrame) -> DataFrame:
    """Add host_failure_rate and kept to saved, measured documents.

    Documents of no host are judged like those of a host without failures.
    """
    measured = measured.withColumn("_host", host_of(F.col("source")))
    # Saved, so that Spark sees how small it is and leaves the documents in place.
    rates = saved(judge_hosts(measured), "host_rates")
    joined = measured.join(rates, "_host", "left").drop("_host")
    doubtful = breaks_limits(F.coalesce("host_failure_rate", F.lit(0.0)))
    return joined.withColumn("kept", ~F.col("base_failed") & ~doubtful)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    Columns of ``docs`` named like a measure keep their values. Repeated rows are judged,
    and kept, each time.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = apply_verdicts(saved(measure(docs.select(own, "text", "source")).drop("text"), "quality_documents"))
    return judged.where("kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    judged = apply_verdicts(saved(measure(docs).drop("text"), "quality_measures"))
    return judged.select("doc_id", *MEASURES, "base_failed", "host_failure_rate", "kept")
