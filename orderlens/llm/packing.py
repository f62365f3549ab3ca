"""Training batches of similar lengths under a token budget, with little padding.

The lengths of all sequences form one histogram. Dynamic programming finds the bucket
boundaries with the least padding over the whole corpus; each bucket is then cut into
batches that hold as many padded sequences as the budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.llm.numbering import number_rows
from orderlens.llm.storage import read_table, saved
from orderlens.llm.tokenizing import encoder, tokenizer_file

#: Rows of one file that are numbered in one task.
FILE_ROWS = 100_000
MAX_TOKENS = 8192
BUCKETS = 16
BATCH_TOKENS = 65_536


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with n_tokens, the length of each text with its end token, in place of text.

    A null text has only the end token.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer)
        for batch in batches:
            sizes = texts.lengths(batch["text"]) + 1
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(sizes))

    return docs.mapInArrow(count, StructType([*docs.drop("text").schema, StructField("n_tokens", LongType())]))


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets that pad the fewest tokens.

    ``lengths`` ascend. Exact: cost[j] is the least number of padded tokens up to the
    j-th length with one bucket more in each round.
    """
    size = np.array(lengths, np.int64)
    total = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
    n = len(size)
    cost, cuts = total[1:] * size, []
    for _ in range(min(buckets, n) - 1):
        earlier = np.concatenate([[0], cost])
        cut, least = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for j in range(n):
            options = earlier[: j + 1] + (total[j + 1] - total[: j + 1]) * size[j]
            cut[j] = options.argmin()
            least[j] = options[cut[j]]
        cost = least
        cuts.append(cut)
    upper, j = [], n - 1
    for cut in reversed(cuts):
        if j < 0:
            break
        upper.append(lengths[j])
        j = int(cut[j]) - 1
    return sorted(upper + ([lengths[j]] if j >= 0 else []))


def pack(sizes: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign sequences to batches. ``sizes`` has doc_id and n_tokens.

    With _file and _row (see ``with_places``) each bucket fills its batches in that order, so
    a mixture of sources lasts; without them, in a pseudo-random one. Others are ignored.

    A document of more than ``max_tokens`` becomes several sequences (piece 0, 1, …), so
    nothing is cut off. Documents of no or unknown length need no place and are left out.
    Returns doc_id, piece, n_tokens, bucket_tokens (padded length), batch (number within
    the bucket) and place (within the batch).
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold at least one sequence of max_tokens")
    pieces = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_tokens") / max_tokens).cast("int") - 1)).alias("piece")
    places = [c for c in ("_file", "_row") if c in sizes.columns]
    cut = sizes.where("n_tokens > 0").select("doc_id", "n_tokens", *places, pieces)
    length = F.least(F.lit(max_tokens), F.col("n_tokens") - F.col("piece") * max_tokens).cast("long")
    cut = saved(cut.select("doc_id", "piece", length.alias("n_tokens"), *places), "packing_sequences")
    histogram = cut.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most max_tokens rows
    upper = best_boundaries([r["n_tokens"] for r in histogram], [r["count"] for r in histogram], buckets) if histogram else [max_tokens]
    bucket = F.element_at(F.filter(F.array(*map(F.lit, upper)), lambda b: b >= F.col("n_tokens")), 1).cast("long")
    cell = F.struct("_file", F.floor(F.col("_row") / FILE_ROWS)) if places else None
    order = [*places, "doc_id", "piece"]
    numbered = number_rows(cut.withColumn("bucket_tokens", bucket), ["bucket_tokens"], order, "_number", cell=cell)
    capacity = F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))
    return numbered.withColumns({"batch": F.floor(F.col("_number") / capacity), "place": F.col("_number") % capacity}).drop("_number", *places)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack(token_lengths(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file()))
