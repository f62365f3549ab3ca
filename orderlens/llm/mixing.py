"""Interleaving sources to target weights with Pfair deadlines.

Each source's documents form blocks. With weight w, block k of a source is released at slot
floor(k / w) and due by slot ceil((k + 1) / w). Taking the released block with the earliest
deadline meets every deadline, so after any number of slots each source is less than one
block away from its share. The slots are cut into periods that tasks schedule on their own;
which blocks fall into a period is settled beforehand, so that no deadline is missed.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.numbering import number_rows
from orderlens.llm.storage import numbered_rows, read_table, saved

BLOCK_ROWS = 16
#: Blocks that one task schedules.
PERIOD_BLOCKS = 100_000
#: Weights are whole multiples of one part in so many.
PRECISION = 1 << 40
#: Sources count by this power of their size when no target weights are given, which
#: raises the share of small ones.
SIZE_POWER = 0.7


def weight_shares(weights: dict[str | None, float]) -> dict[str | None, int]:
    """The weights as whole numbers that add up to about PRECISION."""
    if any(w <= 0 for w in weights.values()):
        raise ValueError("target weights must be above zero")
    total = sum(weights.values())
    return {s: max(1, round(PRECISION * (w / total))) for s, w in weights.items()}


def edf_period(
    shares: dict, whole: int | None = None, start: int = 0, spans: dict | None = None
) -> list[tuple[str | None, int, int, int, int]]:
    """(source, block, slot, release, deadline) from slot ``start`` on, earliest deadline first.

    A source's weight is its share of ``whole``, and ``spans`` has its first block and the one
    after its last. By default these are all blocks until the schedule repeats.
    """
    whole, spans = whole or sum(shares.values()), spans or {s: (0, n) for s, n in shares.items()}
    names, out, slot = sorted(shares, key=lambda s: (s is None, s)), [], start
    waiting = [(spans[s][0] * whole // shares[s], i, spans[s][0]) for i, s in enumerate(names)]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * whole // shares[names[i]]), i, block, release))
        deadline, i, block, release = heapq.heappop(ready)
        out.append((names[i], block, slot, release, deadline))
        if block + 1 < spans[names[i]][1]:
            heapq.heappush(waiting, ((block + 1) * whole // shares[names[i]], i, block + 1))
        slot += 1
    return out


def periods(shares: list[int], blocks: list[int], size: int = PERIOD_BLOCKS) -> Iterator[tuple[int, dict[int, tuple[int, int]]]]:
    """The first slot of each period and the span of blocks that each source has in it.

    A period takes all blocks due by its end. Of those that may also come later, it takes the
    ones with the earliest deadlines as long as a slot is free after their release.
    """
    whole, start, done = sum(shares), 0, [0] * len(shares)
    while live := [i for i, n in enumerate(blocks) if done[i] < n]:
        length = max(1, size * whole // sum(shares[i] for i in live))
        end = start + length
        upto = {i: max(done[i], min(blocks[i], end * shares[i] // whole)) for i in live}
        releases = [(done[i] * whole - start * shares[i] + whole * np.arange(upto[i] - done[i])) // shares[i] for i in live]
        order = np.arange(sum(map(len, releases)))
        slots = order + np.maximum.accumulate(np.maximum(np.sort(np.concatenate(releases)), 0) - order)
        gaps = np.flatnonzero(np.diff(slots) > 1)
        first, last = (slots[np.r_[0, gaps + 1]].tolist(), slots[np.r_[gaps, -1]].tolist()) if len(slots) else ([], [])
        taken: dict[int, int] = {}  # slot: a later one that may be free

        def free(slot: int) -> int:
            passed = []
            while True:
                run = bisect_right(first, slot) - 1
                if slot in taken:
                    passed.append(slot)
                    slot = taken[slot]
                elif run >= 0 and slot <= last[run]:
                    slot = last[run] + 1
                else:
                    taken.update(dict.fromkeys(passed, slot))
                    return slot

        early = [i for i in live if upto[i] < blocks[i] and upto[i] * whole // shares[i] < end]
        for i in sorted(early, key=lambda i: -(-(upto[i] + 1) * whole // shares[i])):
            slot = free(max(0, upto[i] * whole // shares[i] - start))
            if slot < length:
                taken[slot] = slot + 1
                upto[i] += 1
        if spans := {i: (done[i], n) for i, n in upto.items() if n > done[i]}:
            yield start, spans
        for i, n in upto.items():
            done[i] = n
        start = end


def block_slots(spark: SparkSession, shares: list[int], blocks: list[int]) -> DataFrame:
    """_id (place in ``shares``), _block, mix_slot and mix_due of every block."""
    whole = sum(shares)
    rows = [(start, i, shares[i], *span) for start, spans in periods(shares, blocks) for i, span in spans.items()]

    def schedule(period: pd.DataFrame) -> pd.DataFrame:
        parts = [tuple(map(int, row)) for row in period.itertuples(index=False)]
        placed = edf_period({i: n for _, i, n, _, _ in parts}, whole, parts[0][0], {i: (a, b) for _, i, _, a, b in parts})
        return pd.DataFrame([(i, block, slot, due) for i, block, slot, _, due in placed], columns=["_id", "_block", "mix_slot", "mix_due"])

    spans = spark.createDataFrame(rows, "start long, id long, share long, first long, last long")
    return spans.groupBy("start").applyInPandas(schedule, "_id long, _block long, mix_slot long, mix_due long")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add mix_block, mix_slot, mix_due and mix_row to saved ``docs``.

    Ordering by mix_slot and mix_row gives the mixture. No row is dropped: when a source
    runs out, its later slots stay empty and the others go on at their own pace. Documents
    without a source are a source of their own, and so need a weight under None. Sources
    are few enough to list; their documents are not.
    """
    counts = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    weights = weights or {s: n**SIZE_POWER for s, n in counts.items()}
    if missing := counts.keys() - weights.keys():
        raise ValueError(f"no target weight for {sorted(map(str, missing))}")
    if not counts:
        return docs.withColumns({c: F.lit(0).cast("long") for c in ("mix_block", "mix_slot", "mix_due", "mix_row")})
    names = sorted(counts, key=lambda s: (s is None, s))
    shares = weight_shares({s: weights[s] for s in names})
    slots = block_slots(docs.sparkSession, list(shares.values()), [-(-counts[s] // block_rows) for s in names])
    ids = docs.sparkSession.createDataFrame([(s, i) for i, s in enumerate(names)], "_source string, _number_of long")
    numbered = number_rows(docs, ["source"], ["doc_id"], "_number").withColumn("mix_block", F.floor(F.col("_number") / block_rows))
    placed = numbered.join(F.broadcast(ids), F.col("source").eqNullSafe(F.col("_source")))  # one row per source
    return placed.join(slots, (F.col("_number_of") == F.col("_id")) & (F.col("mix_block") == F.col("_block"))).select(
        *[F.col(f"`{c}`") for c in docs.columns], "mix_block", "mix_slot", "mix_due", (F.col("_number") % block_rows).alias("mix_row")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that raises the share of small sources."""
    return mix_sources(saved(read_table(spark, data_dir, "documents").select("doc_id", "source"), "mix_sources"))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The rows and columns of ``docs`` in the order of the mixture, repeated rows included.

    The mixture is made from ids and sources alone; texts move only to their final place.
    """
    rows = numbered_rows(docs)
    places = saved(rows.select("doc_id", "doc.source", "_file", "_row"), "mix_sources")
    mixed = saved(mix_sources(places, weights).select("_file", "_row", "mix_slot", "mix_row"), "mix_places")
    return rows.join(mixed, ["_file", "_row"]).orderBy("mix_slot", "mix_row").select("doc.*")
