"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so tokens get theirs first: in toxic documents, a token counts
as toxic if its word or its first letters occur in toxic documents far more often than
chance allows. A two-state field learns from these tokens. Its forward-backward marginals
give the offending spans of a text, and together the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table
from orderlens.llm.words import mix, split_words

#: Labelled documents to learn from, at most, of either label.
TRAIN_TOXIC = 1000
TRAIN_CLEAN = 1500
THRESHOLD = 0.7
#: Prefix lengths in bytes that are features beside the whole word.
PREFIXES = (4, 5, 6)
#: Log-likelihood ratio from which a feature marks toxic tokens.
MIN_EVIDENCE = 25.0
TRAIN_WINDOW = 200
STEPS = 40
NOT_IN_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class ToxicityModel:
    """Sorted feature hashes with weights, the chain's parameters and the document scale."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    scale: np.ndarray


def token_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes (a row per kind), first token of each text, and tokens' byte offsets."""
    rows, first, starts, ends, seen = [], [np.zeros(1, np.int64)], [], [], 0
    for _, words in split_words(column, lower=True, is_space=NOT_IN_WORD):
        kinds = [words.hashes(), *(mix(words.hashes(length=k) + np.uint64(k)) for k in PREFIXES)]
        rows.append(np.stack(kinds))
        first.append(words.first[1:] + seen)
        seen += len(words.start)
        starts.append(words.start)
        ends.append(words.end)
    if not rows:
        return np.zeros((1 + len(PREFIXES), 0), np.uint64), first[0], first[0][:0], first[0][:0]
    return np.concatenate(rows, axis=1), np.concatenate(first), np.concatenate(starts), np.concatenate(ends)


def place_in(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash in the sorted ``features``, or their number if it isn't there."""
    if not len(features):
        return np.zeros(hashes.shape, np.int64)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    return np.where(features[at] == hashes, at, len(features))


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic state from the left (own score included) and from the right.

    ``scores`` are log odds of single tokens, ``first`` bounds the sequences and ``moves``
    holds the log potentials of moving clean-toxic, toxic-clean and toxic-toxic. All
    sequences advance together, the longest ones first.
    """
    into, out_of, stay = np.exp(moves)
    left, right = np.zeros_like(scores), np.zeros_like(scores)
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    for t, n in enumerate(active.tolist()):
        at = start[:n] + t
        if t:
            x = np.exp(np.clip(left[at - 1], -30, 30))
            left[at] = np.log((into + stay * x) / (1 + out_of * x))
        left[at] += scores[at]
    for t in range(len(active) - 2, -1, -1):
        at = start[: active[t + 1]] + t
        x = np.exp(np.clip(scores[at + 1] + right[at + 1], -30, 30))
        right[at] = np.log((out_of + stay * x) / (1 + into * x))
    return left, right


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def toxic_features(hashes: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features of one kind that occur in toxic documents far beyond chance."""
    _, once = np.unique(mix(hashes + mix(doc.astype(np.uint64))), return_index=True)
    features, at = np.unique(hashes[once], return_inverse=True)
    hit = toxic[doc[once]]
    a, n = np.bincount(at, hit, len(features)), np.bincount(at, minlength=len(features))
    rate = toxic.mean()
    share = np.clip(a / n, 1e-12, 1 - 1e-12)
    evidence = 2 * (a * np.log(share / rate) + (n - a) * np.log((1 - share) / (1 - rate)))
    return features[(evidence >= MIN_EVIDENCE) & (a > 0.8 * n)]


def first_copies(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts that share no sampled word pair minimum with an earlier text.

    Copies of one toxic document would make all of its words look toxic.
    """
    seen, keep = set(), []
    for i, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        own = hashes[low:high]
        pairs = mix(own[:-2] + np.uint64(3) * own[1:-1] + np.uint64(5) * own[2:]) if high - low > 2 else own
        marks = {(k, int((pairs * np.uint64(2 * k + 1)).min())) for k in range(1, 5)} if len(pairs) else set()
        if marks and not marks & seen:
            keep.append(i)
        seen |= marks
    return np.array(keep, np.int64)


def fit(texts: list[str | None], labels: list[int], toxic_share: float) -> ToxicityModel:
    """Learn from a bounded list of labelled texts.

    ``toxic_share`` is the share of toxic ones among all documents, which the list may not
    have. Without toxic and clean texts, every document gets this share as its score.
    """
    toxic = np.array(labels, float)
    hashes, first, _, _ = token_features(pa.array(texts, pa.string()))
    prior = np.log(toxic_share / (1 - toxic_share))
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    unique = first_copies(hashes[0], first)
    own = np.isin(doc, unique)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0, np.zeros(3), np.array([0.0, prior]))
    if not 0 < toxic[unique].sum() < len(unique):
        return nothing
    rank = np.cumsum(np.isin(np.arange(len(texts)), unique)) - 1
    marks = [toxic_features(kind[own], rank[doc[own]], toxic[unique]) for kind in hashes]
    tagged = np.zeros(hashes.shape[1], bool)
    for kind, found in zip(hashes, marks):
        tagged |= np.isin(kind, found)
    tagged &= toxic[doc] == 1
    if not tagged.any():
        return nothing
    features, counts = np.unique(hashes, return_counts=True)
    features = features[(counts >= 5) | np.isin(features, np.concatenate(marks))]
    at = place_in(features, hashes)
    cuts = np.unique(np.concatenate([first, *[np.arange(low, high, TRAIN_WINDOW) for low, high in zip(first[:-1], first[1:])]]))
    linked = np.ones(len(doc), bool)
    linked[cuts[1:-1]] = False
    linked = np.flatnonzero(linked[1:])
    weights, bias, moves = np.zeros(len(features) + 1), -3.0, np.array([-3.0, 0.0, -2.0])
    squares = [np.full(len(weights), 1e-6), 1e-6, np.full(3, 1e-6)]
    truth = tagged.astype(float)
    pairs = np.array([(~tagged[linked] & tagged[linked + 1]).sum(), (tagged[linked] & ~tagged[linked + 1]).sum(), (tagged[linked] & tagged[linked + 1]).sum()])
    for _ in range(STEPS):
        scores = bias + weights[at].sum(axis=0)
        left, right = forward_backward(scores, cuts, moves)
        off = truth - sigmoid(left + right)
        x, y = left[linked], scores[linked + 1] + right[linked + 1]
        joint = np.stack([moves[0] + y, moves[1] + x, moves[2] + x + y])
        top = np.maximum(joint.max(axis=0), 0)
        expected = (np.exp(joint - top) / (np.exp(-top) + np.exp(joint - top).sum(axis=0))).sum(axis=1)
        slopes = [sum(np.bincount(row, off, len(weights)) for row in at) - 0.1 * weights, off.sum(), pairs - expected - 0.1 * moves]
        slopes[0][-1] = 0
        for i, slope in enumerate(slopes):
            squares[i] = squares[i] + slope**2
        weights += slopes[0] / np.sqrt(squares[0])
        bias += slopes[1] / np.sqrt(squares[1])
        moves = moves + slopes[2] / np.sqrt(squares[2])
    kept = np.abs(weights[:-1]) > 0.05
    model = ToxicityModel(features[kept], weights[:-1][kept], bias, moves, np.array([1.0, 0.0]))
    evidence = document_evidence(*marginals(model, hashes, first)[1:])
    shift = prior - np.log(toxic.mean() / (1 - toxic.mean()))
    model.scale = fit_scale(evidence, toxic) + np.array([0.0, shift])
    return model


def marginals(model: ToxicityModel, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each token to be toxic; the same again with ``first``, for whole texts."""
    weights = np.append(model.weights, 0.0)
    scores = np.full(hashes.shape[1], model.bias)
    for kind in hashes:
        scores += weights[place_in(model.features, kind)]
    left, right = forward_backward(scores, first, model.moves)
    chance = sigmoid(left + right)
    return chance, chance, first


def document_evidence(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log of the expected number of clearly toxic tokens in each text."""
    total = np.concatenate([[0.0], np.cumsum(np.where(chance > 0.1, chance, 0.0))])
    return np.log(np.maximum(total[first[1:]] - total[first[:-1]], 0) + 0.01)


def fit_scale(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve from evidence to label, by Newton steps."""
    x, scale = np.stack([evidence, np.ones_like(evidence)], axis=1), np.zeros(2)
    for _ in range(25):
        p = sigmoid(x @ scale)
        slope = x.T @ (toxic - p) - 0.1 * scale
        scale = scale + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return scale


def train(docs: DataFrame, labels: DataFrame, toxic: int = TRAIN_TOXIC, clean: int = TRAIN_CLEAN) -> ToxicityModel:
    """Fit on at most ``toxic`` and ``clean`` labelled documents, chosen by a hash of doc_id.

    Only these reach the driver. Labels other than 0 and 1 are ignored.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = lambda label, n: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = F.broadcast(pick(1, toxic).union(pick(0, clean)))  # bounded by toxic + clean rows
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").collect()
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def tag(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), predicted and spans of every text.

    ``spans`` holds the first character of each toxic passage and the one after its end.
    Empty and null texts get the score of a text without toxic tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 4000):
                part = batch.slice(low, 4000)
                hashes, first, start, end = token_features(part["text"])
                chance = marginals(model, hashes, first)[0]
                score = sigmoid(document_evidence(chance, first) * model.scale[0] + model.scale[1])
                spans = [[] for _ in range(len(part))]
                hits = np.flatnonzero(chance > 0.5)
                for row in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
                    own = hits[(hits >= first[row]) & (hits < first[row + 1])]
                    runs = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
                    # Offsets count from the slice that the text was read in.
                    base = start[first[row]]
                    text = part["text"][row].as_py().encode()
                    lead = next(i for i, b in enumerate(text) if not NOT_IN_WORD[b])
                    place = lambda byte: len(text[: byte - base + lead].decode())
                    spans[row] = [{"start": place(start[r[0]]), "end": place(end[r[-1]])} for r in runs]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                predicted = pa.array((score >= THRESHOLD).astype(np.int32))
                yield pa.record_batch([part["doc_id"], pa.array(score), predicted, pa.array(spans, kind)], ["doc_id", "score", "predicted", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int, spans array<struct<start:int,end:int>>")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = tag(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
