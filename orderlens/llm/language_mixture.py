"""Languages of a text and their shares, by expectation maximisation over its words.

Each language is a distribution of byte trigrams, learned from labelled texts. A word has a
likelihood under each language; a text mixes languages in unknown shares, which the
iterations estimate. A further language is accepted only if it raises the likelihood by
more than a penalty that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table
from orderlens.llm.words import Words, split_words

UNKNOWN = "und"
BUCKETS = 1 << 15
STEPS = 12
#: Log-likelihood that a further language must add, besides half the log of the word count.
PENALTY = 3.0
#: No word speaks against a language by more than this.
WORST = -12.0
SPACE = 32
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])


@dataclass
class LanguageModel:
    """Language names in ascending order and log probabilities, a row per trigram bucket."""

    names: list[str]
    log_chance: np.ndarray


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of all words, and the place of each word's first one.

    A word has as many trigrams as bytes, since it is read with a space on either side.
    """
    sizes = words.end - words.start
    first = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) + np.repeat(words.start - first, sizes)
    padded = np.append(np.insert(LOWER[words.data[inside]], first, SPACE), SPACE).astype(np.uint32)
    codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    codes = codes[padded[1:-1] != SPACE]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - 15), first


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Occurrences n of each trigram bucket per language, over rows of (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch["lang"].dictionary_encode()
            names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            for low, words in split_words(batch["text"], is_space=NOT_LETTER):
                if not len(words.start):
                    continue
                buckets, _ = trigrams(words)
                per_word = np.repeat(code[low : low + len(words.first) - 1], np.diff(words.first))
                own = np.repeat(per_word, words.end - words.start)
                for i in np.unique(own).tolist():
                    found = np.bincount(buckets[own == i], minlength=BUCKETS)
                    counts[names[i]] = counts.get(names[i], 0) + found
        for name, row in counts.items():
            at = np.flatnonzero(row)
            yield pa.record_batch([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(row[at])], ["lang", "bucket", "n"])

    parts = docs.select("lang", "text").mapInArrow(run, "lang string, bucket int, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame) -> LanguageModel:
    """A model from all rows of ``docs`` that have a lang and a text.

    The driver receives one number per language and bucket, whatever the size of ``docs``.
    """
    counts = count_trigrams(docs.where("lang is not null and text is not null")).toArrow()
    coded = counts["lang"].combine_chunks().dictionary_encode()
    names = sorted(coded.dictionary.to_pylist())
    place = np.array([names.index(n) for n in coded.dictionary.to_pylist()], np.int64)
    table = np.full((BUCKETS, len(names)), 0.5)
    if names:
        table[counts["bucket"].to_numpy(), place[coded.indices.to_numpy()]] += counts["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def word_chances(model: LanguageModel, words: Words) -> np.ndarray:
    """Likelihood of each word per language, relative to the language that suits it best."""
    buckets, first = trigrams(words)
    logs = np.add.reduceat(model.log_chance[buckets], first)
    return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), WORST)).astype(np.float64)


def shares(chances: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text and the log-likelihood they reach.

    ``first`` holds the place of each text's first word; no text may be empty.
    """
    sizes = np.diff(np.append(first, len(chances)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = chances * np.repeat(share, sizes, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first) / sizes[:, None]
    total = (chances * np.repeat(share, sizes, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), first)


def mixtures(chances: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares per text of the set of languages with the best penalised likelihood.

    Sets grow by the language with the next largest share. Where even the likelihood of all
    languages together can't pay for a second one, the sets between need no look.
    """
    n_texts, n_langs = len(first), chances.shape[1]
    sizes = np.diff(np.append(first, len(chances)))
    price = PENALTY + 0.5 * np.log(sizes)
    full, reached = shares(chances, first, np.ones((n_texts, n_langs)))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    best = (rank == 0).astype(float)
    value = np.add.reduceat(np.log((chances * np.repeat(best, sizes, axis=0)).sum(axis=1)), first)
    open_ = np.flatnonzero(value < reached - price)
    if len(open_):
        words = np.repeat(np.isin(np.arange(n_texts), open_), sizes)
        own, starts = chances[words], np.cumsum(sizes[open_]) - sizes[open_]
        for size in range(2, n_langs + 1):
            share, likelihood = shares(own, starts, (rank[open_] < size).astype(float))
            gain = likelihood - (size - 1) * price[open_]
            better = gain > value[open_]
            best[open_[better]], value[open_[better]] = share[better], gain[better]
    return best


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and languages (lang and share, largest first) of every text.

    ``score`` is the share of the main language. A text that is null or has no letter, and
    any text if the model knows no language, is ``und`` with score 0. Equal shares go to the
    name that comes first. Repeated rows come back each time; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = np.zeros((len(batch), max(1, len(model.names))))
            for low, words in split_words(batch["text"], is_space=NOT_LETTER):
                filled = np.flatnonzero(np.diff(words.first))
                if len(filled) and model.names:
                    share[low + filled] = mixtures(word_chances(model, words), words.first[filled])
            share[~batch["readable"].to_numpy(zero_copy_only=False)] = 0
            order = np.argsort(-share, axis=1, kind="stable")
            mixed = [[{"lang": model.names[k], "share": s[k]} for k in o if s[k] > 0] for s, o in zip(share.tolist(), order.tolist())]
            main = [m[0] if m else {"lang": UNKNOWN, "share": 0.0} for m in mixed]
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            columns = [batch["doc_id"], pa.array([m["lang"] for m in main], pa.string()), pa.array([min(1.0, m["share"]) for m in main], pa.float64())]
            yield pa.record_batch([*columns, pa.array(mixed, kind)], ["doc_id", "lang_pred", "score", "languages"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    return docs.select("doc_id", "text", readable.alias("readable")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. A quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
