"""Toxicity of documents by logistic regression on hashed word n-grams and skip-grams.

The regression is trained with FTRL-proximal: every weight has its own learning rate, and
an L1 penalty keeps at zero what doesn't help.  The few weights that remain are small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.compression_quality import fold, labelled_keys, texts_of
from larder.llm.exchange import firsts
from larder.llm.textkit import LOWER, follow, owner, slices, span_hashes, words

#: Labelled texts that training uses at most; chosen by a hash of their key.
TRAINING_TEXTS = 12_000

#: Weights, as a power of two.
WIDTH = 20

#: Letters in lower case; ASCII signs and digits separate words.
LETTERS = LOWER.copy()
LETTERS[:97] = 32
LETTERS[65:91] = np.arange(97, 123)
LETTERS[123:128] = 32


class Rates(NamedTuple):
    """alpha and beta set the learning rates, l1 and l2 the penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    passes: int = 3


class Weights(NamedTuple):
    """The weights that aren't zero, by place, and the constant."""

    place: np.ndarray
    value: np.ndarray
    constant: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: words, pairs of neighbours, and pairs with one
    word between them."""
    w = words(LETTERS[data], offsets)
    h = span_hashes(LETTERS[data], w.start, w.end)
    doc = owner(w.bounds)
    found, whose = [h], [doc]
    for gap in (1, 2):
        both = np.flatnonzero(doc[:-gap] == doc[gap:])
        found.append(follow(h[both], h[both + gap], gap))
        whose.append(doc[both])
    place = np.concatenate(found) >> np.uint64(64 - WIDTH)
    keys = np.sort((np.concatenate(whose).astype(np.uint64) << np.uint64(WIDTH)) | place)
    keys = keys[firsts(keys)]
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(WIDTH))
    return (keys & np.uint64((1 << WIDTH) - 1)).astype(np.int64), bounds


def fit(rows: list[np.ndarray], label: np.ndarray, rates: Rates = Rates()) -> Weights:
    """FTRL-proximal over the rows, in the given order."""
    z, n = np.zeros((1 << WIDTH) + 1), np.zeros((1 << WIDTH) + 1)
    rows = [np.append(r, 1 << WIDTH) for r in rows]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        step = (rates.beta + np.sqrt(n[at])) / rates.alpha + rates.l2
        return np.where(np.abs(pull) > rates.l1, (np.sign(pull) * rates.l1 - pull) / step, 0.0)

    for _ in range(rates.passes):
        for at, y in zip(rows, label.tolist(), strict=True):
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            before = n[at]
            n[at] = before + g * g
            z[at] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / rates.alpha * w
    w = weights(slice(None))
    place = np.flatnonzero(w[:-1])
    return Weights(place, w[place], float(w[-1]))


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
          ) -> Weights:
    """Weights from rows with a label of 0 or 1; others are ignored.  At most 12,000 texts
    are used.  Without any, all scores are one half."""
    chosen = labelled.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(key).alias("order"), F.coalesce(text, F.lit("")).alias("text"),
        F.col(label).cast("int").alias("label")).orderBy("order").limit(TRAINING_TEXTS)

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("text", "ascending")])
        rows = []
        for s in slices(table.column("text")):
            found, bounds = features(s.data, s.offsets)
            rows += [found[a:b].astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        w = fit(rows, table.column("label").to_numpy())
        return pa.table({"place": [w.place], "value": [w.value], "constant": [w.constant]})

    found = chosen.groupBy(F.lit("all")).applyInArrow(
        learn, "place array<long>, value array<double>, constant double").first()
    if not found:
        return Weights(np.empty(0, np.int64), np.empty(0), 0.0)
    return Weights(np.array(found.place, np.int64), np.array(found.value, float), found.constant)


def score(docs: DataFrame, weights: Weights, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row, from the whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << WIDTH)
        dense[shared.value.place] = shared.value.value
        for part in parts:
            for s in slices(part.column(1)):
                found, bounds = features(s.data, s.offsets)
                total = np.concatenate(([0.0], np.cumsum(dense[found])))
                x = np.diff(total[bounds]) + shared.value.constant
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(s.first, len(x)),
                     pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rate, f"key {kind}, score double") \
        .withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus; a fifth of the keys is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    chosen = labelled_keys(docs, labels, "toxic").orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS)
    weights = train(texts_of(docs, chosen))
    return score(docs, weights).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
