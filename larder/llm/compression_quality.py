"""Text quality by compression: what good and bad text have in common with a document.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad.  A document is compressed in short blocks with each of them.  The difference
of the compressed sizes, relative to their sum, says which kind it resembles; a logistic
curve, fitted on labelled texts that the dictionaries haven't seen, turns it into a score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.textkit import slices

#: Labelled texts of each kind that training uses at most; chosen by a hash of their key.
TRAINING_TEXTS = 2000

BLOCK, DICTIONARY, LEVEL = 512, 1 << 16, 3


class Model(NamedTuple):
    """Dictionaries for good and bad text, and the curve 1 / (1 + exp(-(a + b * x)))."""

    good: bytes
    bad: bytes
    a: float
    b: float


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


@functools.lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    """The worker's compressors; without a dictionary, a plain one."""
    out = []
    for data in (good, bad):
        known = zstandard.ZstdCompressionDict(data) if data else None
        if known:
            known.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=False,
                                            write_content_size=False, write_dict_id=False))
    return out


def resemblance(text: bytes, good: bytes, bad: bytes) -> float:
    """From -1 to 1, the larger the more a text resembles good ones; 0 if it is empty."""
    by_good, by_bad = (sum(len(c.compress(x)) for x in blocks(text))
                       for c in _compressors(good, bad))
    return (by_bad - by_good) / max(1, by_bad + by_good)


def fit_curve(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one measure, by Newton's method with a little shrinkage."""
    spread = x.std() or 1.0
    design = np.stack([np.ones(len(x)), x / spread], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (label - p) - 1e-2 * w
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        w += np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1] / spread)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; the texts themselves where they are too few to train one."""
    samples = [b for t in texts for b in blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          real: float | None = None) -> Model:
    """A model from rows with a label of 1 (good) or 0 (bad); others are ignored.  ``real`` is
    the share of good ones among all texts, by default that in ``labelled``.

    At most 2000 texts of each label are used, two thirds for the dictionaries and the rest
    for the curve.  With only one label among them, every score is near that label; with
    none, every score is one half."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(key).alias("order"), F.coalesce(text, F.lit("")).alias("text"),
        F.col(label).cast("int").alias("label"))
    chosen = rows.where("label = 0").orderBy("order").limit(TRAINING_TEXTS).union(
        rows.where("label = 1").orderBy("order").limit(TRAINING_TEXTS))
    share = F.avg("label").alias("share")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("text", "ascending")])
        texts = [t.encode() for t in table.column("text").to_pylist()]
        labels = table.column("label").to_numpy()
        held = np.arange(len(texts)) % 3 == 2
        good, bad = (_dictionary([t for t, y, h in zip(texts, labels, held, strict=True)
                                  if y == kind and not h]) for kind in (1, 0))
        x = np.array([resemblance(t, good, bad) for t, h in zip(texts, held, strict=True) if h])
        a, b = fit_curve(x, labels[held]) if len(x) else (0.0, 0.0)
        return pa.table({"good": [good], "bad": [bad], "a": [a], "b": [b]})

    found = chosen.groupBy(F.lit("all")).applyInArrow(
        fit, "good binary, bad binary, a double, b double").first()
    if not found:
        return Model(b"", b"", 0.0, 0.0)
    # The curve was fitted on as many good as bad texts; shift it to their real shares.
    used = chosen.agg(share).first()[0]
    real = rows.agg(share).first()[0] if real is None else real
    shift = 0.0 if real in (0, 1) else np.log(real / (1 - real)) - np.log(used / (1 - used))
    return Model(bytes(found.good), bytes(found.bad), found.a + float(shift), found.b)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row, from the whole text; null counts as empty."""

    def rate(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for s in slices(part.column(1)):
                whole = s.data.tobytes()
                x = np.array([resemblance(whole[a:b], model.good, model.bad)
                              for a, b in zip(s.offsets[:-1], s.offsets[1:], strict=True)])
                found = 1 / (1 + np.exp(-np.clip(model.a + model.b * x, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(s.first, len(x)), pa.array(found)], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rate, f"key {kind}, score double") \
        .withColumnRenamed("key", key)


def fold(key: str, folds: int) -> Column:
    """A reproducible fold of each key, from 0."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_keys(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """(key, label) of the documents labelled 0 or 1, once each; of several labels the smallest."""
    known = labels.groupBy(key).agg(F.min(label).alias(label)).where(F.col(label).isin(0, 1))
    return known.join(docs.select(key), key, "left_semi")


def texts_of(docs: DataFrame, chosen: DataFrame, key: str = "doc_id") -> DataFrame:
    """Key, text and label of chosen documents.  Keys are chosen before any text is moved, and
    they are few (a training sample), so every task gets them all."""
    return docs.select(key, "text").join(F.broadcast(chosen), key)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document of the corpus; a third of the keys is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    known = labelled_keys(docs, labels, "quality").checkpoint()
    first = F.xxhash64("doc_id")
    chosen = known.where("quality = 0").orderBy(first).limit(TRAINING_TEXTS).union(
        known.where("quality = 1").orderBy(first).limit(TRAINING_TEXTS))
    model = train(texts_of(docs, chosen), real=known.agg(F.avg("quality")).first()[0])
    return score(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
