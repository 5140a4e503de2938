"""Near-duplicate documents, by MinHash signatures and a multi-index search.

Signatures of 50 symbols are cut into 10 chunks of 5.  Documents meet under every chunk in
which at most one symbol differs.  By the pigeonhole principle, that finds all pairs whose
signatures differ in up to 19 places; a pair of Jaccard similarity 0.8, which differs in
10 on average, is missed about four times in
a million.  Links are confirmed on the full
sets of shingles, and documents that links connect form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.clusters import exact_components, likely_clusters
from larder.llm.exchange import bucket_count, deal, firsts, pack, schema, unpack
from larder.llm.similarity import (Plan, chunk_keys, distinct, first_shared_kind, keys_of_kind,
                                   likely_links, signatures, symbols_of)
from larder.llm.textkit import LOWER, buffer_of, follow, mix, owner, slices, span_hashes, words

PLAN = Plan(chunks=10, width=5, wrong=1)

#: Symbols in which likely near-duplicates may differ.
MOST_DIFFERENT = 24

#: Symbols in which a document may differ from the one that stands for it under a key.  Two
#: documents that stand for others may then differ in twice as many more than these others.
NEARLY_EQUAL = 2


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, A-Z in lower case; of a text with
    fewer words its whole sequence."""
    data = LOWER[data]
    w = words(data, offsets)
    h = span_hashes(data, w.start, w.end)
    doc, n = owner(w.bounds), np.diff(w.bounds)
    length = np.minimum(n, size)
    out, whose = [], []
    for k in range(1, size + 1):
        # Texts of exactly k words, or all longer ones once k is the full size.
        if k > len(h):
            break
        last = np.arange(k - 1, len(h))
        chosen = last[(length[doc[k - 1:]] == k) & (doc[:len(doc) - k + 1] == doc[k - 1:])]
        if len(chosen):
            mixed = h[chosen - k + 1]
            for j in range(k - 2, -1, -1):
                mixed = follow(mixed, h[chosen - j])
            out.append(mixed)
            whose.append(doc[chosen])
    if not out:
        return np.empty(0, np.uint64), np.zeros(len(n) + 1, np.int64)
    return distinct(np.concatenate(whose), np.concatenate(out), len(n))


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """(node, n_shingles, two hashes of the set, signature) for every row."""

    def sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for s in slices(part.column(1)):
                found, bounds = shingles(s.data, s.offsets, size)
                total = [np.concatenate(([0], np.cumsum(x)))[bounds].astype(np.uint64)
                         for x in (found, mix(found))]
                values = signatures(found, bounds, PLAN.symbols)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(s.first, len(bounds) - 1), pa.array(np.diff(bounds)),
                     *(pa.array(np.diff(x).view(np.int64)) for x in total),
                     pa.array([v.tobytes() for v in values], pa.binary())],
                    ["node", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(
        sketch, "node long, n_shingles long, set_a long, set_b long, signature binary")


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.count_nonzero(a != b, axis=1)


def _once(left: np.ndarray, right: np.ndarray, symbols: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The links to pass on.  Two documents that share an earlier key as well and differ in no
    more than MOST_DIFFERENT symbols are connected there."""
    a, b = symbols[left], symbols[right]
    return (first_shared_kind(a, b, PLAN) == kind[left]) | (_differ(a, b) > MOST_DIFFERENT)


def _keys(sets: DataFrame, buckets: int) -> DataFrame:
    """Packed records of every set for each of its keys: the document, the key's kind and the
    signature.  Documents that nearly equal another one of their task under a key aren't sent
    there; a link to that one (kind 1) takes their place."""

    def spread(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 4000):
                rows = part.slice(at, 4000)
                values = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint32)
                values = values.reshape(-1, PLAN.symbols)
                keys = chunk_keys(values, PLAN)
                item = np.repeat(rows.column(0).to_numpy(), keys.shape[1])
                symbols = np.repeat(symbols_of(values), keys.shape[1], axis=0)
                kind = np.tile(np.arange(keys.shape[1], dtype=np.uint8), len(keys))
                keys = keys.ravel()
                order = np.argsort(keys, kind="stable")
                new = firsts(keys[order])
                first = np.empty_like(order)
                first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                copy = np.flatnonzero(first != np.arange(len(first)))
                copy = copy[_differ(symbols[copy], symbols[first[copy]]) <= NEARLY_EQUAL]
                sent = np.ones(len(keys), bool)
                sent[copy] = False
                yield pack(deal(keys[sent], buckets), item=item[sent], key=kind[sent],
                           signature=symbols[sent], other=None)
                copy = copy[_once(copy, first[copy], symbols, kind)]
                yield pack(deal(keys[copy], buckets), 1, item=item[copy], key=None, signature=None,
                           other=item[first[copy]])

    return sets.select("node", "signature").mapInArrow(
        spread, schema("item", "key", "signature", "other"))


def _likely(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Links between the documents of a bucket that share a key and have similar signatures."""
    item, kind, symbols = unpack(table, 0, item=np.int64, key=np.uint8, signature=np.uint8)
    symbols = symbols.reshape(-1, PLAN.symbols)
    most = MOST_DIFFERENT + 2 * NEARLY_EQUAL
    left, right = likely_links(keys_of_kind(symbols, kind, PLAN), symbols,
                               lambda a, b: _differ(a, b) <= most)
    links = _once(left, right, symbols, kind)
    copy, other = unpack(table, 1, item=np.int64, other=np.int64)
    return np.concatenate([item[left[links]], copy]), np.concatenate([item[right[links]], other])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if 100 * intersection >= percent * union of their sets of
    ``size``-word shingles; component_id is the smallest key that links lead to, and the
    document that has this key is kept.  Documents without words are linked with nothing
    and kept.  Rows that share a key are one document.  A row with a null key has a null
    component and is kept."""
    docs = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    buckets = bucket_count(docs, "text")
    sketch = _sketch(docs, size).checkpoint()
    # Equal sets are one: the document with the smallest key stands for all of them.
    known = sketch.where("n_shingles > 0 AND node IS NOT NULL")
    sets = known.groupBy("set_a", "set_b").agg(
        F.min("node").alias("node"), F.min_by("signature", "node").alias("signature"))
    likely = likely_clusters(_keys(sets, buckets), _likely)

    def cut(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return shingles(*buffer_of(texts), size)

    linked = exact_components(docs, likely, cut, percent, buckets)
    copies = known.select("set_a", "set_b", "node").join(
        sets.select("set_a", "set_b", F.col("node").alias("first")), ["set_a", "set_b"])
    component = copies.join(linked.withColumnRenamed("node", "first"), "first", "left") \
        .select("node", F.coalesce("component", "first").alias("component_id"))
    component = component.groupBy("node").agg(F.min("component_id").alias("component_id"))
    return sketch.select("node", "n_shingles").join(component, "node", "left").select(
        F.col("node").alias(key), "n_shingles",
        F.coalesce("component_id", "node").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("node"), F.lit(True)).alias("kept"))


def distinct_documents(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, of which one document of each component stays."""
    gone = near_duplicates(docs, size, percent, key, text).where("NOT kept") \
        .select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the whole corpus, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=2)
