"""A mixture in which each source has its share of all words.

A source's share follows its weight, but no document is read more than a few times, so small
sources stop at a multiple of their size and the others take over the rest.  Each source reads
all of its documents a whole number of times; what its target then lacks is filled with single
documents.  Which ones is a subset-sum problem, and only lengths matter for it: the documents
are counted by exact length, every length first gives the same share of its documents, and a
bounded knapsack closes the gap that remains.  A seeded hash then picks that many documents
of each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.ranking import rank_by
from larder.llm.textkit import slices, words


class Shares(NamedTuple):
    """``weights`` go to the sources in code-point order, from the first again after the last;
    no document is read more than ``most`` times; ``seed`` chooses among equal lengths."""

    weights: tuple[int, ...] = (5, 2, 1)
    most: int = 3
    seed: int = 1


#: Words that the knapsack closes at most; more are first taken by the longest documents.
REACH = 1 << 17

#: Documents of one length and source that are ranked together.
RANKED = 1 << 17


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source"
                   ) -> DataFrame:
    """(key, source, size): the words of every text, none in a null one."""
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text"))

    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = [np.diff(words(s.data, s.offsets).bounds) for s in slices(part.column(2))]
            size = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(size, pa.int64())],
                                             ["key", "source", "size"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(measure, f"key {kinds['key']}, source {kinds['source']}, size long")


def source_targets(sources: DataFrame, shares: Shares = Shares()) -> DataFrame:
    """Adds ``target`` to the rows (source, source_size): the words that the mixture takes.

    All targets together are the words of all sources.  Sources that would be read more than
    ``most`` times stop there, and what they leave goes to the others by weight, until none
    is above.  Each round looks at sums only."""
    weights = F.array(*[F.lit(w) for w in shares.weights])
    ranked = rank_by(sources, "source", "position", descending=False).withColumn(
        "weight", F.get(weights, (F.col("position") - 1) % len(shares.weights))) \
        .withColumn("limit", shares.most * F.col("source_size")).checkpoint()
    rate, stopped = 0.0, -1
    while True:
        full = F.col("limit") <= F.lit(rate) * F.col("weight")
        now = ranked.agg(F.count_if(full), F.sum("source_size"), F.sum(F.when(full, F.col("limit"))),
                         F.sum(F.when(~full, F.col("weight")))).first()
        if now[0] == stopped or not now[3]:
            break
        stopped, rate = now[0], (now[1] - (now[2] or 0)) / now[3]
    target = F.least(F.col("limit").cast("double"), F.lit(rate) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def close_gap(length: np.ndarray, count: np.ndarray, gap: int) -> np.ndarray:
    """How many documents of each length bring the sum of lengths nearest to ``gap``.

    A knapsack over all sums up to twice the gap; a length with many documents is dealt with
    in lots of 1, 2, 4, ..  For each sum the lot that first reached it is kept, which is
    enough to go back."""
    take = np.zeros(len(length), np.int64)
    if gap <= 0:
        return take
    if gap > REACH:  # every document is longer than the gap
        nearest = np.flatnonzero((count > 0) & (length > 0))
        if len(nearest) and length[nearest].min() < 2 * gap:
            take[nearest[np.argmin(length[nearest])]] = 1
        return take
    top = 2 * gap
    reached, by = np.zeros(top + 1, bool), np.zeros(top + 1, np.int32)
    reached[0] = True
    lots: list[tuple[int, int]] = []
    for i in np.flatnonzero((count > 0) & (length > 0) & (length <= top)):
        left, lot = min(int(count[i]), top // int(length[i])), 1
        while left and not reached[gap]:
            lot = min(lot, left)
            step = lot * int(length[i])
            new = reached[:-step] & ~reached[step:]
            by[step:][new] = len(lots)
            reached[step:] |= new
            lots.append((int(i), lot))
            left -= lot
            lot *= 2
        if reached[gap]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        i, lot = lots[by[at]]
        take[i] += lot
        at -= lot * int(length[i])
    return take


def fill(length: np.ndarray, count: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length make up ``budget`` words, which is less than all.

    Every length gives its share first, so that the choice is as mixed as the source.  If the
    rest can't be met that way, a budget within reach is filled without such shares."""
    total = int((length * count).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(length), np.int64)
    take = np.minimum(count, np.floor(count * (budget / total)).astype(np.int64))
    gap = budget - int((length * take).sum())
    for i in np.argsort(-length, kind="stable"):
        if gap <= REACH:
            break
        if length[i]:
            more = min(int(count[i] - take[i]), gap // int(length[i]))
            take[i] += more
            gap -= more * int(length[i])
    take += close_gap(length, count - take, gap)
    missed = abs(budget - int((length * take).sum()))
    if missed and budget <= REACH:
        other = close_gap(length, count, budget)
        if abs(budget - int((length * other).sum())) < missed:
            return other
    return take


def _plan(rows: pa.Table) -> pa.Table:
    """Whole readings of a source, and the documents of each length that are read once more."""
    length, count = (rows.column(c).to_numpy() for c in ("size", "docs"))
    size, target = rows.column("source_size")[0].as_py(), rows.column("target")[0].as_py()
    whole = int(target // size) if size else 0
    more = fill(length, count, round(target) - whole * size)
    return rows.select(["id", "size", "source_size", "target"]) \
        .append_column("whole", pa.array(np.full(len(length), whole, np.int64))) \
        .append_column("more", pa.array(more, pa.int64()))


def document_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    shares: Shares = Shares()) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every row: how many times the
    mixture reads it.

    One task fills the budget of a source from its counts by length; a source of n words has
    no more than sqrt(2 n) different lengths.  Documents are ranked in groups of bounded size.
    A null source is one source, the last.  Null and empty texts have size 0 and take nothing;
    without any words all targets are 0.  Of rows with one key and size, any may be chosen.
    Equal input gives equal results.  An empty table gives an empty one; other columns are
    ignored.
    """
    # In a struct a null source is a value like any other, also in joins.
    sizes = document_sizes(docs, key, text, source).select(
        "key", F.struct("source").alias("id"), "size",
        F.xxhash64(F.lit(shares.seed), "key").alias("chance")).checkpoint()
    lengths = sizes.groupBy("id", "size").agg(F.count("*").alias("docs")).checkpoint()
    sources = lengths.groupBy("id").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(sources.select("id.source", "source_size"), shares) \
        .select(F.struct("source").alias("id"), "source_size", "target")
    kind = sizes.schema["id"].dataType.simpleString()
    plan = lengths.join(targets, "id").groupBy("id").applyInArrow(
        _plan, f"id {kind}, size long, source_size long, target double, whole long, more long")

    # Documents of one length are dealt over parts; parts are taken whole, but for one.
    rows = lengths.agg(F.sum("docs")).first()[0] or 0
    parts = -(-rows // RANKED) or 1
    sizes = sizes.withColumn("part", F.pmod("chance", F.lit(parts)).cast("int"))
    group = ["id", "size", "part"]
    before = Window.partitionBy("id", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wanted = sizes.groupBy(*group).agg(F.count("*").alias("docs")) \
        .withColumn("before", F.coalesce(F.sum("docs").over(before), F.lit(0))) \
        .join(plan, ["id", "size"]).withColumn("more", F.col("more") - F.col("before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("chance", "key"))
    return sizes.withColumn("place", place).join(wanted.drop("docs", "before"), group).select(
        F.col("key").alias(key), F.col("id.source").alias("source"), "size", "source_size", "target",
        (F.col("whole") + (F.col("place") <= F.col("more")).cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    shares: Shares = Shares()) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is read.  Rows that share
    a key follow the one of them that is read most."""
    copies = document_copies(docs, key, text, source, shares).where("copies > 0") \
        .groupBy(F.col(key).alias("key")).agg(F.max("copies").cast("int").alias("copies"))
    names = [f"c{i}" for i in range(len(docs.columns))]
    own = F.col(names[docs.columns.index(key)])
    return docs.toDF(*names).join(copies, own.eqNullSafe(F.col("key"))).select(
        *names, F.explode(F.sequence(F.lit(1), "copies"))).select(*names).toDF(*docs.columns)


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes from each of the ``documents``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    return document_copies(docs).select("doc_id", "size", "source_size", "target",
                                        (F.col("size") * F.col("copies")).alias("taken"))
