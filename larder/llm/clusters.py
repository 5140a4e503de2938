"""From packed candidate keys to components of exactly similar texts.

Likely links give clusters, and only the texts of clusters travel for the exact check.  A
cluster is checked in blocks of bounded size.  Blocks share the cluster's first text, which
ties together what is similar to it.  The texts that it doesn't reach then meet others of their
cluster under the bands of a second, longer signature.  A chain of loosely similar texts can
make one cluster of a large part of the corpus; what travels for it follows its number of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components, settle
from larder.llm.exchange import deal, firsts, pack, schema, unpack
from larder.llm.similarity import Plan, chunk_keys, grouped_links, signatures
from larder.llm.textkit import SLICE_BYTES, follow, mix

#: Texts of a cluster that one task compares at once.
BLOCK_TEXTS = 1000

#: The bands under which texts of a large cluster meet: a pair of similarity 0.8 shares none of
#: them about three times in a million.
BANDS = Plan(chunks=24, width=4, wrong=0)

#: Turns a column of texts into distinct set elements and the range of each text.
Shingler = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


def _links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(left.astype(np.int64)), "b": pa.array(right.astype(np.int64))})


def _portions(texts: pa.ChunkedArray, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole groups with about a slice's bytes of text each."""
    size = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy())
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
    first = 0
    while first < len(group):
        fits = ends[(ends > first) & (size[ends - 1] <= size[first] + SLICE_BYTES)]
        last = int(fits[-1]) if len(fits) else int(ends[ends > first][0])
        yield first, last
        first = last


def likely_clusters(keys: DataFrame, link: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
                    ) -> DataFrame:
    """(node, component) of items that ``link`` connects in a bucket of packed ``keys``."""

    def compare(table: pa.Table) -> pa.Table:
        return _links(*settle(*link(table)))

    return connected_components(keys.groupBy("bucket").applyInArrow(compare, "a long, b long"))


def band_groups(texts: DataFrame, shingle: Shingler, tasks: int) -> DataFrame:
    """(node, cluster, asks, n, n_asking): the groups of texts, given as (node, text, cluster,
    asks), that share a band within their cluster, each under a cluster number of its own.
    Texts that share several bands are one group.  Groups in which no text asks are left out."""

    def spread(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for a, b in _portions(part.column("text"), np.arange(part.num_rows)):
                rows = part.slice(a, b - a)
                found, bounds = shingle(rows.column("text"))
                filled = np.flatnonzero(np.diff(bounds))
                cluster = mix(rows.column("cluster").to_numpy().view(np.uint64))[filled, None]
                keys = follow(chunk_keys(signatures(found, bounds, BANDS.symbols)[filled], BANDS),
                              cluster).ravel()
                node, asks = (np.repeat(rows.column(c).to_numpy(zero_copy_only=False)[filled],
                                        BANDS.chunks) for c in ("node", "asks"))
                yield pack(deal(keys, tasks), key=keys, item=node, asks=asks)

    def share(table: pa.Table) -> pa.Table:
        key, item, asks = unpack(table, key=np.uint64, item=np.int64, asks=np.bool_)
        order = np.lexsort((item, key))
        order = order[firsts(key[order], item[order])]
        key, item, asks = key[order], item[order], asks[order]
        new = firsts(key)
        group = np.cumsum(new) - 1
        # The number of a group follows from its texts alone, whichever band they share.
        members = np.add.reduceat(mix(mix(item.view(np.uint64)) + np.uint64(1)), np.flatnonzero(new))
        n, asking = np.bincount(group), np.bincount(group[asks], minlength=int(group[-1]) + 1)
        kept = ((n > 1) & (asking > 0))[group]
        return pa.table({"node": item[kept], "cluster": members[group[kept]].view(np.int64), "asks": asks[kept],
                         "n": n[group[kept]], "n_asking": asking[group[kept]]})

    return texts.select("node", "text", "cluster", "asks") \
        .mapInArrow(spread, schema("key", "item", "asks")).groupBy("bucket") \
        .applyInArrow(share, "node long, cluster long, asks boolean, n long, n_asking long").distinct()


def meetings(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, text, cluster, block, asks): the ``texts`` (node, text) of ``groups``, as given by
    ``band_groups``, so that each asking text meets all others of its group.

    A group of bounded size stays whole.  In a larger one, asking texts form parts and the
    others blocks.  Part p meets block b in number p * blocks + b, and part q in a negative
    number.  So two blocks' texts at most meet at once, as far as the hash deals them evenly."""
    blocks, parts = (F.ceil(F.col(c) / BLOCK_TEXTS) for c in ("n", "n_asking"))
    part, own = F.pmod(F.xxhash64("node", F.lit(1)), parts), F.pmod(F.xxhash64("node"), blocks)
    every = F.sequence(F.lit(0).cast("long"), parts - 1)
    with_blocks = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: part * blocks + b)
    with_parts = F.transform(every, lambda q: -1 - F.least(part, q) * parts - F.greatest(part, q))
    inside = F.transform(every, lambda p: p * blocks + own)
    places = groups.select(
        "node", "cluster", (F.col("asks") & (blocks > 1)).alias("asks"),
        F.explode(F.when(blocks == 1, F.array(F.lit(0).cast("long")))
                  .when(F.col("asks"), F.concat(with_blocks, with_parts)).otherwise(inside)).alias("block"))
    return texts.select("node", "text").join(places, "node") \
        .select("node", "text", "cluster", "block", "asks")


def exact_components(texts: DataFrame, clusters: DataFrame, shingle: Shingler, percent: int,
                     tasks: int) -> DataFrame:
    """(node, component) of texts, given as (node, text), whose sets are similar enough and
    that lie in one of the likely ``clusters`` (node, component).  Blocks of clusters are dealt
    to ``tasks`` groups, which follow the size of the input."""
    size = clusters.groupBy("component").agg(F.count("*").alias("n"))
    placed = clusters.join(size, "component").select(
        "node", F.col("component").alias("cluster"),
        F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")) \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = texts.join(placed, "node").checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("cluster", "block", "node")])
        group = np.cumsum(firsts(table.column("cluster").to_numpy(), table.column("block").to_numpy()))
        found = [_links(np.empty(0), np.empty(0))]
        for a, b in _portions(table.column("text"), group):
            part = table.slice(a, b - a)
            found.append(_links(*grouped_links(
                *shingle(part.column("text")), part.column("node").to_numpy(), group[a:b], percent,
                part.column("asks").to_numpy())))
        return pa.concat_tables(found)

    def linked(rows: DataFrame) -> DataFrame:
        task = F.pmod(F.xxhash64("cluster", "block"), F.lit(tasks)).alias("task")
        # A stated number of partitions: these small rows take long, so none are merged.
        return rows.select("*", task).repartition(tasks, "task").groupBy("task").applyInArrow(compare, "a long, b long")

    first = F.when(F.col("node") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)) \
        .otherwise(F.array("own"))
    inside = texts.select("node", "text", "cluster", F.explode(first).alias("block"),
                          F.lit(False).alias("asks"))
    found = connected_components(linked(inside))

    large = placed.where("blocks > 1").select("node", "cluster")
    if large.isEmpty():
        return found
    member = large.join(found, "node", "left") \
        .select("node", "cluster", F.coalesce("component", "node").alias("component")).checkpoint()
    main = member.groupBy("cluster", "component").count().groupBy("cluster") \
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    asks = member.join(main, "cluster").select("node", (F.col("component") != F.col("main")).alias("asks"))
    texts = texts.where("blocks > 1")
    groups = band_groups(texts.join(asks, "node"), shingle, tasks).checkpoint()
    # Links never leave a cluster, so the components of small clusters are final.
    joined = connected_components(
        linked(meetings(texts, groups)).union(member.select("node", "component")))
    return found.join(member, "node", "left_anti").union(joined)
