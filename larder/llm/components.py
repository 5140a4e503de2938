"""Connected components of a link table, as a distributed union-find.

Every task joins the links that it holds to trees of depth one, so it passes on at most one
link per node.  Then all links of a node meet, and nodes that hang under a node with a parent
of its own move up to that parent.  The rounds end as soon as every node has one parent that
has none.  Nothing is gathered: a node that has millions of links has one from each task once
they meet, and a hot parent only occurs in a join, whose partitions can be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task joins at once.
PORTION = 1 << 20


def settle(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node that it reaches) for all nodes of the links but these smallest."""
    nodes, code = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = code[:len(a)], code[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        if not apart.any():
            break
        x, y = x[apart], y[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root = up
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[below], nodes[root[below]]


def _settled(links: DataFrame) -> DataFrame:
    """The links (a, b) with those of each task joined to trees of depth one."""

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def trees() -> pa.RecordBatch:
            a, b = (np.concatenate([p.column(i).to_numpy() for p in held]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(v) for v in settle(a, b)], ["a", "b"])

        for part in parts:
            held.append(part)
            n += part.num_rows
            if n >= PORTION:
                yield trees()
                held, n = [], 0
        if n:
            yield trees()

    return links.mapInArrow(join, "a long, b long")


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): each node that has a link to another, with the smallest node
    that it can reach.  Nulls and links of a node to itself are ignored; an empty table
    gives an empty one.  Rounds are cut with ``checkpoint()``."""
    links = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")) \
        .where("a != b")
    while True:
        links = _settled(_settled(links).repartition("a")).checkpoint()
        nodes = links.select(F.col("a").alias("node"), "b") \
            .union(links.select("b", F.lit(None).cast("long"))).groupBy("node") \
            .agg(F.min("b").alias("parent"), F.max("b").alias("other"),
                 F.max(F.col("b").isNull()).alias("above")).checkpoint()
        if nodes.where("parent != other OR (above AND parent IS NOT NULL)").isEmpty():
            return nodes.select("node", F.coalesce("parent", "node").alias("component"))
        up = nodes.where("above AND parent IS NOT NULL").select(F.col("node").alias("b"), "parent")
        links = links.join(up, "b", "left").select("a", F.coalesce("parent", "b").alias("b"))
