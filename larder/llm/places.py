"""Applying found places (words, lines) to the documents that hold them.

Places are packed by the 64-bit identity of their document's row.  Documents are packed
by the same identity, and both meet in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.exchange import deal, pack, pack_documents, schema, unpack, unpack_documents
from larder.llm.textkit import Slice, ragged, slices

#: Gets the rows of a slice (its columns under c0, c1, ..), the slice of their texts, and
#: for each row the range of its places in an array of places.
Write = Callable[[pa.Table, Slice, np.ndarray, np.ndarray], pa.Table]


def column(rows: pa.Table, name: str, s: Slice) -> np.ndarray:
    """A column's values for the documents of a slice."""
    return rows.column(name).slice(s.first, len(s.offsets) - 1).to_numpy()


def identity(key: str, text: str) -> Column:
    """A 64-bit identity of a row that also tells apart rows which share a key."""
    return F.xxhash64(F.col(key).cast("long"), F.col(text))


def pack_places(places: DataFrame, buckets: int) -> DataFrame:
    """Rows (row, place) packed by their document."""

    def gather(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            row = part.column(0).to_numpy().view(np.uint64)
            place = part.column(1).to_numpy().astype(np.int32)
            yield pack(deal(row, buckets), by=row, place=place, row=row)

    return places.select("row", "place").mapInArrow(gather, schema("place", "row"))


def with_places(docs: DataFrame, places: DataFrame, buckets: int, key: str, text: str,
                write: Write, out: str) -> DataFrame:
    """``write`` applied to all rows of ``docs`` and their ``places`` (packed fields place
    and row); columns of any name travel along."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    own, texts = (names[docs.columns.index(c)] for c in (key, text))
    rows = rows.withColumn("row", identity(own, texts))

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        place, owners = unpack(right, place=np.int32, row=np.uint64)
        order = np.lexsort((place, owners))
        place, owners = place[order], owners[order]
        done = []
        for part in unpack_documents(left):
            for s in slices(part.column(texts)):
                row = column(part, "row", s).view(np.uint64)
                low, high = np.searchsorted(owners, row), np.searchsorted(owners, row, "right")
                own = place[ragged(low, high - low)]
                done.append(write(part.slice(s.first, len(row)), s, own,
                                  np.concatenate(([0], np.cumsum(high - low)))))
        return pa.concat_tables(done)

    return pack_documents(rows, buckets).groupBy("bucket").cogroup(places.groupBy("bucket")) \
        .applyInArrow(apply, out)


def replace_texts(rows: pa.Table, columns: int, place: int, offsets: np.ndarray, data: np.ndarray
                  ) -> pa.Table:
    """The first ``columns`` columns, with new texts in one of them; nulls stay null."""
    old = rows.column(place).combine_chunks()
    new = pa.StringArray.from_buffers(len(old), pa.py_buffer(offsets.astype(np.int32)),
                                      pa.py_buffer(np.ascontiguousarray(data)))
    new = pa.compute.if_else(pa.compute.is_null(old), pa.scalar(None, pa.string()), new)
    return rows.select(range(columns)).set_column(place, f"c{place}", new)


def same_columns(docs: DataFrame) -> str:
    """The schema of ``docs`` under the names c0, c1, .."""
    return ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema))
