"""Packed exchange: arrays travel between tasks as binary columns, one row per bucket.

A task that has millions of small records for other tasks sorts them by bucket and sends
one row for each bucket, with the records' fields as packed arrays.  Spark shuffles the
rows, so millions of records cost it little; the receiving side handles a bucket's arrays at once.  Buckets are dealt by hash and
their number follows the input, so a bucket stays at a few megabytes at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes whose records share one bucket.
BUCKET_BYTES = 16 << 20


def bucket_count(df: DataFrame, text: str, per_bucket: int = BUCKET_BYTES) -> int:
    """Buckets for the records that the texts give rise to: one for each 16 MB."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, -(-total // per_bucket))


def pack(bucket: np.ndarray, kind: int = 0, by: np.ndarray | None = None,
         **fields: np.ndarray | None) -> pa.RecordBatch:
    """One row for each bucket that occurs: bucket, kind and each field as bytes, null for
    a field that records of this kind don't have.  Records in the order of ``by`` compress
    better if that field repeats."""
    order = np.argsort(bucket, kind="stable") if by is None else np.lexsort((by, bucket))
    owner = bucket[order]
    cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else \
        np.empty(0, np.int64)
    edges = np.append(cuts, len(owner))
    columns = [pa.array(owner[cuts].astype(np.int32)),
               pa.array(np.full(len(cuts), kind, np.int32))]
    for values in fields.values():
        if values is None:
            columns.append(pa.nulls(len(cuts), pa.binary()))
            continue
        values = np.ascontiguousarray(values[order])
        width = values.nbytes // max(1, len(values))
        columns.append(pa.Array.from_buffers(
            pa.binary(), len(cuts),
            [None, pa.py_buffer((edges * width).astype(np.int32)), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, ["bucket", "kind", *fields])


def schema(*fields: str) -> str:
    return ", ".join(["bucket int", "kind int", *(f"{f} binary" for f in fields)])


def unpack(table: pa.Table, kind: int | None = None, **types: type) -> list[np.ndarray]:
    """The fields of all rows (of one kind), each joined into one array."""
    if kind is not None:
        table = table.filter(pa.compute.equal(table.column("kind"), kind))
    return [np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), dtype)
            for name, dtype in types.items()]


def deal(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit key."""
    return ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)


def firsts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Marks the places where a new value begins in sorted arrays."""
    n = len(sorted_keys[0])
    new = np.zeros(n, bool)
    if n:
        new[0] = True
        for k in sorted_keys:
            new[1:] |= k[1:] != k[:-1]
    return new


def pack_documents(docs: DataFrame, buckets: int) -> DataFrame:
    """All columns of ``docs``, compressed, one row for each bucket and batch.  The bucket
    is that of the column ``row``, a 64-bit identity."""

    def gather(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = pa.ipc.IpcWriteOptions(compression="zstd")
        for part in parts:
            bucket = deal(part.column("row").to_numpy().view(np.uint64), buckets)
            order = np.argsort(bucket, kind="stable")
            part, bucket = part.take(pa.array(order)), bucket[order]
            cuts = np.flatnonzero(firsts(bucket))
            blobs = []
            for a, b in zip(cuts, np.append(cuts[1:], len(bucket)), strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=packing) as out:
                    out.write_batch(part.slice(a, b - a))
                blobs.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts]), pa.array(blobs, pa.binary())], ["bucket", "documents"])

    return docs.mapInArrow(gather, "bucket int, documents binary")


def unpack_documents(table: pa.Table) -> Iterator[pa.Table]:
    """The documents of a bucket, batch by batch."""
    for blob in table.column("documents"):
        yield pa.ipc.open_stream(blob.as_buffer()).read_all()
