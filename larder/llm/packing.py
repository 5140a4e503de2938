"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all other pieces stay whole.  Pieces are placed
longest first.  Each goes to the open sequence for which the squared counts of open
sequences per residual gap become smallest, so no gap size piles up that later pieces
can't fill; a gap that it fills exactly is taken at once, and a new sequence is begun only
where no gap is wide enough.

Placement needs lengths alone.  Pieces are dealt by hash into shards that each have the
same mix of lengths, so a shard packs as tightly as the whole and its size is bounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.textkit import owner, slices
from larder.llm.tokens import encoder, vocabulary_folder

LENGTH = 2048
END = 0

#: Pieces that one task packs.
SHARD_PIECES = 100_000


def cut_documents(docs: DataFrame, folder: str, length: int = LENGTH, vocabulary: str = "byte_bpe_50k",
                  key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32 and, if asked for, ids): every document's ids
    and an end mark, cut into pieces of which only the first may be shorter."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(folder, vocabulary)
        for part in parts:
            for s in slices(part.column(1)):
                found, bounds = bpe.encode(s.data, s.offsets)
                n = len(bounds) - 1
                ids = np.full(len(found) + n, END, np.uint32)
                ids[np.arange(len(found)) + owner(bounds)] = found
                bounds = bounds + np.arange(n + 1)
                total = np.diff(bounds)
                pieces = -(-total // length)
                doc = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = total[doc] - (pieces[doc] - 1 - piece) * length
                start = np.maximum(end - length, 0)
                low, high = (bounds[doc] + start).tolist(), (bounds[doc] + end).tolist()
                columns = [part.column(0).slice(s.first, n).take(pa.array(doc)),
                           pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start),
                           pa.array([zlib.crc32(ids[a:b]) for a, b in zip(low, high, strict=True)],
                                    pa.int64())]
                names = ["key", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        np.append(low, len(ids)).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        bpe.forget()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids).withColumnRenamed("key", key)


def place(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    sequence = np.empty(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    gaps = np.zeros(room + 1)
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    used = 0
    for i in order.tolist():
        size = int(lengths[i])
        if waiting[size]:
            gap = size
        else:
            wide = np.flatnonzero(gaps[size:]) + size
            gap = int(wide[np.argmin(gaps[wide - size] - gaps[wide])]) if len(wide) else room
        if gap == room:
            own, used = used, used + 1
        else:
            own = waiting[gap].pop()
            gaps[gap] -= 1
        sequence[i], offset[i] = own, room - gap
        if gap > size:
            waiting[gap - size].append(own)
            gaps[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with the sequence_id and the offset of each; sequences have no gaps but at
    their ends.  An empty table stays empty."""
    pieces = pieces.checkpoint()
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    names = pieces.columns
    shard = F.pmod(F.xxhash64(names[0], "piece"), F.lit(shards)).cast("int")

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = place(table.column("length").to_numpy(), length)
        first = table.column("shard")[0].as_py() << 40
        return table.select(names).append_column("sequence_id", pa.array(sequence + first)) \
            .append_column("offset", pa.array(offset))

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("shard", shard).groupBy("shard").applyInArrow(
        pack, f"{out}, sequence_id long, offset long")


def training_sequences(docs: DataFrame, folder: str | None = None, length: int = LENGTH) -> DataFrame:
    """(sequence_id, ids): the packed token sequences themselves."""
    placed = pack_pieces(cut_documents(docs, vocabulary_folder(folder), length, with_ids=True), length)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def packed_documents(docs: DataFrame, folder: str | None = None, length: int = LENGTH,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document lies.  Null and empty texts are an end mark
    alone; rows that repeat a key are packed one by one; a null key stays null."""
    return pack_pieces(cut_documents(docs, vocabulary_folder(folder), length, key=key, text=text),
                       length)


def corpus_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
