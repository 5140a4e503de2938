"""BPE encoding that reuses chunks which documents share.

A rolling hash over the last 16 bytes decides where a chunk ends, so a passage falls into
the same chunks wherever it stands.  A worker encodes a chunk once and keeps its ids.
Where two chunks join, the tokenizer may have split the text differently: the ids on both
sides are dropped back to the nearest places at which no token can cross, and what lies
between is encoded anew.  From there on, both sides agree with the whole document's ids.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm.textkit import ragged, slices, span_hashes
from larder.llm.tokens import BpeEncoder, encoder, vocabulary_folder

#: Bytes that decide about a cut, and the mean length of a chunk as a power of two.
LOOK_BACK, CHUNK_BITS = 16, 10

#: Token ids that a worker keeps before it starts anew (64 MB).
KEPT_IDS = 16 << 20


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all chunks: of documents, and of characters that follow a cut."""
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > LOOK_BACK:
        at = np.arange(LOOK_BACK, len(data))
        h = span_hashes(data, at - LOOK_BACK, at)
        begins[at] = ((h >> np.uint64(64 - CHUNK_BITS)) == 0) & ((data[at] & 0xC0) != 0x80)
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins[:-1])


class ChunkCoder:
    """A worker's store of encoded chunks."""

    def __init__(self, bpe: BpeEncoder):
        self.bpe = bpe
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids = np.empty(0, np.uint32)
        #: Start, length, ids of the first piece and ids of the last piece of each chunk.
        self._facts = np.empty((0, 4), np.int64)

    def _chunks(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The facts of all chunks; those not met yet are encoded."""
        codes, keys = pd.factorize(span_hashes(data, start, end))
        if len(self._ids) > KEPT_IDS:
            self._forget()
        known = np.array([self._known.get(k, -1) for k in keys.tolist()])
        if (new := np.flatnonzero(known < 0)).size:
            sample = np.empty(len(keys), np.int64)
            sample[codes] = np.arange(len(codes))
            at, size = start[sample[new]], (end - start)[sample[new]]
            text, offsets = data[ragged(at, size)], np.concatenate(([0], np.cumsum(size)))
            ids, bounds = self.bpe.encode(text, offsets)
            pieces, per = self.bpe.pieces(text, offsets)
            ends = np.searchsorted(np.cumsum(self.bpe.sizes[ids]), np.append(pieces[1:], len(text))) + 1
            length = np.diff(ends, prepend=0)
            facts = np.stack([bounds[:-1] + len(self._ids), np.diff(bounds), length[per[:-1]],
                              length[per[1:] - 1]], axis=1)
            known[new] = np.arange(len(self._facts), len(self._facts) + len(new))
            self._known.update(zip(keys[new].tolist(), known[new].tolist(), strict=True))
            self._facts = np.concatenate([self._facts, facts])
            self._ids = np.concatenate([self._ids, ids])
        return self._facts[known[codes]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents, and for each document the range of its ids."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = chunk_starts(data, offsets)
        end = np.append(start[1:], len(data))
        at, length, first, last = self._chunks(data, start, end).T
        piece, _ = self.bpe.pieces(data, offsets)
        torn = piece[np.searchsorted(piece, start, "right") - 1] != start
        torn_end = np.append(torn[1:], False)
        # A chunk keeps the ids of its whole pieces.
        skip = np.where(torn, first, 0)
        keep = np.maximum(length - skip - np.where(torn_end, last, 0), 0)
        # Pieces that a chunk's border tears apart are encoded as they stand in the text.
        broken = np.unique(np.searchsorted(piece, start[torn], "right") - 1)
        low, high = piece[broken], np.append(piece[1:], len(data))[broken]
        text = data[ragged(low, high - low)]
        mended, bounds = self.bpe.encode(text, np.concatenate(([0], np.cumsum(high - low))))
        pool = np.concatenate([self._ids, mended])
        # In the order of the text; a chunk's kept ids begin after a piece torn at its start.
        place = np.concatenate([start, low])
        late = np.concatenate([np.zeros(len(start), np.int8), np.ones(len(low), np.int8)])
        order = np.lexsort((late, place))
        begin = np.concatenate([at + skip, len(self._ids) + bounds[:-1]])[order]
        size = np.concatenate([keep, np.diff(bounds)])[order]
        ids = pool[ragged(begin, size)]
        spelled = np.concatenate(([0], np.cumsum(self.bpe.sizes[ids])))
        return ids, np.searchsorted(spelled, offsets)


@functools.cache
def coder(folder: str, vocabulary: str) -> ChunkCoder:
    """The worker's store for one vocabulary."""
    return ChunkCoder(encoder(folder, vocabulary))


@functools.cache
def decimals(n: int) -> list[bytes]:
    return [b"%d" % i for i in range(n)]


def encode_documents(docs: DataFrame, folder: str | None = None, vocabulary: str = "byte_bpe_50k",
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for every row; null and empty texts have no ids."""
    folder = vocabulary_folder(folder)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for s in slices(part.column(1)):
                ids, bounds = coder(folder, vocabulary).encode(s.data, s.offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(s.first, len(bounds) - 1),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))],
                    ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"key {kind}, ids array<int>") \
        .withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, folder: str | None = None, vocabulary: str = "byte_bpe_50k",
                     key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, text) of encoded rows; null ids give an empty text."""
    folder = vocabulary_folder(folder)

    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bpe = encoder(folder, vocabulary)
            texts = [bpe.decode(np.array(x or [], np.int64)).tobytes().decode("utf-8", "replace")
                     for x in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())],
                                             ["key", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(decode, f"key {kind}, text string") \
        .withColumnRenamed("key", key)


def token_digests(docs: DataFrame, folder: str | None = None, vocabulary: str = "byte_bpe_50k",
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row the number of its ids and the SHA-256 of the ids, in decimal and joined
    by commas, and of the text that they decode to."""
    folder = vocabulary_folder(folder)

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for s in slices(part.column(1)):
                store = coder(folder, vocabulary)
                ids, bounds = store.encode(s.data, s.offsets)
                spell = decimals(len(store.bpe.sizes)).__getitem__
                listed, decoded = ids.tolist(), store.bpe.decode(ids)
                ends = np.concatenate(([0], np.cumsum(store.bpe.sizes[ids])))[bounds].tolist()
                ranges = bounds.tolist()
                numbers = [hashlib.sha256(b",".join(map(spell, listed[a:b]))).hexdigest()
                           for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
                texts = [hashlib.sha256(decoded[a:b]).hexdigest()
                         for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(s.first, len(texts)), pa.array(np.diff(bounds)),
                     pa.array(numbers), pa.array(texts)],
                    ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("key", key)


def corpus_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document of the corpus, encoded and decoded again."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
