"""Removing passages that repeat across or within documents.

A window is ``size`` consecutive words of one document.  Every word covered by a window
that also starts earlier (in a document with a smaller key, or further up in the same one)
is removed, so the first copy of a passage stays whole.

Windows are found by doubling.  Half-size windows are compared first, and of those only
the ones that are smallest by hash within some full window: equal full windows hold an
equal one, and five in six others needn't travel.  Half-size windows that occur only once
rule out every full window around them.  What is left is extended to twice the length and
compared again, now exactly and by place.

A half-size window that many documents share meets once per task, not once per document:
a task settles repeats among its own documents and sends one representative.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.exchange import (bucket_count, deal, firsts, pack, pack_documents, schema, unpack,
                                 unpack_documents)
from larder.llm.places import column, identity, replace_texts, same_columns, with_places
from larder.llm.textkit import Slice, follow, owner, slices, span_hashes, words

WINDOW = 20

#: Rows that a task sends to others, and rows that only pass through.
OPEN, SETTLED = 0, 1

#: What travels for a full window: two hashes, its document's key, first word, and row.
WINDOW_FIELDS = [("bucket", pa.int32()), ("kind", pa.int32()),
                 *((f, pa.binary()) for f in ("a", "b", "key", "place", "row"))]

#: Stands for a null document key: after all others.
LAST = np.iinfo(np.int64).max


def sequence_hashes(h: np.ndarray, length: int, salt: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive values, by doubling; n - length + 1 places."""
    done, width, out = 0, 1, None
    part = h
    while done < length:
        if (length >> (width.bit_length() - 1)) & 1:
            tail = part[done:] if done else part
            n = len(h) - done - width + 1
            out = tail[:n] if out is None else follow(out[:n], tail[:n], salt)
            done += width
        if done < length:
            part = follow(part[:-width], part[width:], salt + 7)
            width *= 2
    return out


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:len(x) - (width - step)], x[width - step:]) if step < width else x


class Windows:
    """Windows of the documents of a slice: document, first word, and their hashes."""

    def __init__(self, s: Slice, size: int):
        self.words = words(s.data, s.offsets)
        self.size = size
        h = span_hashes(s.data, self.words.start, self.words.end)
        doc = owner(self.words.bounds)
        self.at = np.empty(0, np.int64)
        if len(h) >= size:
            self.half = sequence_hashes(h, size // 2, 1)
            self.width = size - size // 2 + 1
            least = sliding_least(self.half, self.width)
            whole = doc[:len(doc) - size + 1] == doc[size - 1:]
            self.at = np.flatnonzero(whole)
            self.seed = least[self.at]
            self.least = np.where(whole, least, 0)
            self.hash = h
        self.doc = doc[self.at]
        self.word_doc = doc

    def deciding(self) -> np.ndarray:
        """First words of the half-size windows that are smallest within a full window."""
        edge = np.zeros(self.width - 1, np.uint64)
        around = np.concatenate([edge, self.least, edge])
        return np.flatnonzero(~sliding_least(~around, self.width) == self.half)

    def full(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the chosen windows."""
        at = self.at[which]
        return tuple(sequence_hashes(self.hash, self.size, salt)[at] for salt in (3, 5))


def _identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key, text, and a row identity that also tells apart rows that share a key."""
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(LAST))).alias("key"),
                       F.col(text).alias("text"), identity(key, text).alias("row"))


def _seeds(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed (hash, row) of the half-size windows that decide about full windows."""

    def find(parts):
        for part in parts:
            for s in slices(part.column("text")):
                row = column(part, "row", s).view(np.uint64)
                w = Windows(s, size)
                if not len(w.at):
                    continue
                at = w.deciding()
                seed, own = w.half[at], row[w.word_doc[at]]
                order = np.lexsort((own, seed))
                seed, own = seed[order], own[order]
                new = firsts(seed)
                once = new & np.append(new[1:], True)
                yield pack(deal(seed[new], buckets), OPEN, own[new], hash=seed[new], row=own[new])
                if not once.all():
                    yield pack(deal(own[~once], buckets), SETTLED, own[~once], hash=seed[~once],
                               row=own[~once])

    return docs.select("text", "row").mapInArrow(find, schema("hash", "row"))


def _repeated_seeds(seeds: DataFrame, buckets: int) -> DataFrame:
    """For each row identity the hashes that occur more than once, packed by identity."""

    def compare(table: pa.Table) -> pa.Table:
        seed, row = unpack(table, OPEN, hash=np.uint64, row=np.uint64)
        order = np.argsort(seed)
        seed, row = seed[order], row[order]
        new = firsts(seed)
        many = ~(new & np.append(new[1:], True)) if len(new) else new
        known = unpack(table, SETTLED, hash=np.uint64, row=np.uint64)
        seed, row = np.concatenate([seed[many], known[0]]), np.concatenate([row[many], known[1]])
        return pa.Table.from_batches([pack(deal(row, buckets), by=row, hash=seed, row=row)])

    return seeds.groupBy("bucket").applyInArrow(compare, schema("hash", "row"))


def _candidates(docs: DataFrame, seeds: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed full windows around repeated half-size windows: two hashes, place, identity."""

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        hashes, rows = unpack(right, hash=np.uint64, row=np.uint64)
        wanted = np.unique(follow(hashes, rows))
        found = []
        for part in unpack_documents(left) if len(wanted) else ():
            for s in slices(part.column("text")):
                row = column(part, "row", s).view(np.uint64)
                key = column(part, "key", s)
                if not np.isin(row, rows).any():
                    continue
                w = Windows(s, size)
                if len(w.at):
                    which = np.flatnonzero(np.isin(follow(w.seed, row[w.doc]), wanted))
                    a, b = w.full(which)
                    doc = w.doc[which]
                    place = w.at[which] - w.words.bounds[doc]
                    found.append((a, b, key[doc], place, row[doc]))
        if not found:
            return pa.Table.from_batches([], pa.schema(WINDOW_FIELDS))
        a, b, key, place, row = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((place, key, b, a))
        a, b, key, place, row = (x[order] for x in (a, b, key, place, row))
        new = _earliest(a, b, key, place)
        place = place.astype(np.int32)
        late = ~new
        return pa.Table.from_batches([
            pack(deal(a[new], buckets), OPEN, row[new], a=a[new], b=b[new], key=key[new],
                 place=place[new], row=row[new]),
            pack(deal(row[late], buckets), SETTLED, row[late], a=None, b=None, key=None,
                 place=place[late], row=row[late])])

    return docs.groupBy("bucket").cogroup(seeds.groupBy("bucket")).applyInArrow(
        extend, schema("a", "b", "key", "place", "row"))


def _earliest(a: np.ndarray, b: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """In windows sorted by hashes and place: those that no equal window precedes.  Rows
    that repeat a document exactly hold its windows at the same place, which isn't earlier."""
    group = np.cumsum(firsts(a, b)) - 1
    head = np.flatnonzero(firsts(a, b))
    return (key == key[head[group]]) & (place == place[head[group]])


def _later_copies(candidates: DataFrame, buckets: int) -> DataFrame:
    """Packed (row, place) of every window that also starts earlier."""

    def compare(table: pa.Table) -> pa.Table:
        a, b, key, place, row = unpack(table, OPEN, a=np.uint64, b=np.uint64, key=np.int64,
                                       place=np.int32, row=np.uint64)
        order = np.lexsort((place, key, b, a))
        late = order[~_earliest(a[order], b[order], key[order], place[order])] if len(a) else order
        known = unpack(table, SETTLED, place=np.int32, row=np.uint64)
        row = np.concatenate([row[late], known[1]])
        place = np.concatenate([place[late], known[0]])
        return pa.Table.from_batches([pack(deal(row, buckets), by=row, place=place, row=row)])

    return candidates.groupBy("bucket").applyInArrow(compare, schema("place", "row"))


def _covered(place: np.ndarray, ranges: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Marks the words of the slice that a later copy covers."""
    start = place + np.repeat(bounds[:-1], np.diff(ranges))
    cover = np.bincount(start, minlength=bounds[-1] + 1) - \
        np.bincount(start + size, minlength=bounds[-1] + 1)
    return np.cumsum(cover)[:-1] > 0


def later_copies(docs: DataFrame, size: int, buckets: int, key: str, text: str) -> DataFrame:
    """Packed places of all windows that also start earlier."""
    own = _identity(docs, key, text)
    seeds = _repeated_seeds(_seeds(own, size, buckets), buckets)
    return _later_copies(_candidates(pack_documents(own, buckets), seeds, size, buckets), buckets)


def remove_repeats(docs: DataFrame, size: int = WINDOW, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of the texts; other columns stay.

    A removed word goes with the white space before it.  Null texts stay null, and texts
    with fewer than ``size`` words stay as they are.  A null key counts as the largest.
    Rows that repeat a document exactly, key included, are the same document: they lose
    the same words."""
    names = docs.columns
    place = names.index(text)

    def write(rows: pa.Table, s: Slice, found: np.ndarray, ranges: np.ndarray) -> pa.Table:
        if not len(found):
            return rows.select(range(len(names)))
        start, end, bounds = words(s.data, s.offsets)
        gone = _covered(found, ranges, bounds, size)
        before = np.concatenate(([0], end[:-1]))
        filled = bounds[:-1] < bounds[1:]
        before[bounds[:-1][filled]] = s.offsets[:-1][filled]
        length = len(s.data) + 1
        cut = np.bincount(before[gone], minlength=length) - np.bincount(end[gone], minlength=length)
        stays = np.cumsum(cut[:-1]) == 0
        offsets = np.concatenate(([0], np.cumsum(stays)))[s.offsets]
        return replace_texts(rows, len(names), place, offsets, s.data[stays])

    buckets = bucket_count(docs, text)
    copies = later_copies(docs, size, buckets, key, text)
    return with_places(docs, copies, buckets, key, text, write, same_columns(docs)).toDF(*names)


def kept_words(docs: DataFrame, size: int = WINDOW, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """A digest of what ``remove_repeats`` keeps: for every row its number of words, how
    many are removed, and the SHA-256 of the kept ones joined by single spaces."""

    def write(rows: pa.Table, s: Slice, found: np.ndarray, ranges: np.ndarray) -> pa.Table:
        bounds = words(s.data, s.offsets).bounds
        gone = _covered(found, ranges, bounds, size)
        n, lost = np.diff(bounds), np.diff(np.concatenate(([0], np.cumsum(gone)))[bounds])
        whole, digests = s.data.tobytes(), []
        for i in range(len(n)):
            own = whole[s.offsets[i]:s.offsets[i + 1]].split()
            if lost[i]:
                stays = ~gone[bounds[i]:bounds[i + 1]]
                own = [own[j] for j in np.flatnonzero(stays).tolist()]
            digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
        return pa.table({"c": rows.column(0), "n_words": n, "n_removed": lost,
                         "kept_sha256": pa.array(digests, pa.string())})

    buckets = bucket_count(docs, text)
    copies = later_copies(docs, size, buckets, key, text)
    kind = docs.schema[key].dataType.simpleString()
    return with_places(docs.select(key, text), copies, buckets, key, text, write,
                       f"c {kind}, n_words long, n_removed long, kept_sha256 string") \
        .withColumnRenamed("c", key)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document of the corpus without passages seen earlier."""
    return kept_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
