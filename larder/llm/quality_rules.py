"""Quality rules for documents: surface counts and the fertility of a public tokenizer.

A vocabulary that was trained on ordinary text covers ordinary text with few, varied
tokens.  Markup debris, keyboard noise and endless repetition show up as few characters
per token, many tokens that are only parts of characters, or a token distribution of low
entropy.  What is ordinary depends on the script, so every script has its own bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm.textkit import SPACE, Slice, follow, mix, owner, slices, span_hashes, words
from larder.llm.tokens import encoder, vocabulary_folder


class Band(NamedTuple):
    """What a document in one script may measure; outside of it, it is rejected."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_partial: float
    least_entropy: tuple[float, ...]


#: Lengths in tokens, as powers of two, for which a band states its least entropy; between
#: them it is interpolated.  A long text uses more of the vocabulary than a short one.
LENGTHS = (6, 7, 8, 9, 10, 11, 12, 13)

#: Bands by script; entropy is in bits per token.  An English-centred byte-level vocabulary
#: needs more, and more often partial, tokens for scripts other than Latin, and for Vietnamese.
#: For Latin, Vietnamese and Cyrillic the entropy and partial limits lie just outside what
#: clean text measures; the others are wide.
BANDS = {
    "latin": Band(1.2, 8.0, 0.4, (4.6, 5.3, 5.65, 5.9, 6.15, 6.35, 6.45, 6.5)),
    "greek": Band(0.6, 4.0, 0.95, (3.5,) * len(LENGTHS)),
    "cyrillic": Band(0.75, 2.5, 0.65, (4.6,) * len(LENGTHS)),
    "semitic": Band(0.5, 4.0, 0.98, (3.5,) * len(LENGTHS)),
    "other": Band(0.2, 4.0, 1.0, (3.1,) * len(LENGTHS)),
    "vietnamese": Band(0.9, 2.5, 0.7, (4.8,) * len(LENGTHS)),
}
SCRIPTS = list(BANDS)

#: The script that a character's first UTF-8 byte belongs to, as a place in SCRIPTS; -1 for
#: bytes that tell nothing (signs, digits, white space, bytes within a character).
SCRIPT_OF = np.full(256, -1, np.int8)
SCRIPT_OF[65:91] = SCRIPT_OF[97:123] = 0
SCRIPT_OF[0xC3:0xCD] = 0
SCRIPT_OF[0xCD:0xD0] = 1
SCRIPT_OF[0xD0:0xD5] = 2
SCRIPT_OF[0xD5:0xDE] = 3
SCRIPT_OF[0xE0:0xE2] = SCRIPT_OF[0xE3:0xF5] = 4

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean, chars_per_token double, "
            "partial_share double, token_entropy double, script string")


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each document's places are marked."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _own(keys: np.ndarray, doc: np.ndarray) -> pd.Series:
    """Keys that can only be equal within one document."""
    return pd.Series(follow(keys, mix(doc.astype(np.uint64))))


def surface(s: Slice) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    data, offsets = s.data, s.offsets
    w = words(data, offsets)
    doc = owner(w.bounds)
    character = (data & 0xC0) != 0x80
    out = {"n_words": np.diff(w.bounds),
           "word_chars": _per_document(character & ~SPACE[data], offsets),
           "n_symbols": _per_document(SYMBOLS[data], offsets)}

    breaks = data == 10
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = breaks
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins[:-1])
    end = np.append(start[1:], len(data))
    end = end - ((end > start) & (breaks[end - 1] if len(breaks) else False))
    filled = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[filled], end[filled]
    line_doc = np.searchsorted(offsets, start, "right") - 1
    repeated = _own(span_hashes(data, start, end), line_doc).duplicated().to_numpy()
    out["n_dup_lines"] = np.bincount(line_doc[repeated], minlength=len(offsets) - 1)

    h = span_hashes(data, w.start, w.end)
    covered = np.zeros(len(h), bool)
    if len(h) > 2:
        three = follow(follow(h[:-2], h[1:-1]), h[2:])
        whole = np.flatnonzero(doc[:-2] == doc[2:])
        twice = whole[_own(three[whole], doc[whole]).duplicated(keep=False).to_numpy()]
        for k in range(3):
            covered[twice + k] = True
    out["n_repeat_words"] = _per_document(covered, w.bounds)
    return out


def fertility(s: Slice, folder: str, vocabulary: str) -> dict[str, np.ndarray]:
    """Number of tokens, characters per token, share of partial characters and entropy."""
    bpe = encoder(folder, vocabulary)
    ids, bounds = bpe.encode(s.data, s.offsets)
    n = np.diff(bounds)
    some = np.maximum(n, 1)
    chars = _per_document((s.data & 0xC0) != 0x80, s.offsets)
    keys = np.sort((owner(bounds).astype(np.uint64) << np.uint64(32)) | ids)
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else \
        np.empty(0, np.int64)
    count = np.diff(np.append(cuts, len(keys))).astype(float)
    doc = (keys[cuts] >> np.uint64(32)).astype(np.int64)
    spread = np.bincount(doc, count * np.log2(count), len(n))
    return {"n_tokens": n,
            "chars_per_token": chars / some,
            "partial_share": _per_document(bpe.partial[ids], bounds) / some,
            "token_entropy": np.log2(some) - spread / some}


def scripts(s: Slice) -> np.ndarray:
    """The script of most letters, as a place in SCRIPTS; the first one if there are none.
    Latin text is Vietnamese if many letters are among those with two marks (0xE1 ..)."""
    of = SCRIPT_OF[s.data]
    letters = np.array([_per_document(of == k, s.offsets) for k in range(len(SCRIPTS))])
    script = np.argmax(letters, axis=0)
    marked = 20 * _per_document(s.data == 0xE1, s.offsets) > letters[0]
    return np.where((script == 0) & marked, SCRIPTS.index("vietnamese"), script)


def measure(s: Slice, folder: str, vocabulary: str) -> dict[str, np.ndarray]:
    """All measures of a slice and the verdict on every document."""
    out = surface(s)
    out["base_failed"] = (out["n_words"] < 50) | \
        (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out |= fertility(s, folder, vocabulary)
    script = scripts(s)
    low, high, partial = np.array([BANDS[k][:3] for k in SCRIPTS])[script].T
    length = np.log2(np.maximum(out["n_tokens"], 1))
    entropy = np.choose(script, [np.interp(length, LENGTHS, BANDS[k].least_entropy) for k in SCRIPTS])
    out["kept"] = ~out["base_failed"] & (out["chars_per_token"] >= low) & \
        (out["chars_per_token"] <= high) & (out["partial_share"] <= partial) & \
        (out["token_entropy"] >= entropy)
    out["script"] = np.array(SCRIPTS)[script]
    return out


def rate_documents(docs: DataFrame, folder: str | None = None, vocabulary: str = "byte_bpe_50k",
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures and the verdict ``kept`` for every row of ``docs``.

    A document is kept if it has 50 words or more, no more than half of them lie in
    three-word windows that the document repeats, and its fertility lies within the bands
    of its script.  Null and empty texts have no words and are not kept; a null key stays
    null; rows that repeat a key are rated one by one."""
    folder = vocabulary_folder(folder)
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def rate(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for s in slices(part.column(1)):
                found = measure(s, folder, vocabulary)
                ids = part.column(0).slice(s.first, len(s.offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[n]) for n in names)],
                                                 [key, *names])
        encoder(folder, vocabulary).forget()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rate, f"`{key}` {kind}, {MEASURES}")


def good_documents(docs: DataFrame, folder: str | None = None,
                   vocabulary: str = "byte_bpe_50k", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged and with all their columns, that the rules keep."""
    folder = vocabulary_folder(folder)
    place = docs.columns.index(text)

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for s in slices(part.column(place)):
                verdict = measure(s, folder, vocabulary)["kept"]
                yield part.slice(s.first, len(s.offsets) - 1).filter(pa.array(verdict))
        encoder(folder, vocabulary).forget()

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus with its measures and the verdict of the rules."""
    return rate_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
