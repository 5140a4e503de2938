"""Byte-level BPE over whole columns of text.

A byte-level BPE first splits a text where white space follows another character, and no
token crosses such a place.  So a text's ids are those of its pieces "white space, then a
word", one after the other.  Most pieces of a corpus are frequent words: the encoder looks
them up by hash and passes only pieces that it hasn't met to the tokenizer library.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pandas as pd
import tiktoken

from larder.llm.textkit import SPACE, ragged, span_hashes

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"

#: Pieces, and ids of theirs, that one worker remembers; beyond, it starts anew (some 50 MB).
REMEMBERED = 200_000
REMEMBERED_IDS = 4_000_000


def vocabulary_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or the variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class BpeEncoder:
    """Encodes and decodes byte buffers; one per worker process and vocabulary."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.end_id = len(ranks)
        self._bpe = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: self.end_id})
        spelled = sorted(ranks, key=ranks.get) + [END_OF_TEXT.encode()]
        self.sizes = np.array([len(t) for t in spelled])
        self._spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_at = np.cumsum(self.sizes) - self.sizes
        #: Tokens that are only a part of a character.
        self.partial = np.array([t.decode("utf-8", "replace").count("�") > 0 for t in spelled])
        self.forget()

    def forget(self) -> None:
        """Frees what is remembered; workers live on after a task, so its end calls this."""
        self._known: dict[int, int] = {}
        self._ids, self._used = np.empty(1 << 20, np.uint32), 0
        self._start, self._length = np.empty(0, np.int64), np.empty(0, np.int64)

    def library_ids(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    @staticmethod
    def _solid(data: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether the character before each place surely isn't white space; some of two and
        three bytes might be."""
        last, second, third = (data[np.maximum(end - k, 0)] for k in (1, 2, 3))
        unsure = (last >= 0x80) & ((second == 0xC2) | (
            (second >= 0x80) & (second < 0xC0) & (third >= 0xE1) & (third <= 0xE3)))
        return ~SPACE[last] & ~unsure

    @classmethod
    def pieces(cls, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the pieces, and for each document the range of its pieces.

        A piece begins where a document does and at white space after a character that
        surely isn't white space; characters that might be merely make a piece longer."""
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        space = SPACE[data]
        at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        begins = np.zeros(len(data), bool)
        begins[at[cls._solid(data, at)]] = True
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        start = np.flatnonzero(begins)
        return start, np.searchsorted(start, offsets)

    def _learn(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        joined = SPACE[data[start]] & self._solid(data, start + size)
        found, lengths = [], np.empty(len(keys), np.int64)
        # Pieces that begin with white space can be encoded in one go, one after the other,
        # unless they also end in it (at the end of a text): it would merge with the next piece's.
        group = np.flatnonzero(joined)
        if len(group):
            text = data[ragged(start[group], size[group])].tobytes().decode("utf-8", "replace")
            ids = self.library_ids(text)
            cuts = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(size[group])) + 1
            lengths[group] = np.diff(cuts, prepend=0)
            found.append(ids)
        alone = np.flatnonzero(~joined)
        for i in alone.tolist():
            text = data[start[i]:start[i] + size[i]].tobytes().decode("utf-8", "replace")
            found.append(self.library_ids(text))
            lengths[i] = len(found[-1])
        ids = np.concatenate(found)
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[self._used:self._used + len(ids)] = ids
        order = np.concatenate([group, alone])
        self._known.update(zip(keys[order].tolist(),
                               range(len(self._start), len(self._start) + len(order))))
        self._length = np.concatenate([self._length, lengths[order]])
        self._start = np.concatenate(
            [self._start, self._used + np.cumsum(lengths[order]) - lengths[order]])
        self._used += len(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents, and for each document the range of its ids."""
        start, bounds = self.pieces(data, offsets)
        if not len(start):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        end = np.append(start[1:], len(data))
        codes, keys = pd.factorize(span_hashes(data, start, end))
        if len(self._known) > REMEMBERED or self._used > REMEMBERED_IDS:
            self.forget()
        get = self._known.get
        known = np.array([get(k, -1) for k in keys.tolist()])
        if (new := np.flatnonzero(known < 0)).size:
            sample = np.empty(len(keys), np.int64)
            sample[codes] = np.arange(len(codes))
            sample = sample[new]
            self._learn(data, keys[new], start[sample], end[sample] - start[sample])
            known[new] = [self._known[k] for k in keys[new].tolist()]
        which = known[codes]
        length = self._length[which]
        ids = self._ids[ragged(self._start[which], length)]
        return ids, np.concatenate(([0], np.cumsum(length)))[bounds]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens spell."""
        return self._spelling[ragged(self._spelled_at[ids], self.sizes[ids])]


@functools.cache
def encoder(folder: str, vocabulary: str = "byte_bpe_50k") -> BpeEncoder:
    """The worker's encoder for ``<folder>/<vocabulary>.tiktoken``."""
    return BpeEncoder(os.path.join(folder, f"{vocabulary}.tiktoken"))
