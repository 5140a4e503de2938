"""Set similarity at scale: MinHash signatures, candidate links and exact links.

A signature holds one symbol of eight bits for each of many hash functions; the share of
equal symbols estimates the Jaccard similarity of two sets.  Symbols are grouped in chunks.
Records that agree in a chunk, apart from an allowed number of wrong symbols, meet in a
bucket, where a coarser check of the whole signature keeps only likely links.  Groups of
likely links are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

from larder.llm.exchange import firsts
from larder.llm.textkit import follow, mix, ragged

#: How many of the 32 or 64 symbols in a check, of two bits each, may differ.  A pair of
#: similarity 0.8 differs in 15 % of them on average; the limits are 5 and 5.7 standard
#: deviations more.
MOST_DIFFERENT = {1: 15, 2: 26}

#: Whether records are alike, for two arrays with one row per record.
Alike = Callable[[np.ndarray, np.ndarray], np.ndarray]

#: Set elements whose hashes are computed at once, so that they stay in the cache.
BLOCK = 1 << 15


class Plan(NamedTuple):
    """``chunks`` chunks of ``width`` symbols, in each of which ``wrong`` (0 or 1) may
    differ.  Signatures that differ in fewer than chunks * (wrong + 1) places always meet."""

    chunks: int
    width: int
    wrong: int

    @property
    def symbols(self) -> int:
        return self.chunks * self.width


def distinct(item: np.ndarray, element: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct elements (64-bit hashes) of each item's set, sorted by item, and the
    range of each item.  The lowest bits of the elements make room for the item's number; 20
    are left out of the result, so that it doesn't depend on how many items there are."""
    bits = np.uint64(max(1, int(n).bit_length()))
    keys = np.sort((item.astype(np.uint64) << (np.uint64(64) - bits)) | (element >> bits))
    keys = keys[firsts(keys)]
    bounds = np.searchsorted(keys, np.arange(n, dtype=np.uint64) << (np.uint64(64) - bits))
    return mix((keys << bits) >> np.uint64(20)), np.append(bounds, len(keys))


def signatures(elements: np.ndarray, bounds: np.ndarray, symbols: int) -> np.ndarray:
    """A row of MinHash values for each item; items without elements get all ones."""
    out = np.full((len(bounds) - 1, symbols), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    salts = mix(np.arange(1, symbols + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    flips, factors = salts.astype(np.uint32), (salts >> np.uint64(32)).astype(np.uint32) | 1
    low = elements.astype(np.uint32)
    starts = bounds[:-1][filled]
    cuts = np.searchsorted(starts, np.arange(0, len(low) + BLOCK, BLOCK))
    cuts = np.unique(np.append(cuts, len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = low[starts[a]:starts[b] if b < len(starts) else len(low)]
        own, rows = starts[a:b] - starts[a], filled[a:b]
        work = np.empty_like(part)
        for j in range(symbols):
            np.bitwise_xor(part, flips[j], out=work)
            np.multiply(work, factors[j], out=work)
            out[rows, j] = np.minimum.reduceat(work, own)
    return out


def symbols_of(values: np.ndarray) -> np.ndarray:
    """The symbol of eight bits that stands for each MinHash value."""
    return ((values * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def chunk_keys(values: np.ndarray, plan: Plan) -> np.ndarray:
    """One row per item with the 64-bit keys under which it meets others: for each chunk
    its symbols, or its symbols without one of them for every one that may be wrong."""
    symbols = symbols_of(values).astype(np.uint64).reshape(len(values), plan.chunks, plan.width)
    shifts = np.arange(plan.width, dtype=np.uint64) * np.uint64(8)
    whole = (symbols << shifts).sum(axis=2, dtype=np.uint64)
    if not plan.wrong:
        keys = whole[:, :, None]
    else:
        keys = whole[:, :, None] & ~(np.uint64(255) << shifts)
    kinds = np.arange(keys.shape[1] * keys.shape[2], dtype=np.uint64).reshape(keys.shape[1:])
    return mix(keys + ((kinds + np.uint64(1)) << np.uint64(52))).reshape(len(values), kinds.size)


def keys_of_kind(symbols: np.ndarray, kind: np.ndarray, plan: Plan) -> np.ndarray:
    """The key of one kind (its column in ``chunk_keys``, with one wrong symbol allowed) for
    each row of symbols; equal where those keys are."""
    chunk, left_out = np.divmod(kind.astype(np.int64), plan.width)
    own = symbols[np.arange(len(kind))[:, None], chunk[:, None] * plan.width + np.arange(plan.width)]
    own[np.arange(len(kind)), left_out] = 0
    shifts = np.arange(plan.width, dtype=np.uint64) * np.uint64(8)
    return (own.astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64) \
        + (kind.astype(np.uint64) << np.uint64(52))


def first_shared_kind(a: np.ndarray, b: np.ndarray, plan: Plan) -> np.ndarray:
    """For rows of symbols that share a key (with one wrong symbol allowed): the first kind."""
    wrong = (a != b).reshape(len(a), plan.chunks, plan.width)
    chunk = np.argmax(wrong.sum(axis=2) <= 1, axis=1)
    return chunk * plan.width + np.argmax(wrong[np.arange(len(a)), chunk], axis=1)


def checks(values: np.ndarray) -> np.ndarray:
    """Two bits of each of the first 32 or 64 symbols, in one or two words per item."""
    n = min(2, values.shape[1] // 32)
    two = ((values[:, :32 * n] * np.uint32(0x85EBCA6B)) >> np.uint32(30)).astype(np.uint64)
    two = two.reshape(len(values), n, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))
    return two.sum(axis=2, dtype=np.uint64)


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether few enough of the two-bit symbols differ, for each pair of checks."""
    x = a ^ b
    x = (x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)
    return np.bitwise_count(x).sum(axis=1) <= MOST_DIFFERENT[a.shape[-1]]


def likely_links(key: np.ndarray, check: np.ndarray, alike: Alike) -> tuple[np.ndarray, np.ndarray]:
    """Links (pairs of places) that connect all records that share a key and are ``alike``.

    Every record is compared with the first one of its key.  Where some aren't alike, these
    are compared with all others of the key, so no alike pair stays unconnected."""
    order = np.argsort(key, kind="stable")
    key, check = key[order], check[order]
    new = firsts(key)
    head = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    first = head[group]
    near = alike(check, check[first])
    left, right = [order[first[near & ~new]]], [order[near & ~new]]
    size = np.diff(np.append(head, len(key)))
    odd = np.bincount(group[~near], minlength=len(head))
    for g in np.flatnonzero((odd > 0) & (size > 2)).tolist():
        own = slice(head[g], head[g] + size[g])
        label = np.where(near[own], 0, np.arange(size[g]))
        for i in np.flatnonzero(~near[own]).tolist():
            join(i, alike(check[own], check[own][i:i + 1]), label, order[own], left, right)
    return np.concatenate(left), np.concatenate(right)


def join(i: int, near: np.ndarray, label: np.ndarray, item: np.ndarray, left: list, right: list
         ) -> None:
    """Links item i to one item of every other component that holds an item near to it."""
    where = np.flatnonzero(near & (label != label[i]))
    if len(where):
        found, at = np.unique(label[where], return_index=True)
        left.append(np.full(len(found), item[i], item.dtype))
        right.append(item[where[at]])
        label[np.isin(label, found)] = label[i]


def exact_links(elements: np.ndarray, bounds: np.ndarray, item: np.ndarray, percent: int,
                asking: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all items whose sets have 100 * intersection >= percent * union.

    The first item is compared with all others, and so is each one that it isn't linked
    with.  With ``asking``, only the marked items are compared with those not marked, which
    are known to be connected with each other; if all are marked, with all others.

    Two sets that are similar enough share some of their rarest elements: each has at least
    need = percent * size / 100 elements of the other, so at least k of these are among the
    size - need + k rarest of both.  Only items that share so many of them, and aren't
    connected yet, are compared in full."""
    code = pd.factorize(elements)[0]
    rank = np.empty(int(code.max(initial=-1)) + 1, np.int64)
    rank[np.argsort(np.bincount(code, minlength=len(rank)), kind="stable")] = np.arange(len(rank))
    size = np.diff(bounds)
    code = np.sort((np.repeat(np.arange(len(size)), size) << 32) | rank[code]) & 0xFFFFFFFF
    need = -(-percent * size // 100)
    least = np.maximum(1, np.minimum(size - need, need))
    rare = np.minimum(size, size - need + least)
    own_rare = code[ragged(bounds[:-1], rare)]
    order = np.argsort(own_rare, kind="stable")
    holder = np.repeat(np.arange(len(size)), rare)[order]
    holders = np.concatenate(([0], np.cumsum(np.bincount(own_rare, minlength=len(rank)))))
    present = np.zeros(len(rank), bool)
    label = np.arange(len(size))
    left: list[np.ndarray] = [item[:0]]
    right: list[np.ndarray] = [item[:0]]

    def ask(i: int) -> None:
        own = code[bounds[i]:bounds[i + 1]]
        keys = own[:rare[i]]
        common = np.bincount(holder[ragged(holders[keys], holders[keys + 1] - holders[keys])],
                             minlength=len(size))
        others = np.flatnonzero((common >= np.minimum(least, least[i])) & (label != label[i]) & asked)
        if not len(others):
            return
        present[own] = True
        shared = np.concatenate(([0], np.cumsum(present[code[ragged(bounds[others], size[others])]])))
        present[own] = False
        both = np.diff(shared[np.concatenate(([0], np.cumsum(size[others])))])
        near = np.zeros(len(size), bool)
        near[others[100 * both >= percent * (size[others] + size[i] - both)]] = True
        join(i, near, label, item, left, right)

    asked = np.ones(len(size), bool)
    if asking is None:
        ask(0)
        asking = label != label[0]
    elif not asking.all():
        asked = ~asking
        label[asked] = np.argmin(asking)
    for i in np.flatnonzero(asking).tolist():
        ask(i)
    return np.concatenate(left), np.concatenate(right)


def grouped_links(elements: np.ndarray, bounds: np.ndarray, item: np.ndarray, group: np.ndarray,
                  percent: int, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``exact_links`` for many groups, whose items stand together.

    All items are compared with the first one of their group at once; only groups in which
    some aren't linked with it, or in which items are ``asking``, are looked at alone."""
    if not len(item):
        return item, item
    new = firsts(group)
    head = np.flatnonzero(new)
    end = np.append(head[1:], len(item))
    which = np.cumsum(new) - 1
    size = np.diff(bounds)
    own = follow(elements, mix(which.astype(np.uint64))[np.repeat(np.arange(len(item)), size)])
    first = np.sort(own[ragged(bounds[head], size[head])])
    place = np.minimum(np.searchsorted(first, own), max(len(first) - 1, 0))
    shared = first[place] == own if len(first) else np.zeros(len(own), bool)
    both = np.diff(np.concatenate(([0], np.cumsum(shared)))[bounds])
    near = (100 * both >= percent * (size + size[head][which] - both)) & (size > 0)
    asked = np.bincount(which[asking], minlength=len(head)) > 0
    easy = ~asked[which] & near & ~new
    left, right = [item[head][which][easy]], [item[easy]]
    odd = np.bincount(which[~near & ~new], minlength=len(head)) > 0
    for g in np.flatnonzero(asked | (odd & (end - head > 2))).tolist():
        a, b = head[g], end[g]
        part = slice(bounds[a], bounds[b])
        links = exact_links(elements[part], bounds[a:b + 1] - bounds[a], item[a:b], percent,
                            asking[a:b] if asked[g] else None)
        left.append(links[0])
        right.append(links[1])
    return np.concatenate(left), np.concatenate(right)
