"""Which words are variants of a more frequent spelling.

Words that differ in one character are found with an index in two directions.  If two words
are one change apart, they share the first or the second half of the shorter one, so words
that share a half meet in one shard.  There the words, parted by delimiters, form the text of
a compressed suffix index: reversed where first halves are shared, as they are where second
halves are.  A search matches the shared half exactly, from the end of a word inwards, and goes
on through the other half with one change.  What it has matched is always a range of sorted
suffixes, so the time doesn't depend on how many words there are to compare.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.textkit import pieces, ragged

#: Characters and occurrences that a word needs at least.
MIN_LENGTH, MIN_COUNT = 7, 2

#: A spelling is a variant of another if that is at least so many times as frequent.
RATIO = 10

#: Words that one suffix index holds, more or less.
SHARD_WORDS = 20_000

#: Different words that a task holds before it hands its counts on.
HELD_WORDS = 500_000

#: In Latin-1: ASCII letters in lower case and the characters from U+00C0; others part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32
                   for b in range(256))


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """The words of a text in Latin-1, piece by piece."""
    for piece in pieces(text.encode("latin-1", "replace").translate(WORD_BYTES)):
        yield piece.split()


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): maximal runs of Latin letters over all texts, A-Z in lower case."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in found], pa.string()),
                 pa.array(found.values(), pa.int64())], ["word", "n"])

        for part in parts:
            for value in part.column(0).to_pylist():
                for runs in letter_runs(value or ""):
                    found.update([r for r in runs if len(r) >= min_length])
            if len(found) > HELD_WORDS:
                yield counted()
                found.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


# ---------------------------------------------------------------- the index


class Index(NamedTuple):
    """A suffix index of words: the sorted suffixes' starts, the letter before each (0 at the
    start of a word), and those letters sorted, as letter * size + rank."""

    suffix: np.ndarray
    before: np.ndarray
    keys: np.ndarray
    letters: int

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that continue ranges by one letter to the left."""
        base = np.asarray(letter, np.int64) * len(self.suffix)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)


def suffix_index(text: np.ndarray, ends: np.ndarray) -> Index:
    """The index of a text in which 0 stands at the ``ends`` of words and letters count from
    1.  Every end sorts differently, so no suffix is compared beyond its word; the sorted
    length doubles until all suffixes differ."""
    size = len(text)
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    reach = 1
    while True:
        key = rank * (size + len(ends) + int(text.max()) + 1)
        key[:-reach] += rank[reach:]
        suffix = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[suffix]) != 0)))
        rank = np.empty(size, np.int64)
        rank[suffix] = new
        if new[-1] == size - 1:
            break
        reach *= 2
    before = text[suffix - 1]
    order = np.argsort(before, kind="stable")
    return Index(suffix, before, before[order] * size + order, int(text.max()))


def _branches(index: Index, low: np.ndarray, high: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ranges that continue the given ones by some letter: (which one, letter, low, high).
    Narrow ranges are read letter by letter; for wide ones the whole alphabet is tried."""
    wide = high - low > index.letters
    narrow = np.flatnonzero(~wide)
    size = (high - low)[narrow]
    which = np.repeat(narrow, size)
    letter = index.before[ragged(low[narrow], size)]
    pair = np.unique(which * (index.letters + 1) + letter)
    some = np.flatnonzero(wide)
    which = np.concatenate((pair // (index.letters + 1), np.repeat(some, index.letters)))
    letter = np.concatenate((pair % (index.letters + 1),
                             np.tile(np.arange(1, index.letters + 1), len(some))))
    low, high = index.extend(letter, low[which], high[which])
    real = (high > low) & (letter > 0)
    return which[real], letter[real], low[real], high[real]


def one_change(words: list[str], asks: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of different words where j comes from i, one of ``asks``, by replacing or
    adding one character before its last ``halves[i]`` ones."""
    length = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    text = np.zeros(len(codes) + len(words), np.int64)
    text[ragged(starts, length)] = np.unique(codes, return_inverse=True)[1] + 1
    index = suffix_index(text, ends)

    # States: the word that asks, and its range.  All begin with the range of all ends.
    ask = asks
    low, high = np.zeros(len(ask), np.int64), np.full(len(ask), len(words), np.int64)
    left = length - halves
    exact: list[list[np.ndarray]] = []
    for matched in range(int(halves[asks].max(initial=0)) + 1):
        done = halves[ask] == matched
        exact.append([ask[done], low[done], high[done]])
        ask, low, high = ask[~done], low[~done], high[~done]
        low, high = index.extend(text[ends[ask] - 1 - matched], low, high)
    ask, low, high = (np.concatenate(x) for x in zip(*exact, strict=True))

    at = left[ask]
    none = np.empty(0, np.int64)
    same, changed = (none, none, none), (none, none, none)

    def join(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(x) for x in zip(*states, strict=True))

    def go_on(states: tuple[np.ndarray, ...], place: int) -> tuple[np.ndarray, ...]:
        own, a, b = states
        a, b = index.extend(text[starts[own] + place - 1], a, b)
        return own[b > a], a[b > a], b[b > a]

    for place in range(int(at.max(initial=0)), -1, -1):
        new = at == place
        same = join(same, (ask[new], low[new], high[new]))
        which, letter, a, b = _branches(index, same[1], same[2])
        own = same[0][which]
        changed = join(changed, (own, a, b))
        if place:
            other = letter != text[starts[own] + place - 1]
            changed = join(go_on(changed, place), (own[other], a[other], b[other]))
            same = go_on(same, place)
    own, a, b = changed
    a, b = index.extend(0, a, b)
    found = index.suffix[index.keys[ragged(a, b - a)]]
    i, j = np.repeat(own, b - a), np.searchsorted(starts, found)
    return i[i != j], j[i != j]


# ---------------------------------------------------------------- near words and forms


def _shard_pairs(rows: pa.Table) -> pa.Table:
    """Pairs of near words in one shard, whose words share first or second halves."""
    first = rows.column("first")[0].as_py()
    asking: dict[str, bool] = {}
    for word, asks in zip(rows.column("word").to_pylist(), rows.column("asks").to_pylist(), strict=True):
        asking[word] = asks or asking.get(word, False)
    words = sorted(asking)
    length = np.array([len(w) for w in words], np.int64)
    i, j = one_change([w[::-1] for w in words] if first else words,
                      np.flatnonzero([asking[w] for w in words]),
                      length // 2 if first else length - length // 2)
    names = pa.array(words, pa.string())
    return pa.table({"word": names.take(pa.array(i)), "near": names.take(pa.array(j))})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near), both ways and once each: different words of the column ``word`` that one
    inserted, deleted or replaced character turns into each other.  Nulls and words of fewer
    than two characters are left out; repeated words count once."""
    words = words.select("word").where(F.char_length("word") > 1)
    shards = -(-4 * words.count() // SHARD_WORDS) or 1

    def half(first: bool, shorter: int) -> Column:
        """The half that this word shares with a near word which is ``shorter`` or equal."""
        n = F.char_length("word") - shorter
        cut = F.floor(n / 2).cast("int")
        piece = F.left("word", cut) if first else F.right("word", n - cut)
        return F.struct(F.lit(first).alias("first"), piece.alias("piece"),
                        F.lit(shorter == 0).alias("asks"))

    halves = F.array(*[half(first, shorter) for first in (True, False) for shorter in (0, 1)])
    dealt = words.select("word", F.inline(halves)).withColumn(
        "shard", F.pmod(F.xxhash64("first", "piece"), F.lit(shards)))
    pairs = dealt.groupBy("first", "shard").applyInArrow(_shard_pairs, "word string, near string")
    return pairs.union(pairs.select("near", "word")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end.  Each round doubles the steps; a
    form is many times as frequent as its word, so a few rounds do."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                   min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    ``form`` is the most frequent near word (of equals the first in code-point order) if it is
    at least ``ratio`` times as frequent, else null; ``root`` is the last form reached from
    form to form, or the word itself; ``n`` and ``form_n`` are occurrences.  Null texts have no
    words, a repeated row counts again, and without any words the result is empty.  Other
    columns are ignored.
    """
    words = word_counts(docs, text, min_length, min_count).checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    known = known.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
