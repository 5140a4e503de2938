"""Source comparison, mixing and spelling variants against plain versions."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import source_divergence, source_mix, spelling_variants
from expected import assert_matches_sql

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, size int, id int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: frequent and rare words, odd letters, nulls, empty and long texts."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdéßZ"), rng.integers(1, 14))) for _ in range(300)]
    common = 1 / np.arange(1, 301)
    out = []
    for i in range(400):
        text = " ".join(rng.choice(words, int(rng.integers(0, 60)), p=common / common.sum()))
        lang, source = rng.choice(["en", "de"]), rng.choice(["a", "b", "b", "b", "é", "Z"])
        out.append((i, text.replace("d ", "d, ").replace("ß", "ß9"), str(lang), str(source), 1, "x", 2, 3))
    out += [(400, None, "en", None, 1, "x", 2, 3), (401, "", None, "a", 1, "x", 2, 3),
            (402, "long words " * 20_000, "en", "b", None, None, None, None),
            (403, "Ω中文 naïve\x0bnaïve", "xx", "only", 1, "x", 2, 3), (None, "no key", "en", "a", 1, "x", 2, 3)]
    return [*out, out[7], out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def plain_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, found, groups = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for _, text, lang, source, *_ in rows:
        group = (lang or "", source or "")
        groups.add(group)
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[group].update(terms)
        found.update((group[0], t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (other, t), n in found.items() if other == lang and n >= min_docs]
        sources = sorted(s for other, s in groups if other == lang)

        def prices(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}

        whole = prices(sum((counts[lang, s] for s in sources), collections.Counter()))
        own = {s: prices(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept
                     if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("block", [1 << 16, 20])
def test_divergence_is_exact(docs, rows, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 50)
    got = source_divergence.divergence(docs, min_docs=10, top=7).collect()
    expected = plain_divergence(rows, 10, 7)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_divergence_of_given_documents(spark, sf):
    assert_matches_sql(source_divergence.corpus_divergence(spark, sf),
                       source_divergence.CORPUS_DIVERGENCE_SQL, sf)


def test_sorted_ids_are_found_by_galloping():
    rng = np.random.default_rng(1)
    for short, long in itertools.product((0, 1, 300, 5000), (0, 1, 700, 90_000)):
        a, b = (np.unique(rng.integers(0, 100_000, n)) for n in (short, long))
        where = {int(x): i for i, x in enumerate(b)}
        assert source_divergence.gallop(a, b).tolist() == [where.get(int(x), -1) for x in a]


def test_prices_stay_exact_for_huge_counts():
    n, total = np.array([0, 7, 3 * 10 ** 15]), 8 * 10 ** 15
    assert source_divergence.prices(n, total).tolist() == [1 + 10 ** 9 * (int(x) + 5) // total for x in n]


def plain_targets(sizes: dict, weights: dict, most: int) -> dict:
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        above = {s for s in sizes if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mix_meets_its_targets(docs, rows):
    got = source_mix.document_copies(docs).collect()
    length = collections.defaultdict(set)
    for key, text, *_ in rows:
        length[key].add(len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    assert all(r["size"] in length[r["doc_id"]] and 0 <= r["copies"] <= 3 for r in got)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    targets = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    assert len({s for s, t in targets.items() if t == 3 * sizes[s]}) > 1
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    for s in sizes:  # as near as any choice of whole documents comes
        whole = int(targets[s] // sizes[s]) if sizes[s] else 0
        sums = 1
        for r in got:
            sums |= sums << r["size"] if r["source"] == s else 0
        nearest = min(abs(whole * sizes[s] + i - targets[s]) for i, bit in enumerate(bin(sums)[:1:-1])
                      if bit == "1")
        assert abs(taken[s] - targets[s]) <= nearest + 1
    again = source_mix.document_copies(docs.repartition(5)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, again))


def test_mixed_documents_are_repeated(docs):
    copies = source_mix.document_copies(docs.dropDuplicates(["doc_id"]))
    mixed = source_mix.mixed_documents(docs.dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {r["doc_id"]: r["copies"] for r in copies.collect() if r["copies"]}


def test_budgets_are_filled_as_closely_as_lengths_allow():
    def best(length, count, gap):
        sums = {0}
        for n, c in zip(length, count):
            sums = {s + k * n for s in sums for k in range(c + 1)}
        return min(abs(s - gap) for s in sums)

    rng = np.random.default_rng(2)
    for _ in range(200):
        length = np.unique(rng.integers(0, 40, 6)) * int(rng.integers(1, 4))
        count = rng.integers(0, 4, len(length))
        gap = int(rng.integers(1, 150))
        take = source_mix.close_gap(length, count, gap)
        assert (take <= count).all() and (take >= 0).all()
        assert abs(int((take * length).sum()) - gap) == best(length, count, gap)
    length, count = np.array([3, 50_000, 700_001]), np.array([10 ** 9, 10, 4])
    take = source_mix.fill(length, count, 1_234_567_890)
    assert (take <= count).all() and abs(int((take * length).sum()) - 1_234_567_890) <= 1
    assert source_mix.fill(np.array([10 ** 6]), np.array([3]), 600_000).tolist() == [1]


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def misspelt_rows() -> list[tuple]:
    """Made-up words with few letters, so that many differ in one place."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abéÿ"), rng.integers(2, 10), p=[.6, .2, .1, .1]))
             for _ in range(260)] + ["a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1499]
    texts = [" ".join([w] * int(rng.choice([1, 2, 3, 40, 600]))) for w in words]
    return [(i, t.replace("aa ", "aA-")) for i, t in enumerate(texts)] + [(None, None), (1, ""), (2, "Ā ×÷ 1")]


@pytest.mark.parametrize("shard", [20_000, 40])
def test_spelling_forms(spark, misspelt_rows, monkeypatch, shard):
    monkeypatch.setattr(spelling_variants, "SHARD_WORDS", shard)
    docs = spark.createDataFrame(misspelt_rows, "n_near long, text string").repartition(3)
    got = spelling_variants.spelling_forms(docs, min_length=4).collect()
    n = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in misspelt_rows
                            for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 4)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert any(root(w) != form[w] for w in n if form[w])
    assert sorted(map(tuple, got)) == sorted(
        (w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert source_divergence.divergence(none).collect() == []
    assert source_mix.document_copies(none).collect() == []
    assert spelling_variants.spelling_forms(none).collect() == []
    wordless = docs.where("text = '' or text is null")
    assert {r["value"] for r in source_divergence.divergence(wordless).collect()} <= {0}
    assert {(r["target"], r["copies"]) for r in source_mix.document_copies(wordless).collect()} == {(0.0, 0)}


def test_suffixes_are_sorted():
    words = ["banana", "an", "nab", "a"]
    text = np.frombuffer(b"".join(w.encode() + b"\x60" for w in words), np.uint8).astype(np.int64) - 0x60
    ends = np.flatnonzero(text == 0)
    index = spelling_variants.suffix_index(text, ends)
    low, high = np.array([0]), np.array([len(words)])
    for letter, n in ((1, 2), (14, 1), (1, 1)):  # words that end in a, na, ana
        low, high = index.extend(letter, low, high)
        assert high - low == n
    assert isinstance(pa.array(index.suffix), pa.Array) and sorted(index.suffix) == list(range(len(text)))
