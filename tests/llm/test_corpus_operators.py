"""The text operators against plain versions that look at every pair, window and token."""

from __future__ import annotations

import base64
import collections
import datetime
import gzip
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import (bpe_chunks, clusters, compression_quality, near_dedup,
                        packing, quality_rules, substring_dedup, tokens, toxicity, warc)
from larder.llm.components import connected_components
from larder.llm.textkit import buffer_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, bucket int"

#: Ordinary prose, made up for these tests.
PROSE = ("The baker opens her shop before dawn and puts the first loaves on a wooden shelf by the "
         "window. Fishermen come in for coffee, talk about the wind, and leave with warm bread "
         "under their coats. By eight o'clock children press their noses to the glass, since "
         "every Friday there are small buns with raisins. When the last tray is empty, she "
         "sweeps the floor, counts the coins and walks home along the harbour.")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, small changes, shared passages, odd and long texts."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeéß"), rng.integers(2, 9))) for _ in range(900)]

    def prose(n: int) -> list[str]:
        return list(rng.choice(vocabulary, n))

    shared, texts = prose(40), []
    for _ in range(60):
        own = prose(int(rng.integers(5, 400)))
        texts.append(" ".join(own))
        if rng.random() < 0.4:
            for _ in range(int(rng.integers(1, 12))):
                changed = [w if rng.random() > 0.04 else "new" for w in own]
                texts.append(" ".join(changed))
        if rng.random() < 0.4:
            texts.append(" ".join(own[:9] + shared + own[9:]) + "\n" + " ".join(own[:30]) + "\n")
    texts += [None, "", " \n\t ", "one", "One", "two words", "same " * 90, "日本語 テキスト", "x" * 30_000,
              " ".join(prose(9000)), "a\n\na\n b", "<|endoftext|> end <|endoftext|>", texts[0], texts[0]]
    out = [(i, t, "kept", i % 3) for i, t in enumerate(texts)]
    return [*out, (None, "no key here", "kept", 0), out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def components(sets: dict, percent: int) -> dict:
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in keys}


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall((text or "").replace("One", "one"))
        if key is not None:
            sets[key] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    expected = components(sets, 80)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, size=2).collect()}
    assert {k: got[k].component_id for k in sets} == expected
    assert {k: got[k].n_shingles for k in sets} == {k: len(v) for k, v in sets.items()}
    assert all(got[k].kept == (expected[k] == k) for k in sets)
    assert got[None].kept and got[None].component_id is None
    assert near_dedup.distinct_documents(docs, size=2).columns == docs.columns


def test_components_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    links = [(i, i + 1) for i in range(100, 200)] + [(7, i) for i in range(300, 500)]
    links += [(int(a), int(b)) for a, b in rng.integers(1000, 1600, (320, 2))]
    links += [(None, 7), (7, None), (9, 9), (301, 7), (100, -5)]
    near = {x: set() for link in links for x in link if None not in link and link[0] != link[1]}
    for a, b in links:
        if a in near and b in near and a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for start in sorted(near):
        todo = [] if start in expected else [start]
        while todo:
            if (x := todo.pop()) not in expected:
                expected[x] = start
                todo += near[x]
    for parts in (1, 13):
        table = spark.createDataFrame(links, "x long, y long").repartition(parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts == 1)
        try:
            rows = connected_components(table, "x", "y").collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected


def test_slices_with_fewer_words_than_a_shingle():
    _, bounds = near_dedup.shingles(*buffer_of(pa.array(["one two three", ""])), 5)
    assert np.diff(bounds).tolist() == [1, 0]


def test_large_clusters_are_compared_in_bounded_groups(spark, monkeypatch):
    """Made-up texts in one cluster, of which few reach its first text."""
    monkeypatch.setattr(clusters, "BLOCK_TEXTS", 40)
    rng = np.random.default_rng(8)
    template = [f"same{i}" for i in range(30)]
    texts = []
    for i in range(100):
        own = template + [f"own{i}_{j}" for j in range(14)]
        texts += [" ".join([*own, *(f"x{rng.integers(1 << 40)}" for _ in range(k))]) for k in range(4)]
    rows = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "node long, text string").checkpoint()
    cluster = frame.select("node", F.lit(0).cast("long").alias("component"))

    def cut(column):
        return near_dedup.shingles(*buffer_of(column), 1)

    largest, meetings = [], clusters.meetings

    def watched(*frames):
        met = meetings(*frames).checkpoint()
        largest.append(met.groupBy("cluster", "block").count().agg(F.max("count")).first()[0])
        return met

    monkeypatch.setattr(clusters, "meetings", watched)
    found = clusters.exact_components(frame, cluster, cut, 80, 8)
    expected = components({i: set(t.split()) for i, t in rows}, 80)
    assert {r.node: r.component for r in found.collect()} == expected
    assert largest[0] <= 3 * 40


def test_unlike_texts_of_a_cluster_seldom_meet(spark, monkeypatch):
    """Made-up texts: a cluster of 300 pairs of near copies that have little in common."""
    monkeypatch.setattr(clusters, "BLOCK_TEXTS", 10)
    rows = [(i, " ".join([f"same{j}" for j in range(4)] + [f"own{i // 2}_{j}" for j in range(16)] + [f"x{i}"]))
            for i in range(600)]
    frame = spark.createDataFrame(rows, "node long, text string").checkpoint()
    met, meetings = [], clusters.meetings

    def watched(*frames):
        met.append(meetings(*frames).checkpoint())
        return met[-1]

    monkeypatch.setattr(clusters, "meetings", watched)
    found = clusters.exact_components(frame, frame.select("node", F.lit(0).cast("long").alias("component")),
                                      lambda c: near_dedup.shingles(*buffer_of(c), 1), 80, 8)
    assert {r.node: r.component for r in found.collect()} == {i: i // 2 * 2 for i in range(600)}
    assert met[0].count() <= 600 * 4


def test_small_clusters_are_joined_once(spark, monkeypatch):
    """Made-up texts: one cluster of several blocks, and twenty of three texts each."""
    monkeypatch.setattr(clusters, "BLOCK_TEXTS", 10)
    rows = [(i, i // 30 * 30, " ".join(f"w{i // 5}_{j}" for j in range(9)) + f" x{i}") for i in range(30)]
    rows += [(i, i // 3 * 3, " ".join(f"w{i // 3}_{j}" for j in range(9)) + (f" x{i}" if i % 3 else ""))
             for i in range(300, 360)]
    frame = spark.createDataFrame(rows, "node long, component long, text string").checkpoint()
    joined, connect = [], clusters.connected_components

    def watched(links):
        joined.append({n for r in links.select("a", "b").collect() for n in r})
        return connect(links)

    monkeypatch.setattr(clusters, "connected_components", watched)
    found = clusters.exact_components(frame.select("node", "text"), frame.select("node", "component"),
                                      lambda c: near_dedup.shingles(*buffer_of(c), 1), 80, 8).collect()
    expected = components({i: set(t.split()) for i, _, t in rows}, 80)
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert len(joined) == 2 and max(joined[0]) >= 300 and max(joined[1]) < 300


def test_passages_equal_all_windows(docs, rows):
    last, first, words = 1 << 62, {}, {}
    for key, text, *_ in rows:
        own = words[last if key is None else key] = WORD.findall(text or "")
        for i in range(len(own) - 19):
            place = (last if key is None else key, i)
            first[tuple(own[i:i + 20])] = min(place, first.get(tuple(own[i:i + 20]), place))
    expected = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - 19) if first[tuple(own[i:i + 20])] != (key, i)
                for j in range(i, i + 20)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        expected[None if key == last else key] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    for r in substring_dedup.kept_words(docs).collect():
        assert tuple(r)[1:] == expected[r.doc_id], r.doc_id
    cut = substring_dedup.remove_repeats(docs)
    assert cut.columns == docs.columns
    for r in cut.collect():
        kept = " ".join(WORD.findall(r.text or ""))
        assert hashlib.sha256(kept.encode()).hexdigest() == expected[r.doc_id][2]
        assert r.n_words == "kept"


def test_tokens_equal_the_library_and_decode_to_the_text(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {k: t or "" for k, t, *_ in rows}
    encoded = bpe_chunks.encode_documents(docs)
    for r in encoded.collect():
        assert list(r.ids) == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert all(r.text == texts[r.doc_id] for r in bpe_chunks.decode_documents(encoded).collect())


@pytest.mark.parametrize("texts", [["Foo\n", "Bar\n\nBaz"], ["a b\u00a0", "c\n\nd"], [" ", "x  y", "z\n "]])
def test_white_space_at_the_end_of_a_text_stays_apart(texts):
    new = tokens.BpeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for _ in range(2):
        ids, bounds = new.encode(*buffer_of(pa.array(texts)))
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == new.library_ids(text).tolist()


def test_packing_is_gapless_and_tight(docs, rows):
    pieces = packing.packed_documents(docs, length=256).collect()
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(p.length for p in pieces)
    assert len(by_sequence) <= 1.1 * total / 256 + 1
    ids = {r.doc_id: [*r.ids, 0] for r in bpe_chunks.encode_documents(docs).collect()}
    for p in pieces:
        own = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert len(own) == p.length and zlib.crc32(own.tobytes()) == p.ids_crc32
    assert sum(len(r.ids) for r in packing.training_sequences(docs, length=256).collect()) == total


def test_quality_rules(docs, spark):
    # The other documents are random letters, which the bands reject.
    docs = docs.union(spark.createDataFrame([(-1, PROSE, "kept", 0)], SCHEMA))
    got = {r.doc_id: r for r in quality_rules.rate_documents(docs).collect()}
    n = docs.where("text is null").first().doc_id
    assert got[n].n_words == 0 and got[n].base_failed and not got[n].kept
    text = "# a b c\nx\nx\n \na b c <b>"
    r = quality_rules.rate_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (10, 12, 3, 1, 6)
    good = quality_rules.good_documents(docs)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    assert [r.doc_id for r in good.collect()] == [-1]


def test_texts_full_of_signs_leave_the_bands(spark):
    """The prose is kept; the same prose with made-up signs at each word is not."""
    signs = ["&&&", "$$$", "###", "%%%", "***"]
    noise = " ".join(w + signs[i * i % 5] for i, w in enumerate(PROSE.split()))
    rows = spark.createDataFrame([(1, PROSE), (2, noise)], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.rate_documents(rows).collect()}
    assert not got[1].base_failed and not got[2].base_failed
    assert got[1].kept and not got[2].kept


def test_scores_learn_from_labels(spark):
    """Made-up texts: bad ones shout in signs, toxic ones hold an insult."""
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    data = []
    for i in range(600):
        own = list(rng.choice(words, 60))
        bad, toxic = i % 3 == 0, i % 4 == 0
        if toxic:
            own[int(rng.integers(60))] = "blockhead"
        data.append((i, " ".join(w + "!!&&" if bad else w for w in own), int(not bad), int(toxic)))
    rows = spark.createDataFrame(data, "doc_id long, text string, quality int, toxic int").checkpoint()
    learn, held = rows.where("doc_id < 400"), rows.where("doc_id >= 400").unionByName(
        spark.createDataFrame([(999, None, None, None)], rows.schema))
    for module, label in ((compression_quality, "quality"), (toxicity, "toxic")):
        found = {r.doc_id: r.score for r in module.score(held, module.train(learn)).collect()} \
            if label == "quality" else \
            {r.doc_id: r.score for r in toxicity.score(held, toxicity.train(learn)).collect()}
        wrong = sum((found[d[0]] >= 0.5) != d[2 if label == "quality" else 3] for d in data[400:])
        assert wrong <= 10 and 0 <= found[999] <= 1
        none = module.score(held, module.train(learn.where("false")))
        assert {r.score for r in none.collect()} == {0.5}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a", "<p>ä</p>"), (2, "http://b", "<p>ä</p>"), (3, None, None), (4, "http://d", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                        str(tmp_path / "out"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert got["<urn:page:1>"].refers_to == "<urn:page:2>" and got["<urn:page:3>"].record_type == "revisit"
    digest = base64.b32encode(hashlib.sha1("<p>ä</p>".encode()).digest()).decode()
    assert {got[f"<urn:page:{i}>"].payload_digest for i in (1, 2)} == {digest}

    def record(body: bytes) -> bytes:
        return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)

    # Deliberately damaged archives, made up for this test.
    plain = record(b"one") + record(b"two").replace(b": 3", b": 9") + record(b"three")
    found = [x for _, x in warc.archive_records(plain)]
    assert [x.block for x in found if isinstance(x, warc.Record)] == [b"one", b"three"]
    assert [x.size for x in found if isinstance(x, warc.Gap)] == [len(record(b"two"))]
    members = [gzip.compress(record(b)) for b in (b"one", b"two" * 50, b"three")]
    found = [x for _, x in warc.archive_records(members[0] + members[1][:30] + members[2])]
    assert [x.block for x in found if isinstance(x, warc.Record)] == [b"one", b"three"]
    assert any(isinstance(x, warc.Gap) and x.reason == "broken gzip member" for x in found)


def _record(body: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)


def _blocks(archive: bytes) -> list[bytes]:
    return [x.block for _, x in warc.archive_records(archive) if isinstance(x, warc.Record)]


def test_records_before_the_damage_in_a_member_are_read():
    """Deliberately damaged members, made up for this test."""
    rng = np.random.default_rng(3)
    bodies = [base64.b64encode(rng.bytes(3000)) for _ in range(200)]
    member = gzip.compress(b"".join(map(_record, bodies)))
    for share in (0.02, 0.5, 0.9):
        at = int(len(member) * share)
        found = _blocks(member[:at] + bytes(64) + member[at + 64:] + gzip.compress(_record(b"next")))
        assert found[-1] == b"next" and found[:-1] == bodies[:len(found) - 1]
        assert len(found) - 1 >= int(200 * share) - 1
    # A wrong checksum at the end costs no record.
    assert _blocks(member[:-8] + bytes(8)) == bodies


def test_records_after_a_damaged_start_are_read():
    """Deliberately damaged archives, made up for this test."""
    large = _record(b"x" * (3 << 20)).replace(b"WARC/1.0", b"WARC?1.0")
    later = [b"two", b"three"]
    # A compressed payload isn't an archive member.
    inner = _record(gzip.compress(b"a page")).replace(b"WARC/1.0", b"WARC?1.0")
    for start in (large, inner):
        archive = start + b"".join(map(_record, later))
        assert _blocks(archive) == later
        assert [x.size for _, x in warc.archive_records(archive) if isinstance(x, warc.Gap)] == [len(start)]
        assert _blocks(start + gzip.compress(_record(b"two")) + _record(b"three")) == later


def test_archive_dates_are_utc_in_any_session_time_zone(spark, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        pages = spark.createDataFrame([(1, "http://made.up/", "page")], "page_id long, url string, html string")
        warc.write_archives(pages, str(tmp_path / "archives"))
        line = spark.read.text(str(tmp_path / "archives")).where("value like 'WARC-Date%'").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    written = datetime.datetime.strptime(line.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ")
    assert abs(datetime.datetime.now(datetime.UTC).replace(tzinfo=None) - written).total_seconds() < 600
