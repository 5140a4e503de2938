"""How far the sources of a language differ in the words they use.

Before sources are mixed, it helps to know which of them say the same things and which words
set one apart.  Terms are counted once over all texts, added up within each task first.  The
counts of a source then travel as sorted arrays of term ids, in blocks of the vocabulary, and
every pair of sources is compared by merging two such arrays.  Prices (smoothed shares of a
term among all terms, in billionths) are whole numbers, so results don't depend on the order
in which anything is added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.textkit import pieces

#: Documents of a language that a term must occur in to be compared.
MIN_DOCS = 30

#: Words reported that set a source apart from its language.
TOP_TERMS = 50

#: What one term is worth if it is all that a source says, and the occurrences that every
#: term gets on top, so that no price is nought.
UNIT, EXTRA = 1_000_000_000, 5

#: Terms that one block of a vocabulary holds, more or less.
BLOCK_TERMS = 1 << 16

#: Different terms that a task holds before it hands its counts on.
HELD_TERMS = 500_000

#: Lower-cased ASCII letters and all bytes of other characters; anything else parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source."""
    n, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in n.items():
            found = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                 pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                 pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64()),
                 pa.array([found[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        n.clear()
        docs.clear()

    for part in parts:
        for lang, source, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
            # A row without a term tells that the group occurs.
            own, different = n[lang, source], {None}
            own[None] += 0
            for piece in pieces(text.translate(TERM_BYTES)):
                terms = piece.split()
                own.update(terms)
                different.update(terms)
            docs[lang, source].update(different)
        if sum(map(len, n.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source"
                ) -> DataFrame:
    """(lang, source, term, n, docs): how often each term occurs and in how many documents.
    Every group also has one row whose term is null.  Nulls in the three columns count as
    empty text."""
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = rows.mapInArrow(_count, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def gallop(short: np.ndarray, long: np.ndarray, stride: int = 256) -> np.ndarray:
    """For each of the sorted ids in ``short``, its place in ``long``, or -1.

    Ids are sought a stretch at a time: from where the last stretch ended, steps that double
    find a part of ``long`` that reaches far enough, and only that part is searched."""
    out = np.full(len(short), -1, np.int64)
    low = 0
    for first in range(0, len(short), stride):
        own = short[first:first + stride]
        step = stride
        while low + step < len(long) and long[low + step] < own[-1]:
            step *= 2
        part = long[low:low + step + 1]
        if not len(part):
            break
        at = np.searchsorted(part, own)
        hit = part[np.minimum(at, len(part) - 1)] == own
        out[first:first + stride][hit] = low + at[hit]
        low += int(at[-1])
    return out


def prices(n: np.ndarray, total: int) -> np.ndarray:
    """1 + UNIT * (n + EXTRA) // total, by long division in thousands so that nothing
    overflows while ``total`` is under 9e15."""
    rest, out = n.astype(np.int64) + EXTRA, np.ones(len(n), np.int64)
    for place in (1_000_000, 1_000, 1):
        out += rest * 1000 // total * place
        rest = rest * 1000 % total
    return out


def gap(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int
        ) -> int:
    """Summed differences of all prices in a block of ``terms`` terms.  Each side gives its
    sorted term ids, their counts, and what its counts are divided by."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    at = gallop(a[0], b[0])
    both = at >= 0
    price_a, price_b = prices(a[1], a[2]), prices(b[1], b[2])
    absent_a, absent_b = (int(prices(np.zeros(1, np.int64), side[2])[0]) for side in (a, b))
    only_b = np.ones(len(b[0]), bool)
    only_b[at[both]] = False
    neither = terms - len(a[0]) - int(only_b.sum())
    return (int(np.abs(price_a[both] - price_b[at[both]]).sum())
            + int(np.abs(price_a[~both] - absent_b).sum())
            + int(np.abs(price_b[only_b] - absent_a).sum())
            + neither * abs(absent_a - absent_b))


def _merge(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """The gap between two sources in one block."""
    def side(t: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        ids, n = (t.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "counts"))
        return ids, n, t.column("divisor")[0].as_py()

    value = gap(side(left), side(right), left.column("terms")[0].as_py())
    return pa.table({"lang": [key[0].as_py()], "first": [key[1].as_py()],
                     "second": [key[2].as_py()], "value": [value]})


def _price(n: str, divisor: str) -> Column:
    return F.expr(f"1 + (cast({UNIT} as decimal(10,0)) * ({n} + {EXTRA})) div {divisor}")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by how far their prices lie from
    this source's, summed over all terms that at least ``min_docs`` documents of the language
    hold.  Part ``term`` ranks the ``top`` terms that this source prices higher than its
    language does.  Ties go to the item that is smaller in UTF-8.

    Nulls count as empty text; '' is a language or source like any other.  Groups without
    terms are compared too.  If a language keeps no term, its pairs have the value 0.  A
    repeated row counts again.  An empty table gives an empty one; other columns are ignored.
    """
    counts = term_counts(docs, text, lang, source).checkpoint()
    vocabulary = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs) \
        .drop("docs")
    # One number: the most terms that a language keeps.
    most = vocabulary.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-most // BLOCK_TERMS))
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    vocabulary = vocabulary.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")) \
        .withColumn("id", F.row_number().over(in_block)).checkpoint()
    kept = counts.join(vocabulary, ["lang", "term"]).drop("docs").checkpoint()

    sizes = vocabulary.groupBy("lang", "block").agg(F.count("*").alias("terms"),
                                                    F.sum("lang_n").alias("n"))
    langs = sizes.groupBy("lang").agg(F.sum("terms").alias("all_terms"),
                                      F.sum("n").alias("lang_total"))
    sources = counts.where("term is null").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").select(
        "lang", "source",
        (F.coalesce("total", F.lit(0)) + EXTRA * F.col("all_terms")).alias("divisor"),
        (F.col("lang_total") + EXTRA * F.col("all_terms")).alias("lang_divisor")).checkpoint()

    terms = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (_price("n", "divisor") - _price("lang_n", "lang_divisor")).alias("value")).where("value > 0")
    terms = _ranked(terms).where(F.col("rank") <= top)

    arrays = kept.groupBy("lang", "source", "block").agg(
        F.array_sort(F.collect_list(F.struct("id", "n"))).alias("found")).select(
        "lang", "source", "block", F.col("found.id").alias("ids"), F.col("found.n").alias("counts"))
    none = {c: F.coalesce(c, F.array().cast(f"array<{t}>")) for c, t in
            (("ids", "int"), ("counts", "long"))}
    arrays = sources.join(sizes.select("lang", "block", "terms"), "lang") \
        .join(arrays, ["lang", "source", "block"], "left").withColumns(none).checkpoint()
    pairs = sources.select("lang", F.col("source").alias("first")).join(
        sources.select("lang", F.col("source").alias("second")), "lang").where("first < second")
    key = ["lang", "first", "second", "block"]
    columns = [*key, "ids", "counts", "divisor", "terms"]
    sides = [arrays.withColumnRenamed("source", own).join(pairs, ["lang", own]).select(*columns)
             .toDF(*columns) for own in ("first", "second")]
    gaps = sides[0].groupBy(*key).cogroup(sides[1].groupBy(*key)).applyInArrow(
        _merge, "lang string, first string, second string, value long")
    gaps = pairs.join(gaps.groupBy("lang", "first", "second").agg(F.sum("value").alias("value")),
                      ["lang", "first", "second"], "left")
    value = F.coalesce("value", F.lit(0)).alias("value")
    both_ways = [gaps.select("lang", F.col(a).alias("source"), F.lit("pair").alias("part"),
                             F.col(b).alias("item"), value)
                 for a, b in (("first", "second"), ("second", "first"))]
    return _ranked(both_ways[0].union(both_ways[1])).unionByName(terms)


def corpus_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of ``documents`` differ most, and which words set each apart."""
    return divergence(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))


#: Expected result over the table ``documents``, in DuckDB's SQL.
CORPUS_DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
  from documents),
found as (
  select id, lang, source,
    unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from docs),
kept as (
  select lang, term, count(*) as lang_n from found group by all having count(distinct id) >= 30),
own as (select lang, source, term, count(*) as n from found group by all),
counts as (
  select g.lang, g.source, k.term, k.lang_n, coalesce(o.n, 0) as n
  from (select distinct lang, source from docs) g join kept k using (lang)
  left join own o on o.lang = g.lang and o.source = g.source and o.term = k.term),
priced as (
  select lang, source, term, n,
    1 + 1000000000::hugeint * (n + 5) // (sum(n) over g + 5 * count(*) over g) as p,
    1 + 1000000000::hugeint * (lang_n + 5) // (sum(lang_n) over g + 5 * count(*) over g) as q
  from counts window g as (partition by lang, source)),
gaps as (
  select a.lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value
  from priced a join priced b on a.lang = b.lang and a.term = b.term and a.source <> b.source
  group by all),
pairs as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(g.value, 0) as value
  from (select distinct lang, source from docs) a
  join (select distinct lang, source from docs) b on a.lang = b.lang and a.source <> b.source
  left join gaps g on g.lang = a.lang and g.source = a.source and g.item = b.source),
both_parts as (
  from pairs union all
  select lang, source, 'term', term, p - q from priced where n > 0 and p > q)
select lang, source, part, item, cast(value as bigint) as value, cast(rank as integer) as rank
from (select *, row_number() over (partition by lang, source, part order by value desc, item) as rank
      from both_parts)
where part = 'pair' or rank <= 50
"""
