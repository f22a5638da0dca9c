"""Audit how the sources of a language differ in their words.

Terms with equal counts in a source and in its language have equal shares, and so add equal
amounts to any measure of divergence. So terms are first grouped into *cells* by their counts;
the measure is worked out once a cell, cells are ranked by how many terms they hold, and only
the cells that reach the top are expanded into terms again. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lower-cased ASCII letters and every byte above ASCII belong to terms; the rest separates them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
_MAX_COUNTED = 300_000  # different terms that a task counts before it passes the counts on
_UNIT = 10**9  # shares are whole numbers of billionths

#: The same report for DuckDB, term by term: ten documents make a term, ten ranks are kept.
SOURCE_AUDIT_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), words AS (SELECT doc, lang, source, unnest(words) AS term FROM texts
), kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), groups AS (SELECT DISTINCT lang, source FROM texts
), counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL
), cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n,
         1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER g + 2 * count(*) OVER g) AS p,
         1 + (1000000000::HUGEINT * (lang_n + 2)) // (sum(lang_n) OVER g + 2 * count(*) OVER g) AS q
  FROM cells WINDOW g AS (PARTITION BY lang, source)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL
  GROUP BY ALL
), found AS (
  SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that have it, by language and source."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            words = text.as_py().translate(_LETTERS).split()
            n, docs = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            size -= len(n)
            n.update(words)
            docs.update(set(words))
            size += len(n)
            if size > _MAX_COUNTED:
                yield from _count_rows(found)
                found.clear()
                size = 0
    yield from _count_rows(found)


def _count_rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, docs) in found.items():
        own = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
        numbers = [pa.array(x, pa.int64()) for x in (list(n.values()), [docs[t] for t in n])]
        yield pa.RecordBatch.from_arrays([*own, pa.array(list(n), pa.binary()), *numbers], ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``(lang, term, n, sources)``: terms in enough documents of a language, and each source's count of them."""
    counts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count, "lang string, source string, term binary, n bigint, docs bigint"
    )
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")
    )
    return terms.filter(F.col("docs") >= least_docs).select("lang", F.col("term").cast("string").alias("term"), "n", "sources")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths and at least 1."""
    return 1 + F.call_function("div", (n + 2).cast("decimal(20,0)") * _UNIT, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _source_pairs(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """The summed divergence of every two sources of a language.

    Most terms are missing from one or both of two sources, so these are never listed. All
    terms first count as missing from both; then each source's terms move to the cells that
    have them in that source alone, and the terms of both from there to the cells they share.
    """
    a, b = (sizes.select("lang", F.col("source").alias(x), F.col("total").alias(f"{x}_total"), "terms") for x in "ab")
    pairs = a.join(b.drop("terms"), "lang").filter("a < b")
    own = terms.select("lang", F.explode("sources").alias("x")).groupBy("lang", "x.source", "x.n").agg(F.count(F.lit(1)).alias("m"))
    alike = terms.groupBy("lang", "sources").agg(F.count(F.lit(1)).alias("m"))
    first = alike.select("lang", "m", "sources", F.posexplode("sources").alias("at", "x"))
    both = first.select("lang", "m", "x", F.explode(F.expr("slice(sources, at + 2, size(sources))")).alias("y"))
    both = both.groupBy("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), F.col("x.n").alias("i"), F.col("y.n").alias("j"))
    both = both.agg(F.sum("m").alias("m")).join(pairs, ["lang", "a", "b"])

    def moved(rows: DataFrame, *steps: tuple[str, str, str]) -> DataFrame:
        cells = F.array(*[F.struct(*[F.expr(f"bigint({e})").alias(c) for e, c in zip(s, "ijm", strict=True)]) for s in steps])
        return rows.select("lang", "a", "b", "a_total", "b_total", "terms", F.explode(cells).alias("cell"))

    cells = moved(pairs, ("0", "0", "terms"))
    cells = cells.unionByName(moved(pairs.join(own.withColumnRenamed("source", "a"), ["lang", "a"]), ("n", "0", "m"), ("0", "0", "-m")))
    cells = cells.unionByName(moved(pairs.join(own.withColumnRenamed("source", "b"), ["lang", "b"]), ("0", "n", "m"), ("0", "0", "-m")))
    cells = cells.unionByName(moved(both, ("i", "j", "m"), ("i", "0", "-m"), ("0", "j", "-m"), ("0", "0", "m")))
    p, q = (share(F.col(f"cell.{n}"), F.col(f"{x}_total"), F.col("terms")) for n, x in (("i", "a"), ("j", "b")))
    value = cells.groupBy("lang", "a", "b").agg(F.sum(F.col("cell.m") * divergence(p, q)).alias("value"))
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")]))
    rows = value.select("lang", "value", ways.alias("x")).select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.withColumn("rank", place)


def _top_terms(terms: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Each source's terms that it uses more than its language does, up to rank ``top``."""
    rows = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("x")).select("*", "x.*").drop("x")
    cells = rows.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("m")).join(sizes, ["lang", "source"])
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = cells.withColumn("p", p).withColumn("q", q).filter("p > q").withColumn("value", divergence(F.col("p"), F.col("q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m")).withColumn("k", F.row_number().over(by_value))
    values = values.filter(F.col("k") <= top).withColumn("above", F.sum("m").over(by_value) - F.col("m")).filter(F.col("above") < top)
    chosen = cells.join(values.select("lang", "source", "value", "above"), ["lang", "source", "value"])
    chosen = chosen.select("lang", "source", "n", "lang_n", "value", "above").checkpoint()  # so Spark can split a cell of very many terms
    equal = Window.partitionBy("lang", "source", "value").orderBy("term")
    found = rows.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("k", F.row_number().over(equal)).filter(F.col("k") <= top)
    found = found.withColumn("rank", (F.col("above") + F.col("k")).cast("int")).filter(F.col("rank") <= top)
    return found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from others, and by which terms.

    Terms are runs of letters, lower-cased in ASCII, that at least ``least_docs`` documents of the
    language have. Part ``pair`` has a row for every other source of the language with the
    divergence summed over all terms. Part ``term`` has the ``top`` terms that stand out most among
    those that the source uses more than its language does. Ranks go by value, then by item in UTF-8 order.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls there count as empty strings. A source without
    terms has its pairs too; a language without terms has pairs of value 0. Repeated rows count each.
    Other columns are ignored and an empty table gives an empty one.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = kept_terms(docs, least_docs).checkpoint()
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.explode("sources").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.n").alias("total"))
    sizes = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sizes = sizes.na.fill(0, ["terms", "lang_total", "total"]).checkpoint()
    return _source_pairs(terms, sizes).unionByName(_top_terms(terms, sizes, top))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
