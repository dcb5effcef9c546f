"""How far the sources of a language differ in the words they use.

A text's bytes pass through one translation table, which puts A to Z in lower
case and blanks everything that can't be in a term; splitting what is left
gives the terms. Tasks add up each text's counts by language and source before
anything is shuffled, and only terms that occur in a source are stored for it.

A source's share of a term is its smoothed frequency in billionths, rounded down.
Shares are compared in two ways:

- ``pair``: each source against every other of its language, by the sum of the
  differences over all kept terms. Terms are dealt into slices; a task lays out one
  slice as a matrix of sources and terms, where a term that a source lacks has the share of zero
  occurrences. So no pairs of rows are joined, and no task holds a language.
- ``term``: the terms that a source uses more than its language does.

Languages keep the terms found in 30 of their texts. Null texts, languages and
sources count as empty strings. Repeated rows count each time. A source without kept terms
has the same share of all, and a language without kept terms differences of zero. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.llm.text_batches import cut_by_bytes
from starmart.storage import stored

LEAST_TEXTS = 30
TOP_TERMS = 50
#: Bytes in terms are letters and all of a character beyond ASCII.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
#: Terms that a task counts before it hands them on.
HELD_TERMS = 200_000
#: Cells of a slice's matrix, and sources that one task compares with all others.
CELLS, SOURCES = 1 << 20, 1 << 9

#: The same result as one statement, for small tables.
DIVERGENCE_SQL = r"""
with docs as (select row_number() over () as n, coalesce(lang, '') as lang, coalesce(source, '') as source, coalesce(text, '') as text from documents),
words as (
  select n, lang, source, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as term
  from (select n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs)
),
kept as (select lang, term, count(*) as total from words group by all having count(distinct n) >= 30),
langs as (select lang, count(*) as v, sum(total) as n from kept group by lang),
named as (select distinct lang, source from docs),
seen as (select lang, source, term, count(*) as c from words semi join kept using (lang, term) group by all),
sums as (select lang, source, sum(c) as n from seen group by all),
shares as (
  select lang, source, term, coalesce(c, 0) as c, 1 + 1000000000::hugeint * (coalesce(c, 0) + 5) // (coalesce(sums.n, 0) + 5 * v) as p,
    1 + 1000000000::hugeint * (total + 5) // (langs.n + 5 * v) as q
  from named join kept using (lang) join langs using (lang) left join seen using (lang, source, term) left join sums using (lang, source)
),
pairs as (select a.lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value from shares a join shares b using (lang, term) group by all),
found as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(value, 0) as value
  from named a join named b on a.lang = b.lang and a.source != b.source
  left join pairs on pairs.lang = a.lang and pairs.source = a.source and pairs.item = b.source
  union all select lang, source, 'term', term, p - q from shares where c > 0 and p > q
)
select lang, source, part, item, value::bigint as value, rank::int as rank
from (select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from found)
where part = 'pair' or rank <= 50
"""


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each term by language and source; the empty term counts all texts."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        found = [(*group, term, words[term], n) for group, (words, texts) in held.items() for term, n in texts.items()]
        held.clear()
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "texts"])

    for batch in cut_by_bytes(batches):
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            words, texts = held.setdefault((lang, source), (Counter(), Counter()))
            counts = Counter(text.translate(LETTERS).split())
            words.update(counts)
            texts.update([b"", *counts])
        if sum(len(texts) for _, texts in held.values()) > HELD_TERMS:
            yield rows()
    if held:
        yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, texts) of ``docs`` (lang, source, text), with an empty term for each source as a whole."""
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    given = given.withColumn("text", F.col("text").cast("binary"))
    tallied = given.mapInArrow(_tallied, "lang string, source string, term binary, uses long, texts long")
    return tallied.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))


def _share(uses: str, total: str) -> Column:
    """The smoothed share in billionths of a term with so many ``uses`` among ``total``, of ``terms`` kept terms."""
    return F.expr(f"1 + (1000000000 * cast({uses} + 5 as decimal(20, 0))) div nullif({total} + 5 * terms, 0)")


def _compared(key: tuple, shares: pa.Table, sources: pa.Table) -> pa.Table:
    """The differences of a slice's shares between the sources of one block and all sources of the language."""
    lang, _, block = (k.as_py() for k in key)
    names = sources["source"].combine_chunks()
    terms = shares["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(sources["unused"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    matrix[pc.index_in(shares["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = shares["share"].to_numpy()
    own = np.flatnonzero(sources["place"].to_numpy() // SOURCES == block)
    value = np.concatenate([np.abs(matrix - matrix[i]).sum(axis=1) for i in own])
    a, b = np.repeat(own, len(names)), np.tile(np.arange(len(names)), len(own))
    table = pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(a), "item": names.take(b), "value": value})
    return table.filter(pa.array(a != b))


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed differences between all sources of a language."""
    per_lang = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    slices = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS)).cast("int")
    per_lang = per_lang.select("lang", slices.alias("slices"), F.ceil(F.col("sources") / SOURCES).cast("int").alias("blocks"))
    block = F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")
    dealt = shares.join(per_lang, "lang").select(
        "lang", F.expr("pmod(xxhash64(term), slices)").cast("int").alias("slice"), block, "source", "term", "share"
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    spread = sources.withColumn("place", place).join(per_lang, "lang")
    spread = spread.withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)"))).select("lang", "slice", block, "source", "unused", "place")
    key = ["lang", "slice", "block"]
    found = dealt.groupBy(key).cogroup(spread.groupBy(key)).applyInArrow(_compared, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_texts: int = LEAST_TEXTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) over ``docs`` (lang, source, text), as the module describes."""
    counts = stored(term_counts(docs), "term-counts")
    totals = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("uses").alias("lang_uses"))
    totals = stored(totals.where(F.col("texts") >= least_texts).drop("texts"), "kept-terms")
    langs = totals.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    used = stored(counts.join(totals, ["lang", "term"]), "used-terms")

    sources = counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    sources = sources.join(used.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    sources = stored(sources.withColumn("unused", F.coalesce(_share("0", "total"), F.lit(0))), "sources")

    # A source may hold most of the terms; the rebalance lets Spark split them.
    shares = used.join(sources.hint("rebalance"), ["lang", "source"]).select(
        "lang", "source", "term", _share("uses", "total").alias("share"), _share("lang_uses", "lang_total").alias("lang_share")
    )
    pairs = _pairs(shares, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("share - lang_share").alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source off."""
    return source_divergence(read_table(spark, folder, "documents"))
