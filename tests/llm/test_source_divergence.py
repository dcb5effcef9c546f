"""Source differences against the same result as SQL and as a plain computation."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb

from starmart.llm import source_divergence
from starmart.llm.tables import read_table
from tests.conftest import data_dir

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The expected rows, with every share of every term written out."""
    uses: dict[tuple, Counter] = {}
    texts: dict[str, Counter] = {}
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found)
        uses.setdefault((lang or "", source or ""), Counter()).update(terms)
        texts.setdefault(lang or "", Counter()).update(terms.keys())
    out = set()
    for lang in texts:
        kept = sorted(t for t, n in texts[lang].items() if n >= least)
        sources = sorted(s for name, s in uses if name == lang)

        def shares(counts: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms)[:top], 1)}
    return out


def test_equal_to_sql(spark):
    folder = data_dir("sf0.01")
    found = source_divergence.document_divergence(spark, folder).select(COLUMNS)
    duck = duckdb.connect()
    duck.execute(f"create view documents as select * from '{folder}/documents.parquet'")
    expected = duck.execute(source_divergence.DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_equal_to_a_plain_computation_in_small_slices(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 16)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    draw = random.Random(2)
    words = ["Ähre", "ähre", "ONE", "one", "two-three", "漢字", "a1b", "don't", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(draw.choices(words, k=12)), "en", f"s{draw.randrange(4)}") for _ in range(90)]
    rows += [(None, "en", "empty"), ("", "en", None), ("rare", "de", "a"), ("other", "de", "b"), ("one " * 9, None, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    docs = docs.selectExpr("*", "1 as term", "2 as terms", "3 as share", "4 as slice", "5 as uses")
    found = source_divergence.source_divergence(docs, least_texts=5, top_terms=3).select(COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(rows, 5, 3))


def test_odd_rows(spark, odd_documents, no_documents):
    found = source_divergence.source_divergence(odd_documents, least_texts=1).select(COLUMNS)
    rows = [(r.text, r.lang, r.source) for r in odd_documents.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(rows, 1, 50))
    assert source_divergence.source_divergence(no_documents).count() == 0


def test_languages_without_common_terms_have_no_differences(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    found = source_divergence.source_divergence(docs, least_texts=10_000)
    assert {(r.part, r.value) for r in found.select("part", "value").distinct().collect()} == {("pair", 0)}
