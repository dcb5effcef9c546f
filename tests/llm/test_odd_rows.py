"""Every operator gives each odd row its defined result, and an empty table an empty one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    adaptive_quality_rules,
    benchmark_leaks,
    class_model,
    compression_quality,
    hash_tree_shards,
    kernel_language,
    license_lookup,
    page_text,
    pareto_mix,
    shingle_links,
)


def _quality(docs):
    labels = docs.sparkSession.createDataFrame([(i, i % 2) for i in range(10, 30)], "doc_id long, quality int")
    model = compression_quality.fit_quality(docs, labels)
    return docs.select("doc_id", compression_quality.quality_score(F.col("text"), model).alias("value"))


def _likelihood(docs):
    return class_model.score_texts(docs, *class_model.train(docs))


def _language(docs):
    return docs.select("doc_id", kernel_language.language_of(F.col("text"), kernel_language.fit_languages(docs)).alias("value"))


def _shards(docs):
    return hash_tree_shards.shard_rows(docs, hash_tree_shards.even_tree(5), hash_tree_shards.even_tree(6))


ONE_ROW_EACH = {
    "quality": _quality,
    "likelihood": _likelihood,
    "language": _language,
    "shards": _shards,
    "mix": pareto_mix.mix_sources,
    "groups": shingle_links.group_texts,
    "rules": adaptive_quality_rules.apply_rules,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_gets_a_result(odd_documents, no_documents, name):
    ids = lambda df: sorted(str(r.doc_id) for r in df.select("doc_id").collect())
    assert ids(ONE_ROW_EACH[name](odd_documents)) == ids(odd_documents)
    assert ONE_ROW_EACH[name](no_documents).count() == 0


def test_searches_skip_rows_without_text(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "w1 w2 w3 not in any text"), (3, "one two")], "item_id long, text string")
    assert benchmark_leaks.find_leaks(odd_documents.where("text is null or length(text) < 9"), items).count() == 0
    assert benchmark_leaks.find_leaks(no_documents, items).count() == 0
    assert benchmark_leaks.find_leaks(odd_documents, items.limit(0)).count() == 0
    known = spark.createDataFrame([("X", "Licensed under X.")], "license string, text string")
    assert license_lookup.find_licenses(odd_documents, known).count() == 0
    assert license_lookup.find_licenses(no_documents, known).count() == 0


def test_pages_without_mark_up(spark):
    pages = spark.createDataFrame([(None, None, None), (1, "u", ""), (1, "u", "a < b"), (2, "u", "<div " * 5000)], "page_id long, url string, html string")
    assert [r.text for r in page_text.render_pages(pages).collect()][:3] == ["", "", "a < b"]
