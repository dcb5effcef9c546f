"""The corpus stages on texts made up for the tests."""

from __future__ import annotations

from llm.conftest import made_up_words

import corpus_pipeline


def test_copies_with_a_few_edits_go(spark):
    words = made_up_words(1, 200, 10**6)
    other = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(words)]  # shares 81 % by five words, 89 % by three
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, "something else")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_rows_without_an_id_of_their_own_are_kept(spark):
    texts = [" ".join(made_up_words(i, 100, 10**6)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (None, None)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    found = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, None)]
    assert found(corpus_pipeline.keep_one_of_each_group(spark, docs, "")) == sorted(expected, key=str)
    mixed = corpus_pipeline.mix_to_weights(spark, docs.where("text is not null"), "")
    assert found(mixed) == sorted(rows[:-1], key=str)  # a single source is its own target


def test_stages_return_the_columns_they_were_given(spark):
    names = ["row_key", "row", "mix_place", "copies", "component_id"]
    texts = [" ".join(made_up_words(i, 100, 10**6)) for i in (1, 1, 2)]
    docs = spark.createDataFrame([(i, t, "a", *names) for i, t in enumerate(texts)], ["doc_id", "text", "source", *names])
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    mixed = corpus_pipeline.mix_to_weights(spark, once, "")
    assert sorted(tuple(r) for r in mixed.collect()) == [(0, texts[0], "a", *names), (2, texts[2], "a", *names)]
