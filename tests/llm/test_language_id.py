"""Tests for language identification, including accuracy on held-out documents."""

from collections import Counter

import numpy as np

from tests.llm.corpora import random_text, read_texts
from tests.support import data_dir, collect_sorted_rows
from yardline.llm import queries
from yardline.llm.language_id import LanguageIdentifier


def test_predicts_language_of_held_out_documents(spark):
    corpus_dir = data_dir("sf0.01")
    predictions = (
        queries.language_id(spark, corpus_dir)
        .join(queries.read_documents(spark, corpus_dir), "doc_id")
        .toPandas()
    )
    assert (
        0.28 < predictions.held_out.mean() < 0.38
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_language_is_undetermined_iff_text_has_no_letters(
    spark, odd_corpus, empty_corpus
):
    predictions = queries.language_id(spark, odd_corpus).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in read_texts(odd_corpus)
    ]
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(expected)
    assert all(
        row.lang_pred in ("aa", "bb", "und") and 0 <= row.score <= 1
        for row in predictions
    )
    assert {row.held_out for row in predictions} == {True, False}
    assert queries.language_id(spark, empty_corpus).collect() == []


def test_prediction_uses_full_text_and_training_is_independent_of_partitioning(
    frame, documents
):
    alphabets = {"round": "aoumb", "sharp": "aiktz"}
    rows = [
        (seed, random_text(seed, 40, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(20)
    ]
    train_df = frame("doc_id LONG, text STRING, lang STRING", *rows)
    model, repartitioned_model = (
        LanguageIdentifier.fit(docs, steps=60)
        for docs in (train_df, train_df.repartition(3, "text"))
    )
    assert np.array_equal(
        model.parameters["filters"], repartitioned_model.parameters["filters"]
    )
    mixed_text = f"{random_text(50, 2000, alphabets['round'])} {random_text(51, 6000, alphabets['sharp'])}"
    ((_, lang, score),) = collect_sorted_rows(model.predict(documents([mixed_text])))
    assert lang == "sharp" and 0.7 < score < 0.8
    assert collect_sorted_rows(
        LanguageIdentifier.fit(train_df.limit(0)).predict(documents(["text"]))
    ) == [(0, "und", 0.0)]
