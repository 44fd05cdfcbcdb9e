"""Tests that compare text statistics with a reference implementation and decision lists with ground-truth rules."""

from collections import Counter

import numpy as np
import pandas as pd

from tests.llm.corpora import read_texts, split_words
from tests.support import data_dir, get_physical_plan
from yardline.llm import queries
from yardline.llm.decision_list import DecisionList
from yardline.llm.quality import evaluate_quality


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_query_counts_match_brute_force(spark, corpus):
    actual = queries.quality_rules(spark, corpus).collect()
    expected = [
        (doc_id, *reference_base_counts(text)) for doc_id, text in read_texts(corpus)
    ]
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in actual)


def test_learned_rules_generalize_to_held_out_labels(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    quality_df = evaluate_quality(
        queries.read_documents(spark, data_dir("sf0.01")),
        labels_df.where("doc_id % 2 = 0"),
    )
    held_out = (
        quality_df.join(labels_df, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .toPandas()
    )
    retention_rate = held_out.groupby("quality").kept.mean()
    assert retention_rate[0] < 0.15 and retention_rate[1] > 0.98


def test_recovers_rules_from_noisy_labels_as_single_case_expression(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.8) | (features.b <= 0.3) & (features.c > 0.6)
    ).to_numpy()
    model = DecisionList.learn(
        features[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.02)
    )
    assert [{condition.feature for condition in rule} for rule in model.rules] == [
        {"a"},
        {"b", "c"},
    ]
    held_out_df = spark.createDataFrame(features[4000:])
    predictions_df = held_out_df.select(model.first_match(held_out_df).alias("rule"))
    assert "CASE WHEN" in get_physical_plan(predictions_df)
    assert (predictions_df.toPandas().rule.notna() == true_labels[4000:]).mean() > 0.99


def test_learns_no_rules_from_constant_feature():
    features = pd.DataFrame({"a": [1.0] * 20})
    for labels in (np.zeros(20, bool), np.ones(20, bool), np.arange(20) < 10):
        assert DecisionList.learn(features, labels).rules == []
