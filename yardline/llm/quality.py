"""Quality filtering with two fixed base rules and a decision list learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.corpus import sample_labelled_rows
from yardline.llm.decision_list import DecisionList
from yardline.llm.staging import StagingArea
from yardline.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Features available to learned rules, as SQL expressions over the text statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}


def learn_rules(
    stats_df: DataFrame, labels: DataFrame, max_rows: int = 100_000
) -> DecisionList:
    """Learn rules that flag ``quality`` 0 from at most ``max_rows`` labelled documents that pass the base rules."""
    sample_df = sample_labelled_rows(
        stats_df.where(~_fails_base_rules()), labels, "quality", max_rows
    )
    features = [feature.alias(name) for name, feature in _features().items()]
    train_df = sample_df.select(F.hash("doc_id").alias("draw"), "label", *features)
    train_pdf = (
        train_df.orderBy(*train_df.columns).limit(max_rows).toArrow().to_pandas()
    )
    return DecisionList.learn(
        train_pdf[list(FEATURES)], train_pdf["label"].to_numpy() == 0
    )


def apply_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the learned ``rule`` that rejects the document (if any), and ``kept``."""
    flagged_df = stats_df.withColumns(
        {"base_failed": _fails_base_rules(), "rule": rules.first_match(_features())}
    )
    return flagged_df.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from the labelled documents and return every document's statistics and filter result.

    Null and blank texts fail the base rules. Without usable labels, only the base rules apply.
    The first matching rule is reported. Long texts are not truncated, and duplicate rows get the same
    result. Rows with a null id are evaluated but excluded from training. Other columns are ignored.
    """
    stats_df = StagingArea(docs.sparkSession).store(text_statistics(docs))
    return apply_rules(stats_df, learn_rules(stats_df, labels))


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _features() -> dict[str, Column]:
    return {name: F.expr(expression) for name, expression in FEATURES.items()}
