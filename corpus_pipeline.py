"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from Parquet. All stages except the last preserve
their input columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from yardline.llm.exact_dedup import drop_exact_duplicates
from yardline.llm.queries import fit_toxicity, pack_documents, read_documents
from yardline.llm.repeated_spans import RepeatedSpanFinder
from yardline.llm.simhash import drop_near_duplicates
from yardline.session import build_session
from yardline.sources.workspace import Workspace


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated spans of at least 200 bytes, and drop documents emptied by the removal."""
    return RepeatedSpanFinder(length=200).remove(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a bin. A null or empty text counts as a single end-of-text token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the bin assignments.

    If ``output`` is set, each stage's result is saved there as a snapshot, and an interrupted run
    resumes after the last completed stage. Otherwise, results are kept only until the application exits.
    """
    docs = read_documents(spark, sf_dir)
    workspace = Workspace(spark, output) if output else Workspace.fresh(spark)
    for name, stage in STAGES:
        if not workspace.has_snapshot(name):
            workspace.snapshot(name, stage(spark, docs, sf_dir))
        docs = workspace.read_snapshot(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print document, bin and token counts."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of every stage"
    )
    args = parser.parse_args()
    with build_session() as spark:
        agg_exprs = (
            "count(DISTINCT doc_id) AS documents",
            "count(DISTINCT bin_id) AS bins",
            "sum(n_tokens) AS tokens",
        )
        run(spark, args.input, args.output).selectExpr(*agg_exprs).show()


if __name__ == "__main__":
    main()
