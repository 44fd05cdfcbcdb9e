"""End-to-end tests for the five pipeline stages, using injected test cases and edge-case rows."""

import random

import corpus_pipeline
from tests.llm.corpora import random_text, write_corpus
from tests.support import get_file_mtimes, get_physical_plan, collect_sorted_rows
from yardline.llm.queries import read_documents
from yardline.llm.staging import StagingArea
from yardline.operators import joins
from yardline.session import spark_settings


def run_stages(spark, folder):
    docs = read_documents(spark, folder)
    staging = StagingArea(spark)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            staging.store(stage(spark, results[-1] if results else docs, folder))
        )
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    return results


def test_each_stage_removes_only_expected_content(spark, tmp_path, monkeypatch):
    # "grobnik" is a synthetic toxic term.
    texts = {
        n: f"{random_text(n, 20)} {'grobnik' * (n < 20)} {random_text(-n - 1000, 20)}"
        for n in range(200)
    }
    long_text = random_text(300, 3000)
    repeated_span = random_text(301, 70)
    texts |= {
        200: long_text,
        201: long_text.replace(" ", "\n"),
        202: f"{long_text} more",
    }
    texts |= {
        203: f"{random_text(302, 70)}<{repeated_span}>",
        204: f"[{repeated_span}]{random_text(303, 70)}",
    }
    texts |= dict.fromkeys(range(205, 305), texts[50])
    rows = random.Random(1).sample(list(texts.items()), len(texts))
    folder = write_corpus(tmp_path, rows, [(n, 1, int(n < 20)) for n in range(200)])
    monkeypatch.setattr(joins, "FEW_ROWS", 1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        *filtered_dfs, packed_df = run_stages(spark, folder)
    non_toxic, exact_deduped, near_deduped, span_deduped = (
        dict(collect_sorted_rows(docs, "doc_id", "text")) for docs in filtered_dfs
    )
    assert non_toxic == {n: texts[n] for n in range(20, 305)}
    assert exact_deduped == {n: texts[n] for n in range(20, 205) if n != 201}
    assert near_deduped == {n: text for n, text in exact_deduped.items() if n != 202}
    assert span_deduped == {
        n: text.replace(repeated_span, "") for n, text in near_deduped.items()
    }
    assert {row.doc_id for row in packed_df.collect()} == set(span_deduped)


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, odd_corpus):
    non_toxic, exact_deduped, near_deduped, span_deduped, packed = (
        [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        for docs in run_stages(spark, odd_corpus)
    )
    assert len(non_toxic) == 19
    assert exact_deduped == [None, -(2**63), 0, *range(2, 12)]
    assert near_deduped == [None, -(2**63), 0, *range(3, 12)]
    assert (
        span_deduped
        == list(dict.fromkeys(packed))
        == [None, -(2**63), 0, *range(3, 9), 11]
    )


def test_empty_corpus_returns_no_rows_and_rerun_skips_completed_stages(
    spark, empty_corpus, tmp_path
):
    assert (
        corpus_pipeline.run(spark, empty_corpus, str(tmp_path))
        .select("doc_id", "bin_id")
        .collect()
        == []
    )
    mtimes_before = get_file_mtimes(tmp_path)
    corpus_pipeline.run(spark, empty_corpus, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_near_dedup_does_not_broadcast_retained_keys(spark, documents, tmp_path):
    deduped_df = corpus_pipeline.near_dedup(
        spark,
        documents([random_text(1, 30), random_text(2, 30), random_text(1, 30)]),
        str(tmp_path),
    )
    assert "Broadcast" not in get_physical_plan(deduped_df)
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,), (1,)]
