"""Tests for streaming exact deduplication: SQL parity, restarts and hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import run_corpus_sql
from tests.support import assert_tables_equal, collect_sorted_rows
from yardline.llm import queries, queries_sql
from yardline.llm.exact_dedup import DigestIndex


def test_query_matches_reference_sql(spark, corpus):
    assert_tables_equal(
        queries.exact_dedup(spark, corpus),
        run_corpus_sql(queries_sql.EXACT_DEDUP_SQL, corpus),
    )


def test_restarted_index_reads_only_new_files_and_keeps_late_arriving_smaller_id(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    schema = "doc_id LONG, text STRING"
    input_dir.mkdir()
    for batch_id, batch in enumerate(
        [{5: "a b", 6: "c"}, {2: "a \t b", 7: " a b", 8: "c"}]
    ):
        table = pa.table({"doc_id": list(batch), "text": list(batch.values())})
        pq.write_table(table, input_dir / f"{batch_id}.parquet")
        index = DigestIndex(spark, str(tmp_path / "index"))
        index.add(spark.readStream.schema(schema).parquet(str(input_dir)))
    actual = collect_sorted_rows(
        index.verdicts(spark.read.parquet(str(input_dir))),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == [
        (2, 2, 2, True),
        (5, 2, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 6, 2, False),
    ]
    assert list((tmp_path / "index/digests/state").rglob("*.sst"))


def test_hash_collisions_are_resolved_by_byte_comparison(spark, documents, tmp_path):
    docs = documents(["ab", "cd", "ab", "cd", "ef", "xyz", "ab"])
    index = DigestIndex(
        spark,
        str(tmp_path),
        digest=lambda content: F.length(content).cast("string").cast("binary"),
    )
    index.add(docs)
    actual = collect_sorted_rows(
        index.verdicts(docs), "doc_id", "keep_id", "group_size"
    )
    assert actual == [
        (0, 0, 3),
        (1, 1, 2),
        (2, 0, 3),
        (3, 1, 2),
        (4, 4, 1),
        (5, 5, 1),
        (6, 0, 3),
    ]
