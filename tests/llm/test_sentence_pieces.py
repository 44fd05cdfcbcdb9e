"""Tests that compare encoding via a word lookup table with the sentencepiece library's full-text encoding."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpora import random_text, read_texts
from tests.support import collect_sorted_rows
from yardline.llm import queries
from yardline.llm.sentence_pieces import SentencePieceCodec
from yardline.session import spark_settings


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file, add_bos=True, add_eos=True)


def test_query_matches_sentencepiece(spark, corpus, library):
    def summarize_encoding(ids):
        contents = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    expected = [
        (doc_id, *summarize_encoding(library.encode(text or "")))
        for doc_id, text in read_texts(corpus)
    ]
    assert Counter(
        collect_sorted_rows(queries.sentencepiece_round_trip(spark, corpus))
    ) == Counter(expected)


def test_whitespace_edge_cases_match_sentencepiece_with_small_arrow_batches(
    spark, documents, library, model_file
):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        " " * 7,
        " " * 19,
        "▁",
        "\r",
        "\n",
        "\t",
        "the",
        "a",
        ");",
        "é",
        "😀",
        "<s>",
        "<0x41>",
        "\0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    codec = SentencePieceCodec(model_file)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        encoded_df = codec.encode(documents(texts))
        actual = collect_sorted_rows(
            encoded_df.select("doc_id", "ids", codec.decode(encoded_df.ids))
        )
    assert [
        np.frombuffer(ids, "<u4").tolist() for _, ids, _ in actual
    ] == library.encode(texts)
    assert [text for *_, text in actual] == library.decode(library.encode(texts))


def test_bucket_size_is_bounded_and_each_distinct_word_is_segmented_once(
    spark, documents, library, model_file
):
    # One word exceeds the bucket size and appears in every tenth text; another is a hot key present in every text.
    long_word = random_text(0, 400).replace(" ", "")
    texts = [
        f"the {random_text(n % 300, 40)} {'end' if n % 10 else long_word}"
        for n in range(400)
    ]
    segmented_words = spark.sparkContext.accumulator(0)
    oversized_buckets = spark.sparkContext.accumulator(0)

    class CountingCodec(SentencePieceCodec):
        def _segment(self, words):
            segmented_words.add(len(words))
            oversized_buckets.add(len(words) > 100)
            return super()._segment(words)

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = collect_sorted_rows(
            CountingCodec(model_file, bucket_bytes=600).encode(documents(texts)),
            "doc_id",
            "ids",
        )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in actual] == library.encode(
        texts
    )
    assert (segmented_words.value, oversized_buckets.value) == (
        len({word for text in texts for word in text.split()}),
        0,
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(model_file, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    model.pieces[-1].piece = "of▁the"
    (tmp_path / "crossing.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="cross a white-space marker"):
        SentencePieceCodec(str(tmp_path / "crossing.model"))
