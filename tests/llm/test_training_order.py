"""Tests for exact token shard round trips and the underlying permutation and encoder."""

import base64
import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import random_text, read_texts
from tests.support import collect_sorted_rows
from yardline.llm import queries
from yardline.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from yardline.llm.feistel import FeistelPermutation
from yardline.llm.training_order import ShardReader, write_shards


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def encoder(rank_file):
    return BytePairEncoder(str(rank_file))


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(values)), values)
    assert np.array_equal(permutation.backward(permutation.forward(values)), values)


def test_different_keys_give_uncorrelated_permutations_on_large_range():
    values = np.arange(5000)
    orders = [FeistelPermutation(10**15, key).forward(values) for key in "ab"]
    assert np.abs(np.corrcoef([values, *orders]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError, match="from 0 to 9"):
        FeistelPermutation(10, "a").forward(np.array([10]))


def test_distinct_word_encoding_matches_tiktoken(documents, encoder, library):
    rng = random.Random(1)
    fragments = [
        *"   \n\t\x1c\x85\xa0\u2003\u2028\u3000'sàß9😀.",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(4000)]
    actual = collect_sorted_rows(
        documents(texts).select("doc_id", encoder.ids(), encoder.count())
    )
    expected = [[*library.encode_ordinary(text), encoder.end_id] for text in texts]
    assert [np.frombuffer(ids, "<u2").tolist() for _, ids, _ in actual] == expected
    assert [count for *_, count in actual] == [len(ids) for ids in expected]


def test_shards_contain_every_document_exactly_once(
    spark, corpus, encoder, library, tmp_path
):
    output_dir = str(tmp_path / "Zoë's 100% shards")
    docs = queries.read_documents(spark, corpus)
    index = (
        write_shards(
            docs, encoder, output_dir, sequence_length=100, sequences_per_shard=300
        )
        .orderBy("slot")
        .collect()
    )
    reader = ShardReader(output_dir)
    sequences = list(reader.sequences())
    assert [hashlib.sha256(sequence).hexdigest() for sequence in sequences] == [
        row.tokens_sha256 for row in index
    ]
    assert [(row.shard, row.byte_offset // 200) for row in index] == [
        divmod(slot, 300) for slot in range(len(index))
    ]
    slots = reader.layout.permutation.forward(np.arange(len(index)))
    token_stream = np.array(
        [token for slot in slots for token in sequences[slot][: index[slot].n_tokens]],
        int,
    )
    end_offsets = np.flatnonzero(token_stream == encoder.end_id) + 1
    texts = [
        library.decode(ids[:-1].tolist())
        for ids in np.split(token_stream, end_offsets)[:-1]
    ]
    assert Counter(texts) == Counter(text or "" for _, text in read_texts(corpus))
    assert np.array_equal(list(reader.sequences(first_slot=450)), sequences[450:])


def test_shard_files_depend_on_key_but_not_partitioning(documents, encoder, tmp_path):
    def write_and_read_shards(name, docs, key, num_waves):
        write_shards(docs, encoder, str(tmp_path / name), key, 64, 50, num_waves)
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    docs = documents([random_text(seed, 50) for seed in range(60)])
    assert (
        write_and_read_shards("a", docs, "1", 1)
        == write_and_read_shards("b", docs.repartition(3), "1", 2)
        != write_and_read_shards("c", docs, "2", 1)
    )
    with pytest.raises(FileExistsError):
        write_and_read_shards("a", docs, "1", 1)


def test_token_shards_query_indexes_all_tokens(spark, odd_corpus, library):
    index = queries.token_shards(spark, odd_corpus).collect()
    rows = read_texts(odd_corpus)
    assert sum(row.n_tokens for row in index) == sum(
        len(library.encode(text or "")) + 1 for _, text in rows
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in rows
    }
