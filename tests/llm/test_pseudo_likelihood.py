"""Tests for WindowNetwork correctness and pseudo-log-likelihood scoring on held-out text."""

import math
import os
import random
import re
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import EDGE_CASE_TEXTS, read_texts, write_corpus
from tests.support import collect_sorted_rows
from yardline.llm import queries
from yardline.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from yardline.llm.pseudo_likelihood import (
    DistributedTrainer,
    Vocabulary,
    encode,
    pseudo_log_likelihood,
)
from yardline.llm.window_network import WindowNetwork

ESCAPED_PUNCTUATION = re.escape(string.punctuation).encode()


def reference_tokenize(text):
    return re.findall(
        b"[%s]|[^\\s%s]+" % (ESCAPED_PUNCTUATION, ESCAPED_PUNCTUATION),
        (text or "").encode().lower(),
    )


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def subwords_of(encoder):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=encoder._ranks(),
        special_tokens={},
    )
    return lambda text: [
        n
        for token in reference_tokenize(text)
        for n in encoding.encode_ordinary(f" {token.decode()}")
    ]


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    initial_params = WindowNetwork.from_counts(np.ones(208), 2, 6, 0).parameters
    return WindowNetwork(
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in initial_params.items()
        }
    )


def test_masked_token_distribution_sums_to_one_and_uses_bidirectional_context(network):
    def predict_distribution(left, right):
        sequences = np.array([[left, token, right] for token in range(208)])
        padded, positions = network.pad(sequences.ravel(), np.arange(209) * 3)
        return np.exp(network.log_probabilities(padded, positions[1::3]))

    assert predict_distribution(1, 2).sum() == pytest.approx(1)
    assert not np.allclose(predict_distribution(1, 2), predict_distribution(3, 2))
    assert not np.allclose(predict_distribution(1, 2), predict_distribution(1, 3))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    batch = network.pad(rng.integers(0, 208, 60), np.array([0, 1, 1, 60]))
    gradients = network.gradients(*batch)
    assert gradients.keys() == network.parameters.keys()
    for name, (index, grad_values) in gradients.items():
        gradient = np.zeros_like(network.parameters[name])
        gradient[index] = grad_values
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed_network = WindowNetwork(
            network.parameters | {name: network.parameters[name] + perturbation}
        )
        loss_delta = (
            network.log_probabilities(*batch).sum()
            - perturbed_network.log_probabilities(*batch).sum()
        )
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_untrained_network_matches_smoothed_unigram_distribution_for_large_vocabulary():
    counts = np.arange(50_000)[::-1]
    untrained = WindowNetwork.from_counts(counts, 2, 6, 0)
    log_probs = untrained.log_probabilities(
        *untrained.pad(np.arange(0, 50_000, 7), np.array([0, 7143]))
    )
    assert np.allclose(
        log_probs, np.log((counts + 1) / (counts + 1).sum())[::7], atol=1e-3
    )


def test_vocabulary_has_exact_counts(documents, encoder, subwords_of):
    texts = [
        "B a, b",
        None,
        "c A b",
        "d\u00a0 \u00a0e",
        *(text for _, text in EDGE_CASE_TEXTS),
    ]
    encoded_df = encode(documents(texts), encoder)
    assert [
        np.frombuffer(ids, encoder.dtype).tolist()
        for *_, ids in collect_sorted_rows(encoded_df)
    ] == list(map(subwords_of, texts))
    vocabulary = Vocabulary.count(encoded_df, encoder)
    counts = Counter(n for text in texts for n in subwords_of(text))
    ids_by_rank = sorted(range(encoder.end_id), key=lambda n: -counts[n])
    assert vocabulary.ranks.argsort().tolist() == ids_by_rank
    assert vocabulary.counts.tolist() == [counts[n] for n in ids_by_rank]


def test_rare_word_scores_depend_on_subwords_and_context(spark, tmp_path):
    common_text = " ".join(f"w{i}" for i in range(4000))
    texts = [
        "silent garden river",
        "silent river garden",
        "tnlsie nrdgae rrvie",
        *[common_text] * 8,
    ]
    scored_rows = collect_sorted_rows(
        queries.lm_scoring(spark, write_corpus(tmp_path, list(enumerate(texts))))
    )
    original, reordered, scrambled = (row[2] for row in scored_rows[:3])
    assert scrambled < original - 1
    assert reordered != pytest.approx(original, abs=1e-4)


def test_distributed_training_learns_word_order_independent_of_partitioning(
    documents, encoder, subwords_of
):
    rng = random.Random(3)

    def make_cyclic_sequence(length):
        return [
            f"w{i % 40}"
            for start in [rng.randrange(40)]
            for i in range(start, start + length)
        ]

    docs = documents([" ".join(make_cyclic_sequence(50)) for _ in range(1500)])
    vocabulary = Vocabulary.count(encode(docs, encoder), encoder)
    trainer = DistributedTrainer(
        rounds=2, shard_tokens=2000, mask_rate=1.0, learning_rate=0.1
    )
    model, repartitioned_model = (
        trainer.fit(encode(df, encoder), vocabulary)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(
        model.parameters["embeddings"], repartitioned_model.parameters["embeddings"]
    )
    words = make_cyclic_sequence(200)
    held_out_df = documents(
        [" ".join(words), " ".join(rng.sample(words, 200)), "qzjxkvqzjx " * 200]
    )
    ordered, shuffled, gibberish = collect_sorted_rows(
        pseudo_log_likelihood(encode(held_out_df, encoder), vocabulary, model)
    )
    assert ordered[3] < 2 and 40 < shuffled[3] < gibberish[3]
    ids = vocabulary.ranks[subwords_of(" ".join(words))]
    expected = model.log_probabilities(*model.pad(ids, np.array([0, len(ids)]))).sum()
    assert ordered[2] == pytest.approx(expected, rel=1e-3)


def test_model_weights_are_not_copied_to_local_disk_per_job(spark, tmp_path):
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    files_before = set(broadcast_dir.iterdir())
    texts = [f"silent garden river {i}" for i in range(20)]
    scores_df = queries.lm_scoring(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    assert len(scores_df.collect()) == 20
    assert (
        sum(file.stat().st_size for file in set(broadcast_dir.iterdir()) - files_before)
        < 8 * 2**20
    )


def test_query_scores_every_token_of_every_document(spark, corpus):
    scored_rows = queries.lm_scoring(spark, corpus).collect()
    expected = [
        (doc_id, len(reference_tokenize(text))) for doc_id, text in read_texts(corpus)
    ]
    assert Counter(row[:2] for row in scored_rows) == Counter(expected)
    for _, n_tokens, log_likelihood, perplexity in scored_rows:
        assert (
            -math.inf < log_likelihood < 0 < perplexity
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )
