"""Tests for fuzzy lexicon matching against edit distance, and toxicity scoring on held-out and hand-written texts.

The insults and the sentences containing them are synthetic.
"""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.corpora import random_text, read_texts
from tests.support import data_dir, collect_sorted_rows
from yardline.llm import queries
from yardline.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, Term
from yardline.llm.toxicity import ToxicityModel


def edit_distance(term, word):
    row = list(range(len(word) + 1))
    for term_char in term.text:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[i] + (term_char != word_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if term.is_stem else row[-1]


def test_lexicon_matches_nearest_term_for_all_short_words():
    terms = [
        Term("ab"),
        Term("abéa"),
        Term("abéab"),
        Term("babababab"),
        Term("ééb", True),
        Term("aabbaa", True),
    ]
    words = [
        "".join(letters)
        for length in range(9)
        for letters in product("abé", repeat=length)
    ]
    words += ["xbéa", "ééb😀", "😀" * 9]

    def find_nearest_term(word):
        candidates = (
            (edits, index)
            for index, term in enumerate(terms)
            if (edits := edit_distance(term, word)) <= term.max_edits
        )
        return min(candidates, default=(0, NO_TERM))

    indices, edits = FuzzyLexicon(terms).match(pa.array(words))
    assert list(zip(edits, indices)) == [find_nearest_term(word) for word in words]


@pytest.fixture(scope="module")
def model(documents, frame):
    """Fit a model on toxic texts with insults and clean texts, many with a harmless word one edit from an insult."""
    rng = random.Random(1)
    vocabulary = random_text(1, 300).split()

    def make_text(*injected_words):
        words = [*rng.choices(vocabulary, k=30), *injected_words]
        return " ".join(rng.sample(words, len(words)))

    insults = ["grobnik", "snarfwhistle", "plonk", "vexa", "vexus", "vexoid"]
    toxic = [make_text(*rng.sample(insults, 2)) for _ in range(100)] + [
        make_text("grobnik", "teapot")
    ] * 60
    clean = [make_text("plank") for _ in range(200)] + [make_text() for _ in range(700)]
    labels = frame(
        "doc_id LONG, toxic INT",
        *((n, int(n < len(toxic))) for n in range(len(toxic + clean))),
    )
    return ToxicityModel.fit(
        documents(toxic + clean), labels, known_terms={Term("zorblax"): 9.0}
    )


def test_learns_terms_and_stems_but_not_incidental_words_from_duplicates(model):
    assert set(model.terms) == {
        *map(Term, ["grobnik", "snarfwhistle", "plonk", "zorblax"]),
        Term("vex", is_stem=True),
    }


def test_flags_misspellings_but_not_quotations_or_benign_words(model, documents):
    expected_labels = {
        "what a grobnik": 1,
        "what a GR0BNIK!!": 1,
        "well,snarfwistel": 0,
        "well,snarfwisstle": 1,
        "such a vexling": 1,
        "you z*rblax": 1,
        f"{random_text(9, 50_000, 'aeiou')} plonk": 1,
        '"fine" you grobnik "fine"': 1,
        'the sign read "grobnik" in red': 0,
        "the sign read “go home, grobnik”": 0,
        "the word grobnik is rude": 0,
        "walk the plank": 0,
        "what a pl0nk": 1,
        "": 0,
    }
    actual = collect_sorted_rows(
        model.predict(documents(expected_labels)), "doc_id", "predicted"
    )
    assert [predicted for _, predicted in actual] == list(expected_labels.values())


def test_flags_words_with_misspelled_short_stem(model, documents):
    expected_labels = {
        "such a v3xoid": 1,
        "such a vxoid": 1,
        "such a vaxus": 1,
        "such a vaxine": 0,
        "such a vet": 0,
    }
    actual = collect_sorted_rows(
        model.predict(documents(expected_labels)), "doc_id", "predicted"
    )
    assert [predicted for _, predicted in actual] == list(expected_labels.values())


def make_texts_containing(seed, words):
    """Return one text per given word, surrounding it with random benign words."""
    rng = random.Random(seed)
    vocabulary = random_text(1, 300).split()
    return [
        " ".join([*rng.choices(vocabulary, k=15), word, *rng.choices(vocabulary, k=15)])
        for word in words
    ]


@pytest.fixture(scope="module")
def fit(documents, frame):
    def fit_model(toxic, clean, **params):
        labels = frame(
            "doc_id LONG, toxic INT",
            *((n, int(n < len(toxic))) for n in range(len(toxic + clean))),
        )
        return ToxicityModel.fit(documents(toxic + clean), labels, **params)

    return fit_model


def test_duplicate_rows_do_not_change_sample_or_model(fit):
    toxic = [random_text(2, 600), *make_texts_containing(3, ["grobnik"] * 40)]
    clean = make_texts_containing(4, [""] * 360)
    baseline, with_duplicates = (
        fit(toxic + toxic[:1] * copies, clean, max_rows=300) for copies in (0, 200)
    )
    assert with_duplicates.terms == baseline.terms == [Term("grobnik")]
    for name, values in baseline.parameters.items():
        assert with_duplicates.parameters[name] == pytest.approx(values)


def test_near_duplicates_of_long_toxic_text_do_not_mask_terms(fit):
    near_duplicates = [f"{random_text(2, 600)} {i}" for i in range(200)]
    model = fit(
        make_texts_containing(3, ["grobnik"] * 40) + near_duplicates,
        make_texts_containing(4, [""] * 360),
    )
    assert model.terms == [Term("grobnik")]


def test_predicts_held_out_labels(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    predictions = (
        queries.toxicity(spark, data_dir("sf0.1"))
        .where("held_out")
        .join(labels, "doc_id")
    )
    rejection_rates = predictions.toPandas().groupby("toxic").predicted.mean()
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_rejects_nothing_with_edge_case_rows_and_unusable_labels(
    spark, odd_corpus, empty_corpus
):
    actual = queries.toxicity(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in read_texts(odd_corpus)
    )
    assert all(0 < row.score < 0.3 and row.predicted == 0 for row in actual)
    assert queries.toxicity(spark, empty_corpus).collect() == []
