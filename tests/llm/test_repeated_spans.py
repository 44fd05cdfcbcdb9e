"""Tests that compare suffix-array deduplication with a brute-force sliding-window implementation."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpora import random_text, read_texts
from tests.support import collect_sorted_rows
from yardline.llm import queries
from yardline.llm.repeated_spans import RepeatedSpanFinder


def brute_force_dedup(texts, length):
    """Yield (original bytes, removed spans, retained bytes) for each text."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[start : start + length] for start in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for content, doc_windows in zip(contents, windows):
        removal_mask = bytearray(len(content))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removal_mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield content, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained


def test_query_matches_brute_force(spark, corpus):
    rows = read_texts(corpus)
    expected = [
        (
            doc_id,
            len(content),
            len(content) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, _), (content, spans, retained) in zip(
            rows, brute_force_dedup([text for _, text in rows], 200)
        )
    ]
    assert Counter(
        collect_sorted_rows(queries.suffix_array_dedup(spark, corpus))
    ) == Counter(expected)


def test_spans_match_brute_force_with_skewed_anchors_and_spilling_shards(documents):
    rng = random.Random(3)
    shared_text = random_text(5, 12)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    texts = [
        make_noise()
        + shared_text[rng.randint(0, 30) : rng.randint(31, 80)]
        + make_noise()
        for _ in range(300)
    ]
    texts += [
        "q" * 24,
        "r" * 25,
        "stu" * 9,
        "1234567890ab",
        "cdefghijklmn",
        "1234567890abcdefghijklmn",
    ]
    spans_df = RepeatedSpanFinder(length=24, shard_bytes=2000, block=8, crowd=3).spans(
        documents(texts)
    )
    expected = [
        (spans, retained) for _, spans, retained in brute_force_dedup(texts, 24)
    ]
    assert [
        (row.spans, row.kept) for row in spans_df.orderBy("doc_id").collect()
    ] == expected


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(frame):
    shared_text = random_text(6, 60)
    texts = [
        f"aé{shared_text}ñb",
        f"c©{shared_text}üd",
        f"\n{shared_text} ",
        None,
        " ",
        "untouched",
    ]
    rows = [(doc_id, text, -1, doc_id) for doc_id, text in enumerate(texts)]
    docs = frame("doc_id LONG, text STRING, n_chars INT, spans INT", *rows)
    cleaned_df = RepeatedSpanFinder().remove(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned_df) == [
        (0, "ab", 2, 0),
        (1, "cd", 2, 1),
        *rows[3:],
    ]
