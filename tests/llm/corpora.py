"""Small test corpora. All texts, languages and toxic terms are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "content count key row label score kept digest fingerprint n_tokens cluster rank ids spans".split()


def random_text(seed: int, num_words: int, alphabet: str = "aeiouéßbdklmnrst") -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers null and duplicate IDs, duplicate rows, ties, and null, blank, very short, periodic and very long texts.
EDGE_CASE_TEXTS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "x",
            "Two words",
            "日本語 😀 ▁ \x00",
            "12 34",
            "  a  b \r\n\r\n c \n c \n",
        ]
    ),
    (8, random_text(1, 30_000)),
    (9, "ha " * 400),
    (10, "z" * 700),
    (11, random_text(2, 80)),
    (11, random_text(2, 80)),
    (12, random_text(2, 80)),
    (12, random_text(3, 80)),
    (-(2**63), random_text(3, 80).replace(" ", "\n\n")),
    (None, random_text(4, 80)),
    (None, random_text(2, 80)),
    (None, None),
]


def write_corpus(
    folder: Path, texts: list[tuple], labels: list[tuple] = (), **columns: list
) -> str:
    """Write (doc_id, text) rows to the ``documents`` table and (doc_id, quality, toxic) rows to ``labels``."""
    string_cols = {
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        **columns,
    }
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in texts], pa.int64()),
        "text": pa.array([text for _, text in texts], pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in string_cols.items()},
        "n_chars": pa.array(
            [text and len(text) or None for _, text in texts], pa.int64()
        ),
    }
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.table(documents), folder / "documents.parquet")
    label_records = [dict(zip(label_schema.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, label_schema), folder / "labels.parquet"
    )
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    def cycle(*values: str | None) -> list[str | None]:
        return [values[i % len(values)] for i in range(len(EDGE_CASE_TEXTS))]

    labels = [
        (3, 1, 0),
        (4, None, None),
        (9, 0, 0),
        (9, 1, 1),
        (11, 1, 0),
        (None, 0, 1),
        (99, 0, 1),
    ]
    extra_cols = dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], cycle("extra", None))
    return write_corpus(
        folder,
        EDGE_CASE_TEXTS,
        labels,
        lang=cycle("aa", "bb", None),
        source=cycle("hot", None),
        **extra_cols,
    )


def read_texts(folder: str) -> list[tuple]:
    """Return (doc_id, text) for every document in ``folder``."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(sql).to_arrow_table()


def sample_corpus_dir() -> str:
    return data_dir("sf0.001")
