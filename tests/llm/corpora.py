"""Small test corpora. All text is synthetic."""

import random

import duckdb

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "é",
    "vor",
    "ni",
    "sha",
    "ß",
    "ul",
    "de",
    "pra",
    "on",
]
_FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in"]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "key",
    "facts",
    "size",
    "words",
    "line",
    "copy",
    "score",
    "quality",
    "rank",
    "a.b",
]


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.3:
            word = rng.choice(_FUNCTION_WORDS)
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [85, 6, 9])[0])
    return " ".join(words)


def edge_case_documents():
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    return [
        (1, generate_prose(1, 80), "a"),
        (1, generate_prose(1, 80), "a"),
        (1, generate_prose(2, 60), "b"),
        (2, generate_prose(1, 80), None),
        (None, generate_prose(3, 40), "b"),
        (None, generate_prose(1, 80), "c"),
        (None, None, None),
        (3, None, "a"),
        (4, "", "b"),
        (5, " \t\n\r\n", ""),
        (6, "one", "c"),
        (
            7,
            "ÉCOLE İstanbul \u212a 日本語のテキスト 🙂\x00 non\u00a0breaking\u2028end",
            "é",
        ),
        (-8, generate_prose(4, 70_000), "a"),
        (2**62, "x" * 30_000, "c"),
    ]


def make_documents_df(spark, data, partitions=3):
    """Build a ``(doc_id, text, source)`` DataFrame with extra columns to test name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
    padded_rows = [(*row, *COLLIDING_COLUMNS) for row in data]
    return make_df(
        spark, f"{DOCUMENT_SCHEMA}, {extra_schema}", padded_rows
    ).repartition(partitions)


def query_corpus(folder, sql):
    """Run a DuckDB query against the corpus tables in ``folder`` and return its rows."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.execute(sql).fetchall()


def read_documents(folder):
    return query_corpus(folder, "SELECT doc_id, text, source FROM documents")
