"""Tests for every text operator on the kinds of malformed input found in real web crawls."""

import pytest
from pyspark.sql.functions import col, concat, get, lit

from rollbook.llm import (
    fingerprints,
    licenses,
    lines,
    mixing,
    packing,
    quality,
    simhash,
    substrings,
    urls,
)
from rollbook.scratch import materialize
from tests.llm.corpora import generate_prose
from tests.support import make_df

# Synthetic texts, deliberately corrupted with stray bytes, truncated sequences and surrogates.
INVALID_UTF8 = [
    b"caf\xe9 au lait",
    b"cut off \xe6\x97",
    b"\x80\xff\xfe",
    b"half \xed\xa0\xbd pair",
]

# Every column name that the operators use internally, some with different casing.
INTERNAL_COLUMN_NAMES = """
    KEY key_ Facts facts_ rest copy_ _salt _lot bytes chunk content epoch fingerprint first hashes
    home line_no line_nos site spans start stripe queue votes at before words
""".split()


def mixed(docs):
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, [1]))
    )


COLUMN_PRESERVING_OPERATORS = {
    "mixing": mixed,
    "quality": lambda docs: quality.score_quality(
        docs, quality.fit_quality_model(docs)
    ),
    "fingerprints": lambda docs: fingerprints.order_minhash(docs, output="signature"),
    "simhash": simhash.drop_near_duplicates,
    "lines": lambda docs: lines.remove_boilerplate(docs, 1),
    "substrings": substrings.remove_repeated_substrings,
    "licenses": licenses.scan_licenses,
}
OPERATORS = {
    **COLUMN_PRESERVING_OPERATORS,
    "packing": lambda docs: packing.explode_pieces(packing.pack_sequences(docs)).filter(
        "start = 0"
    ),
}


@pytest.fixture(scope="module")
def damaged(spark):
    data = [
        (n, generate_prose(n, 30).encode() + b"\n" + suffix)
        for n, suffix in enumerate(INVALID_UTF8)
    ]
    docs = make_df(spark, "doc_id int, text binary", data)
    extra_columns = {name: lit(name) for name in ["source", *INTERNAL_COLUMN_NAMES]}
    return materialize(
        docs.withColumns({"text": col("text").cast("string"), **extra_columns})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_documents_with_invalid_utf8_int_ids_and_colliding_columns(
    damaged, name
):
    result = materialize(OPERATORS[name](damaged))
    assert sorted(row.doc_id for row in result.select("doc_id").collect()) == [
        0,
        1,
        2,
        3,
    ]
    if name in COLUMN_PRESERVING_OPERATORS:
        preserved_columns = [
            column
            for column in INTERNAL_COLUMN_NAMES
            if (name, column) != ("substrings", "spans")
        ]
        assert set(result.select(*preserved_columns).collect()) == {
            tuple(preserved_columns)
        }


def test_url_filter_handles_invalid_utf8_and_preserves_columns(damaged):
    host = get(lit(["a.com", "a.net", "a.org", "a.org"]), "doc_id")
    pages = damaged.withColumn("url", concat(lit("http://"), host, lit("/"), "text"))
    rules = [urls.UrlRule(urls.ALLOW, "com"), urls.UrlRule(urls.BLOCK, "net")]
    allowed = urls.filter_allowed_pages(pages, rules).select(
        "doc_id", *INTERNAL_COLUMN_NAMES
    )
    assert sorted(allowed.collect()) == [
        (doc_id, *INTERNAL_COLUMN_NAMES) for doc_id in (0, 2, 3)
    ]
