"""Compare histogram-based top-k selection with a brute-force sort of all scores."""

import math
import random

import pytest
from pyspark.errors import PySparkException

from rollbook.llm import queries, queries_sql
from rollbook.llm.top_k import quantize, top_k_search
from tests.llm.corpora import query_corpus
from tests.support import assert_rows, make_df


def make_vectors_df(spark, data):
    schema = "vec_id long, vector array<long>, row string, low string, score string"
    return make_df(spark, schema, [(*row, "", "", "") for row in data])


def brute_force(query_rows, candidate_rows, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(query_rows):
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in filter_valid(candidate_rows)
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def check(spark, query_rows, candidate_rows, k, **options):
    result_df = top_k_search(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, candidate_rows),
        k,
        **options,
    )
    assert_rows(result_df, brute_force(query_rows, candidate_rows, k))


def test_multiple_blocks_and_passes_with_ties(spark):
    rng = random.Random(1)
    data = [
        (
            vec_id,
            [9, 9, 9] if vec_id % 3 == 0 else [rng.randint(-9, 9) for _ in range(3)],
        )
        for vec_id in rng.sample(range(-500, 500), 300)
    ]
    check(spark, data[:70], data, 7, histogram_bits=3, block_values=90)


@pytest.mark.parametrize("k", [2, 20])
def test_nulls_ragged_vectors_and_duplicate_rows(spark, k):
    data = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-4]),
        (2, []),
        (3, [-1, -2, 5]),
        (4, [0, 0]),
        (7, [2]),
    ]
    data += [(None, [5, 5]), (5, None), (6, [9, None])]
    check(spark, data, data, k)


@pytest.mark.parametrize(
    "asked, offered", [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_eligible_candidates(spark, asked, offered):
    check(spark, asked, offered, 3)


def test_scores_beyond_double_precision_are_exact(spark):
    data = [(vec_id, [2**29 + 1, vec_id]) for vec_id in range(6)]
    check(spark, data, data, 2, histogram_bits=15)


def test_overflow_raises_only_for_returned_scores(spark):
    large_vectors = [
        (1, [2**40, 2**40]),
        (2, [2**40, 3 - 2**40]),
        (3, [-(2**60), 0]),
        (4, [-2, 1]),
    ]
    check(spark, large_vectors[:1], large_vectors, 2, histogram_bits=16)
    with pytest.raises(PySparkException, match="query 1 overflows"):
        check(spark, large_vectors[:1], large_vectors, 3, histogram_bits=16)


def test_large_norm_query_among_small_vectors(spark, tmp_path):
    data = [(0, [1e7, 0.0]), *((5 * n, [n / 4 - 2, 1.0]) for n in range(1, 20))]
    embeddings_df = make_df(spark, "vec_id long, embedding array<float>", data)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in data
    ]
    expected = brute_force([row for row in quantized if row[0] % 50 == 0], quantized, 5)
    assert_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    data = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]]
    quantized_df = make_df(spark, "x array<float>", [(x,) for x in data]).select(
        quantize("x")
    )
    assert [row[0] for row in quantized_df.collect()] == [[128, -1], [], *[None] * 4]


def test_nearest_embeddings_matches_sql_on_sample_data(spark, sample):
    folder = sample / "sf0.01"
    expected = query_corpus(folder, queries_sql.NEAREST_EMBEDDINGS)
    assert_rows(queries.nearest_embeddings(spark, str(folder)), expected)
