"""Tests for the corpus pipeline stages, individually and end to end."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import fingerprints, licenses, queries
from rollbook.llm.corpus import read_table
from rollbook.llm.packing import DEFAULT_TOKENIZER
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    edge_case_documents,
    make_documents_df,
    generate_prose,
)
from tests.support import Stopped, assert_rows, rows, session_with, stop_at_commit


def stage_results(spark, docs):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_applies_its_transformation(spark):
    texts = {n: generate_prose(n, 150) for n in range(120)}
    duplicate_text = generate_prose(999, 200)
    data = [
        (n, f"{text}\nShare this page.", f"site{n % 6}") for n, text in texts.items()
    ]
    data += [(200 + n, duplicate_text, f"site{n}") for n in range(6)]
    # Synthetic spam documents.
    data += [(300 + n, f"BUY{n}$$$ NOW!!! " * 60, "site0") for n in range(15)]

    filtered, cleaned, deduplicated, mixed, packed = stage_results(
        spark, make_documents_df(spark, data)
    )
    assert rows(filtered, "doc_id") == Counter(
        (row[0],) for row in data if row[0] < 300
    )
    texts |= dict.fromkeys(range(200, 206), duplicate_text)
    assert rows(cleaned, "doc_id", "text") == Counter(texts.items())
    assert rows(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in texts if doc_id <= 200
    )
    source_counts = rows(mixed, "source")
    assert (
        source_counts["site3",]
        > 2 * source_counts["site4",]
        > 3 * source_counts["site5",]
    )
    assert rows(packed.filter("start = 0"), "doc_id") == rows(mixed, "doc_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, name, stage):
    docs = make_documents_df(spark, [])
    result = stage(spark, docs, "unused")
    assert result.isEmpty() and (name == "packing" or result.dtypes == docs.dtypes)


def assert_stage(spark, stage, input_rows, expected):
    result = stage(spark, make_documents_df(spark, input_rows), "unused")
    assert_rows(result, [(*row, *COLLIDING_COLUMNS) for row in expected])


def test_quality_stage_drops_only_blank_texts_from_edge_case_prose(spark):
    input_rows = [row for row in edge_case_documents() if row[0] not in (7, 2**62)]
    non_blank_rows = [row for row in input_rows if (row[1] or "").split()]
    assert_stage(spark, corpus_pipeline.filter_quality, input_rows, non_blank_rows)


def test_boilerplate_stage_leaves_edge_case_rows_unchanged(spark):
    assert_stage(
        spark,
        corpus_pipeline.remove_boilerplate,
        edge_case_documents(),
        edge_case_documents(),
    )


def test_deduplication_stage_keeps_first_edge_case_row_per_group(spark):
    first_row_by_words = {
        tuple((row[1] or "").split()): row
        for row in reversed(edge_case_documents())
        if any(row)
    }
    assert_stage(
        spark,
        corpus_pipeline.drop_near_duplicates,
        edge_case_documents(),
        first_row_by_words.values(),
    )


def test_mixing_stage_samples_edge_case_rows_once_when_source_sizes_match_weights(
    spark,
):
    long_text = generate_prose(1, 50_000)
    duplicate_row = (None, generate_prose(2, 10_000), "b")
    non_blank_rows = [
        (1, long_text, "a"),
        duplicate_row,
        duplicate_row,
        (1, generate_prose(3, 10_000), None),
    ]
    blank_rows = [(None, None, None), (2, "", "a"), (3, " \n", "b")]
    assert_stage(
        spark, corpus_pipeline.mix_sources, non_blank_rows + blank_rows, non_blank_rows
    )


def test_packing_stage_packs_edge_case_rows_without_truncation(spark):
    pieces = materialize(
        corpus_pipeline.pack(
            spark, make_documents_df(spark, edge_case_documents()), "unused"
        )
    )
    encode = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    ).encode
    sizes = [
        (n, len(encode(text or "", add_special_tokens=False)) + 1)
        for n, text, _ in edge_case_documents()
    ]
    assert_rows(rows(pieces.filter("start = 0"), "doc_id", "doc_tokens"), sizes)
    assert sum(piece.length for piece in pieces.collect()) == sum(
        size for _, size in sizes
    )


def test_packing_preserves_mix_proportions_regardless_of_partitioning(spark):
    # The first source in the table has a quarter of the words; the second is upsampled 3x.
    mixed = [
        (n, generate_prose(n, 400), "ab"[n // 200])
        for n in [*range(400), *range(200, 400)]
    ]
    mixed += mixed[-200:]
    results = []
    for partitions in (1, 5):
        session = session_with(spark, {"spark.sql.shuffle.partitions": partitions})
        pieces = corpus_pipeline.pack(
            session, make_documents_df(session, mixed, partitions), "unused"
        )
        results.append(
            sorted(pieces.select("sequence_id", "offset", "doc_id", "length").collect())
        )
    assert results[0] == results[1]

    token_counts = Counter()
    for piece in results[0]:
        token_counts[piece.doc_id < 200] += piece.length
        assert abs(token_counts[True] - token_counts.total() / 4) <= 2 * 2048


def test_run_matches_chained_stages_and_keeps_n_chars_consistent(spark, sample):
    data_dir = str(sample / "sf0.001")
    *_, mixed, packed = stage_results(spark, read_table(spark, data_dir, "documents"))
    assert mixed.filter("n_chars <> length(text)").count() == 0
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(packed)


def test_resumed_run_repeats_only_the_interrupted_stage(spark, tmp_path, monkeypatch):
    make_documents_df(spark, edge_case_documents()[:-2]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    started_stages = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def track_stage(name, stage):
        return name, lambda *args: started_stages.append(name) or stage(*args)

    def run_cli(output, *options):
        monkeypatch.setattr(
            sys, "argv", ["", str(tmp_path), f"{tmp_path}/{output}", *options]
        )
        corpus_pipeline.main()
        return rows(spark.read.parquet(f"{tmp_path}/{output}"))

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    expected = run_cli("unbroken")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [track_stage(*s) for s in corpus_pipeline.STAGES]
    )
    stop_at_commit(monkeypatch, stage_names[1])
    with pytest.raises(Stopped):
        run_cli("resumed", "--stages", f"{tmp_path}/stages")
    assert run_cli("resumed", "--stages", f"{tmp_path}/stages") == expected
    assert started_stages == stage_names[:2] + stage_names[1:]

    stage_metrics = [
        Catalog(spark, f"{tmp_path}/stages/{name}").manifest["notes"]
        for name in stage_names
    ]
    assert [metrics["rows_in"] for metrics in stage_metrics] == [
        12,
        *(metrics["rows_out"] for metrics in stage_metrics[:-1]),
    ]
    assert stage_metrics[-1]["rows_out"] == expected.total() > 0

    make_documents_df(spark, []).write.parquet(f"{tmp_path}/other/documents.parquet")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(
            spark, f"{tmp_path}/other", f"{tmp_path}/stages"
        )


def test_native_operators_avoid_python_udfs_and_cross_joins(spark, sample):
    data_dir = str(sample / "sf0.001")
    docs = read_table(spark, data_dir, "documents")
    shuffle_free_dfs = [fingerprints.order_minhash(docs), licenses.scan_licenses(docs)]
    for result in [*shuffle_free_dfs, queries.source_mix(spark, data_dir)]:
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )
    for result in shuffle_free_dfs:
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_workers_do_not_require_package_installation(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from rollbook.llm import packing, simhash
from rollbook.session import build_session
docs = build_session({{"spark.master": "local[1]"}}).sql("SELECT 1 AS doc_id, 'a b c' AS text")
assert packing.pack_sequences(docs).collect() and simhash.simhash(docs).collect()
"""
    environment = {**os.environ, "PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
