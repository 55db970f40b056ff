"""Tests for source mixing against targets computed with exact arithmetic."""

import hashlib
import heapq
import json
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
import xxhash

from rollbook.llm import queries
from rollbook.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    apply_mix,
    plan_mix,
    with_mix_position,
)
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    edge_case_documents,
    make_documents_df,
    read_documents,
)
from tests.support import assert_rows, make_df, rows


def count_words(text):
    return len((text or "").encode().split())


def exact_targets(data):
    sizes = Counter()
    for _, text, source in data:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        budget_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def generate_skewed_documents():
    rng = random.Random(1)
    names = ["Z", "a", "b", "é", "🙂", "\uffff", None]
    sources = rng.choices(names, [1, 60, 20, 4, 9, 6, 8], k=900)
    return [
        (doc_id, "w " * rng.randint(0, 30), source)
        for doc_id, source in enumerate(sources)
    ]


def build_mix_plan(docs, **options):
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, [5, 2, 1]), **options)


def check_report(report, data):
    sizes, targets = exact_targets(data)
    expected_doc_sizes = Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in data
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_doc_sizes
    by_source = defaultdict(list)
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert abs(sum(r.taken for r in source_rows) - targets[source]) <= max(
            r.size for r in source_rows
        )
    assert sum(row.taken for row in report) <= sizes.total()


@pytest.mark.parametrize(
    "data",
    [generate_skewed_documents(), edge_case_documents(), []],
    ids=["uneven", "awkward", "empty"],
)
def test_each_source_is_within_one_document_of_its_target(spark, tmp_path, data):
    make_documents_df(spark, data).write.parquet(str(tmp_path / "documents.parquet"))
    check_report(queries.source_mix(spark, str(tmp_path)).collect(), data)


def test_source_mix_report_on_sample_data(spark, sample):
    data_dir = sample / "sf0.01"
    check_report(
        queries.source_mix(spark, str(data_dir)).collect(), read_documents(data_dir)
    )


def test_mix_is_proportional_in_every_prefix_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        make_documents_df(spark, generate_skewed_documents(), partitions)
        for partitions in (1, 7)
    )
    mixed = apply_mix(
        single_partition_df, build_mix_plan(single_partition_df)
    ).collect()
    assert (
        mixed
        == apply_mix(multi_partition_df, build_mix_plan(multi_partition_df)).collect()
    )
    assert {tuple(row) for row in mixed} <= {
        (*row, *COLLIDING_COLUMNS) for row in generate_skewed_documents()
    }

    sizes, targets = exact_targets(generate_skewed_documents())
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += count_words(row.text)
        progress = word_counts.total() / sizes.total()
        assert all(
            abs(word_counts[source] - progress * targets[source]) < 60
            for source in targets
        )


def test_respects_custom_weights_and_budget(spark):
    sizes = compute_document_sizes(
        make_documents_df(spark, generate_skewed_documents())
    )
    weights = [
        ("a", 0.25),
        ("a", 0.5),
        ("b", 0.25),
        ("é", 0.0),
        ("Z", None),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        sizes, make_df(spark, "source string, weight double", weights), budget=1000
    )
    assert_rows(
        rows(plan.targets.filter("target > 0"), "source", "target"),
        [("a", 750), ("b", 250)],
    )

    schedule = plan.schedule.orderBy("finish_time", "key").collect()
    *positions, total = accumulate((row.size for row in schedule), initial=0)
    assert [row.position for row in schedule] == positions and 970 < total <= 1000


def expected_mix_order(data):
    """Yield document IDs in weighted fair queuing order, earliest finish time first."""
    sizes, targets = exact_targets(data)

    def schedule_source(source):
        shuffled = sorted(
            sampling_sort_key(*row)
            for row in data
            if row[2] == source and count_words(row[1])
        )
        queued_words = 0
        for _, key, doc_id, size in shuffled * 3:
            if queued_words < targets[source]:
                queued_words += size
                yield queued_words / targets[source], key, doc_id, size

    total = 0
    for *_, doc_id, size in heapq.merge(*map(schedule_source, targets)):
        if (total := total + size) <= sizes.total():
            yield doc_id


def sampling_sort_key(doc_id, text, source):
    fields = {"doc_id": doc_id} | ({} if source is None else {"source": source})
    fields_json = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    key = hashlib.md5(f"{fields_json}:{text}".encode()).digest()
    sampling_hash = xxhash.xxh64_intdigest(
        key, xxhash.xxh64_intdigest((42).to_bytes(4, "little"), 42)
    )
    return sampling_hash ^ 1 << 63, key, doc_id, count_words(text)


def test_mix_order_matches_serial_fair_queuing(spark):
    docs = make_documents_df(spark, generate_skewed_documents())
    mixed_ids = [row.doc_id for row in apply_mix(docs, build_mix_plan(docs)).collect()]
    assert mixed_ids == list(expected_mix_order(generate_skewed_documents()))


def test_with_mix_position_restores_proportional_interleaving(spark):
    data = generate_skewed_documents()
    mixed = [data[doc_id] for doc_id in expected_mix_order(data)]
    ordered_rows = (
        with_mix_position(make_documents_df(spark, mixed), "at").orderBy("at").collect()
    )
    *positions, total = accumulate(
        (count_words(row.text) for row in ordered_rows), initial=0
    )
    assert [row.at for row in ordered_rows] == positions
    assert Counter(row[:-1] for row in ordered_rows) == Counter(
        (*row, *COLLIDING_COLUMNS) for row in mixed
    )
    for source, target in exact_targets(data)[1].items():
        source_rows = [row for row in ordered_rows if row.source == source]
        assert [row.doc_id for row in source_rows] == [
            row[0] for row in mixed if row[2] == source
        ]
        for row, cumulative_words in zip(
            source_rows,
            accumulate(count_words(row.text) for row in source_rows),
            strict=True,
        ):
            assert abs(cumulative_words - row.at / total * target) < 60
