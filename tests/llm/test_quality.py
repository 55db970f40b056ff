"""Tests for the label model with known accuracies and the quality classifier on held-out data."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries, word_features
from rollbook.llm.corpus import read_table
from rollbook.llm.label_model import fit_label_model
from rollbook.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from rollbook.llm.vocabulary import SLOT_BITS, count_vocabulary
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    edge_case_documents,
    query_corpus,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_rows, rows


def generate_low_quality_text(seed):
    """Generate deliberately corrupted prose for testing."""
    words = generate_prose(seed, 120).split()
    return [
        " ".join(word + "$#" for word in words),
        " ".join(word.upper() + "!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:1] * 120),
    ][seed % 4]


def generate_gibberish(seed, n_words, keep_periods=True):
    """Generate random consonants with the word lengths and punctuation of prose."""
    rng = random.Random(seed)
    prose = generate_prose(seed, n_words)
    template = prose if keep_periods else prose.replace(".", "")
    return "".join(
        rng.choice("bcdfghjklmnpqrstvwxz") if c.isalpha() else c for c in template
    )


def generate_corpus(seeds):
    return [
        (
            n,
            (
                generate_low_quality_text(n // 7)
                if n % 7 == 0
                else generate_prose(n, 20 + n % 300)
            ),
            "s",
        )
        for n in seeds
    ]


def test_em_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    is_good = true_labels[:, 0] > 0
    majority_vote = votes.sum(axis=1) >= 0
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        majority_vote == is_good
    )


@pytest.mark.parametrize("scale", [1e2, 1e9])
def test_correlated_abstentions_are_not_classified_as_low_quality(scale):
    votes = np.array([[1, 1, 1, 1], [1, 1, 0, 0], [-1, -1, -1, 0]])
    model = fit_label_model(votes[:2], scale * np.array([2, 1]))
    assert (model.posterior(votes) > 0.5).tolist() == [True, True, False]


def test_word_statistics_do_not_cross_document_boundaries():
    texts = pa.array(["a b c a b c", None, "c c", "", "LOUD! 12 x# é."])
    words = word_features.split_words(texts, word_features.build_character_flags())
    stats = word_features.statistics(words)
    assert stats["n_words"].tolist() == [6, 0, 2, 0, 4]
    assert stats["echoed"].tolist() == [1 / 6, 0, 0, 0, 0]
    assert stats["stuttered"].tolist() == [0, 0, 0.5, 0, 0]
    assert {
        stats[name][-1] for name in ("shouted", "letterless", "symbolic", "plain")
    } == {0.25}


def expected_word_features(text, character_flags):
    """Yield the hash and feature flags of each word in the text."""
    words, seen_trigrams = (text or "").split(), set()
    for position, word in enumerate(words):
        code_points, trigram = list(map(ord, word)), tuple(
            words[max(position - 2, 0) : position + 1]
        )
        bigram_hashes = [
            (a * 0x01000193 + b) * 0x9E3779B1 % 2**32
            for a, b in pairwise([0, *code_points, 0])
        ]
        flags = sum(
            {
                int(character_flags[min(code_point, 0xFFFF)])
                for code_point in code_points
            }
        )
        flags += word_features.SHORT * (len(word) <= 3) + word_features.ECHO * (
            trigram in seen_trigrams
        )
        flags += word_features.STUTTER * (position > 0 and word == words[position - 1])
        seen_trigrams.add(trigram)
        yield sum(
            bigram_hash ^ bigram_hash >> 15 for bigram_hash in bigram_hashes
        ) % 2**32, flags


def hash_to_slot(word_hash):
    return word_hash * 0x9E3779B97F4A7C15 % 2**64 >> 64 - SLOT_BITS


def test_vocabulary_matches_serial_word_counts(spark):
    data = generate_corpus(range(60)) + edge_case_documents()
    character_flags = word_features.build_character_flags()
    words = (
        word
        for _, text, _ in data
        for word in expected_word_features(text, character_flags)
    )
    counts = Counter(hash_to_slot(word_hash) for word_hash, _ in words)
    common = {slot: count for slot, count in counts.items() if count > 1}
    vocabulary = count_vocabulary(make_documents_df(spark, data))
    assert int.from_bytes(vocabulary.common, "little") == sum(
        1 << slot for slot in common
    )
    assert vocabulary.coverage == sum(common.values()) / counts.total()


def test_vocabulary_does_not_saturate_when_words_outnumber_slots(spark):
    text_expr = "array_join(transform(sequence(1, 1000), n -> concat('the ', xxhash64(id, n))), ' ')"
    vocabulary = count_vocabulary(spark.range(4_000).selectExpr(f"{text_expr} AS text"))
    assert int.from_bytes(vocabulary.common).bit_count() < 2**SLOT_BITS / 1000
    assert vocabulary.coverage == pytest.approx(0.5, abs=0.01)


def test_scores_match_serial_reference(spark):
    data = [
        *generate_corpus(range(10, 150)),
        *edge_case_documents(),
        (9, generate_gibberish(9, 50), "s"),
    ]
    character_flags = word_features.build_character_flags()
    model = fit_quality_model(make_documents_df(spark, data), feature_bits=10)

    def get_weight(feature):
        return model.weights[feature * 0x9E3779B97F4A7C15 % 2**64 >> 54]

    def is_common(word_hash):
        byte, bit = divmod(hash_to_slot(word_hash), 8)
        return model.vocabulary.common[byte] >> bit & 1

    for row in score_quality(make_documents_df(spark, data), model).collect():
        words = list(expected_word_features(row.text, character_flags))
        total = 0
        is_rare = []
        for word_hash, flags in words:
            is_rare.append(not is_common(word_hash))
            repetition = flags & (word_features.STUTTER | word_features.ECHO)
            context = repetition or word_features.STRANGE * (sum(is_rare[-10:]) >= 8)
            total += (
                get_weight(word_hash)
                + get_weight(flags - repetition + 1)
                + get_weight(context + 1)
            )
        log_odds = model.labels.prior_log_odds + total / (len(words) + 5)
        assert row.quality == pytest.approx(
            bool(words) / (1 + math.exp(-log_odds)), abs=1e-4
        )


def test_filter_drops_low_quality_and_keeps_clean_documents(spark):
    model = fit_quality_model(
        make_documents_df(spark, generate_corpus(range(700))), sample_size=300
    )
    held_out_rows = [
        *generate_corpus(range(1000, 1300)),
        (1, "Kalo.", "s"),
        (2, "The renmi.", "s"),
    ]
    filtered_df = filter_by_quality(make_documents_df(spark, held_out_rows), model)
    assert_rows(
        filtered_df, [(*row, *COLLIDING_COLUMNS) for row in held_out_rows if row[0] % 7]
    )


def test_filter_keeps_entire_clean_corpus_with_two_styles(spark):
    def generate_headline(seed):
        return " ".join(
            word.strip(".,")
            for word in generate_prose(seed, 28).split()
            if len(word) > 4
        )

    data = [
        (n, generate_prose(n, 150) if n % 3 else generate_headline(n), "s")
        for n in range(900)
    ]
    docs = make_documents_df(spark, data)
    filtered_df = filter_by_quality(docs, fit_quality_model(docs))
    assert_rows(filtered_df, [(*row, *COLLIDING_COLUMNS) for row in data])


@pytest.mark.parametrize(("shortest_word", "share_caught"), [(4, 1), (1, 0.75)])
def test_filter_drops_gibberish_unless_many_words_are_common_by_chance(
    spark, shortest_word, share_caught
):
    def generate_gibberish_document(n):
        return " ".join(
            word
            for word in generate_gibberish(n, 40 + n).split()
            if len(word) >= shortest_word
        )

    data = [
        (n, generate_prose(n, 40 + n) if n % 9 else generate_gibberish_document(n), "s")
        for n in range(300)
    ]
    docs = make_documents_df(spark, data)
    retained_ids = {
        row.doc_id for row in filter_by_quality(docs, fit_quality_model(docs)).collect()
    }
    dropped_ids = set(range(300)) - retained_ids
    gibberish_ids = set(range(0, 300, 9))
    assert dropped_ids <= gibberish_ids and len(dropped_ids) >= share_caught * len(
        gibberish_ids
    )


def test_filter_drops_gibberish_absent_from_training_data(spark, sample):
    model = fit_quality_model(read_table(spark, str(sample / "sf0.01"), "documents"))
    texts = [
        "$$$ ###",
        *(
            generate_gibberish(1, n, keep_periods)
            for n in (60, 300)
            for keep_periods in (True, False)
        ),
    ]
    docs = make_documents_df(spark, [(1, text, "s") for text in texts])
    assert filter_by_quality(docs, model).isEmpty()


def test_small_corpus_without_repeated_words_is_not_flagged_as_gibberish(spark):
    def generate_sentence(n):
        first, second = (chr(ord("a") + digit) for digit in divmod(n, 26))
        return " ".join(
            first + second + suffix
            for suffix in ("", "a", "lomi", "renka", "vorni", "tus.")
        )

    data = [
        (n, " ".join(map(generate_sentence, range(20 * n, 20 * n + 20))), "s")
        for n in range(30)
    ]
    docs = make_documents_df(spark, data)
    assert filter_by_quality(docs, fit_quality_model(docs)).count() == len(data)


def test_fit_is_independent_of_partitioning(spark):
    single_partition_model, multi_partition_model = (
        fit_quality_model(make_documents_df(spark, generate_corpus(range(200)), n))
        for n in (1, 5)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


@pytest.mark.parametrize(
    "data",
    [edge_case_documents(), [(1, None, "s")], []],
    ids=["awkward", "null", "empty"],
)
def test_scoring_handles_edge_cases(spark, data):
    docs = make_documents_df(spark, data)
    scored_df = score_quality(docs, fit_quality_model(docs))
    assert rows(scored_df, "doc_id", "text", "source") == Counter(data)
    scores = rows(scored_df, "text", "quality")
    assert len(scores) == len({text for _, text, _ in data})
    assert all(
        0 < score <= 1 if (text or "").strip() else score == 0 for text, score in scores
    )


def test_held_out_accuracy_on_sample_data(spark, sample):
    model = fit_quality_model(read_table(spark, str(sample / "sf0.001"), "documents"))
    held_out_df = read_table(spark, str(sample / "sf0.01"), "documents")
    retained_ids = rows(filter_by_quality(held_out_df, model), "doc_id")
    labels = query_corpus(sample / "sf0.01", "SELECT doc_id, quality FROM labels")
    assert (
        np.mean([(doc_id,) in retained_ids for doc_id, is_good in labels if is_good])
        >= 0.99
    )
    assert (
        np.mean(
            [(doc_id,) in retained_ids for doc_id, is_good in labels if not is_good]
        )
        <= 0.1
    )


def test_document_quality_report_on_sample_data(spark, sample):
    report = queries.document_quality(spark, str(sample / "sf0.01"))
    predictions = dict(report.select("doc_id", "keep").collect())
    labels = query_corpus(sample / "sf0.01", "SELECT doc_id, quality FROM labels")
    assert (
        np.mean([predictions[doc_id] == is_good for doc_id, is_good in labels]) >= 0.98
    )


def test_saving_and_loading_model_preserves_scores(spark, target):
    model = fit_quality_model(make_documents_df(spark, generate_corpus(range(100))))
    save_quality_model(spark, model, target)
    loaded_model = load_quality_model(spark, target)
    held_out_df = make_documents_df(spark, generate_corpus(range(200, 230)))
    assert loaded_model.labels.accuracies.tolist() == model.labels.accuracies.tolist()
    before, after = (
        score_quality(held_out_df, m).select("doc_id", "quality")
        for m in (model, loaded_model)
    )
    assert sorted(after.collect()) == sorted(before.collect())
