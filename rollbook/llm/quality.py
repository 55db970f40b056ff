"""A text quality classifier trained with weak supervision, so it needs no labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    make_valid_utf8,
    when,
)

from rollbook.llm import word_features
from rollbook.llm.corpus import bounded_sample, limit_arrow_batches, unique_column_name
from rollbook.llm.label_model import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from rollbook.llm.vocabulary import Vocabulary, count_vocabulary
from rollbook.llm.word_features import (
    STATISTICS,
    WordBatch,
    build_character_flags,
    iter_word_batches,
)

DEFAULT_THRESHOLD = 0.5

# Data augmentation: add a garbled copy of one in this many texts of the scorer's training sample.
_GARBLED_ONE_IN = 10

# Smoothing term added to the word count when normalizing features, so short texts stay near the prior.
_PRIOR_WORDS = 5
_L2_PENALTY = 1e-5

_STATISTICS_SCHEMA = ", ".join(
    ["n_words long", *(f"{name} double" for name in STATISTICS)]
)
_MODEL_SCHEMA = (
    "good_share double, answers array<array<array<double>>>, weights array<double>,"
    " common binary, coverage double"
)


class Labeller(NamedTuple):
    """A labelling function with one SQL condition per vote. It abstains if neither holds.

    Conditions can reference ``n_words``, the ``STATISTICS``, and the corpus vocabulary's ``coverage``.
    """

    junk: str
    good: str = "false"


# Matches texts with a far lower rate of common words than the corpus, if they are long enough to rule
# out chance. Even random letters produce some common words, as there are few one- or two-letter words.
_GIBBERISH_CONDITION = "(n_words * coverage >= 15 AND common < coverage / 3)"

# These assume space-delimited words; other writing systems need their own labellers.
LABELLERS = {
    "common_words": Labeller(_GIBBERISH_CONDITION),
    "ordinary_words": Labeller(
        "plain < 0.6", f"plain > 0.85 AND NOT {_GIBBERISH_CONDITION}"
    ),
    "running_prose": Labeller(
        f"fresh_plain < 0.55 OR {_GIBBERISH_CONDITION}", "fresh_plain > 0.8"
    ),
    "function_words": Labeller(
        "n_words >= 30 AND short_plain < 0.08",
        f"short_plain > 0.15 AND NOT {_GIBBERISH_CONDITION}",
    ),
    "sentences": Labeller(
        "n_words >= 30 AND sentence_ends NOT BETWEEN 0.01 AND 0.5",
        f"sentence_ends BETWEEN 0.03 AND 0.3 AND NOT {_GIBBERISH_CONDITION}",
    ),
    "symbols": Labeller("symbolic > 0.3"),
    "letterless": Labeller("letterless > 0.3"),
    "shouting": Labeller("shouted > 0.5"),
    "stuttering": Labeller("n_words >= 10 AND stuttered > 0.3"),
    "repetition": Labeller("echoed > 0.5"),
}


class QualityModel(NamedTuple):
    """The fitted label model, the linear scorer trained on its posterior, and the vocabulary."""

    labels: LabelModel
    weights: np.ndarray
    vocabulary: Vocabulary


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_size: int = 5000,
    feature_bits: int = 14,
    seed: int = 42,
) -> QualityModel:
    """Estimate the labellers' accuracies on all of ``docs``, and train the scorer on a sample.

    One pass builds the vocabulary of common words, and another collects document counts per vote
    pattern, at most ``3 ** len(labellers)`` rows. The scorer is a logistic regression on
    ``2 ** feature_bits`` hashed word features, with the posterior as a soft label. It is fitted
    on at most ``sample_size`` distinct texts, sampled by hash, so the fit does not depend on
    partitioning. Garbled copies of a tenth of them are labelled in the same way, so the scorer learns
    to detect gibberish even if the sample has none. A text with roughly 25% or more common words is
    not considered gibberish, which avoids penalizing a language in which only the function words are
    common. Texts without words are excluded; if none remain, the model scores every text 0.5.
    """
    vocabulary = count_vocabulary(docs)
    votes = array(*map(_vote, labellers.values())).alias("votes")
    text_stats = _compute_text_features(
        docs, vocabulary, word_features.statistics, _STATISTICS_SCHEMA
    )
    patterns = sorted(text_stats.groupBy(votes).count().collect())
    counts = np.array([count for _, count in patterns], float)
    shape = (-1, len(labellers))
    label_model = fit_label_model(
        np.array([row.votes for row in patterns], int).reshape(shape), counts
    )

    def extract_training_features(words: WordBatch) -> dict:
        words = vocabulary.mark(
            word_features.with_garbled_copies(words, _GARBLED_ONE_IN)
        )
        return {
            **word_features.statistics(words),
            **_feature_counts(words, feature_bits),
        }

    sampled_docs = bounded_sample(docs.select("text"), sample_size, counts.sum(), seed)
    schema = f"{_STATISTICS_SCHEMA}, features array<int>, occurrences array<int>"
    sample_features = _compute_text_features(
        sampled_docs, vocabulary, extract_training_features, schema
    )
    sample = sample_features.select(
        votes, "n_words", "features", "occurrences"
    ).toArrow()
    posterior = label_model.posterior(
        pc.list_flatten(sample["votes"]).to_numpy().reshape(shape)
    )
    weights = _fit_scorer(sample, posterior, label_model.prior_log_odds, feature_bits)
    return QualityModel(label_model, weights, vocabulary)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model to a new directory, so that later batches can be scored consistently."""
    row = (
        float(model.labels.good_share),
        model.labels.answers.tolist(),
        model.weights.tolist(),
    )
    spark.createDataFrame([(*row, *model.vocabulary)], _MODEL_SCHEMA).write.parquet(
        path
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by ``save_quality_model``."""
    good_prior, vote_probs, weights, *vocabulary_fields = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    label_model = LabelModel(good_prior, np.array(vote_probs))
    return QualityModel(label_model, np.array(weights), Vocabulary(*vocabulary_fields))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add the probability that each text is good, using the full text and without a shuffle.

    All rows and columns are preserved, including duplicates and null ids, except that an existing
    ``output_col`` is overwritten. Identical texts get the same score. Null, empty and blank texts
    score 0, and empty input produces empty output.
    """
    weights = model.weights
    bias = model.labels.prior_log_odds
    vocabulary = model.vocabulary
    feature_bits = len(weights).bit_length() - 1

    def predict_proba(words: WordBatch) -> np.ndarray:
        features = word_features.hashed_features(vocabulary.mark(words), feature_bits)
        weight_sums = np.bincount(
            words.row, sum(weights[f] for f in features), len(words.counts)
        )
        return sigmoid(bias + weight_sums / (words.counts + _PRIOR_WORDS)) * (
            words.counts > 0
        )

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        character_flags = build_character_flags()
        for texts in batches:
            word_batches = iter_word_batches(
                [pa.record_batch({"text": texts})], character_flags
            )
            yield pa.array(np.concatenate([[], *map(predict_proba, word_batches)]))

    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn(output_col, score(make_valid_utf8("text")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with only their original columns."""
    score_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _vote(labeller: Labeller) -> Column:
    is_junk, is_good = map(expr, labeller)
    return when(is_junk, JUNK).when(is_good, GOOD).otherwise(ABSTAIN)


def _compute_text_features(
    docs: DataFrame,
    vocabulary: Vocabulary,
    extract_features: Callable[[WordBatch], dict],
    schema: str,
) -> DataFrame:
    """Compute the labellers' input features for each text that has at least one word."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in iter_word_batches(batches, build_character_flags()):
            yield pa.record_batch(extract_features(vocabulary.mark(words)))

    limit_arrow_batches(docs.sparkSession)
    features = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        process_partition, schema
    )
    return features.filter("n_words > 0").withColumn(
        "coverage", lit(vocabulary.coverage)
    )


def _feature_counts(words: WordBatch, feature_bits: int) -> dict[str, pa.Array]:
    flat_indices = [
        words.row << feature_bits | index
        for index in word_features.hashed_features(words, feature_bits)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(
        flat_indices, np.arange(len(words.counts) + 1) << feature_bits
    ).astype(np.int32)
    columns = {"features": flat_indices % (1 << feature_bits), "occurrences": counts}
    return {
        name: pa.ListArray.from_arrays(offsets, x.astype(np.int32))
        for name, x in columns.items()
    }


def _fit_scorer(
    sample: pa.Table,
    targets: np.ndarray,
    bias: float,
    feature_bits: int,
    n_steps: int = 150,
) -> np.ndarray:
    """Minimize cross-entropy against soft ``targets`` with Nesterov accelerated gradient descent."""
    if not sample.num_rows:
        return np.zeros(1 << feature_bits)
    lengths = pc.list_value_length(sample["features"]).to_numpy()
    row_starts = np.cumsum(lengths) - lengths
    feature_indices = pc.list_flatten(sample["features"]).to_numpy().astype(np.int64)
    normalizers = np.repeat(sample["n_words"].to_numpy() + _PRIOR_WORDS, lengths)
    feature_values = pc.list_flatten(sample["occurrences"]).to_numpy() / normalizers

    # Three features per word keep the curvature below 3 / 4, which allows a step size of 4 / 3.
    weights = lookahead = np.zeros(1 << feature_bits)
    for step in range(n_steps):
        predicted = sigmoid(
            bias
            + np.add.reduceat(lookahead[feature_indices] * feature_values, row_starts)
        )
        error = (predicted - targets) / len(targets)
        gradient = np.bincount(
            feature_indices,
            np.repeat(error, lengths) * feature_values,
            1 << feature_bits,
        )
        next_weights = lookahead - 4 / 3 * (gradient + _L2_PENALTY * lookahead)
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    return weights
