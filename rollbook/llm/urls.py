"""Filter URLs by rules, falling back to gradient-boosted trees when no rule matches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    greatest,
    isnull,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sign,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rollbook.functions.search import array_literal
from rollbook.llm.corpus import ascii_lower, bounded_sample, null_to_empty, salted_join
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize, materialize_counted
from rollbook.session import fits_broadcast

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Source column and regex for each suffix: the top-level domain and the file extension.
_SUFFIX_PATTERNS = {
    "domain": ("host", r"\.([^.:]{1,24})(:\d*)?\z"),
    "file": ("path", r"\.(\w{1,8})\z"),
}

# Pseudo-count that smooths the block rate of rare suffixes toward the global mean.
_SUFFIX_PRIOR = 10
# Mask the suffix of one in this many training URLs, so the trees learn to handle unseen suffixes.
_MASK_ONE_IN = 5

# Hosts are hashed into folds. Threshold calibration needs enough allowed hosts in fold 0.
_FOLDS = 3
_MIN_HELD_OUT_HOSTS = 3
_NEUTRAL_SCORE = 0.5

# Minimum fraction of the training URLs per leaf, to avoid overfitting to a single host.
_MIN_LEAF = 0.04

# Feature extraction is expensive relative to a URL's size, so tasks are sized by row count.
_URLS_PER_TASK = 10_000


class UrlRule(NamedTuple):
    """A ``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """The fitted trees, with the suffix statistics and block rate of the training URLs.

    With fewer than two classes there are no trees, and every URL scores ``block_share``. A URL is
    blocked if it scores above ``threshold``, or above ``new_threshold`` if its top-level domain
    was not seen in training.
    """

    trees: GBTClassificationModel | None
    suffixes: dict[str, DataFrame]
    block_share: float
    threshold: float = _NEUTRAL_SCORE
    new_threshold: float = _NEUTRAL_SCORE


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and any matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    The longest matching rule takes precedence, and ties go to block rules. The rules are embedded
    in the query plan, so they suit a curated list rather than millions of hosts.
    """
    return _with_matching_rule(pages.select("page_id", "url"), rules)


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rule_array = array_literal(
        [
            rule._replace(host=rule.host.encode().lower().decode())._asdict()
            for rule in ranked
        ],
        StructType.fromDDL("verdict string, host string, path string"),
    )

    def matches(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    with_rule = _with_host_and_path(urls).withColumn(
        "by", get(F.filter(rule_array, matches), 0)
    )
    return with_rule.withColumns(
        {"rule": concat("by.host", "by.path"), "verdict": col("by.verdict")}
    ).drop("by")


def fit_url_model(
    labelled: DataFrame,
    sample_size: int | None = None,
    trees: int = 15,
    depth: int = 4,
    false_positive_rate: float = 0.01,
    seed: int = 42,
) -> UrlModel:
    """Train on rows of ``url`` and ``verdict``, ignoring those with a null or unknown verdict.

    All distinct rows are used unless ``sample_size`` requests a hash-based sample for a faster
    fit. Class weights are balanced, so both verdicts count equally regardless of row counts.

    To generalize to unseen hosts, the thresholds are calibrated with a second model that holds out
    a third of the hosts. They block at most ``false_positive_rate`` of those hosts' allowed URLs,
    scored once with and once without domain statistics. Thresholds are never below 0.5, and stay
    at 0.5 if too few hosts can be held out. If there are too few held-out URLs to measure so low a
    rate, the model blocks nothing in unseen domains.
    """
    if not 0 <= false_positive_rate <= 1:
        raise ValueError("The share of false blocks must be between 0 and 1.")
    valid_df = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    valid_df = valid_df.select("url", label)
    if sample_size is not None:
        valid_df = bounded_sample(valid_df, sample_size, valid_df.count(), seed)
    fold = pmod(xxhash64(lit(seed), "host"), lit(_FOLDS))
    examples = materialize(
        _with_host_and_path(valid_df.distinct()).withColumn("fold", fold)
    )
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        minWeightFractionPerNode=_MIN_LEAF,
        seed=seed,
    )

    model = _fit_trees(examples, estimator)
    held_out = examples.filter("fold = 0 AND label = 0").withColumn(
        "verdict", lit(ALLOW)
    )
    n_urls, n_hosts = held_out.agg(F.count("*"), count_distinct("host")).first()
    if model.trees is None or n_hosts < _MIN_HELD_OUT_HOSTS:
        return model
    calibration_model = _fit_trees(examples.filter("fold > 0"), estimator)
    if calibration_model.trees is None:
        return model

    def calibrate_threshold(domain_stats: DataFrame) -> float:
        scorer = calibration_model._replace(
            suffixes=calibration_model.suffixes | {"domain": domain_stats}
        )
        return max(
            _score_quantile(_judge(held_out, scorer, None), 1 - false_positive_rate),
            _NEUTRAL_SCORE,
        )

    domain_stats = calibration_model.suffixes["domain"]
    unseen_threshold = (
        calibrate_threshold(domain_stats.limit(0))
        if n_urls * false_positive_rate >= 1
        else 1.0
    )
    return model._replace(
        threshold=calibrate_threshold(domain_stats), new_threshold=unseen_threshold
    )


def _score_quantile(scored: DataFrame, quantile: float) -> float:
    """Compute the exact ``percentile`` of ``block_score`` without collecting scores in one task."""
    counts, size = materialize_counted(scored.groupBy("block_score").count())
    position = (counts.agg(F.sum("count")).first()[0] - 1) * quantile
    counts = counts.withColumn("all", lit(True))
    timeline = Timeline(counts, "all", ["block_score"], size=size)
    ranked = timeline.total_before(counts, below=col("count"))
    low_rank = math.floor(position)
    high_rank = math.ceil(position)
    bounds = [
        F.max(when(col("below") <= rank, col("block_score")))
        for rank in (low_rank, high_rank)
    ]
    low, high = ranked.agg(*bounds).first()
    return (
        low
        if low == high
        else (high_rank - position) * low + (position - low_rank) * high
    )


def _fit_trees(examples: DataFrame, estimator: GBTClassifier) -> UrlModel:
    """Fit the trees, using out-of-fold suffix statistics to prevent target leakage."""
    n_examples, base_rate = examples.agg(F.count("*"), zeroifnull(avg("label"))).first()
    if base_rate in (0.0, 1.0):
        return UrlModel(None, {}, base_rate)

    def build_stats(kind: str, count: Column, blocked: Column) -> list[Column]:
        smoothed_rate = (blocked + _SUFFIX_PRIOR * base_rate) / (count + _SUFFIX_PRIOR)
        return [count.alias(f"{kind}_count"), smoothed_rate.alias(f"{kind}_block_rate")]

    suffixes, training = {}, examples
    for kind in _SUFFIX_PATTERNS:
        folds = examples.groupBy(_extract_suffix(kind).alias(kind), "fold")
        folds = materialize(
            folds.agg(F.count("*").alias("count"), F.sum("label").alias("blocked"))
        )
        totals = {name: F.sum(name) for name in ("count", "blocked")}
        suffixes[kind] = folds.groupBy(kind).agg(*build_stats(kind, *totals.values()))
        other_fold_totals = [
            totals[name].over(Window.partitionBy(kind)) - col(name) for name in totals
        ]
        join_key = struct(kind, "fold")
        out_of_fold = folds.select(kind, "fold", *build_stats(kind, *other_fold_totals))
        out_of_fold = out_of_fold.withColumn(kind, join_key).drop("fold")
        masked_suffix = when(
            xxhash64(lit(kind), "url") % _MASK_ONE_IN != 0, _extract_suffix(kind)
        )
        training = training.withColumn(kind, masked_suffix).withColumn(kind, join_key)
        training = _join_suffix_statistics(training, out_of_fold, kind)

    # Sort deterministically so the trees do not depend on the row order after a shuffle.
    training = training.repartition(math.ceil(n_examples / _URLS_PER_TASK), "url")
    training = training.sortWithinPartitions(
        xxhash64(lit(estimator.getSeed()), "url", "label")
    )
    weight = (
        when(col("label") == 1, 0.5 / base_rate)
        .otherwise(0.5 / (1 - base_rate))
        .alias("weight")
    )
    features = materialize(training.select(_build_features(base_rate), "label", weight))
    return UrlModel(
        estimator.fit(features, {estimator.weightCol: "weight"}), suffixes, base_rate
    )


def save_url_model(spark: SparkSession, model: UrlModel, folder: str) -> None:
    """Save the model to a new folder, so it no longer depends on intermediate training tables.

    The summary is written last, so a partially saved model cannot be loaded.
    """
    has_trees = model.trees is not None
    if has_trees:
        model.trees.save(f"{folder}/trees")
    for kind, statistics in model.suffixes.items():
        statistics.write.parquet(f"{folder}/{kind}")
    scalar_cols = [
        lit(getattr(model, name)).alias(name) for name in UrlModel._fields[2:]
    ]
    summary = spark.range(1).select(*scalar_cols, lit(has_trees).alias("has_trees"))
    summary.write.parquet(f"{folder}/summary")


def load_url_model(spark: SparkSession, folder: str) -> UrlModel:
    """Load a model saved by ``save_url_model``."""
    *scalars, has_trees = spark.read.parquet(f"{folder}/summary").first()
    if not has_trees:
        return UrlModel(None, {}, *scalars)
    suffixes = {
        kind: spark.read.parquet(f"{folder}/{kind}") for kind in _SUFFIX_PATTERNS
    }
    return UrlModel(GBTClassificationModel.load(f"{folder}/trees"), suffixes, *scalars)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Classify URLs by rule, blocking unmatched ones whose ``block_score`` exceeds ``threshold``.

    If ``model`` is None, one is trained on the rule-labelled URLs, which generalizes the rules to
    similar URLs. If the rules label none, all are allowed. ``threshold`` defaults to the model's
    own thresholds.

    Returns the columns of ``apply_rules`` plus ``block_score``, with one row per input row,
    including duplicates and null ids. A null URL is scored as an empty string. Other columns are
    ignored, and empty input gives empty output. Pages may be arbitrarily skewed by host, and
    scoring shuffles them only if the suffix statistics are too large to broadcast.
    """
    return _judge(apply_rules(pages, rules), model, threshold)


def filter_allowed_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return the rows that ``filter_urls`` allows, with only their original columns."""
    with_rule = _with_matching_rule(
        pages.select("url", struct("*").alias("page")), rules
    )
    return (
        _judge(with_rule, model, threshold)
        .filter(col("verdict") == ALLOW)
        .select("page.*")
    )


def _judge(
    urls: DataFrame, model: UrlModel | None, threshold: float | None
) -> DataFrame:
    model = model or fit_url_model(urls)
    if model.trees is None:
        scored = urls
        score = lit(model.block_share)
        model_threshold = lit(model.threshold)
    else:
        scored = model.trees.transform(_with_features(urls, model))
        score = vector_to_array(col("probability"))[1]
        model_threshold = when(isnull("domain_count"), model.new_threshold).otherwise(
            model.threshold
        )
    is_blocked = col("block_score") > (
        model_threshold if threshold is None else threshold
    )
    verdict = coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    classified = scored.withColumn("block_score", score).withColumn("verdict", verdict)
    return classified.select(*urls.columns, "block_score")


def lexical_features() -> dict[str, Column]:
    """Return the non-suffix features derived from the ``url``, ``host`` and ``path`` columns."""
    url = null_to_empty("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def match_ratio(pattern: str, text: Column) -> Column:
        return regexp_count(text, lit(pattern)) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "path_depth": regexp_count(path, lit(r"[^/]+")),
        "parameters": regexp_count(query, lit(r"[^&]+")),
        "digit_ratio": match_ratio(r"[0-9]", url),
        "host_digit_ratio": match_ratio(r"[0-9]", host),
        "host_hyphen_ratio": match_ratio("-", host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - coalesce(probability * log2(probability), lit(0.0))

    characters = array_distinct(regexp_extract_all(text, lit(r"(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return urls.withColumns({"host": ascii_lower(host), "path": path})


def _extract_suffix(kind: str) -> Column:
    return lower(regexp_extract(*_SUFFIX_PATTERNS[kind], 1))


def _with_features(urls: DataFrame, model: UrlModel) -> DataFrame:
    for kind, statistics in model.suffixes.items():
        urls = _join_suffix_statistics(
            urls.withColumn(kind, _extract_suffix(kind)), statistics, kind
        )
    return urls.select("*", _build_features(model.block_share))


def _join_suffix_statistics(
    urls: DataFrame, statistics: DataFrame, key: str
) -> DataFrame:
    """Left join by broadcast or salting, as suffixes can be as numerous as URLs and very skewed."""
    if fits_broadcast(statistics):
        return urls.join(broadcast(statistics), key, "left")
    return salted_join(urls, statistics, key, col("url"), "left")


def _build_features(base_rate: float) -> Column:
    """Assemble the lexical features, plus a seen-in-training flag and block rate per suffix."""
    features = list(lexical_features().values())
    for kind in _SUFFIX_PATTERNS:
        features.append(sign(zeroifnull(f"{kind}_count")))
        features.append(coalesce(f"{kind}_block_rate", lit(base_rate)))
    return array_to_vector(array(*features).cast("array<double>")).alias("features")
