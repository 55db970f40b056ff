"""Test URL rules on edge cases and the tree model on held-out URLs. All URLs are synthetic."""

import random
import re
from statistics import mean

import pytest
from pyspark.sql.functions import percentile

from rollbook.llm import queries
from rollbook.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    _score_quantile,
    apply_rules,
    filter_urls,
    fit_url_model,
    filter_allowed_pages,
    lexical_features,
    load_url_model,
    save_url_model,
)
from rollbook.scratch import scratch_space
from tests.support import assert_rows, make_df, explain_plan, rows, session_with

CASES = [
    (
        "http://WWW.Example.com/en/A?x=/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?/en/", "example.com", "", None, None),
    (
        "\n://net/es/\nx://example.com/",
        "net",
        "/es/\nx://example.com/",
        "net/es/",
        BLOCK,
    ),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, None),
    (
        "http://example.org/" + "ab/" * 30_000,
        "example.org",
        "/" + "ab/" * 30_000,
        None,
        None,
    ),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    schema = (
        "page_id long, url string, host int, verdict int, features int, probability int"
    )
    return make_df(
        spark, schema, [(n % 3 or None, url, 0, 0, 0, 0) for n, url in enumerate(urls)]
    )


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        depth = rng.randint(1, 4)
        path = "/".join(rng.choices(["news", "garden", "recipes", "2024"], k=depth))
        random_token = "".join(rng.choices("abcxyzqk0123456789", k=rng.randint(10, 18)))
        yield rng.choice(
            [
                (f"https://blog.example.org/{path}.html", ALLOW),
                (f"https://www.example.com/{path}?page={rng.randint(1, 30)}", ALLOW),
                (f"https://{random_token}.example.com/{path}", BLOCK),
                (f"https://www.example.com/{path}?a=1&b=2&id={random_token}", BLOCK),
                (f"https://blog.example.test/{path}.exe", BLOCK),
            ]
        )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages_df = make_pages_df(spark, [case[0] for case in CASES * 2])
    assert_rows(apply_rules(pages_df, queries.URL_RULES).drop("page_id"), CASES * 2)

    predictions = filter_urls(pages_df, queries.URL_RULES).collect()
    rule_verdicts = {c[0]: c[-1] for c in CASES}
    assert len(predictions) == 2 * len(CASES)
    for row in predictions:
        assert row.verdict == (
            rule_verdicts[row.url] or (BLOCK if row.block_score > 0.5 else ALLOW)
        )


def test_held_out_accuracy(spark):
    train_rows = list(generate_labelled_urls(1, 1500))
    model = fit_url_model(
        make_df(spark, "url string, verdict string", train_rows), sample_size=800
    )
    labels = dict(set(generate_labelled_urls(2, 1000)) - set(train_rows))
    predictions = filter_urls(make_pages_df(spark, labels), [], model).collect()
    assert sum(row.verdict == labels[row.url] for row in predictions) >= 0.98 * len(
        labels
    )


@pytest.mark.parametrize(
    "rules, verdict", [([], ALLOW), ([UrlRule(BLOCK, "Example.org")], BLOCK)]
)
def test_fewer_than_two_label_classes(spark, rules, verdict):
    predictions_df = filter_urls(
        make_pages_df(spark, ["http://example.org", "http://example.net"]), rules
    )
    assert_rows(predictions_df.select("verdict"), [(verdict,)] * 2)


@pytest.mark.parametrize("count", [200, 0], ids=["trees", "no_trees"])
def test_saved_model_works_after_scratch_cleanup(spark, target, count):
    test_df = make_pages_df(spark, [url for url, _ in generate_labelled_urls(2, 40)])
    with scratch_space(spark):
        train_df = make_df(
            spark, "url string, verdict string", list(generate_labelled_urls(1, count))
        )
        model = fit_url_model(train_df, trees=2)
        expected = filter_urls(test_df, [], model).collect()
        save_url_model(spark, model, target)
    assert_rows(
        filter_urls(test_df, [], load_url_model(spark, target)), map(tuple, expected)
    )


def test_filter_allowed_pages_preserves_input_columns(spark):
    train_df = make_df(
        spark, "url string, verdict string", list(generate_labelled_urls(1, 200))
    )
    model = fit_url_model(train_df, trees=2)
    rules = [UrlRule(BLOCK, "example.org", "/news")]
    pages_df = make_pages_df(
        spark, [None, *(url for url, _ in generate_labelled_urls(2, 60))] * 2
    )
    verdicts = dict(
        filter_urls(pages_df, rules, model).select("url", "verdict").collect()
    )
    allowed_rows = [
        tuple(row) for row in pages_df.collect() if verdicts[row.url] == ALLOW
    ]
    assert 0 < len(allowed_rows) < pages_df.count()
    assert_rows(filter_allowed_pages(pages_df, rules, model), allowed_rows)


def generate_multi_host_urls(seed, num_hosts):
    """Yield ten URLs per host, with 80% of hosts blocked. 20% of blocked URLs look allowed."""
    rng = random.Random(seed)
    for host_index in range(num_hosts):
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 12)))
        for page in range(10):
            has_tracking_params = host_index % 5 and page > 1
            query = (
                f"?id={rng.getrandbits(48)}&to={page}" if has_tracking_params else ""
            )
            yield f"https://{name}.tld{seed}/p{page}{query}", (
                BLOCK if host_index % 5 else ALLOW
            )


def test_model_generalizes_to_unseen_hosts_and_domains(spark):
    train_df = make_df(
        spark, "url string, verdict string", list(generate_multi_host_urls(1, 150))
    )
    labels = dict(generate_multi_host_urls(2, 100))
    predictions = filter_urls(
        make_pages_df(spark, labels), [], fit_url_model(train_df, trees=5)
    ).collect()
    block_rates = {
        label: mean(
            row.verdict == BLOCK for row in predictions if labels[row.url] == label
        )
        for label in (ALLOW, BLOCK)
    }
    assert block_rates[ALLOW] <= 0.05 and block_rates[BLOCK] >= 0.8


def test_model_statistics_include_all_labelled_urls(spark):
    train_df = spark.range(51_000).selectExpr(
        "concat('http://h', id, '.', if(id < 500, concat('rare', id), 'test'), '/') AS url",
        f"if(id % 3 = 0, '{BLOCK}', '{ALLOW}') AS verdict",
    )
    model = fit_url_model(train_df, trees=1, depth=1)
    expected = [("test", 50_500), *((f"rare{i}", 1) for i in range(500))]
    assert_rows(model.suffixes["domain"].select("domain", "domain_count"), expected)
    assert model.block_share == 1 / 3


@pytest.mark.parametrize("share", [0.0, 0.99])
def test_score_quantile_is_exact_above_task_row_limit(cramped, share):
    scores_df = cramped.range(300).selectExpr("sqrt(id % 170) AS block_score")
    (expected,) = scores_df.agg(percentile("block_score", share)).first()
    assert _score_quantile(scores_df, share) == expected


def test_scores_match_with_broadcast_joins_disabled(spark):
    def fit_and_predict(session):
        train_df = make_df(
            session, "url string, verdict string", list(generate_labelled_urls(1, 200))
        )
        test_df = make_pages_df(
            session, [None, *(url for url, _ in generate_labelled_urls(2, 40))]
        )
        return filter_urls(test_df, [], fit_url_model(train_df, trees=2))

    shuffle_join_df = fit_and_predict(
        session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    )
    assert "Broadcast" not in explain_plan(shuffle_join_df)
    assert rows(shuffle_join_df) == rows(fit_and_predict(spark))


def test_empty_input(spark):
    assert filter_urls(make_pages_df(spark, []), queries.URL_RULES).count() == 0


def test_lexical_features(spark):
    parsed_df = apply_rules(
        make_pages_df(spark, ["ab://c1.d/e/f?g=2&h#i&j", "aabb"]), []
    )
    first, second = parsed_df.withColumns(lexical_features()).collect()
    assert (first.length, first.host_depth, first.path_depth, first.parameters) == (
        23,
        2,
        2,
        2,
    )
    assert (first.digit_ratio, second.entropy) == pytest.approx((2 / 23, 1))


def parse_and_match_url(url):
    """Return the host, path, longest matching rule and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_url_verdicts_on_sample_data(spark, sample):
    report = queries.url_verdicts(spark, str(sample / "sf0.01")).collect()
    pages_df = spark.read.parquet(str(sample / "sf0.01/pages.parquet")).select(
        "page_id", "url"
    )
    actual = [(*row[:4], row.rule and row.verdict) for row in report]
    assert sorted(actual) == sorted(
        (page_id, *parse_and_match_url(url)) for page_id, url in pages_df.collect()
    )
    matched_rows = [row for row in report if row.rule]
    assert (
        sum((r.block_score > 0.5) == (r.verdict == BLOCK) for r in matched_rows)
        > 0.8 * len(matched_rows)
        > 0
    )
    # No rule covers the .org domain.
    assert (
        mean(row.verdict == BLOCK for row in report if row.host.endswith(".org")) < 0.25
    )
