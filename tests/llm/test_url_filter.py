"""Tests for rule-based and model-based URL filtering on synthetic URLs."""

import random

import pytest

from reeltrace.llm.url_filter import Rule, filter_urls, train_url_model
from tests.llm.corpora import create_test_df, generate_words
from tests.support import assert_same_rows

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    template_labels = {"{}-casino.org/{}": "block", "{}.org/Pills/{}": "block"}
    template_labels |= {"{}.org/{}": "allow", "{}-news.org/a/{}": "allow"}
    templates = rng.choices(list(template_labels), k=count)
    return [
        (
            "https://" + template.format(*generate_words(rng, 2)),
            template_labels[template],
        )
        for template in templates
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "block"),
        ("https://a.org/", None),
        ("https://a.org/", "maybe"),
        ("", "allow"),
    ]
    return train_url_model(
        create_test_df(spark, generate_labelled_urls(0, 300) + edge_cases, LABELLED),
        max_urls=200,
    )


def test_model_classifies_unseen_urls(spark, model):
    holdout = generate_labelled_urls(1, 200)
    predictions = filter_urls(
        create_test_df(
            spark, [(page_id, url) for page_id, (url, _) in enumerate(holdout)], PAGES
        ),
        model,
    ).collect()
    assert sum(row.verdict == holdout[row.page_id][1] for row in predictions) >= 196


def test_longest_rule_takes_precedence_and_untrained_model_defaults_to_allow(spark):
    cases = {
        "http://A.Example.com/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/?u=http://a.com/": ("net", "/fr/", "net/fr/", "block"),
        "http://É.com?/en/": ("É.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.net/es/"
        + "é" * 100_000: ("a.net", "/es/" + "é" * 100_000, "net/es/", "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    untrained_model = train_url_model(create_test_df(spark, [], LABELLED))
    result_df = filter_urls(
        create_test_df(spark, [(None, url) for url in cases], PAGES), untrained_model
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), cases.values()
    )


def test_equal_length_rules_prefer_longer_host_then_block(spark, model):
    rules = [Rule("block", "org", "/en"), Rule("allow", "a.org", "/")]
    rules += [Rule("allow", "net", "/"), Rule("block", "net", "/")]
    result_df = filter_urls(
        create_test_df(spark, [(1, "http://a.org/en"), (2, "http://a.net/")], PAGES),
        model,
        rules,
    )
    assert_same_rows(
        result_df.select("rule", "verdict"), [("a.org/", "allow"), ("net/", "block")]
    )


def test_empty_table(spark, model):
    assert filter_urls(create_test_df(spark, [], PAGES), model, rules=()).isEmpty()
