"""Test URL parsing, rule matching and the classifier on unseen hosts. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from pumpledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.comparing import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpora import generate_words

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate random labelled URLs; blocked ones have a suspicious keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host, path, slug = generate_words(rng, 3)
        if i % 4 == 1:
            host += rng.choice(["casino", "-pills", "bets24"])
        if i % 4 == 3:
            path = "wp-login/verify"
        rows.append((f"https://{host}.example.com/{path}/{slug}?id={i}", i % 2 == 1))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, True),
        ("https://unlabelled.example.com", None),
        ("", False),
        ("", False),
    ]
    return fit_url_model(
        create_df(
            spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 200) + edge_case_rows
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    classified_df = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 400)),
        model,
        key="blocked",
    )
    assert classified_df.where((col("verdict") == BLOCK) != col("blocked")).count() <= 8
    assert "Exchange" not in get_physical_plan(classified_df)


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        UrlRule(BLOCK, "net"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(ALLOW, "net"),
    ]
    cases = {
        "HTTP://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://net/a://b\n": ("net", "/a://b\n", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://É.internet/": ("É.internet", "/", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = create_df(
        spark, "page_id string, url string, host int", [(url, url, 7) for url in cases]
    )
    classified_df = classify_urls(pages_df.union(pages_df), model, rules).drop("score")
    assert_rows_equal(
        classified_df, [(url, *expected) for url, expected in cases.items()] * 2
    )


def test_model_without_training_examples_blocks_nothing(spark):
    model = fit_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))
    pages_df = create_df(
        spark, "page_id int, url string", [(1, "http://casino.example/" + "x" * 10**6)]
    )
    assert_rows_equal(
        classify_urls(pages_df, model).select("verdict", "score"), [(ALLOW, 0.5)]
    )
    assert classify_urls(pages_df.limit(0), model).isEmpty()
