"""Tests that URL rules take precedence and Markov models generalize them to similar URLs."""

import math
from collections import Counter, defaultdict
from random import Random
from string import ascii_lowercase

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tripyard.llm.queries import URL_RULES
from tripyard.llm.url_filter import (
    RULES_SCHEMA,
    filter_urls,
    fit_models,
    compute_log_ratios,
)

PAGES_SCHEMA = "page_id long, url string"
LONG_HOST = "a." * 100_000 + "net"
# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    ("https://A.Example.NET/en/1?x=/y#z", "a.example.net", "/en/1", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("ftp://net/", "net", "/", "net/"),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?/en/", "example.net", "", None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("http://internet/", "internet", "/", None),
    (
        "x://É.example.com/de/a\nb://c",
        "É.example.com",
        "/de/a\nb://c",
        "example.com/de/",
    ),
    ("://example.org/fr/😀", "example.org", "/fr/😀", "org/fr/"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "net/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def extract_ngrams(text: str):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][character] += 1
    total = 0
    for context, character in extract_ngrams(url):
        probability = 1 / 96
        for backoff in reversed(range(order + 1)):
            if counts := counts_by_context[context[backoff:]]:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(frame, clashing):
    pages = [(n or None, case[0]) for n, case in enumerate(CASES)] * 2
    rows = filter_urls(
        clashing(frame(pages, PAGES_SCHEMA)), frame(URL_RULES, RULES_SCHEMA)
    ).collect()
    expected = [(n or None, *case) for n, case in enumerate(CASES)] * 2
    actual = ((row.page_id, row.url, row.host, row.path, row.rule) for row in rows)
    assert sort_rows(actual) == sort_rows(expected)
    verdicts_by_rule = {host + path: {verdict} for host, path, verdict in URL_RULES}
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, {"allow", "block"})
        for row in rows
    )


def test_scores_match_reference_witten_bell_models(frame, as_if_large):
    allowed_urls = ["abab", "abc.d", "b😀b"]
    blocked_urls = ["xyx", "xab"]
    training_rows = [(url, "allow") for url in allowed_urls] + [
        (url, "block") for url in blocked_urls
    ]
    models = fit_models(frame(training_rows, "url string, verdict string"), order=2)
    urls = sorted(["", "abab", "xyab", "q", "a😀b😀"])
    actual = collect_sorted_rows(
        compute_log_ratios(
            frame(list(zip(urls, urls)), "key string, url string"), models
        )
    )
    expected = [
        log_likelihood(url, blocked_urls, 2) - log_likelihood(url, allowed_urls, 2)
        for url in urls
    ]
    assert [ratio for _, ratio in actual] == pytest.approx(expected, abs=1e-4)


def test_models_generalize_to_unlisted_hosts(frame):
    rng = Random(0)
    keywords = {
        "block": "casino bet win bonus pills cheap xxx jackpot".split(),
        "allow": "library science history museum journal archive school garden".split(),
    }
    labels = rng.choices(list(keywords), k=400)
    hosts = [
        f"{'-'.join(rng.sample(keywords[v], 2))}{n}.test" for n, v in enumerate(labels)
    ]
    pages = [
        (n, f"https://{hosts[n]}/{rng.choice(keywords[v])}")
        for n, v in enumerate(labels)
    ]
    rules = [(host, "/", verdict) for host, verdict in zip(hosts[:200], labels)]
    unmatched_df = filter_urls(
        frame(pages, PAGES_SCHEMA), frame(rules, RULES_SCHEMA)
    ).where("rule IS NULL")
    assert "Python" not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_sorted_rows(unmatched_df, "page_id", "verdict")
        == list(enumerate(labels))[200:]
    )


def test_models_train_on_examples_and_rules_take_precedence(frame):
    examples = [(f"http://casino-bonus{n}.test/win", "block") for n in range(20)]
    examples += [(f"http://library{n}.test/history", "allow") for n in range(20)]
    examples += [
        examples[0],
        (examples[0][0], "allow"),
        (None, "block"),
        ("http://a.test", None),
    ]
    urls = examples[0][0], "http://casino.test/", "http://library.test/", examples[1][0]
    result_df = filter_urls(
        frame(list(enumerate(urls)), PAGES_SCHEMA),
        frame([("casino-bonus1.test", "/", "allow")], RULES_SCHEMA),
        examples=frame(examples, "url string, verdict string"),
    )
    expected = ["block", "block", "allow", "allow"]
    assert collect_sorted_rows(result_df, "page_id", "verdict") == list(
        enumerate(expected)
    )


def test_random_hostnames_yield_low_confidence_predictions(frame):
    rng = Random(0)
    hosts = ["".join(rng.choices(ascii_lowercase, k=12)) + ".test" for _ in range(300)]
    urls = [f"http://{host}/{page}" for host in hosts for page in range(10)]
    rules = [(host, "/", rng.choice(["allow", "block"])) for host in hosts[:200]]
    result_df = filter_urls(
        frame(list(enumerate(urls)), PAGES_SCHEMA), frame(rules, RULES_SCHEMA)
    )
    probabilities = [
        row.block_chance for row in result_df.where("rule IS NULL").collect()
    ]
    assert sum(0.1 < probability < 0.9 for probability in probabilities) > 0.95 * len(
        probabilities
    )


def test_tied_rules_resolve_to_block_and_single_class_training_scores_zero(frame):
    rules_df = frame(
        [("a.test", None, "allow"), ("A.test", "", "block"), (None, "/", "block")],
        RULES_SCHEMA,
    )
    result_df = filter_urls(
        frame([(1, "http://a.test"), (2, "http://b.test/")], PAGES_SCHEMA), rules_df
    )
    assert collect_sorted_rows(result_df, "verdict", "block_chance") == [
        ("allow", 0.0),
        ("block", 0.0),
    ]


def test_empty_pages_and_rules_return_no_rows(frame):
    assert filter_urls(frame([], PAGES_SCHEMA), frame([], RULES_SCHEMA)).collect() == []
