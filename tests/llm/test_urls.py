"""All URLs in this file are synthetic test data."""

import math
import random
from itertools import combinations, pairwise

import pytest

from eventmart.llm import queries
from eventmart.llm.urls import (
    viterbi_segment,
    example_sites,
    fit_url_model,
    classify_urls,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import read_dataset_rows, table

LONG = "/" + "library" * 300
# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "example.net/casino": ("", "", None, "allow"),
    "HTTP://Shop.NET/Ä?x=/y#z": ("shop.net", "/Ä", "net/", "block"),
    "http://shop.net": ("shop.net", "", None, "allow"),
    "http://shop.net?a://b/c": ("shop.net", "", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://casino.example.net/en/\n": (
        "casino.example.net",
        "/en/\n",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
    "http://Éxample.com:80/DE/": ("Éxample.com:80", "/DE/", None, "allow"),
    "http://poker.org/fr/": ("poker.org", "/fr/", "org/fr/", "allow"),
    "http://bestqzcasinobonus24.test/": (
        "bestqzcasinobonus24.test",
        "/",
        None,
        "block",
    ),
    "http://sexcams.test/": ("sexcams.test", "/", None, "block"),
    "http://a.test/cheapviagra": ("a.test", "/cheapviagra", None, "block"),
    "http://essex.test/": ("essex.test", "/", None, "allow"),
    "http://sextant.test/": ("sextant.test", "/", None, "allow"),
    f"http://a.test{LONG}": ("a.test", LONG, None, "allow"),
}


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_finds_most_likely_segmentation(seed):
    rng, unknown_log_prob = random.Random(seed), -4.0
    text = "".join(rng.choices("ab", k=8))
    words = ("".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(5))
    log_probs = {word: -rng.uniform(1, 14) for word in words}

    def log_likelihood(segments: list[str]) -> float:
        return sum(
            max(log_probs.get(w, -math.inf), unknown_log_prob - len(w) * math.log(26))
            for w in segments
        )

    word_spans = [
        (a, b, log_probs[text[a:b]])
        for a, b in combinations(range(9), 2)
        if text[a:b] in log_probs
    ]
    boundary_sets = (
        boundaries
        for count in range(8)
        for boundaries in combinations(range(1, 8), count)
    )
    segmentations = [
        [text[a:b] for a, b in pairwise([0, *boundaries, 8])]
        for boundaries in boundary_sets
    ]
    actual = viterbi_segment(text, word_spans, unknown_log_prob)
    assert actual in segmentations and log_likelihood(actual) == pytest.approx(
        max(map(log_likelihood, segmentations))
    )


def test_rules_take_precedence_over_word_model(spark):
    texts_df = table(
        spark, "text string", [("A sextant is a tool for a test.",), (None,)]
    )
    pages_df = table(spark, "url string, verdict int", [(url, 0) for url in CASES] * 2)
    classified_df = classify_urls(
        pages_df, fit_url_model(example_sites(spark), texts_df), queries.URL_RULES
    )
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert_same_rows(rows, [(url, *expected) for url, expected in CASES.items()] * 2)


def test_classifies_every_page(spark, odd_dir):
    rows = queries.url_verdicts(spark, odd_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], read_dataset_rows(odd_dir, "pages", "page_id")
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_empty_crawl_returns_no_verdicts(spark, empty_dir):
    assert queries.url_verdicts(spark, empty_dir).collect() == []
