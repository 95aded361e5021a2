"""Tests for URL rules on hand-written cases and allow/block n-gram models against a reference."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from airtally.llm import queries
from airtally.llm.urls import (
    ALLOW,
    BLOCK,
    CALIBRATION_FOLDS,
    Rule,
    filter_urls,
    score_urls,
)
from airtally.sources.tables import create_literal_df
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows, read_table_rows

LABELLED_URL_FIELDS = {"url": "string", "verdict": "string"}


def generate_labelled_urls(count_per_class: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    keywords = {
        ALLOW: ["library", "science", "garden"],
        BLOCK: ["casino", "jackpot", "pills"],
    }
    return [
        (
            f"http://{generate_text(rng, 1)}-{rng.choice(words)}.example/{rng.randrange(999)}",
            verdict,
        )
        for verdict, words in list(keywords.items()) * count_per_class
    ]


def mean_log_probability(url: str, training_urls: list[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = "\x02" * order + re.sub("[^ -~]", "\x1a", text).lower() + "\x03"
        return [padded[i : i + order + 1] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    log_prob = 0.0
    for ngram in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url)
    ):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    for ngram in extract_ngrams(url):
        prob = 1 / 71
        for counts in (
            counts_by_context[ngram[start:-1]] for start in range(order, -1, -1)
        ):
            if counts.total() >= 2:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_prob += math.log(prob)
    return log_prob / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    matched_cases = {
        "https://WWW.Example.org/es/1?q=/x": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/fr/://com/de/": ("com", "/fr/://com/de/", "com/fr/", ALLOW),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", BLOCK),
    }
    unmatched_cases = {
        "https://example.org?next=/es/": ("example.org", ""),
        "https://example.org:80/es/": ("example.org:80", "/es/"),
        "example.org/es/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    fields = {"url": "string", "host": "int", "verdict": "int"}
    pages_df = create_literal_df(
        spark, [(url, 1, 2) for url in [*matched_cases, *unmatched_cases] * 2], fields
    )
    results = collect_sorted_rows(
        filter_urls(pages_df, queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert results[::2] == results[1::2] and len(results) == 22
    for url, *actual in results:
        if url in matched_cases:
            assert tuple(actual) == matched_cases[url]
        else:
            assert actual[:3] == [*unmatched_cases[url], None] and actual[3] in (
                ALLOW,
                BLOCK,
            )


def test_log_ratios_match_reference_witten_bell_models(spark):
    labelled_urls = generate_labelled_urls(40, seed=20)
    test_urls = [
        "",
        "HTTP://Casino.example/😀",
        "http://a/" + "garden/" * 20_000,
        labelled_urls[0][0],
    ]
    urls_df = create_literal_df(
        spark,
        [*labelled_urls * 2, *((url, None) for url in test_urls)],
        LABELLED_URL_FIELDS,
    )
    log_ratios = dict(
        collect_sorted_rows(score_urls(urls_df, max_context=3), "url", "log_ratio")
    )
    training_urls = defaultdict(list)
    for url, verdict in labelled_urls:
        url_hash = int.from_bytes(
            xxhash.xxh64_digest(url.encode(), seed=42), signed=True
        )
        if url_hash % CALIBRATION_FOLDS:
            training_urls[verdict].append(url)
    for url in test_urls:
        block_log_prob, allow_log_prob = (
            mean_log_probability(url, training_urls[v], 3) for v in (BLOCK, ALLOW)
        )
        assert log_ratios[url] == pytest.approx(
            block_log_prob - allow_log_prob, abs=1e-8
        )


@pytest.mark.usefixtures("without_broadcast")
def test_classifier_is_accurate_and_calibrated_on_unseen_urls(spark):
    test_labels = dict(generate_labelled_urls(100, seed=21))
    pages_df = create_literal_df(spark, zip(test_labels), {"url": "string"})
    examples_df = create_literal_df(
        spark, generate_labelled_urls(200, seed=22), LABELLED_URL_FIELDS
    )
    results = collect_sorted_rows(
        filter_urls(pages_df, [], examples=examples_df),
        "url",
        "verdict",
        "block_chance",
    )
    assert np.mean([verdict == test_labels[url] for url, verdict, _ in results]) > 0.97
    assert (
        np.mean(
            [
                (block_prob - (test_labels[url] == BLOCK)) ** 2
                for url, _, block_prob in results
            ]
        )
        < 0.03
    )


def test_rule_tie_blocks_and_single_class_training_defaults_to_allow(spark):
    pages_df = create_literal_df(spark, [("x://a/1",), ("x://b/1",)], {"url": "string"})
    rules = [Rule(BLOCK, "a"), Rule(ALLOW, "a")]
    results = collect_sorted_rows(
        filter_urls(pages_df, rules), "host", "verdict", "block_chance"
    )
    assert results == [("a", BLOCK, 0.0), ("b", ALLOW, 0.0)]
    assert filter_urls(pages_df.limit(0), rules).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(pages_df, [Rule("deny", "a")])


def test_page_verdicts_query_generalizes_rules_to_unmatched_hosts(spark, corpus_dir):
    results = queries.page_verdicts(spark, corpus_dir).collect()
    assert len(results) == len(read_table_rows(corpus_dir, "pages"))

    def mean_block_probability(prefix: str) -> float:
        unmatched_rows = (row for row in results if row.rule is None)
        return np.mean(
            [row.block_chance for row in unmatched_rows if row.path.startswith(prefix)]
        )

    assert mean_block_probability("/de/") > mean_block_probability("/fr/")
