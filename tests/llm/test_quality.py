"""Tests for document quality metrics and host-level filtering against reference implementations."""

import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest

from keyloom.llm import quality
from tests.brute_force.jobs import grouped
from tests.llm.corpus import (
    documents,
    frame,
    make_edge_case_documents,
    check_passthrough_and_collect,
    prose,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng, fragments = random.Random(0), ["a "] * 12 + [
        "b ",
        "a\n",
        "\n",
        " \n",
        "a\r\n",
        "#",
        "<😀>",
        "\xa0",
    ]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(60))), "web")
        for n in range(600)
    ]
    repeated_text = prose("chorus", 15)
    rows += [
        (n, f"{repeated_text} {prose(n, n)} {repeated_text}", "web") for n in (69, 70)
    ]
    rows += [(n, prose(n, n), "web") for n in (19, 20)] + [
        (50, "la " * 30_000, "web"),
        *make_edge_case_documents(),
    ]
    result_df = quality.evaluate_quality(documents(spark, rows))
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    actual = collect_rows(result_df)
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows],
    )
    assert not any(row[6] and row[7] for row in actual)


def test_host_rejection_requires_sufficient_evidence(spark):
    def make_host_documents(host, n_good, n_short, n_noisy=0):
        texts = [prose((host or "") + str(n), 30) for n in range(n_good)] + [
            "too short"
        ] * n_short
        return [
            (text, host)
            for text in texts + [prose(n, 30) + " ### $$$" for n in range(n_noisy)]
        ]

    pairs = [
        pair for i in range(30) for pair in make_host_documents(f"site{i}", 18, i % 4)
    ]
    pairs += (
        make_host_documents("farm", 4, 36)
        + make_host_documents("noise", 4, 0, 36)
        + make_host_documents("small", 1, 2)
        + make_host_documents(None, 1, 30)
    )
    rows = [
        (doc_id, *pair)
        for doc_id, pair in enumerate(pairs + make_host_documents("code", 18, 0, 2))
    ]
    rows += rows[:2] + [(None, prose(0, 30), "site1"), (0, "too short", "site1")]
    expected = [
        row for row in rows if row[1] != "too short" and row[2] not in ("farm", "noise")
    ]
    assert_same_rows(
        check_passthrough_and_collect(quality.drop_low_quality(documents(spark, rows))),
        expected,
    )


def reference_filter_decisions(rows):
    """Yield each document's ``doc_id``, whether it is kept, and its host's posterior mean failure rate."""

    def fails_quality_checks(text):
        words, characters, symbols, repeated_lines, _, base_failed = (
            reference_quality_metrics(text)
        )
        return (
            base_failed
            or 10 * symbols > words
            or repeated_lines > 5
            or characters > 15 * words
        )

    outcomes_by_host = grouped(
        (host, fails_quality_checks(text)) for _, text, host in rows if host is not None
    )
    rates = list(map(statistics.fmean, outcomes_by_host.values()))
    sampling_noise = statistics.fmean(
        1 / len(outcomes) for outcomes in outcomes_by_host.values()
    )
    prior_mean = statistics.fmean(rates)
    correlation = (
        statistics.variance(rates) / (prior_mean * (1 - prior_mean)) - sampling_noise
    ) / (1 - sampling_noise)
    prior_strength = min(max(1 / correlation - 1, 2), 1000)
    for doc_id, text, host in rows:
        alpha, beta = (
            outcomes_by_host.get(host, []).count(outcome) + prior_strength * prob
            for outcome, prob in ((1, prior_mean), (0, 1 - prior_mean))
        )
        rate = alpha / (alpha + beta)
        stddev = (alpha * beta / (alpha + beta + 1)) ** 0.5 / (alpha + beta)
        rejected = host is not None and rate > 0.5 and rate - stddev > prior_mean
        yield doc_id, not reference_quality_metrics(text)[-1] and not rejected, (
            None if host is None else rate
        )


def test_filter_decisions_match_reference_posterior_on_random_hosts(spark):
    rng = random.Random(1)
    bad_texts = [
        "too short",
        prose(0, 30) + " ####",
        prose(0, 30) + "\nx" * 7,
        prose(0, 30) + "long" * 99,
    ]
    hosts = [(f"site{i}", rng.betavariate(1, 2)) for i in range(80)]
    pages = [
        (host, rng.random() < rate)
        for host, rate in hosts
        for _ in range(rng.choice([1, 3, 8, 25]))
    ]
    rows = [
        (100 + n, rng.choice(bad_texts) if is_bad else prose(n, 25), host)
        for n, (host, is_bad) in enumerate(pages)
    ]
    expected = list(
        reference_filter_decisions(rows := rows + make_edge_case_documents())
    )
    assert any(
        not kept and not reference_quality_metrics(row[1])[-1]
        for row, (_, kept, _) in zip(rows, expected)
    )
    result_df = quality.evaluate_quality(documents(spark, rows))
    assert_same_rows(result_df.select("doc_id", "kept", "host_failure_rate"), expected)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4000)
    hosts = list(
        zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        )
    )
    mean, strength = quality.fit_beta_prior(
        spark.createDataFrame(hosts + [(10**9, 10**9)], ["documents", "failures"])
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.15)


@pytest.mark.parametrize("failures", [[], [3], [0, 0], [5, 5], [4, 4]])
def test_hosts_with_identical_failure_rates_are_not_rejected(spark, failures):
    outcomes = [
        (str(host), i < count) for host, count in enumerate(failures) for i in range(5)
    ]
    host_rates_df = quality.compute_host_failure_rates(
        spark.createDataFrame(outcomes, "host string, failed boolean")
    )
    assert_same_rows(
        host_rates_df.select("host_failure_rate", "host_rejected"),
        [(count / 5, False) for count in failures],
    )


def test_extracts_normalized_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org/a?b",), ("not a url",), (None,)], "url string"
    )
    assert collect_rows(urls_df.select(quality.url_host("url"))) == [
        ("example.org",),
        (None,),
        (None,),
    ]


def test_quality_metrics_use_no_python_udfs(spark, capsys):
    frame(spark, make_edge_case_documents()).repartition(2).select(
        quality.compute_quality_metrics("text")
    ).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
