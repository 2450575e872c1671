"""Test URL rule matching and classifier accuracy on unseen hosts. All URLs are synthetic."""

import math
import random
import re
import zlib
from itertools import product
from urllib.parse import urlsplit

import pytest
from pytest import approx

from tests.llm import corpus
from wearline.llm import url_filter
from wearline.llm.url_filter import (
    UrlRule,
    SuffixStatistics,
    filter_urls,
    fit_url_classifier,
    lexical_features,
)
from wearline.storage import create_local_dataframe

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, n):
    """Yield (url, blocked) pairs. Spam has one of three signals: a generated host, many query parameters, or its suffix.

    Every URL has a unique host. Hyphens are more common in spam, but add no information given the other features.
    """
    rng = random.Random(seed)
    for _ in range(n):
        kind = rng.choice(["clean", "clean", "clean", "host", "query", "suffix"])
        name = "".join(
            rng.choices(
                "abcdefgh0123456789" if kind == "host" else "aeinrst",
                k=rng.randint(8, 14),
            )
        )
        name = (
            f"{name[:4]}-{name[4:]}"
            if rng.random() < (0.2 if kind == "clean" else 0.6)
            else name
        )
        query = "&".join(
            f"k{key}=v"
            for key in range(
                rng.randint(5, 9) if kind == "query" else rng.randint(0, 2)
            )
        )
        suffix = "bad" if kind == "suffix" else "lab"
        yield f"https://{name}.{suffix}/page/{rng.randrange(999)}?{query}", kind != "clean"


def compute_expected_features(url, labelled_urls, out_of_fold):
    def extract_suffixes(url):
        labels, (*_, extension) = urlsplit(url).hostname.split("."), [
            "",
            *re.findall(r"\.(\w*)$", urlsplit(url).path),
        ]
        return *(labels[-n:] if len(labels) >= n else [] for n in (1, 2, 3)), extension

    def get_fold(url):
        return zlib.crc32(url.encode()) % 5

    _, host, path, query, _ = urlsplit(url)
    features = [
        *map(len, (url, host, path, query)),
        len(host.split(".")),
        len([*filter(None, path.split("/"))]),
    ]
    features += [
        host.count("-"),
        len([*filter(None, query.split("&"))]),
        url.count("%"),
    ]
    features += [sum(map(str.isdigit, part)) / len(part) for part in (url, host)]
    features += [
        -sum(math.log2(part.count(char) / len(part)) for char in part) / len(part)
        for part in (url, host)
    ]
    training_pairs = [
        pair
        for pair in labelled_urls
        if not (out_of_fold and get_fold(pair[0]) == get_fold(url))
    ]
    prior = sum(blocked for _, blocked in labelled_urls) / len(labelled_urls)
    for i, suffix in enumerate(extract_suffixes(url)):
        matching_labels = [
            blocked
            for other_url, blocked in training_pairs
            if extract_suffixes(other_url)[i] == suffix
        ]
        features += [
            math.log1p(len(matching_labels)),
            (sum(matching_labels) + 20 * prior) / (len(matching_labels) + 20),
        ]
    return features


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_df = create_local_dataframe(
        spark,
        [*generate_labelled_urls(0, 3_000), (None, False), ("x", None)],
        LABELLED_SCHEMA,
    )
    return fit_url_classifier(labelled_df, n_trees=6, max_training_rows=800)


def test_classifier_detects_spam_on_unseen_hosts(spark, classifier, monkeypatch):
    holdout_df = create_local_dataframe(
        spark, generate_labelled_urls(1, 600), LABELLED_SCHEMA
    )
    predictions = sorted(filter_urls(holdout_df, classifier).collect())
    assert (
        sum(row.blocked == (row.verdict == "block") for row in predictions)
        >= 0.97 * 600
    )
    n_true_positives = sum(
        row.blocked and row.verdict == "block" for row in predictions
    )
    assert n_true_positives >= 0.97 * sum(row.verdict == "block" for row in predictions)
    assert n_true_positives >= 0.97 * sum(row.blocked for row in predictions)
    assert {
        row.verdict for row in predictions if "-" in row.host and not row.blocked
    } == {"allow"}
    assert (
        sum(sum(row.n_urls) for row in classifier.statistics.counts.collect())
        == 4 * 3_001
    )
    monkeypatch.setattr("wearline.llm.frames._BROADCAST_ROWS", 0)
    assert sorted(filter_urls(holdout_df, classifier).collect()) == predictions


def test_longest_matching_rule_takes_precedence(spark, classifier):
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("block", "site.org", "/es/"),
        UrlRule("block", "a.b"),
        UrlRule("allow", "a.b"),
    ]
    expected = {
        "https://WWW.Site.ORG/es/1?x=/y#z": (
            "www.site.org",
            "/es/1",
            "site.org/es/",
            "block",
        ),
        "https://site.org/ES/": ("site.org", "/ES/", "org/", "allow"),
        "https://website.org/es/": ("website.org", "/es/", "org/", "allow"),
        "x://org/a\nb://c": ("org", "/a\nb://c", "org/", "allow"),
        "://A.b#/c": ("a.b", "", "a.b", "block"),
        "https://site.org?/es/": ("site.org", "", None),
        "https://É.org:80/": ("É.org:80", "/", None),
        "site.org/es/": ("", "", None),
        f"http://long.net/{'ab/' * 100_000}": ("long.net", f"/{'ab/' * 100_000}", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls_df = create_local_dataframe(spark, zip([*expected] * 2), "url string")
    result_df = filter_urls(
        corpus.with_conflicting_columns(urls_df, "features", "probability", "host"),
        classifier,
        rules,
    )
    corpus.assert_input_columns_preserved(result_df, "features", "probability")
    rows = result_df.collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        model_verdict = "block" if row.block_score > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            *expected[row.url],
            model_verdict,
        )[:4]


@pytest.mark.parametrize("out_of_fold", [False, True])
def test_features_match_reference(spark, out_of_fold):
    url_parts = product(
        ["a", "b-c", "d.e"],
        ["shop.site.lab", "news.site.lab:80"],
        ["/x.exe", "/x.y/%20z", ""],
    )
    labelled_urls = [
        *generate_labelled_urls(2, 30),
        *(
            (f"http://{name}.{site}{path}", "exe" in path)
            for name, site, path in url_parts
        ),
    ]
    parsed_df = create_local_dataframe(
        spark, labelled_urls, LABELLED_SCHEMA
    ).selectExpr("url", "double(blocked) AS label")
    parsed_df = parsed_df.withColumns(url_filter._parse_url("url"))
    for row in (
        SuffixStatistics.of(parsed_df).with_features(parsed_df, out_of_fold).collect()
    ):
        assert list(row.features) == approx(
            compute_expected_features(row.url, labelled_urls, out_of_fold)
        )


def test_lexical_features_match_known_values(spark):
    schema = "url string, host string, path string, query string"
    parsed_df = create_local_dataframe(
        spark, [("aab1", "a-1.b", "/x//y/", "p=1&q")], schema
    )
    features = parsed_df.withColumns(lexical_features()).first()
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.n_parameters,
    ) == (4, 2, 2, 2)
    assert (
        features.url_digit_ratio,
        features.url_entropy,
        features.host_entropy,
    ) == approx((0.25, 1.5, math.log2(5)))


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False, None], "allow"), ([True], "block")]
)
def test_empty_or_single_class_labels_yield_constant_classifier(spark, labels, verdict):
    constant_classifier = fit_url_classifier(
        create_local_dataframe(
            spark, [("http://a.b/", label) for label in labels], LABELLED_SCHEMA
        )
    )
    assert (
        filter_urls(
            create_local_dataframe(spark, [("http://c.d/",)], "url string"),
            constant_classifier,
        )
        .first()
        .verdict
        == verdict
    )


def test_empty_input_returns_no_rows(spark, classifier):
    assert (
        filter_urls(
            create_local_dataframe(spark, [], "url string"), classifier
        ).collect()
        == []
    )
