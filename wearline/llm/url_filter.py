"""Allow or block URLs by rule, falling back to gradient-boosted trees on features derived from the URL string."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.defaults import SEED
from wearline.llm.frames import wrap_row, skew_safe_left_join, unwrap_row
from wearline.llm.text import ascii_lower, null_to_empty
from wearline.storage import checkpoint_dataframe

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Suffixes used for target encoding: the host's last one, two and three labels, and the path's file extension.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.([^.:]*)(?::\d*)?$"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.:]*)(?::\d*)?$"),
    "site": ("host", r"(?:^|\.)([^.]*\.[^.]*\.[^.:]*)(?::\d*)?$"),
    "extension": ("path", r"\.([^./]*)$"),
}

# Number of folds for target encoding. Training URLs only use statistics from the other folds.
_FOLDS = 5

# Prior weight, in URLs, for smoothing a suffix's block rate towards the global rate.
_PRIOR_URLS = 20

_TRAINING_PARTITION_ROWS = 50_000


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts of labelled and blocked URLs per suffix and fold."""

    counts: DataFrame
    blocked_share: float

    @classmethod
    def of(cls, labelled_df: DataFrame) -> SuffixStatistics:
        def sum_per_fold(expr: str) -> Column:
            return F.array(
                *(
                    F.expr(f"sum(if(fold = {fold}, {expr}, 0))")
                    for fold in range(_FOLDS)
                )
            )

        counts_df = checkpoint_dataframe(
            labelled_df.select(
                "label",
                _assign_fold(),
                F.explode(F.array(*map(_hash_suffix, _SUFFIX_PATTERNS))).alias(
                    "suffix"
                ),
            )
            .groupBy("suffix")
            .agg(
                sum_per_fold("1").alias("n_urls"),
                sum_per_fold("label").alias("n_blocked"),
            )
        )
        return cls(counts_df, labelled_df.agg(F.avg("label")).first()[0] or 0.0)

    def with_features(
        self, parsed_df: DataFrame, out_of_fold: bool = False
    ) -> DataFrame:
        """Add ``features``: the lexical features plus each suffix's log count and smoothed block rate.

        ``out_of_fold`` excludes the labels in a URL's own fold. This prevents target leakage, so the model learns
        how well a suffix predicts the label of an unseen URL.
        """

        def sum_included_folds(counts_col: str) -> Column:
            fold_counts = (
                F.when(F.col("left_out") != fold, F.col(counts_col)[fold])
                for fold in range(_FOLDS)
            )
            return sum(map(F.zeroifnull, fold_counts))

        parsed_df = parsed_df.withColumn(
            "left_out", _assign_fold() if out_of_fold else F.lit(-1)
        )
        features = list(lexical_features().values())
        for kind in _SUFFIX_PATTERNS:
            join_key, n_urls_col, n_blocked_col = (
                f"{kind}_{name}" for name in self.counts.columns
            )
            counts_df = self.counts.toDF(join_key, n_urls_col, n_blocked_col)
            parsed_df = skew_safe_left_join(
                parsed_df.withColumn(join_key, _hash_suffix(kind)),
                counts_df,
                join_key,
                salt_by="url",
            )
            n_urls = sum_included_folds(n_urls_col)
            n_blocked = sum_included_folds(n_blocked_col)
            features += [
                F.log1p(n_urls),
                (n_blocked + _PRIOR_URLS * self.blocked_share) / (n_urls + _PRIOR_URLS),
            ]
        return parsed_df.withColumn(
            "features", array_to_vector(F.array(*features).cast("array<double>"))
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted URL model. With fewer than two classes, ``trees`` is None and every URL scores the global block rate."""

    statistics: SuffixStatistics
    trees: GBTClassificationModel | None

    def score(self, parsed_df: DataFrame) -> DataFrame:
        if self.trees is None:
            return parsed_df.withColumn(
                "block_score", F.lit(self.statistics.blocked_share)
            )
        scored_df = self.trees.transform(self.statistics.with_features(parsed_df))
        return scored_df.withColumn("block_score", vector_to_array("probability")[1])


def fit_url_classifier(
    labelled_df: DataFrame,
    n_trees: int = 20,
    max_depth: int = 4,
    max_training_rows: int = 200_000,
    seed: int = SEED,
) -> UrlClassifier:
    """Train a classifier on the ``url`` column and the boolean ``blocked`` label.

    Suffix statistics cover all labelled URLs. The trees train on at most ``max_training_rows`` of them, sampled by a
    seeded hash. Unlabelled rows are dropped and the rest are deduplicated. With a single class, the classifier always
    predicts that class; with no labels, it allows everything.
    """
    examples_df = labelled_df.filter("blocked IS NOT NULL").select(
        "url", F.col("blocked").cast("double").alias("label")
    )
    examples_df = checkpoint_dataframe(examples_df.distinct()).withColumns(
        _parse_url("url")
    )
    statistics = SuffixStatistics.of(examples_df)
    if statistics.blocked_share in (0, 1):
        return UrlClassifier(statistics, None)

    # Prefilter by hash to about twice the sample size to avoid shuffling the remaining rows.
    n_examples = examples_df.count()
    sample_hash = F.xxhash64(F.lit(seed), "url")
    candidates_df = examples_df.filter(
        sample_hash <= ((2 * max_training_rows + 100) / n_examples - 0.5) * 2.0**64
    )
    sample_df = (
        statistics.with_features(candidates_df, out_of_fold=True)
        .orderBy(sample_hash, "url", "label")
        .limit(max_training_rows)
    )
    # MLlib samples by row position within a partition. Repartitioning the sorted sample keeps that deterministic.
    n_partitions = math.ceil(
        min(n_examples, max_training_rows) / _TRAINING_PARTITION_ROWS
    )
    training_df = sample_df.select("features", "label").repartition(n_partitions)
    estimator = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    return UrlClassifier(statistics, estimator.fit(checkpoint_dataframe(training_df)))


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``block_score``.

    The host follows the first ``://`` and is ASCII-lowercased; the path extends from the host to any ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule applies and is recorded in ``rule``,
    with block rules winning ties. If no rule matches, URLs that score above ``threshold`` are blocked.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'.")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matched_rule = F.coalesce(
        *map(_match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    scored_df = classifier.score(wrap_row(pages, **_parse_url(column))).withColumn(
        "fitting", matched_rule
    )
    classified_df = scored_df.withColumn(
        "verdict", F.coalesce("fitting.verdict", model_verdict)
    )
    return unwrap_row(
        classified_df, "host", "path", "fitting.rule", "verdict", "block_score"
    )


def lexical_features() -> dict[str, Column]:
    """Return feature expressions derived only from the ``url``, ``host``, ``path`` and ``query`` columns."""

    def count_matches(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def digit_ratio(part: str) -> Column:
        return count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))

    return {
        **{
            f"{part}_length": F.length(part)
            for part in ("url", "host", "path", "query")
        },
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "n_parameters": count_matches("query", "[^&]+"),
        "n_escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
        **{f"{part}_digit_ratio": digit_ratio(part) for part in ("url", "host")},
        **{f"{part}_entropy": _entropy(part) for part in ("url", "host")},
    }


def _parse_url(column: str) -> dict[str, Column]:
    url = null_to_empty(column)
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {"url": url, "host": ascii_lower(host), "path": path, "query": query}


def _hash_suffix(kind: str) -> Column:
    return F.xxhash64(F.lit(kind), F.regexp_extract(*_SUFFIX_PATTERNS[kind], 1))


def _assign_fold() -> Column:
    return F.pmod(F.crc32("url"), F.lit(_FOLDS)).alias("fold")


def _entropy(part: str) -> Column:
    """Compute the character-level Shannon entropy in bits."""
    distinct_chars_sql = f"array_remove(array_distinct(split({part}, '')), '')"
    frequencies_sql = f"transform({distinct_chars_sql}, c -> 1 - length(replace({part}, c)) / length({part}))"
    return F.expr(
        f"aggregate({frequencies_sql}, 0D, (bits, share) -> bits - share * log2(share))"
    )


def _match_rule(rule: UrlRule) -> Column:
    host_matches = F.concat(F.lit("."), "host").endswith(
        ascii_lower(F.lit(f".{rule.host}"))
    )
    rule_struct = F.struct(
        F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
