"""URL filtering by empirical Bayes host reputation, using only built-in Spark functions.

A host's bad-page rate is modelled as Beta-distributed around the rate of its registered domain, the
domain's around its suffix's, and the suffix's around the global rate. The variance between sibling groups is
estimated from the labels at each level. Hosts with few labels therefore shrink toward their parent's rate,
while hosts with many labels stay close to their observed rate.
"""

from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from nodelens.llm.urls import (
    ALLOW,
    BLOCK,
    COMPOUND_SUFFIXES,
    UrlRule,
    extract_domain_and_suffix,
    extract_host,
    match_longest_rule,
    extract_path,
)
from nodelens.storage import stored

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95
# Intraclass correlation of pages in a group: the fallback when there are no siblings to estimate from, and its bounds.
DEFAULT_CORRELATION = 0.1
MIN_CORRELATION = 0.001
MAX_CORRELATION = 0.5

_LEVELS = ("host", "domain", "suffix", "world")


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    *,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` columns.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's bad-page rate
    exceeds ``max_bad_rate`` with the given posterior ``confidence``. ``labelled_pages`` must have the
    URL column and a boolean ``bad``; every row with a non-null label is counted. Null and malformed URLs map to
    the empty host. Without any labels, all hosts have a flat prior and only rules block pages. Duplicate pages
    are each classified, other columns are preserved, and empty input produces empty output.
    """
    url = col(url_column)
    parsed_pages = pages.select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    host_labels = labelled_pages.select(extract_host(url).alias("host"), "bad")
    observations = host_labels.unionByName(
        parsed_pages.select("host"), allowMissingColumns=True
    )
    reputation = stored(
        compute_host_reputation(observations, confidence, compound_suffixes),
        "host-reputation",
    )

    rule = match_longest_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    classified_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", rule["name"])
        .withField("verdict", coalesce(rule["verdict"], reputation_verdict))
        .withField("bad_rate", col("bad_rate"))
        .withField("bad_rate_bound", col("bad_rate_bound"))
    )
    return (
        parsed_pages.join(reputation, "host", "left")
        .select(classified_row.alias("judged"))
        .select("judged.*")
    )


def compute_host_reputation(
    observations: DataFrame,
    confidence: float = CONFIDENCE,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute each host's posterior mean ``bad_rate`` and lower bound ``bad_rate_bound`` from ``host, bad`` rows.

    Counts are first aggregated up the hierarchy, then priors are propagated down. A group's prior excludes
    its own counts to avoid double-counting pages.
    """
    domain, suffix = extract_domain_and_suffix(col("host"), compound_suffixes)
    counts = observations.groupBy("host").agg(
        F.count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    level_counts = {
        "host": stored(
            counts.withColumns({"domain": domain, "suffix": suffix, "world": lit("")}),
            "hosts",
        )
    }
    correlation = {}
    for depth, (level, parent) in enumerate(pairwise(_LEVELS), 1):
        correlation[level] = _estimate_intraclass_correlation(
            level_counts[level], _LEVELS[depth:]
        )
        totals = (
            F.sum(count).alias(name)
            for name, count in _effective_counts(correlation[level]).items()
        )
        level_counts[parent] = stored(
            level_counts[level].groupBy(*_LEVELS[depth:]).agg(*totals), parent
        )

    posteriors = _compute_posterior(
        level_counts["world"], lit(0.5), lit(2.0), ["world"]
    )
    for depth, level in reversed(list(enumerate(_LEVELS[:-1]))):
        group_counts = _effective_counts(correlation[level])
        parent_strength = col("strength") - group_counts["pages"]
        prior_mean = (
            col("strength") * col("mean") - group_counts["bad"]
        ) / parent_strength
        # The prior variance is the between-group variance plus the uncertainty in the parent's rate.
        prior_strength = (
            1 / (correlation[level] + (1 - correlation[level]) / (parent_strength + 1))
            - 1
        )
        posteriors = _compute_posterior(
            level_counts[level].join(posteriors, list(_LEVELS[depth + 1 :])),
            prior_mean,
            prior_strength,
            _LEVELS[depth:],
        )
    lower_bound = beta_lower_bound(col("mean"), col("strength"), confidence)
    return posteriors.select(
        "host", col("mean").alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def beta_lower_bound(mean: Column, strength: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a Beta distribution, where ``strength`` is alpha + beta.

    Spark has no Beta quantile function. This uses the Wilson score bound with the Beta variance, which
    accounts for skewness and stays between 0 and 1.
    """
    scaled_z = NormalDist().inv_cdf(confidence) / sqrt(strength + 1)
    margin = scaled_z * sqrt(mean * (1 - mean) + scaled_z**2 / 4)
    return (mean + scaled_z**2 / 2 - margin) / (1 + scaled_z**2)


def _effective_counts(correlation: float) -> dict[str, Column]:
    """Divide counts by the design effect, so a large group's correlated pages cannot dominate the parent estimate."""
    design_effect = 1 + greatest(col("pages") - 1, lit(0)) * correlation
    return {"pages": col("pages") / design_effect, "bad": col("bad") / design_effect}


def _compute_posterior(
    groups: DataFrame, prior_mean: Column, prior_strength: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's Beta posterior from the prior and the group's counts."""
    strength = prior_strength + col("pages")
    return groups.select(
        *keys,
        ((prior_strength * prior_mean + col("bad")) / strength).alias("mean"),
        strength.alias("strength"),
    )


def _estimate_intraclass_correlation(
    groups: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the beta-binomial ``1 / (alpha + beta + 1)`` across all parents by method of moments (Kleinman, 1973)."""
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    rate = F.sum(bad) / F.sum(pages)
    dof = F.count("*") - 1
    variance = rate * (1 - rate)
    by_parent = groups.filter(pages > 0).groupBy(*parent_keys)
    by_parent = by_parent.agg(
        (F.sum(bad * bad / pages) - F.sum(bad) * rate - variance * dof).alias("excess"),
        when(
            dof > 0,
            variance * (F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof),
        ).alias("scale"),
    )
    excess, scale = by_parent.agg(F.sum("excess"), F.sum("scale")).first()
    if not scale or scale < 1e-9:
        return DEFAULT_CORRELATION
    return min(max(excess / scale, MIN_CORRELATION), MAX_CORRELATION)
