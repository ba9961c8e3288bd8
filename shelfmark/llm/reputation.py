"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's
prior is centred on its public suffix, and the suffix's on the whole web. Each prior's strength is
estimated from the variance between siblings (empirical Bayes). A host is blocked if the lower bound
of its posterior exceeds the threshold, so two bad pages alone do not block a host, while a new host
under a bad domain starts with a high prior rate.
"""

from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import urls
from shelfmark.llm.columns import temp_column_name, with_struct_fields
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count

ALLOW, BLOCK = "allow", "block"

# Prior strength as a page pseudo-count: minimum, maximum, and default when there are no siblings.
_WEAKEST_PRIOR = 4.0
_STRONGEST_PRIOR = 1_000.0
_DEFAULT_PRIOR = 10.0
_LEVELS = ("machine", "domain", "suffix", "web")


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    extra_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns for each ``url``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, ``rule``
    is null and the page is blocked if ``bad_rate_bound`` exceeds ``max_bad_rate``.

    A null URL, or one without ``://``, has an empty host and path and is classified under that
    empty host. If there are no outcomes, every page not blocked by a rule is allowed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    join_key = temp_column_name()
    reputation_col = temp_column_name()
    reputations = stage(
        compute_host_reputations(pages, outcomes, confidence, extra_suffixes)
    ).select(
        F.col("machine").alias(join_key),
        F.struct("bad_rate", "bad_rate_bound").alias(reputation_col),
    )
    pages = pages.withColumns({"host": urls.host(), "path": urls.path()})
    pages = salted_join(
        pages.withColumn(join_key, urls.machine(F.col("host"))),
        reputations,
        join_key,
        "left",
    )

    rule = _longest_matching_rule(rules)
    reputation = F.col(reputation_col)
    fallback_verdict = F.when(
        reputation["bad_rate_bound"] > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    results = F.struct(
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], fallback_verdict).alias("verdict"),
        reputation["bad_rate"].alias("bad_rate"),
        reputation["bad_rate_bound"].alias("bad_rate_bound"),
    )
    return with_struct_fields(pages, results).drop(join_key, reputation_col)


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    extra_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Estimate ``bad_rate`` and its lower ``bad_rate_bound`` for each ``machine`` in either table.

    ``outcomes`` holds the ``url`` and ``bad`` label of labelled pages. Every row with a non-null
    label is counted. The bound uses a normal approximation with the posterior's mean and variance.
    """
    machine = urls.machine(urls.host()).alias("machine")
    bad = F.col("bad").cast("boolean")
    observations = outcomes.select(machine, bad).unionByName(
        pages.select(machine), True
    )
    hosts, n_hosts = stage_with_count(
        observations.groupBy("machine")
        .agg(
            F.count("bad").cast("double").alias("n"),
            F.count_if("bad").cast("double").alias("bad"),
        )
        .withColumn("domain", urls.registered_domain(F.col("machine"), extra_suffixes))
        .withColumn("suffix", urls.public_suffix(F.col("domain"), extra_suffixes))
        .withColumn("web", F.lit(""))
    )

    # Bottom-up pass: estimate each level's prior strength and roll up its weighted counts.
    strengths = {}
    children = hosts.filter(F.col("n") > 0)
    hierarchy = _prefix_count_columns(hosts, "machine")
    for parent_index, (level, parent) in enumerate(pairwise(_LEVELS), start=1):
        strengths[level] = _estimate_prior_strength(children, parent)
        weight = _page_weight(F.col("n"), strengths[level])
        children = children.groupBy(*_LEVELS[parent_index:]).agg(
            F.sum(weight * F.col("n")).alias("n"),
            F.sum(weight * F.col("bad")).alias("bad"),
        )
        children = stage(children)
        parent_counts = _prefix_count_columns(
            children.select(parent, "n", "bad"), parent
        )
        hierarchy = salted_join(hierarchy, parent_counts, parent, "left", n_hosts)

    # Top-down pass: compute leave-one-out prior means from siblings, so no page is counted twice.
    prior_mean, strength = F.lit(0.5), 2.0
    for level, parent in reversed(list(pairwise(_LEVELS))):
        weight = _page_weight(F.col(f"{level}_n"), strengths[level])
        n, bad = (
            F.col(f"{parent}_{x}") - weight * F.col(f"{level}_{x}")
            for x in ("n", "bad")
        )
        prior_mean = (bad + strength * prior_mean) / (n + strength)
        strength = strengths[level]
    total = F.col("machine_n") + strength
    rate = F.col("bad_rate")
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        F.abs(rate * (1 - rate)) / (total + 1)
    )
    return (
        hierarchy.fillna(0.0)
        .withColumn("bad_rate", (F.col("machine_bad") + strength * prior_mean) / total)
        .withColumn("bad_rate_bound", F.greatest(rate - margin, F.lit(0.0)))
        .select("machine", "domain", "suffix", "bad_rate", "bad_rate_bound")
    )


def _prefix_count_columns(df: DataFrame, level: str) -> DataFrame:
    return df.withColumnsRenamed({"n": f"{level}_n", "bad": f"{level}_bad"})


def _page_weight(n_pages: Column, strength: float) -> Column:
    """Return the weight of one page in the parent's counts.

    Large children are down-weighted because each is only one draw from the parent distribution.
    """
    return (strength + 1) / (strength + n_pages)


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """Estimate prior strength from the overdispersion of sibling rates (method of moments)."""
    n, bad = F.col("n"), F.col("bad")
    total = F.sum(n)
    rate = F.sum(bad) / F.sum(n)
    dof = F.count("*") - 1
    variance = rate * (1 - rate)
    parent_stats = children.groupBy(parent).agg(
        (F.sum(bad * bad / n) - total * rate * rate - variance * dof).alias("excess"),
        (variance * (total - F.sum(n * n) / total - dof)).alias("possible"),
    )
    [(excess, max_excess)] = parent_stats.select(
        F.sum("excess"), F.sum("possible")
    ).collect()
    if max_excess is None or max_excess < 1:
        return _DEFAULT_PRIOR
    correlation = max(excess / max_excess, 1 / (_STRONGEST_PRIOR + 1))
    return max(1 / correlation - 1, _WEAKEST_PRIOR)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
