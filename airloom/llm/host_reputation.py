"""URL filtering based on explicit rules and empirical Bayes host reputation.

Bad-page rates are modelled with hierarchical beta priors: a host shrinks towards its registered
domain, a domain towards its suffix, and a suffix towards the global rate. The prior weight at each
level is estimated from the overdispersion of its groups. A host with few labels therefore inherits
its domain's reputation, while a host with many is scored mostly on its own data.

Only built-in Spark functions are used, and pages are pre-aggregated per host before any shuffle by
host.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.columns import url_host, url_path
from airloom.sources.folders import stage_as_parquet

# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *("co.in", "co.jp", "co.kr", "com.br", "com.cn", "com.mx", "com.tr", "com.tw"),
)
MIN_PRIOR_WEIGHT = 1.0
MAX_PRIOR_WEIGHT = 1000.0

_LEVELS = ("everything", "suffix", "domain", "site")
_DECISION_TYPE = "struct<rule: string, verdict: string>"


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page
    is blocked when the lower credible bound on its host's bad-page rate, estimated from the
    labelled ``outcomes`` (``url``, ``bad``), exceeds ``max_bad_rate``. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict``, and the host's posterior ``bad_rate`` and
    ``bad_rate_low``.

    A URL that is null or lacks ``://`` gets an empty host and path and is classified normally, as
    are rows with null or duplicate ids. Null outcomes are ignored, and duplicate outcomes are all
    counted. If there are no outcomes, only rules can block a page.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputations = stage_as_parquet(
        host_reputations(pages, outcomes, credibility, suffixes)
    )
    matched_rule = _match_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return urls.join(
        reputations, _normalise_host(F.col("host")) == F.col("site"), "left"
    ).select(
        *("page_id", "host", "path"),
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *("bad_rate", "bad_rate_low"),
    )


def host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    credibility: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior for each ``site`` (a host without user info or port) in either table.

    Each row has the site's ``domain`` and ``suffix``, the page counts ``n_labelled`` and ``n_bad``,
    the posterior mean ``bad_rate`` and its lower credible bound ``bad_rate_low``.
    """
    urls = outcomes.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    sites = stage_as_parquet(
        urls.groupBy(_normalise_host(url_host("url")).alias("site"))
        .agg(F.count("bad").alias("n"), F.count_if("bad").alias("k"))
        .withColumns(_ancestors(F.col("site"), suffixes))
    )

    def aggregate_level(depth: int) -> DataFrame:
        return sites.groupBy(*_LEVELS[: depth + 1]).agg(
            *(F.sum(name).alias(name) for name in "nk")
        )

    # Use a uniform prior for the global bad-page rate.
    groups = aggregate_level(0).withColumns({"prior": F.lit(0.5), "weight": F.lit(2.0)})
    for depth in range(1, len(_LEVELS)):
        groups = _with_priors(aggregate_level(depth), groups, _LEVELS[:depth])
    alpha = F.col("k") + F.col("weight") * F.col("prior")
    concentration = F.col("n") + F.col("weight")
    return groups.select(
        *(
            "site",
            "domain",
            "suffix",
            F.col("n").alias("n_labelled"),
            F.col("k").alias("n_bad"),
        ),
        (alpha / concentration).alias("bad_rate"),
        beta_lower_bound(alpha, concentration - alpha, credibility).alias(
            "bad_rate_low"
        ),
    )


def _with_priors(
    groups: DataFrame, parents: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add the beta prior's mean and weight to each group (``k`` bad pages out of ``n``)."""
    parent_stats = parents.select(
        *join_keys, F.struct("n", "k", "prior", "weight").alias("parent")
    )
    joined = stage_as_parquet(groups.join(parent_stats, list(join_keys)))
    dispersion = 1 / (1 + _estimate_prior_weight(joined))
    # Exclude a group's own pages from its prior to avoid double counting.
    prior_n = F.col("parent.n") - F.col("n") + F.col("parent.weight")
    prior_k = (
        F.col("parent.k") - F.col("k") + F.col("parent.weight") * F.col("parent.prior")
    )
    # Widen the prior to account for uncertainty in the parent's estimate.
    weight = 1 / (dispersion + (1 - dispersion) / (1 + prior_n)) - 1
    return joined.withColumns({"prior": prior_k / prior_n, "weight": weight}).drop(
        "parent"
    )


def _estimate_prior_weight(groups: DataFrame) -> float:
    """Estimate the beta-binomial concentration of groups around their parents.

    Uses the method of moments, via the ANOVA intraclass correlation (Ridout et al., 1999).
    """
    n, k, parent_n = (F.col(name).cast("double") for name in ("n", "k", "parent.n"))
    between_ss, between_dof, within_ss, within_dof, effective_size = (
        groups.where(n > 0)
        .agg(
            F.sum(n * (k / n - F.col("parent.k") / parent_n) ** 2),
            F.sum(1 - n / parent_n),
            F.sum(k * (1 - k / n)),
            F.sum(n - 1),
            F.sum(n * (1 - n / parent_n)),
        )
        .first()
    )
    if not between_dof or not within_dof:
        return MIN_PRIOR_WEIGHT
    within_var = within_ss / within_dof
    between_var = (between_ss - between_dof * within_var) / effective_size
    weight = within_var / between_var if between_var > 0 else MAX_PRIOR_WEIGHT
    return min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)


def beta_lower_bound(a: Column, b: Column, credibility: float) -> Column:
    """Approximate the one-sided lower credible bound of Beta(a, b) (Paulson, 1942).

    Accurate to within 0.01 if both shape parameters are at least 1; underestimates otherwise.
    """
    z = NormalDist().inv_cdf(credibility)
    b = F.greatest(b, F.lit(0.5))
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    numerator = mean_a**2 - z**2 * var_a
    root = numerator / (
        mean_a * mean_b + z * F.sqrt(numerator * var_b + mean_b**2 * var_a)
    )
    return F.when(mean_a > z * F.sqrt(var_a), 1 - b / (a * root**3 + b)).otherwise(0.0)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(
                _DECISION_TYPE
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast(_DECISION_TYPE))


def _normalise_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _ancestors(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a site's ancestor columns. An IP address is its own domain, with an empty suffix."""
    is_ip = site.rlike(r"^(\[|[0-9.]+\z)")
    tails = [F.substring_index(site, ".", -n_labels) for n_labels in (1, 2, 3)]
    has_two_label_suffix = tails[1].isin(list(suffixes))
    return {
        "everything": F.lit(True),
        "suffix": F.when(is_ip, "")
        .when(has_two_label_suffix, tails[1])
        .otherwise(tails[0]),
        "domain": F.when(is_ip, site)
        .when(has_two_label_suffix, tails[2])
        .otherwise(tails[1]),
    }
