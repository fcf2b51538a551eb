"""Judge URLs by rules and by the reputation of their hosts, with built-in functions only.

A host's share of bad pages has a beta prior centred on the estimate for its registered domain,
whose own prior is centred on that for its public suffix, and that on the share among all pages.
How strongly each level is drawn to its parent is fitted to the labelled pages by the method of
moments. A host with few labels thus inherits its domain's reputation, and one with many earns one.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
)

from changeloom.llm.expressions import lower_ascii, salted_join
from changeloom.llm.scratch import ScratchSpace, keep

# Common public suffixes of two labels. Any other host's suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "gov.uk",
    "org.uk",
)
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class Rule(NamedTuple):
    """A verdict on all URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its share of bad pages exceeds ``tolerated`` with this ``confidence``."""

    tolerated: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = COMPOUND_SUFFIXES


def parse_url_parts(url: Column) -> dict[str, Column]:
    """The ``host``, with A-Z in lower case, and ``path``; empty for null or without ``://``."""
    pattern, url = r"://([^/?#]*)([^?#]*)", coalesce(url, lit(""))
    host, path = (regexp_extract(url, pattern, group) for group in (1, 2))
    return {"host": lower_ascii(host), "path": path}


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Judge each of the ``pages``, which have a ``page_id``, a ``url`` and a boolean ``bad``.

    ``bad`` is null on pages without a label. Every row gives one row with its ``page_id``,
    ``host``, ``path``, the ``rule`` that fits, the ``verdict`` and its host's ``bad_share`` and
    ``lower_bound``. The longest fitting rule decides, and of equally long ones a block; without
    one the reputation does. URLs that are null or have no host share the empty host, a repeated row
    counts each time, and without any label only rules block.
    """
    located = pages.select("page_id", "bad", "url").withColumns(
        parse_url_parts(col("url"))
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        located = keep(located.drop("url"))
        hosts = keep(_compute_host_reputations(located, policy, scratch))
    rated = salted_join(
        located.drop("bad"), hosts, "host", "pages", xxhash64("page_id", "path")
    )
    rule = _match_rule(rules)
    by_reputation = when(col("lower_bound") > policy.tolerated, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], by_reputation).alias("verdict")
    return rated.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "bad_share",
        "lower_bound",
    )


def _compute_host_reputations(
    pages: DataFrame, policy: ReputationPolicy, scratch: ScratchSpace
) -> DataFrame:
    """Per host: its pages, the posterior mean of its share of bad ones and a bound below that."""
    counted = pages.groupBy("host").agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    hosts = scratch.table(
        counted.withColumns(_extract_domain_and_suffix(col("host"), policy.suffixes))
    )
    sums = [
        count("*").alias("children"),
        *(F.sum(n).alias(n) for n in ("labelled", "bad")),
    ]
    domains = scratch.table(
        hosts.groupBy("domain").agg(F.min("suffix").alias("suffix"), *sums)
    )
    suffixes = scratch.table(domains.groupBy("suffix").agg(*sums))

    _, labelled, bad = suffixes.agg(*sums).first()
    overall = ((bad or 0) + 0.5) / ((labelled or 0) + 1)
    fitted = _apply_beta_shrinkage(suffixes.withColumn("prior", lit(overall)))
    for level, name, parent in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        priors = fitted.selectExpr(parent, "bad_share AS prior", "children AS siblings")
        with_priors = salted_join(level, priors, parent, "siblings", xxhash64(name))
        fitted = _apply_beta_shrinkage(scratch.table(with_priors))

    share = col("bad_share")
    deviation = sqrt(share * (1 - share) / (col("weight") + 1))
    bound = greatest(
        share - NormalDist().inv_cdf(policy.confidence) * deviation, lit(0.0)
    )
    return fitted.select("host", "pages", "bad_share", bound.alias("lower_bound"))


def _apply_beta_shrinkage(groups: DataFrame) -> DataFrame:
    """The groups of one level with the mean and weight of their beta posteriors.

    Under a beta-binomial law the squared, standardised gap between a group's count and its prior
    has the expectation ``1 + (n - 1) / (strength + 1)``, which gives the prior's strength.
    """
    labelled = col("labelled")
    bad = col("bad")
    prior = col("prior")
    gap = (bad - labelled * prior) ** 2 / (labelled * prior * (1 - prior))
    excess, room = (
        groups.filter(labelled > 1).agg(F.sum(gap - 1), F.sum(labelled - 1)).first()
    )
    strength = room / excess - 1 if room and excess > 0 else _STRONGEST_PRIOR
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    weight = labelled + strength
    return groups.withColumns(
        {"bad_share": (bad + strength * prior) / weight, "weight": weight}
    )


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """The registered ``domain`` and public ``suffix``. An IP address is a domain without suffix."""
    name = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    ending = "|".join([*map(re.escape, suffixes), r"[^.]*"])
    suffix = regexp_extract(name, rf"(?:^|\.)({ending})$", 1)
    domain = substring_index(name, ".", -2)
    for labels in sorted({known.count(".") + 1 for known in suffixes}):
        is_that_long = size(split(suffix, r"\.")) == labels
        domain = when(is_that_long, substring_index(name, ".", -labels - 1)).otherwise(
            domain
        )
    is_address = name.rlike(r"^([\d.]+|\[.*\])$")
    return {
        "domain": when(is_address, name).otherwise(domain),
        "suffix": when(is_address, "").otherwise(suffix),
    }


def _match_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    choices = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return coalesce(*choices, lit(None).cast("struct<name: string, verdict: string>"))
