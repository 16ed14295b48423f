"""URL filtering by explicit allow/block rules, with learned path templates as the fallback."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import salted_lookup_join, stored
from barlytics.llm.url_templates import TreeSettings, learn_templates, path_shape
from barlytics.operators.skew import array_literal

# The most common web spam topics, plus the word "spam" itself.
SPAM_TERMS = (
    "adult bets betting casino lottery payday pills porn spam viagra xxx".split()
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, or empty strings."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def mentions_spam(html: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Return a weak label: whether any term appears as a whole word. Null if ``html`` is null."""
    return F.lower(html).rlike(rf"(?<![a-z])(?:{'|'.join(terms)})(?![a-z])")


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule as a struct, or null. Block rules take precedence in ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    schema = "array<struct<verdict: string, host: string, path: string>>"

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return F.get(
        F.filter(array_literal([vars(rule) for rule in ranked], schema), matches_url), 0
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` for each row's ``url``.

    ``is_bad`` labels a page true, false or null. Templates are learned from all rows and determine
    the verdict when no rule matches. URLs that are null or lack ``://`` get an empty host and path
    and are classified together under that host. Every row is counted and returned, even if its id
    is null or duplicated. Other columns are read only by ``is_bad``.
    """
    host, path = parse_host_and_path(F.col("url"))
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
    )
    urls = stored(urls.withColumn("shape", path_shape(F.col("path"))))
    joined = salted_lookup_join(
        urls, learn_templates(urls, settings), ["host", "shape"], "page_id"
    )
    template_verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    return joined.withColumn(
        "rule", match_longest_rule(rules, F.col("host"), F.col("path"))
    ).select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
