"""Per-host trees of URL path templates, built level by level with native Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import salted_lookup_join, stored
from barlytics.operators.skew import HotKeys

_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Branches that differ significantly from their parent are grouped into equal-width bad-rate bands.
_BANDS = 5
_VARIABLE, _LIKE_PARENT = -2, -1
_BRANCH_KEY = ["host", "node", "segment"]
_CHILD_KEY = ["host", "node", "kind", "is_folder"]
# Every URL row stores its template, so longer name lists are abbreviated to (first|{N more}|last).
# This only affects display: paths are matched to child nodes by a join, never by label.
_MAX_LISTED_NAMES = 100


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and rejecting templates.

    A segment with fewer than ``min_urls`` URLs becomes a wildcard. Any other segment, regardless of
    sibling count, is split out if its bad rate is over ``z_score`` standard errors from its parent's.
    Purity is the bad rate smoothed with ``prior_labels`` pseudo-counts at the siblings' purity.
    A template is rejected when its purity is at least ``max_purity``.
    """

    min_urls: int = 5
    z_score: float = 2.58
    prior_labels: float = 3.0
    max_purity: float = 0.8


def path_shape(path: Column) -> Column:
    """Normalize a path by replacing numbers and long hexadecimal ids with a placeholder."""
    return F.regexp_replace(path, r"[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+", "{n}")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smooth_bad_rate(
    bad_count: Column, label_count: Column, prior: Column, settings: TreeSettings
) -> Column:
    return (bad_count + settings.prior_labels * prior) / (
        label_count + settings.prior_labels
    )


def _build_node(template: Column, prior: Column) -> Column:
    return F.struct(
        template.alias("template"), *_COUNT_COLUMNS, prior.alias("prior")
    ).alias("node")


def _branch_kind(settings: TreeSettings) -> Column:
    """Classify a branch by URL count and bad rate. Siblings of the same kind are merged."""
    url_count, label_count, bad_count = map(F.col, _COUNT_COLUMNS)
    is_variable = url_count < settings.min_urls
    parent_rate = F.try_divide("node.bad", "node.labelled")
    stddev = F.sqrt(label_count * parent_rate * (1 - parent_rate))
    is_significant = (
        F.abs(bad_count - label_count * parent_rate) > settings.z_score * stddev
    )
    band = F.least(
        F.floor(_BANDS * F.try_divide(bad_count, label_count)), F.lit(_BANDS - 1)
    )
    return (
        F.when(is_variable, _VARIABLE)
        .when(is_significant, band)
        .otherwise(_LIKE_PARENT)
    )


def _child_label() -> Column:
    """Build a child's template segment. Siblings have disjoint names, so the first is unique."""

    def strip_slash(name: Column) -> Column:
        return F.rtrim(name, F.lit("/"))

    placeholder = F.format_string("{%d more}", F.col("width") - 2)
    names = F.coalesce("names", F.array("first_name", placeholder, "last_name"))
    alternatives = F.array_join(F.transform(names, strip_slash), "|")
    label = (
        F.when(F.col("kind") == _VARIABLE, "*")
        .when(F.col("width") == 1, alternatives)
        .otherwise(F.concat(F.lit("("), alternatives, F.lit(")")))
    )
    return F.concat(label, F.when(F.col("is_folder"), "/").otherwise(""))


def _unbranched_labels(settings: TreeSettings) -> Column:
    """Return the labels of the non-branching levels below a child, for path compression.

    These levels change neither the counts nor the prior, so they need no separate iteration.
    The common prefix of the minimum and maximum tails is common to all tails. A child with too few
    URLs has only wildcards below it.
    """
    matches = F.zip_with(
        "first_tail", "last_tail", lambda first, last: first.eqNullSafe(last)
    )
    prefix_length = (
        F.array_position(F.array_append(matches, False), False).cast("int") - 1
    )
    wildcards = F.array_repeat(F.lit("*/"), F.col("least_depth") - 1)
    below_min_urls = F.col("urls") < settings.min_urls
    return F.when(below_min_urls, wildcards).otherwise(
        F.slice("first_tail", 1, prefix_length)
    )


def _build_children(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each node and segment to its ``child`` and the number of levels skipped (``passed``)."""
    branches = stored(
        paths.groupBy(*_BRANCH_KEY)
        .agg(
            *_sum_counts(),
            F.min("tail").alias("first_tail"),
            F.max("tail").alias("last_tail"),
            F.min(F.size("tail")).alias("least_depth"),
        )
        .withColumns(
            {
                "kind": _branch_kind(settings),
                "is_folder": F.col("segment").endswith("/"),
            }
        )
    )
    merged = stored(
        branches.groupBy(*_CHILD_KEY).agg(
            *_sum_counts(),
            F.count("*").alias("width"),
            F.min("segment").alias("first_name"),
            F.max("segment").alias("last_name"),
            F.min("first_tail").alias("first_tail"),
            F.max("last_tail").alias("last_tail"),
            F.min("least_depth").alias("least_depth"),
        )
    )
    hot_keys = HotKeys.find(branches, _CHILD_KEY)
    fully_listed = merged.filter(
        (F.col("kind") != _VARIABLE) & (F.col("width") <= _MAX_LISTED_NAMES)
    )
    names = (
        hot_keys.join(branches, fully_listed.select(*_CHILD_KEY), "segment")
        .groupBy(*_CHILD_KEY)
        .agg(F.sort_array(F.collect_list("segment")).alias("names"))
    )
    unbranched = _unbranched_labels(settings)
    template = F.concat("node.template", _child_label(), F.array_join(unbranched, ""))
    # Exclude the branch's own labels from its prior to avoid recounting them at every level.
    sibling_counts = (F.col("node")[name] - F.col(name) for name in ("bad", "labelled"))
    prior = _smooth_bad_rate(*sibling_counts, F.col("node.prior"), settings)
    children = merged.join(names, _CHILD_KEY, "left").select(
        *_CHILD_KEY,
        _build_node(template, prior).alias("child"),
        F.size(unbranched).alias("passed"),
    )
    return hot_keys.join(branches, stored(children), "segment").select(
        *_BRANCH_KEY, "child", "passed"
    )


def _descend(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each path to the child matching its next segment, and shorten its ``tail``."""

    def skip_levels(levels: Column | int) -> Column:
        return F.slice("tail", levels + 1, F.size("tail"))

    paths = paths.withColumn("segment", F.get("tail", 0)).withColumn(
        "tail", skip_levels(1)
    )
    joined = salted_lookup_join(
        paths, _build_children(paths, settings), _BRANCH_KEY, "shape"
    )
    advanced = joined.withColumns(
        {"node": F.col("child"), "tail": skip_levels(F.col("passed"))}
    )
    return advanced.drop("segment", "child", "passed")


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return ``(host, shape, template, purity, rejected)`` for each distinct host and path shape.

    ``urls`` has a ``host``, a :func:`path_shape` as ``shape``, and ``bad``, which is null for
    unlabelled rows. Each host has a prior purity of 0, so rejection requires labels from that host.
    URLs are pre-aggregated by shape, and no level shuffles a whole host into one task. Every path
    is traversed to its last segment and excluded from deeper levels.
    """
    paths = stored(
        urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("urls"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        .withColumn("tail", F.split(F.substr("shape", F.lit(2)), "(?<=/)"))
    )
    roots = (
        paths.groupBy("host")
        .agg(*_sum_counts())
        .select("host", _build_node(F.lit("/"), F.lit(0.0)))
    )
    paths = stored(salted_lookup_join(paths, roots, ["host"], "shape"))
    is_complete = F.size("tail") == 0
    completed = [paths.limit(0)]
    while not paths.isEmpty():
        advanced = stored(_descend(paths, settings))
        completed.append(advanced.filter(is_complete))
        paths = advanced.filter(~is_complete)
    paths = reduce(DataFrame.unionByName, completed)
    purity = _smooth_bad_rate(
        F.col("node.bad"), F.col("node.labelled"), F.col("node.prior"), settings
    )
    rejected = (purity >= settings.max_purity).alias("rejected")
    return paths.select(
        "host", "shape", "node.template", purity.alias("purity"), rejected
    )
