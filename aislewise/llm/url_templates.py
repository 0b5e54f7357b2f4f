"""Learn from labelled URLs which path templates on each host lead to bad pages.

A host's paths form a tree. Numbers and ids in a segment are replaced with placeholders, and
segments with too few labels become the wildcard `*`. Sibling branches are merged unless a G-test
finds their fractions of good pages significantly different, so the tree only splits where the
labels differ. A template's purity is its fraction of good pages, smoothed towards the host's
purity, which is in turn smoothed towards the global mean.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_remove,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from aislewise.llm.expressions import ascii_lower
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import Scratch, stage

WILDCARD = "*"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_NODE_KEY = ["host", "node"]

# Bin siblings by purity first, so the merge processes few rows regardless of the sibling count.
_BINS = 20
_RARE_BIN = -1


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the template tree.

    Segments with fewer than `min_labels` labelled paths become wildcards. Branches stay separate
    when their G statistic exceeds `min_evidence`. Smoothing adds `prior_labels` pseudo-counts at
    the parent level's purity.
    """

    min_labels: int = 8
    min_evidence: float = 10.83
    prior_labels: float = 5.0


class TreeLevel(NamedTuple):
    """The `depth` of each node's next split, and the `branch` that each known `segment` maps to."""

    forks: DataFrame
    branches: DataFrame


class TemplateTree(NamedTuple):
    """The splits from the root down, and the smoothed purities of `templates` and `hosts`."""

    levels: list[TreeLevel]
    templates: DataFrame
    hosts: DataFrame


def host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased `host` and the `path` after the first `://`; empty if absent."""
    url = coalesce(url.cast("string"), lit(""))
    return [
        ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ]


def fit_templates(
    labelled: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Fit the tree on all (`url`, `good`) rows, adding levels until no node splits.

    Rows without a label or host are ignored. Duplicate paths count once, using their mean label.
    """
    count_aggs = [F.sum("labels").alias("labels"), F.sum("good").alias("good")]
    with Scratch(labelled.sparkSession) as scratch:
        path_patterns = scratch.stage(
            labelled.select(*host_and_path(col("url")), col("good").cast("double"))
            .filter((col("host") != "") & col("good").isNotNull())
            .groupBy("host", "path")
            .agg(lit(1).alias("labels"), avg("good").alias("good"))
            .transform(_with_root_node)
            .groupBy(*_NODE_KEY, "segments")
            .agg(*count_aggs)
        )
        levels = []
        while level := _fit_next_level(path_patterns, settings):
            levels.append(level)
            path_patterns = scratch.stage(_descend(path_patterns, level))

        def smooth_purity(prior: Column) -> Column:
            weight = settings.prior_labels
            return (col("good") + weight * prior) / (col("labels") + weight)

        [global_purity] = path_patterns.select(
            try_divide(F.sum("good"), F.sum("labels"))
        ).first()
        by_host = path_patterns.groupBy("host").agg(*count_aggs)
        hosts = stage(
            by_host.select(
                "host", smooth_purity(lit(global_purity)).alias("host_purity")
            )
        )
        by_template = path_patterns.groupBy("host", _template()).agg(*count_aggs)
        templates = join_skewed_to_summary(by_template, hosts, "host").select(
            "host",
            "template",
            "labels",
            smooth_purity(col("host_purity")).alias("purity"),
        )
        return TemplateTree(levels, stage(templates), hosts)


def with_template(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add a `template` column from `host` and `path`. Merged branches appear as `segment|...`."""
    rows = _with_root_node(rows)
    for level in tree.levels:
        rows = _descend(rows, level)
    return rows.select("*", _template()).drop("segments", "node")


def _with_root_node(rows: DataFrame) -> DataFrame:
    normalised = regexp_replace("path", r"\*", "%2A")
    normalised = regexp_replace(normalised, r"\|", "%7C")
    normalised = regexp_replace(
        normalised, r"(?<![^/])[0-9a-fA-F-]{16,}+(?![^/.])", "{id}"
    )
    normalised = regexp_replace(normalised, r"(?<!%[0-9A-Fa-f]?)[0-9]+", "{n}")
    segments = array_remove(split(normalised, "/"), "")
    return rows.withColumns(
        {"segments": segments, "node": array().cast("array<string>")}
    )


def _padded_node(length: Column) -> Column:
    padding = array_repeat(lit(WILDCARD), length - size("node"))
    return F.slice(concat("node", padding), 1, length)


def _template() -> Column:
    segments = _padded_node(size("segments"))
    return concat(lit("/"), concat_ws("/", segments)).alias("template")


def _descend(rows: DataFrame, level: TreeLevel) -> DataFrame:
    child = array_append(_padded_node(col("depth")), coalesce("branch", lit(WILDCARD)))
    return (
        rows.join(level.forks, _NODE_KEY, "left")
        .withColumn("segment", get("segments", col("depth")))
        .join(level.branches, [*_NODE_KEY, "segment"], "left")
        .withColumn("node", when(col("depth").isNull(), col("node")).otherwise(child))
        .select(rows.columns)
    )


def _fit_next_level(
    path_patterns: DataFrame, settings: TreeSettings
) -> TreeLevel | None:
    """Find each node's shallowest split. Segments between the node and split become wildcards."""
    labels, good = col("labels"), col("good")
    count_aggs = [F.sum(labels).alias("labels"), F.sum(good).alias("good")]
    purity_bin = when(labels >= settings.min_labels, floor(good / labels * _BINS))
    children = (
        path_patterns.select("*", posexplode("segments").alias("depth", "segment"))
        .filter(col("depth") >= size("node"))
        .groupBy(*_NODE_KEY, "depth", "segment")
        .agg(*count_aggs)
        .withColumn("bin", purity_bin.otherwise(_RARE_BIN))
    )
    is_rare = col("bin") == _RARE_BIN
    bins = children.groupBy(*_NODE_KEY, "depth", "bin").agg(
        *count_aggs,
        when(is_rare, 1).otherwise(count("*")).alias("members"),
        when(is_rare, WILDCARD).otherwise(F.min("segment")).alias("name"),
    )
    branch = _branch_struct(labels, good, col("members"), col("name"), array("bin"))
    by_purity = sort_array(collect_list(struct(good / labels, branch.alias("branch"))))
    splits = stage(
        bins.groupBy(*_NODE_KEY, "depth")
        .agg(by_purity["branch"].alias("branches"))
        .withColumn(
            "branches", _merge_similar_branches(col("branches"), settings.min_evidence)
        )
        .filter(size("branches") > 1)
        .groupBy(_NODE_KEY)
        .agg(
            F.min("depth").alias("depth"), min_by("branches", "depth").alias("branches")
        )
    )
    if splits.isEmpty():
        return None
    branch_name = concat("name", when(col("members") > 1, "|...").otherwise(""))
    named_bins = (
        splits.select(*_NODE_KEY, "depth", inline("branches"))
        .filter(~array_contains("bins", _RARE_BIN))
        .select(
            *_NODE_KEY,
            "depth",
            branch_name.alias("branch"),
            explode("bins").alias("bin"),
        )
    )
    branches = children.join(named_bins, [*_NODE_KEY, "depth", "bin"])
    return TreeLevel(
        splits.drop("branches"), stage(branches.select(*_NODE_KEY, "segment", "branch"))
    )


def _branch_struct(
    labels: Column, good: Column, members: Column, name: Column, bins: Column
) -> Column:
    fields = {
        "labels": labels,
        "good": good,
        "members": members,
        "name": name,
        "bins": bins,
    }
    return struct(*(value.alias(field) for field, value in fields.items()))


def _merge_similar_branches(branches: Column, min_g_statistic: float) -> Column:
    """Merge adjacent branches, in ascending purity order, unless they differ significantly."""

    def merge_or_append(acc: Column, branch: Column) -> Column:
        last = get(acc, size(acc) - 1)
        combined = _branch_struct(
            *(last[field] + branch[field] for field in ("labels", "good", "members")),
            least(last["name"], branch["name"]),
            concat(last["bins"], branch["bins"]),
        )
        gain = _impurity(combined) - _impurity(last) - _impurity(branch)
        # Sorting many segments by purity yields roughly this much gain by chance alone.
        chance_gain = _entropy(last["members"], branch["members"])
        merged = array_append(F.slice(acc, 1, size(acc) - 1), combined)
        is_similar = 2 * (gain - chance_gain) <= min_g_statistic
        return when(is_similar, merged).otherwise(array_append(acc, branch))

    fields = (
        "labels: long, good: double, members: long, name: string, bins: array<long>"
    )
    return aggregate(
        branches, array().cast(f"array<struct<{fields}>>"), merge_or_append
    )


def _impurity(branch: Column) -> Column:
    return _entropy(branch["good"], branch["labels"] - branch["good"])


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Return the binary entropy of two class counts in nats, multiplied by the total count."""
    terms = (
        when(n > 0, n * log((count_a + count_b) / n)).otherwise(0.0)
        for n in (count_a, count_b)
    )
    return sum(terms)
