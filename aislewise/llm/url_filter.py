"""Allow or block URLs using explicit rules, falling back to path templates if no rule matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from aislewise.llm.url_templates import TemplateTree, host_and_path, with_template
from aislewise.sources.scratch import stage

RULE_SCHEMA = "verdict string, host string, path string"


def classify_urls(
    pages: DataFrame, rules: DataFrame, tree: TemplateTree, min_purity: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row.

    A rule (`verdict`, `host`, `path`) matches by path prefix on its host and all subdomains. The
    longest rule takes precedence, with ties broken by the longer host and then by 'block'. If no
    rule matches, a page is blocked when its template purity, falling back to its host purity, is
    below `min_purity`. A host without labels has a null purity and is allowed.

    A null URL, or one without `://`, has an empty host and path and is allowed. Rules without a
    host or verdict are ignored, and a null path matches every path. Long URLs are not truncated.
    Duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    urls = pages.select("page_id", *host_and_path(col("url")))
    hosts = urls.select("host").distinct()
    host_lookup = stage(_rules_by_host(hosts, rules).join(tree.hosts, "host", "full"))
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    purity = coalesce("purity", "host_purity")
    fallback_verdict = when(purity < min_purity, "block").otherwise("allow")
    return (
        with_template(urls, tree)
        .join(tree.templates, ["host", "template"], "left")
        .join(host_lookup, "host", "left")
        .withColumn("winner", best_rule)
        .select(
            "page_id",
            "host",
            "path",
            concat("winner.domain", "winner.path").alias("rule"),
            coalesce("winner.verdict", fallback_verdict).alias("verdict"),
            "template",
            purity.alias("purity"),
        )
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect `rules` for each host and its parent domains, as structs that sort by precedence."""
    rules = rules.dropna(subset=["verdict", "host"]).select(
        col("host").alias("domain"), coalesce("path", lit("")).alias("path"), "verdict"
    )
    [max_depth] = rules.select(F.max(size(split("domain", r"\.")))).first()
    domains = transform(
        sequence(lit(1), lit(max_depth or 1)),
        lambda depth: call_function("substring_index", "host", lit("."), -depth),
    )
    rule = struct(
        length(concat("domain", "path")).alias("length"),
        length("domain").alias("domain_length"),
        "verdict",
        "domain",
        "path",
    )
    return (
        hosts.select("host", explode(array_distinct(domains)).alias("domain"))
        .join(rules, "domain")
        .groupBy("host")
        .agg(collect_set(rule).alias("rules"))
    )
