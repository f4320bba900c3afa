"""Allow or block pages by URL, resolving aliases so they cannot bypass the rules.

Matching rules take precedence. Redirects and canonical links then group URLs that serve the same
content into connected components. A page with no matching rule is blocked if any URL in its
component is blocked, unless another is explicitly allowed. Most pages declare no link and never
enter the graph.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
    xxhash64,
)

from tallybank.llm.expressions import ascii_lower, find_all, text_or_empty
from tallybank.operators.common.components import build_star_forest, with_component
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.sources.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# Each rule is (verdict, host, path prefix).
DEFAULT_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"[?&](?:utm_[a-z]+|gclid|fbclid)=[^&]*"
# Also match comments and scripts, with an empty capture group, so tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:link|meta)\b(?=[^<>]*(?:canonical|refresh))[^<>]*+)>)"
)
_ATTRIBUTE_PATTERN = r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link and meta refresh in ``html``."""

    @pandas_udf("string")
    def resolve_targets(urls: pd.Series, tags: pd.Series) -> pd.Series:
        return pd.Series(map(_resolve_link_target, urls, tags), dtype=object)

    tags = array_remove(array_distinct(find_all(col("html"), _LINK_TAG_PATTERN, 1)), "")
    link_tags = pages.where("url IS NOT NULL").select("url", explode(tags).alias("tag"))
    return link_tags.select("url", resolve_targets("url", "tag").alias("target"))


def evaluate_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by`` per page.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches pages on its host or any
    subdomain whose path starts with the rule's path. The longest match wins; ties prefer allow
    rules, then the longer host. ``links`` has ``url`` and ``target`` and may hold the output of
    ``extract_declared_links``, crawler redirects, or both. Link endpoints need not be in ``pages``.
    URLs that differ only in scheme, ``www.``, a trailing slash, tracking parameters or fragment
    are normalized to the same node.

    ``decided_by`` is ``rule``, ``alias``, or ``default`` when neither applies and the page is
    allowed. A URL that is null or lacks ``://`` has an empty host and path and no aliases. All rows
    are evaluated, including duplicates and rows with a null id. Rules and links containing a null
    are ignored, as are other columns. Empty input returns no rows.
    """

    def compute_verdicts() -> DataFrame:
        normalized_rules = materialize(
            rules.select("verdict", ascii_lower(col("host")).alias("host"), "path")
        )
        edges = materialize(links.select("url", "target"))
        endpoints = edges.selectExpr("explode(array(url, target)) AS url").distinct()
        urls = union_all(
            [pages.selectExpr("page_id", "url", "true AS is_page"), endpoints]
        )
        urls_with_rules = _with_matching_rule(
            urls.select("*", *_parse_url(text_or_empty("url"))),
            normalized_rules.dropna(),
        )
        urls_with_components = materialize(
            with_component(
                urls_with_rules, "node", _alias_components(edges), "component"
            )
        )
        component_verdicts = (
            urls_with_components.where("rule IS NOT NULL AND component IS NOT NULL")
            .groupBy("component")
            .agg(bool_or("allows").alias("alias_allows"))
        )
        return skew_join(
            urls_with_components.where("is_page"),
            component_verdicts,
            "component",
            "left",
        ).select(
            "page_id",
            "host",
            "path",
            "rule",
            when(~coalesce("allows", "alias_allows"), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
            expr(
                "nvl2(rule, 'rule', nvl2(alias_allows, 'alias', 'default')) AS decided_by"
            ),
        )

    return materialize_result(pages.sparkSession, compute_verdicts)


def _resolve_link_target(url: str, tag: str) -> str | None:
    attrs = {
        name.lower(): html.unescape("".join(value_groups))
        for name, *value_groups in re.findall(_ATTRIBUTE_PATTERN, tag)
    }
    target = (
        attrs.get("href")
        if "canonical" in attrs.get("rel", "").lower().split()
        else None
    )
    if attrs.get("http-equiv", "").lower() == "refresh":
        refresh_match = re.match(_REFRESH_TARGET_PATTERN, attrs.get("content", ""))
        target = refresh_match and refresh_match[1]
    try:
        return urljoin(url, target.strip()) if target else None
    except ValueError:
        return None


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    """Return ``host``, ``path`` and ``node`` (a hash of the normalized URL, null without a host)."""
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    node = xxhash64(
        regexp_replace(host, r"^www\.", ""),
        regexp_replace(path, r"/\z", ""),
        regexp_replace(
            regexp_replace(query, _TRACKING_PARAMETER_PATTERN, ""), "^[?&]", ""
        ),
    )
    return host.alias("host"), path.alias("path"), when(host != "", node).alias("node")


def _alias_components(edges: DataFrame) -> DataFrame:
    endpoints = [_parse_url(col(name))[2] for name in ("url", "target")]
    oriented_edges = edges.select(
        greatest(*endpoints).alias("higher"), least(*endpoints).alias("lower")
    )
    return build_star_forest(oriented_edges.where("higher > lower").distinct())


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``allows`` flag. Supports any number of rules."""
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    host_paths = urls.select("host", "path").distinct()
    candidates = host_paths.selectExpr(
        "*", f"explode(array_distinct({domains})) AS domain"
    )
    rule_lookup = rules.selectExpr(
        "host AS domain", "path AS prefix", f"verdict = '{ALLOW}' AS allows"
    )
    precedence = "struct(length(domain || prefix), allows, length(domain), domain || prefix rule)"
    best_matches = (
        skew_join(
            candidates, rule_lookup, "domain", where=expr("startswith(path, prefix)")
        )
        .groupBy("host", "path")
        .agg(expr(f"max({precedence}) AS winner"))
        .select("host", "path", "winner.rule", "winner.allows")
    )
    return skew_join(urls.drop("url"), best_matches, ["host", "path"], "left")
