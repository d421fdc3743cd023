"""Apply allow and block rules to URLs and propagate them to each page's aliases.

Redirects and canonical links mark two URLs as the same page. These aliases are grouped into connected components. A
block rule on any URL in a component also blocks the URLs that match no rule, unless another URL in the component is
explicitly allowed. A rule that matches a URL directly always takes precedence for that URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.frames import lowest_reachable, unique_column_name
from gridframe.session import stage

ALLOW, BLOCK = "allow", "block"
BROADCAST_RULE_BYTES = 32 << 20

# Comments and scripts are matched but not captured, so tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Return a page's key in the alias graph: its URL without scheme or fragment, or null if it has no host."""
    return F.when(
        extract_host(url) != "",
        F.concat(extract_host(url), extract_path(url), _extract_url_part(url, 3)),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL. Only leading dot segments are resolved."""
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    dot_segments = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    path_segments = F.split(extract_path(base), "/")
    depth = F.greatest(
        F.size(path_segments) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\.")),
        F.lit(1),
    )
    directory_url = F.concat(
        origin, F.array_join(F.slice(path_segments, 1, depth), "/"), F.lit("/")
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base), link))
        .when(link.startswith("#"), base)
        .otherwise(F.concat(directory_url, F.substr(link, F.length(dot_segments) + 1)))
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract a (``url``, ``target``) row for each canonical link and meta refresh redirect in the pages' ``html``.

    The entire page is searched. Pages with null or empty ``html`` produce no rows, and neither does an empty input.
    """
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_HEAD_TAGS_PATTERN))).alias("tag"),
    )
    link = F.concat(
        F.regexp_extract("tag", _CANONICAL_LINK_PATTERN, 1),
        F.regexp_extract("tag", _META_REFRESH_PATTERN, 1),
    )
    links = tags.select(
        "url", F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link")
    ).filter("link != ''")
    return links.select("url", resolve_url(F.col("url"), F.col("link")).alias("target"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule``, ``alias_rule`` and ``verdict``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule wins, and allow wins ties. Rules with no host or an unknown
    action are ignored, and a null path matches every path. ``aliases`` has ``url`` and ``target``, from
    :func:`extract_aliases` or a crawler's redirect log; edge direction, duplicates and cycles do not affect the result.

    If no rule matches, ``alias_rule`` is the rule inherited from an alias; if there is none, the verdict is allow.
    This also applies to a null URL, whose host and path are empty. Existing columns with the same names are replaced.
    URLs may be of any length, duplicate pages are preserved, and any of the three inputs may be empty.
    """
    edges = aliases.select(
        normalise_url(F.col("url")).alias("src"),
        normalise_url(F.col("target")).alias("dst"),
    )
    components = stage(
        lowest_reachable(stage(edges.filter("src != dst"), "aliases")), "components"
    )
    vertices = (
        pages.select(normalise_url(F.col("url")).alias("vertex"))
        .dropna()
        .union(components.select("vertex"))
    )
    direct_matches = stage(_match_rules(vertices.distinct(), rules), "ruled")
    precedence = F.struct(F.col("action") == ALLOW, F.length("rule"), "rule")
    component_rules = components.join(direct_matches, "vertex").groupBy("component")
    component_rules = stage(
        component_rules.agg(
            F.max_by(F.struct("rule", "action"), precedence).alias("alias")
        ),
        "inherited",
    )
    decisions = components.join(component_rules, "component").join(
        direct_matches, "vertex", "full"
    )
    decision_col_name = unique_column_name(pages, "_decision")
    decisions = stage(
        decisions.select(
            F.struct("vertex", "rule", "action", "alias").alias(decision_col_name)
        ),
        "decisions",
    )

    url = F.col("url")
    decision = F.col(decision_col_name)
    joined = pages.join(decisions, normalise_url(url) == decision["vertex"], "left")
    columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": decision["rule"],
        "alias_rule": F.when(decision["rule"].isNull(), decision["alias"]["rule"]),
        "verdict": F.coalesce(
            decision["action"], decision["alias"]["action"], F.lit(ALLOW)
        ),
    }
    return joined.withColumns(columns).drop(decision_col_name)


def _match_rules(vertices: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on host suffixes and return the best ``rule`` and ``action`` for each ``vertex`` that has a match."""
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    valid_rules = valid_rules.select(
        "action",
        _ascii_lower(F.col("host")).alias("suffix"),
        F.expr("nvl(path, '') AS prefix"),
    )
    stats_aggs = F.expr("max(size(split(suffix, '[.]')))"), F.expr(
        "sum(octet_length(suffix || prefix) + 64)"
    )
    max_labels, estimated_bytes = valid_rules.agg(*stats_aggs).first()

    url = F.concat(F.lit("://"), "vertex")
    suffixes = F.array(
        *(
            F.substring_index("host", ".", -num_labels)
            for num_labels in range(1, (max_labels or 1) + 1)
        )
    )
    candidates = vertices.select(
        "vertex", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    candidates = candidates.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    matches = candidates.join(
        (
            F.broadcast(valid_rules)
            if (estimated_bytes or 0) <= BROADCAST_RULE_BYTES
            else valid_rules
        ),
        "suffix",
    )
    matches = matches.filter("startswith(path, prefix)").withColumn(
        "rule", F.concat("suffix", "prefix")
    )
    best_match = F.max_by(
        F.struct("rule", "action"),
        F.struct(F.length("rule"), F.col("action") == ALLOW, "rule"),
    )
    return (
        matches.groupBy("vertex")
        .agg(best_match.alias("best"))
        .select("vertex", "best.*")
    )
