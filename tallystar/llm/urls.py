"""Rule-based URL filtering that propagates blocks to the aliases of a blocked URL.

Redirects and canonical links mark two URLs as aliases of the same page. They form a graph in which
verdicts propagate within each connected component. A URL that matches a rule always gets that
rule's verdict. Any other URL is blocked if its component contains a blocked URL and no explicitly
allowed one.

Pages have ``page_id``, ``url`` and ``html``. Rules have ``host``, ``path`` and ``verdict``.

- A null URL, or one without ``://``, has an empty host and path, no rule and no alias.
- Null HTML has no links, and long HTML is scanned without truncation.
- Every input row produces one output row, even if its ``page_id`` is null or duplicated.
- ``allow`` wins ties between rules of equal length. A null rule path is treated as empty. Rules
  with no host, or with a verdict other than ``allow`` or ``block``, are ignored.
- Empty input produces empty output. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    least,
    left,
    lit,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tallystar.llm.components import connected_components
from tallystar.llm.page_links import extract_url_aliases
from tallystar.llm.text import ascii_lower, text_or_empty, bind_once
from tallystar.operators.skew import salted_join
from tallystar.session import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    A rule matches its host and all subdomains by path prefix, and the longest matching rule wins.
    ``alias_rule`` is set when the verdict is inherited from an alias. Aliases come from the pages'
    canonical and refresh tags, and from the crawler's ``redirects`` log (``url``, ``target``).
    URLs that differ only in scheme, fragment or host case are treated as equal.
    """
    links = extract_url_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = links.select(
        _parse_url("url").alias("one"), _parse_url("target").alias("other")
    )
    valid_edges = edges.filter("one.host != '' AND other.host != ''")
    aliases = connected_components(valid_edges, "one", "other")

    page_urls = pages.select("page_id", _parse_url("url").alias("node"))
    rule_matches = _match_rules(
        page_urls.select("node").union(aliases.select("node")), rules
    )
    url_rules = rule_matches.join(
        _propagate_alias_rules(aliases, rule_matches), "node", "full"
    )
    page_rules = salted_join(page_urls, url_rules, "node", "page_id")
    effective_rule = coalesce("ruling", "inherited")
    return page_rules.select(
        "page_id",
        "node.host",
        "node.path",
        "ruling.rule",
        when(~effective_rule["allows"], "block").otherwise("allow").alias("verdict"),
        when(isnull("ruling"), col("inherited.rule")).alias("alias_rule"),
    )


def _parse_url(url_col: str) -> Column:
    host, path, query = (
        regexp_extract(text_or_empty(url_col), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    return struct(
        ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _match_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``node`` that matches a rule, with the longest match as its ``ruling``.

    Each URL path is truncated to the path lengths used by the rules for its host and parent
    domains, and the resulting prefixes are equi-joined to the rules. This scales to any number of
    rules, even when they are skewed toward a single host.
    """
    rule_index = _index_rules_by_prefix(rules)
    (max_depth,) = rule_index.agg(F.max(size(split("prefix.domain", r"\.")))).first()
    path_lengths = rule_index.groupBy("prefix.domain").agg(
        collect_set(F.length("prefix.path")).alias("lengths")
    )

    def domain_suffixes(labels: Column) -> Column:
        depths = sequence(lit(1), least(size(labels), lit(max_depth or 1)))
        return transform(depths, lambda n: array_join(F.slice(labels, -n, n), "."))

    domain_suffix = explode(bind_once(split("node.host", r"\."), domain_suffixes))
    node_domains = materialize(nodes.distinct()).withColumn("domain", domain_suffix)
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("node.path"))
    prefix = struct("domain", left("node.path", "length").alias("path"))
    node_prefixes = materialize(
        salted_join(node_domains, path_lengths, "domain", "node", "inner")
        .withColumn("length", explode(valid_lengths))
        .select("node", prefix.alias("prefix"))
    )
    matches = salted_join(node_prefixes, rule_index, "prefix", "node", "inner")
    return materialize(matches.groupBy("node").agg(F.max("ruling").alias("ruling")))


def _index_rules_by_prefix(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules to one ``ruling`` per ``prefix`` (domain and path)."""
    domain = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule_struct = struct(
        F.length(concat(domain, path)).alias("length"),
        (col("verdict") == "allow").alias("allows"),
        concat(domain, path).alias("rule"),
    )
    return (
        rules.filter("host != '' AND verdict IN ('allow', 'block')")
        .groupBy(struct(domain.alias("domain"), path.alias("path")).alias("prefix"))
        .agg(F.max(rule_struct).alias("ruling"))
    )


def _propagate_alias_rules(aliases: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Assign each alias a rule matched in its component, preferring allow rules to block rules."""
    component_rules = (
        aliases.join(rule_matches, "node")
        .groupBy("component")
        .agg(max_by("ruling", struct("ruling.allows", "ruling")).alias("inherited"))
    )
    return salted_join(aliases, component_rules, "component", "node", "inner").drop(
        "component"
    )
