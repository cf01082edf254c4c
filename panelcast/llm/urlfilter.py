"""Allow or block web pages by address, including the aliases of blocked addresses.

Rules name a host and a path prefix. A page's own rule decides first. A page without
one may be an alias: pages name their canonical address, and redirect to others. These
links connect addresses into components, and a block reaches every address in a
component, unless a rule explicitly allows one of its addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """What tells two pages apart: host, path and query, but neither scheme nor fragment."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1), F.lit(""))
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def resolve(link: Column, url: Column) -> Column:
    """The absolute form of a link on the page ``url``."""
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(F.lit("http://"), host_of(url), link))
        .otherwise(F.concat(F.lit("http://"), host_of(url), F.when(folder == "", "/").otherwise(folder), link))
    )


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null.

    ``rules`` are ``(verdict, host, path)``. A rule fits its host and all subdomains,
    where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        answer = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, answer).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` addresses of canonical links and refresh redirects in pages."""
    links = F.array(F.regexp_extract("html", _LINK, 1), F.regexp_extract("html", _REFRESH, 1))
    return (
        pages.where(F.col("html").rlike("(?i)canonical|refresh"))
        .select("url", F.explode(links).alias("link"))
        .where("link != ''")
        .select(
            address_of(F.col("url")).alias("source"),
            address_of(resolve(F.regexp_replace("link", "&amp;", "&"), F.col("url"))).alias("target"),
        )
        .where("source IS NOT NULL AND target IS NOT NULL AND source != target")
    )


def judge_pages(
    pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None
) -> DataFrame:
    """Judge every page by ``page_id``, ``url`` and ``html``.

    ``redirects`` may add known redirects as ``(source, target)`` urls. Returns per row
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A page
    without a rule is blocked when its component holds a blocked address and no
    allowed one, and allowed otherwise, as are null urls and urls without ``://``.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.select(address_of(F.col("source")), address_of(F.col("target")))
        )
    components = connected_components(links, "source", "target")
    url = F.concat(F.lit("http://"), F.col("node"))
    blocked = (
        components.withColumn("found", matching_rule(host_of(url), path_of(url), rules))
        .groupBy("component")
        .agg(
            F.coalesce(F.bool_or(F.col("found.verdict") == "block"), F.lit(False)).alias("block"),
            F.coalesce(F.bool_or(F.col("found.verdict") == "allow"), F.lit(False)).alias("allow"),
        )
        .where("block AND NOT allow")
        .select("component")
    )
    aliases = components.join(blocked, "component").select("node", F.lit("block").alias("alias_verdict"))
    judged = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        address_of(F.col("url")).alias("node"),
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
    )
