"""URL filtering that follows redirects and canonical links.

A block list names hosts and paths, but the same page often has other
addresses. Redirects and canonical links join addresses into classes, and a
block decision holds for the whole class. An address with a rule of its own
keeps that rule's verdict, so an explicit allow is never overruled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.components import connected_components
from tickerforge.session import materialize, run_path

_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host in lower case (A-Z only); empty for null or without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Identity of an address: host, path and query, without the scheme and
    fragment. Null if there is no host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), url_path(url), query))


def without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` parts resolved."""
    parts = F.split(F.substring(path, 2, 1_000_000_000), "/")
    held = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done)
                       .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .otherwise(F.concat(done, F.array(part))))
    folder = F.element_at(parts, -1).isin(".", "..") & (F.size(held) > 0)
    return F.concat(F.lit("/"), F.array_join(held, "/"), F.when(folder, "/").otherwise(""))


def resolve(source: Column, target: Column) -> Column:
    """The full URL of a link ``target`` in the page at ``source``."""
    scheme, path = F.regexp_extract(source, r"^(.*?):", 1), url_path(source)
    site = F.concat(scheme, F.lit("://"), url_host(source))
    own, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^.*/", 0))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(site, without_dots(own), rest))
            .when(target.startswith("?"), F.concat(site, path, target))
            .when(target.startswith("#"), source)
            .otherwise(F.concat(site, without_dots(F.concat(folder, own)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and page redirects as pairs of URLs ``source``, ``target``."""
    targets = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.where("url is not null and html is not null").select(
        F.col("url").alias("source"), F.explode(targets).alias("target")).where("target <> ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return found.select("source", resolve(F.col("source"), target).alias("target"))


def match_rules(urls: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """The longest rule for each ``key``, from ``host`` and ``path``.

    ``rules`` has ``rule`` (host and path prefix, such as ``example.com/de/``)
    and ``verdict``. A rule fits its host and all subdomains. Among equally
    long ones, allow comes before block.
    """
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substring(rule, locate('/', rule))").alias("prefix"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fits = (urls.where("host <> ''").select(key, "path", F.explode(domains).alias("domain"))
            .join(split, "domain").where(F.col("path").startswith(F.col("prefix"))))
    order = F.struct(F.length("rule"), F.col("verdict") == "allow", "rule")
    return fits.groupBy(key).agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")).select(
        key, "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Allow or block every page.

    ``links`` are pairs of URLs (``source``, ``target``) known to be one page,
    such as a crawler's redirect log; those in the pages' own HTML are added.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict``. Without a rule of its own, a page is
    blocked if any address that links join with it is; otherwise it is
    allowed. A null URL, or one without ``://``, is allowed.
    """
    spark = pages.sparkSession
    found = page_links(pages) if links is None else page_links(pages).unionByName(links.select("source", "target"))
    joined = materialize(found.distinct(), run_path(spark, "page-links"))
    classes = connected_components(joined.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))

    ends = joined.select(F.explode(F.array("source", "target")).alias("url"))
    members = ends.select(address(F.col("url")).alias("node"), url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path")).where("node is not null").distinct()
    blocked = (match_rules(members, "node", rules).where("verdict = 'block'").join(classes, "node")
               .select("component").distinct())
    blocked_nodes = classes.join(blocked, "component", "left_semi").select("node", F.lit(True).alias("alias_blocked"))

    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("node"))
    places = judged.select("host", "path").distinct().withColumn("place", F.struct("host", "path"))
    ruled = match_rules(places, "place", rules).select("place.host", "place.path", "rule", "verdict")
    return (judged.join(ruled, ["host", "path"], "left").join(blocked_nodes, "node", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict")))
