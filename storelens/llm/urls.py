"""Allows or blocks pages by the rules for their addresses, and by what they are aliases of.

A rule names a host and the start of a path, and fits that host and all its subdomains; of
several the longest decides. A page that no rule fits may still be another name of a blocked
one: a redirect or a canonical link leads from one to the other. Such links are the edges of a
graph whose connected components are the addresses of one thing. If a rule blocks any address
of a component, all those without a rule are blocked too, unless a rule allows one of them: an
explicit permission outweighs a block that was only passed on. A page's own rule always decides.

All of this is DataFrame functions; components are found with joins, so an address that very
many pages point at is never gathered.

Nulls: a null url, or one without ``://``, has an empty host and path and no aliases; a null
html has no links. Repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.graph import components
from storelens.llm.tables import read_columns, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """What to do with addresses whose host is ``host`` or ends with it, from ``path`` on."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column | str) -> Column:
    """One name for what http and https, and every fragment of a page, lead to: host, path and
    query. Null where the url has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits (a struct of its text and verdict), or null. The list must be
    short enough to be a part of the plan. Of equally long rules, those that allow come first."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict, r))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """The canonical links and the redirects that pages (url, html) hold: url and target, an
    absolute address. Targets that aren't web addresses are left out."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    tag = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(tags).alias("tag"))
    value = r"\s*=\s*[\"']?\s*([^\"'\s>]+)"
    canonical = F.when(F.col("tag").rlike(r"(?i)^<link\b.*\brel\s*=\s*[\"']?\s*canonical\b"), F.regexp_extract("tag", r"(?i)\bhref" + value, 1))
    moved = F.when(F.col("tag").rlike(r"(?i)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?\s*refresh\b"), F.regexp_extract("tag", r"(?i)[;\s\"']url" + value, 1))
    to = tag.select("url", F.replace(F.coalesce(canonical, moved), F.lit("&amp;"), F.lit("&")).alias("to")).where("to != ''")
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of("url"), r"(?s)^(.*/)", 1)
    folder = F.when(folder == "", F.lit("/")).otherwise(folder)
    target = (
        F.when(F.col("to").rlike("(?i)^https?://"), F.col("to"))
        .when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), F.col("to")))
        .when(F.col("to").startswith("/"), F.concat(site, F.col("to")))
        .when(~F.col("to").startswith("#"), F.concat(site, folder, F.col("to")))
    )
    return to.select("url", target.alias("target")).where("target is not null")


def blocked_aliases(links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The addresses (column ``address``, each once) that are linked with a blocked one and with
    none that a rule allows. ``links`` holds pairs of urls."""
    a, b = links.columns
    nodes = components(links.select(address_of(a).alias("a"), address_of(b).alias("b")))
    url = F.concat(F.lit("://"), F.col("node"))
    judged = nodes.withColumn("verdict", deciding_rule(host_of(url), path_of(url), rules)["verdict"])
    lists = judged.groupBy("root").agg(
        F.max(F.coalesce(F.col("verdict") == "block", F.lit(False))).alias("blocked"),
        F.max(F.coalesce(F.col("verdict") == "allow", F.lit(False))).alias("allowed"),
    )
    return nodes.join(lists.where("blocked and not allowed"), "root").select(F.col("node").alias("address"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Judges pages (page_id, url, html): page_id, host, path, rule (null if none fits), verdict,
    and alias, whether only an alias of the page decided. ``redirects`` adds redirects that a
    crawler saw, as pairs of urls."""
    links = page_links(pages)
    links = links.union(redirects) if redirects is not None else links
    # Written, so that Spark knows how few they are and needn't shuffle the pages.
    blocked = saved(blocked_aliases(links, rules), "blocked-aliases").withColumn("alias", F.lit(True))
    host, path = host_of("url"), path_of("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), address_of("url").alias("address"))
    judged = judged.withColumn("own", deciding_rule(F.col("host"), F.col("path"), rules))
    alias = F.coalesce("alias", F.lit(False)) & F.col("own").isNull()
    return judged.join(blocked, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(alias, F.lit("block")), F.lit("allow")).alias("verdict"), alias.alias("alias"),
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every row of ``pages`` by the standard rules."""
    return judge_pages(read_columns(spark, tables, "pages", page_id="long", url="string", html="string"))
