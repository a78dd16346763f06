"""Allow and block rules for addresses of web pages.

Two kinds of rules decide about a URL.  A site rule names a host and a path
prefix and covers all subdomains; the longest fitting one wins.  A pattern rule
blocks (or excepts from blocking) URLs by their text.

No URL is tried against all rules.  Every pattern rule is filed under one of
its literal tokens, the one that is rarest in the URLs at hand, and every site
rule under its host.  A URL looks up its own tokens and host endings, and only
the rules found there are tested.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import LOWER, UPPER

TOKEN = "[a-z0-9]+"


class SiteRule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class PatternRule(NamedTuple):
    """``pattern``: literal text in which ``*`` fits any text, ``^`` a separator or the end,
    and a leading ``||`` the start of the host or of a subdomain.  Case is ignored."""

    verdict: str
    pattern: str


SITE_RULES = [
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
]
PATTERN_RULES = [
    PatternRule("block", "||adult-*.example."),
    PatternRule("block", "||spam-farm."),
    PatternRule("block", "/casino/"),
    PatternRule("block", "/wp-login.php^"),
    PatternRule("block", "?sessionid="),
    PatternRule("allow", "||adult-education."),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part("^([^/?#]*)"), UPPER, LOWER), part("^[^/?#]*([^?#]*)")


def pattern_regex(pattern: str) -> str:
    """The regular expression that a pattern rule stands for, over a lower-case URL."""
    anchored = pattern.startswith("||")
    body = "".join({"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}.get(c) or re.escape(c)
                   for c in pattern.lower().removeprefix("||"))
    return (r"(?s)^[^/?#]*://(?:[^/?#]*\.)?" if anchored else "(?s)") + body


def pattern_tokens(pattern: str) -> list[str]:
    """The tokens that every fitting URL has, whole; a run at an open end or beside ``*`` may be part of a longer one."""
    text = pattern.lower()
    return [m[0] for m in re.finditer(TOKEN, text)
            if 0 < m.start() and m.end() < len(text) and text[m.start() - 1] != "*" and text[m.end()] != "*"]


def token_counts(urls: DataFrame, tokens: list[str]) -> dict[str, int]:
    """How many of the URLs (column ``url``) hold each of the given tokens."""
    if not tokens:
        return {}
    wanted = urls.sparkSession.createDataFrame([(t,) for t in tokens], "key string")
    found = urls.select(F.explode(_tokens(F.col("url"))).alias("key")).join(F.broadcast(wanted), "key")
    return {r.key: r.n for r in found.groupBy("key").agg(F.count("*").alias("n")).collect()}


def _tokens(url: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(url, UPPER, LOWER), F.lit(TOKEN), F.lit(0)))


def rule_index(urls: DataFrame, sites: list[SiteRule], patterns: list[PatternRule]) -> DataFrame:
    """One row per rule with the ``key`` under which it is filed.

    Sites are filed under ``.host``.  A pattern without a whole token is filed
    under the empty key, which every URL looks up.
    """
    tokens = {p: pattern_tokens(p.pattern) for p in patterns}
    counts = token_counts(urls, sorted({t for ts in tokens.values() for t in ts}))
    rows = [(f".{r.host}", r.verdict, r.path, f"{r.host}{r.path}", None) for r in sites]
    for p, ts in tokens.items():
        rows.append((min(ts, key=lambda t: (counts.get(t, 0), t), default=""), p.verdict, None, p.pattern,
                     pattern_regex(p.pattern)))
    return urls.sparkSession.createDataFrame(
        rows, "key string, verdict string, prefix string, rule string, regex string")


def judge_urls(pages: DataFrame, url: str = "url", page_id: str = "page_id",
               sites: list[SiteRule] = SITE_RULES, patterns: list[PatternRule] = PATTERN_RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``pattern``.

    ``rule`` is the longest fitting site rule (host and path; of equal ones the
    last in order), else null; it decides.  Otherwise a fitting block pattern
    blocks, unless an allow pattern fits too, and any other URL is allowed.
    ``pattern`` is the fitting pattern that counted, if any.  A null URL, or
    one without ``://``, has an empty host and path, and a null one fits no
    rule.  Repeated pages are judged alike; other columns are not used.
    """
    urls = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    host, path = host_and_path(F.col("url"))
    distinct = urls.where("url IS NOT NULL").select("url").distinct().select(
        "url", F.translate("url", UPPER, LOWER).alias("lower"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("."), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    keys = F.concat(F.array(F.lit("")), _tokens(F.col("url")), endings)
    index = rule_index(urls, sites, patterns)  # as long as the lists of rules given
    fitting = distinct.withColumn("key", F.explode(keys)).join(F.broadcast(index), "key").where(
        "CASE WHEN regex IS NULL THEN startswith(path, prefix) ELSE rlike(lower, regex) END")
    site = F.when(F.col("regex").isNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    pattern = F.when(F.col("regex").isNotNull(), F.struct("verdict", "rule"))  # allow comes before block
    judged = fitting.groupBy("url").agg(F.max(site).alias("site"), F.min(pattern).alias("pattern"))
    return urls.join(judged, "url", "left").select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
        F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", "pattern.verdict", F.lit("allow")).alias("verdict"),
        F.col("pattern.rule").alias("pattern"))
