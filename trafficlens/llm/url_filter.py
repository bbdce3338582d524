"""URL filter rules, looked up by their rarest literal token.

A rule names a host and a path. It fits the host and its subdomains when the
URL's path starts with the rule's. Rules are indexed by the token that the
fewest URLs hold; a URL's tokens fetch its candidate rules, and only those run
their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import keep
from trafficlens.llm.words import ascii_lower, text_of

RULE_SCHEMA = "host string, path string, action string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower
    case; empty without ``://``."""
    return ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(text, r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"), ""))


def _rule_tokens(host: Column, path: Column) -> Column:
    """Tokens that every fitting URL holds whole: a path may end inside one."""
    return _tokens(F.concat(host, F.lit("/"), F.regexp_replace(path, r"[0-9A-Za-z\x{80}-\x{10FFFF}]+$", "")))


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([^0-9A-Za-z\x{80}-\x{10FFFF}])", r"\\$1")


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """One row per rule with its regular expression and its rarest token among
    ``urls`` (columns target, tokens)."""
    listed = rules.select(
        ascii_lower(text_of("host")).alias("host"), text_of("path").alias("path"), text_of("action").alias("action")
    ).distinct()
    listed = listed.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "action",
        F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(F.col("host")), _quoted(F.col("path"))).alias("pattern"),
        F.explode_outer(_rule_tokens(F.col("host"), F.col("path"))).alias("token"),
    )
    counts = urls.select(F.explode("tokens").alias("token")).join(
        listed.select("token").distinct(), "token", "left_semi"
    )
    counts = counts.groupBy("token").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), "token")
    return (
        listed.join(counts, "token", "left")
        .groupBy("rule", "host_length", "action", "pattern")
        .agg(F.min(rarity)["token"].alias("token"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``row`` (all input columns as one struct), host, path, rule, verdict.

    The longest fitting rule decides; of equally long ones that with the longer
    host, then ``block`` before ``allow``. Without a fitting rule, rule is NULL
    and verdict is ``default``. A NULL url, or one without ``://``, has an empty
    host and path. Rules without any literal token are tried on every URL.
    """
    rows = pages.select(F.struct("*").alias("row"), text_of(url).alias("_url"))
    urls = rows.select("_url").distinct()
    urls = urls.select("_url", F.concat(url_host(F.col("_url")), url_path(F.col("_url"))).alias("target"))
    urls = urls.withColumn("tokens", _tokens(F.col("target")))
    index = keep(index_rules(rules, urls), "url-rules")
    hits = urls.select("_url", "target", F.explode(F.array_append("tokens", F.lit(""))).alias("token"))
    hits = hits.join(index.withColumn("token", F.coalesce("token", F.lit(""))), "token")
    hits = hits.where(F.expr("regexp_like(target, pattern)"))
    order = F.struct(F.length("rule"), "host_length", F.col("action") == "block", "rule", "action")
    best = hits.groupBy("_url").agg(F.max(order).alias("best"))
    return rows.join(best, "_url", "left").select(
        "row",
        url_host(F.col("_url")).alias("host"),
        url_path(F.col("_url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
