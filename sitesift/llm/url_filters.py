"""URL verdicts from host and path rules, and from trust that flows along links between hosts.

Where no rule fits a URL, its host decides. Trust starts at hosts that rules allow
and follows links forward; distrust starts at hosts that rules block and follows
links backward, to the hosts that point there. Both are personalised PageRanks
over the host graph. Everything is joins and aggregations of SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.llm.names import free_names
from sitesift.session import materialize

DAMPING = 0.85
#: Scores are final when the rounds between two stored tables move less than this, out of 1 for each kind.
TOLERANCE = 0.001
STORE_EVERY = 3


def host_of(url: Column) -> Column:
    """What follows ``://`` up to the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest (host, path, verdict) rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule covers its host, all subdomains, and every path that starts with its own.
    """
    out = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links from pages to other hosts: rows (``src``, ``dst``) of host names."""
    targets = F.regexp_extract_all(html_col, F.lit(r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"), 1)
    return (pages.select(host_of(F.col(url_col)).alias("src"), F.explode(targets).alias("dst"))
            .select("src", F.translate("dst", string.ascii_uppercase, string.ascii_lowercase).alias("dst"))
            .where("src != '' and src != dst"))


def host_scores(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust``; ``hosts`` has (``host``, ``trusted``, ``blocked``).

    Each kind of score sums to at most 1. Several links between two hosts count once.
    Rounds go on until the scores settle and every host that links reach has one.
    """
    pairs = links.select("src", "dst").distinct()
    edges = (pairs.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"))
             .unionByName(pairs.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"))))
    degrees = edges.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    edges = materialize(edges.join(degrees, ["kind", "host"]), "host-links")
    seeds = (hosts.where("trusted").select(F.lit("trust").alias("kind"), "host")
             .unionByName(hosts.where("blocked").select(F.lit("distrust").alias("kind"), "host")))
    sizes = seeds.groupBy("kind").agg(F.count("*").alias("n"))
    seeds = materialize(seeds.join(sizes, "kind").select("kind", "host", (1 / F.col("n")).alias("score")), "host-seeds")
    base = seeds.withColumn("score", F.col("score") * (1 - DAMPING))
    scores, settled = seeds, False
    while not settled:
        before = scores
        for _ in range(STORE_EVERY):
            passed = edges.join(scores, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (DAMPING * F.col("score") / F.col("degree")).alias("score"))
            scores = passed.unionByName(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = materialize(scores, "host-scores")
        change = (scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("kind", "host")
                  .agg(F.sum("score").alias("by"), F.count("*").alias("tables"), F.max("score").alias("now"))
                  .agg(F.coalesce(F.sum(F.abs("by")), F.lit(0.0)).alias("moved"),
                       F.count_if((F.col("tables") == 1) & (F.col("now") > 0)).alias("reached")).first())
        settled = change.moved < TOLERANCE and not change.reached
    amount = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
              for k in ("trust", "distrust")}
    return scores.groupBy("host").agg(*amount.values())


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]], links: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with a struct column ``filter``: host, path, rule, verdict, trust and distrust.

    The longest fitting rule decides; without one, a host with more distrust than
    trust is blocked and any other allowed. Null URLs, and those without ``://``,
    have an empty host and path and are allowed for want of evidence.
    """
    url = F.col(url_col)
    host, path, rule, scored = free_names(pages, "host", "path", "rule", "scored")
    marked = pages.drop("filter").withColumn(host, host_of(url)).withColumn(path, path_of(url))
    marked = marked.withColumn(rule, fitting_rule(F.col(host), F.col(path), rules))
    ruling = F.col(rule)["verdict"]
    hosts = marked.where(F.col(host) != "").groupBy(F.col(host).alias("host")).agg(
        F.coalesce(F.bool_or(ruling == "allow"), F.lit(False)).alias("trusted"),
        F.coalesce(F.bool_or(ruling == "block"), F.lit(False)).alias("blocked"))
    scores = host_scores(hosts, links).select(F.struct("host", "trust", "distrust").alias(scored))
    trust, distrust = (F.coalesce(F.col(scored)[c], F.lit(0.0)) for c in ("trust", "distrust"))
    verdict = F.coalesce(ruling, F.when(distrust > trust, "block").otherwise("allow"))
    names = [c for c in pages.columns if c != "filter"]
    return (marked.join(scores, F.col(host) == F.col(scored)["host"], "left")
            .select(*names, F.struct(F.col(host).alias("host"), F.col(path).alias("path"),
                                     F.col(rule)["rule"].alias("rule"), verdict.alias("verdict"),
                                     trust.alias("trust"), distrust.alias("distrust")).alias("filter")))
