"""Judge pages by url rules, and hosts without a rule by their place in the link graph.

Hosts of allowed pages spread trust along links; hosts of blocked pages spread distrust
against them, to the hosts that link there.  Both are personalised PageRank runs over
host edges.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.llm.graph import stage
from rowbridge.sources.tables import load


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)
DAMPING = 0.85
ROUNDS = 16
# A host is blocked if its distrust, less its trust, passes this part of its share of pages.
THRESHOLD = 0.5


def url_host(url: Column) -> Column:
    """What follows the first ``://``, ASCII letters lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct edges ``src`` to ``dst``: links to other hosts, and subdomains to the domain above.

    Whoever runs a domain answers for its subdomains, so both directions count there.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(https?://[^/?#"'\s>]+)"""), 1))
    links = pages.select(url_host(F.col("url")).alias("src"), target.alias("to")).select("src", url_host(F.col("to")).alias("dst"))
    above = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("dst"))
    return links.union(above).union(above.select("dst", "src")).where("src <> '' and dst <> '' and src <> dst").distinct()


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: ``kind``, ``host``, ``rank``.

    ``edges`` has ``kind``, ``src`` and ``dst``, ``seeds`` has ``kind``, ``host`` and ``seed``;
    kinds do not mix.  A host without outgoing edges keeps what it gets.
    """
    degree = edges.groupBy("kind", "src").agg(F.count("*").alias("n"))
    ends = seeds.select("kind", F.col("host").alias("src")).union(edges.select("kind", "dst")).distinct().join(degree, ["kind", "src"], "left_anti")
    steps = stage(edges.join(degree, ["kind", "src"]).select("kind", "src", "dst", (damping / F.col("n")).alias("part"))
                  .union(ends.select("kind", "src", F.col("src").alias("dst"), F.lit(damping).alias("part"))))
    ranks = seeds.withColumnRenamed("seed", "rank")
    start = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("rank"))
    for turn in range(1, rounds + 1):
        moved = steps.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select("kind", F.col("dst").alias("host"), (F.col("rank") * F.col("part")).alias("rank"))
        ranks = moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if turn % 4 == 0:
            ranks = stage(ranks)
    return ranks


def judge_hosts(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``host`` and ``blocked`` for every host of ``pages`` (``url``, ``html``).

    A host's trust and distrust seeds are its allowed and blocked pages, as parts of all
    pages.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    verdict = longest_rule(F.col("host"), F.col("path"), rules)["verdict"]
    counts = stage(pages.select(host.alias("host"), path.alias("path")).groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("refused")))
    total = counts.agg(F.sum("pages")).first()[0] or 1
    seeds = counts.select("host", F.explode(F.create_map(F.lit("trust"), F.col("allowed") / total, F.lit("distrust"), F.col("refused") / total)).alias("kind", "seed")).select("kind", "host", "seed")
    edges = stage(host_edges(pages, counts))
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst").union(edges.select(F.lit("distrust"), "dst", "src"))
    # What a host passes on does not clear it: it stands at least for its own pages.
    ranks = propagate(both, seeds).union(seeds.select("kind", "host", "seed")).groupBy("kind", "host").agg(F.max("rank").alias("rank"))
    mass = ranks.groupBy("host").agg(F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(-F.col("rank"))).alias("mass"))
    return counts.join(mass, "host", "left").select("host", (F.coalesce("mass", F.lit(0.0)) > threshold * F.col("pages") / total).alias("blocked"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest rule that fits decides; without one, the page's host does.  A null url or
    one without ``://`` has an empty host and path, and all such pages count as one host.
    """
    blocked = judge_hosts(pages, rules)
    own = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = own.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).join(blocked, "host", "left")
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for every crawled page."""
    return judge_pages(load(spark, data_dir, "pages").select("page_id", "url", "html"))
