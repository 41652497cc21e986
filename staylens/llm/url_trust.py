"""Allowing or blocking pages by rules on their address and by the links between hosts.

Rules decide the pages they fit. For all others, trust and distrust spread over
the graph of hosts: personalised PageRank from hosts with allowed pages follows
the links (what a trusted host links to gains trust), and from hosts with
blocked pages it runs against them (what links to a blocked host gains
distrust). A host also leans on its parent domain and back, as if they linked
to each other. A host whose distrust outweighs its trust by far is blocked.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import store


class Rule(NamedTuple):
    """``verdict`` (allow or block) for pages on ``host`` or its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Links to other hosts: an href or src with a scheme, or one that starts with two slashes.
LINKS = r"(?i)\b(?:href|src)\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A-Z lower-cased; empty without one."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _first_fit(rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits host and path, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts and how many there are: source, target, links.

    ``pages`` has host and html. Parent domains of two labels or more take part.
    """
    linked = (pages.where("host != ''").select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINKS), F.lit(1))).alias("_to"))
              .select("source", _lower(F.col("_to")).alias("target")).where("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))
    hosts = pages.select("host").distinct().unionByName(linked.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    child = (hosts.select(F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size(labels) - 2, F.lit(0))),
                                                lambda i: F.struct(F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("source"),
                                                                   F.array_join(F.slice(labels, i + 2, F.size(labels)), ".").alias("target")))).alias("e"))
             .select("e.*").where("instr(target, '.') > 0").distinct())
    family = child.unionByName(child.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (linked.unionByName(family.withColumn("links", F.lit(1).cast("long")))
            .groupBy("source", "target").agg(F.sum("links").alias("links")))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """host, trust and distrust after ``rounds`` steps of personalised PageRank.

    ``seeds`` has host, allowed and blocked (weights). Hosts that get neither
    are absent. Both walks run in the same joins, told apart by ``kind``.
    """
    both = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"), "links")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("to"), "links")))
    out = both.groupBy(F.col("kind").alias("k"), F.col("from").alias("f")).agg(F.sum("links").alias("all"))
    edges = store(both.join(out, (F.col("kind") == F.col("k")) & (F.col("from") == F.col("f")))
                  .select(F.col("kind").alias("k"), "from", "to", (F.col("links") / F.col("all")).alias("share")), "host-edges")
    total = seeds.agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")).first()
    start = store(seeds.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), (F.col("allowed") / float(total["a"] or 1)).alias("score")),
        F.struct(F.lit("distrust").alias("kind"), (F.col("blocked") / float(total["b"] or 1)).alias("score")))).alias("s"))
        .select("s.kind", "host", "s.score").where("score > 0"), "host-seeds")
    scores = start
    for step in range(1, rounds + 1):
        passed = (scores.join(edges, (F.col("kind") == F.col("k")) & (F.col("host") == F.col("from")))
                  .select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")))
        scores = (passed.unionByName(start.withColumn("score", F.col("score") * (1 - damping)))
                  .groupBy("kind", "host").agg(F.sum("score").alias("score")))
        if step % 4 == 0:
            scores = store(scores, "host-scores")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], most_distrust: float = 0.75, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, host, path, rule, verdict, trust and distrust of its host.

    The longest fitting rule decides, written host and path together in
    ``rule``. Without one, ``rule`` is null and a page is blocked when distrust
    makes up more than ``most_distrust`` of what its host has received; hosts
    that received nothing are allowed. Null addresses and those without ``://``
    have an empty host and path. Repeated rows are judged each.
    """
    own = pages.select(F.col(id_col).alias("_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = own.withColumn("rule", _first_fit(rules, lambda r: r.host + r.path)).withColumn("_ruled", _first_fit(rules, lambda r: r.verdict))
    seeds = (ruled.where("host != ''").groupBy("host")
             .agg(F.count_if(F.col("_ruled") == "allow").alias("allowed"), F.count_if(F.col("_ruled") == "block").alias("blocked")))
    links = store(host_links(pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))), "host-links")
    scores = spread_trust(links, seeds).withColumnRenamed("host", "_host")
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("_ruled", F.when(share > most_distrust, "block").otherwise("allow"))
    return (ruled.join(scores, F.col("host") == F.col("_host"), "left")
            .select(F.col("_id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"))
