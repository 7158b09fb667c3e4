"""Allow or block URLs: by rule where one fits, else by what the links between hosts say about the host.

Trust flows along links from hosts whose pages the rules allow (personalised PageRank). Distrust flows against them from
hosts whose pages the rules block, since a host that links to bad ones is suspect, while anybody can link to a good one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Share of a host's score that its links pass on.
DAMPING = 0.85
#: Steps end when no score changes by more than this, or after so many.
SETTLED, STEPS = 0.005, 40
#: A host is blocked if its distrust exceeds its trust by so much. Without links, the difference is the share of its pages
#: that rules block, less the share that they allow.
THRESHOLD = 0.5

#: A link to a page on a named host, in any attribute that loads or opens one.
LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


class Rule(NamedTuple):
    """Allow or block the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: The filter of the crawl: commercial sites are welcome, some language editions are not.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(``name``, ``verdict``) of the rule with the longest host, then path, that fits; null if none does."""
    ranked = sorted(rules, key=lambda r: (len(r.host), len(r.path)), reverse=True)
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    return F.coalesce(*fits, F.lit(None).cast("struct<name:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (``a``, ``b``) from one host to another, read from the pages' HTML."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))
    found = pages.select(host_of(F.col("url")).alias("a"), F.explode(targets).alias("b"))
    return found.select("a", F.translate("b", UPPER, LOWER).alias("b")).where("a <> '' AND b <> '' AND a <> b").distinct()


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Scores (``host``, ``score``): a host's seed, and ``damping`` of the scores of those that link to it.

    ``seeds`` has ``host`` and ``seed``. A host deals what it passes on in equal parts. With seeds that sum up to
    ``1 - damping``, this is personalised PageRank; as they are, scores don't depend on the number of hosts.
    """
    degree = links.groupBy("a").agg(F.count("*").alias("of"))
    links = stored(links.join(degree, "a").select("a", "b", (F.lit(damping) / F.col("of")).alias("part")), "weighted-links")
    scores = seeds.select("host", "seed", F.col("seed").alias("score"))
    if links.isEmpty():
        return scores.select("host", "score")
    # hosts that only appear as the end of a link have a score too
    ends = links.select(F.col("b").alias("host")).distinct()
    scores = stored(scores.join(ends, "host", "full").select("host", F.coalesce("seed", F.lit(0.0)).alias("seed"),
                                                             F.coalesce("score", F.lit(0.0)).alias("score")), "scores")
    for _ in range(STEPS):
        passed = (links.join(scores.select(F.col("host").alias("a"), "score").where("score > 0"), "a")
                  .groupBy(F.col("b").alias("host")).agg(F.sum(F.col("score") * F.col("part")).alias("gain")))
        following = scores.join(passed, "host", "left").select(
            "host", "seed", F.col("score").alias("was"), (F.col("seed") + F.coalesce("gain", F.lit(0.0))).alias("score"))
        scores = stored(following, "scores")
        if scores.agg(F.max(F.abs(F.col("score") - F.col("was")))).first()[0] <= SETTLED:
            break
    return scores.select("host", "score")


def host_scores(judged: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host in ``judged`` (``host``, ``ruling``: a rule's verdict or null) or ``links``.

    A host's seeds are the shares of its pages that rules allow and block.
    """
    seeds = stored(judged.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruling", F.lit("")) == "allow").cast("double")).alias("allowed"),
        F.avg((F.coalesce("ruling", F.lit("")) == "block").cast("double")).alias("blocked")), "host-seeds")
    # both spread in the same steps, each over links of its own
    both = spread(seeds.select(F.concat(F.lit("+"), "host").alias("host"), F.col("allowed").alias("seed")).union(
                      seeds.select(F.concat(F.lit("-"), "host"), "blocked")),
                  links.select(F.concat(F.lit("+"), "a").alias("a"), F.concat(F.lit("+"), "b").alias("b")).union(
                      links.select(F.concat(F.lit("-"), "b"), F.concat(F.lit("-"), "a"))))
    sign, score = F.substring("host", 1, 1), F.coalesce("score", F.lit(0.0))
    return both.groupBy(F.expr("substring(host, 2)").alias("host")).agg(
        F.sum(F.when(sign == "+", score).otherwise(0.0)).alias("trust"), F.sum(F.when(sign == "-", score).otherwise(0.0)).alias("distrust"))


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rule`` names the longest rule that fits, and its verdict holds. Where none fits, the page is blocked if its host's distrust
    exceeds its trust by more than ``threshold``. A URL that is null or has no ``://`` has an empty host and path and is allowed.
    A null page has no links. Repeated rows each keep their row; other columns are ignored.
    """
    links = stored(host_links(pages), "host-links")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    scores = host_scores(ruled.select("host", F.col("fit.verdict").alias("ruling")), links)
    bad = scores.where(F.col("distrust") - F.col("trust") > threshold).select("host", F.lit("block").alias("by_host"))
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))


def pages_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every crawled page before its text is used."""
    return judge(table(spark, tables_dir, "pages"))
