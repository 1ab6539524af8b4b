"""Allowing and blocking URLs by rules, and by trust that spreads over links between hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kraal.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
#: Share of a host's score that it passes on along its links.
DAMPING = 0.85
#: Rounds between two writes of the scores, which cut the growing plan.
STORE_EVERY = 5
#: Scores have settled once a round changes none by more than this part of its host's highest possible score.
SETTLED = 1e-4
#: A host is blocked if its distrust is at least this share of its trust and distrust together,
BLOCK_SHARE = 0.5
#: and at least this part of what it would be if every host were blocked. One stray link is no reason.
LEAST_DISTRUST = 0.05


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; nulls if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of ``links``.

    Reads the absolute addresses in ``href`` attributes; relative ones stay on their host.
    """
    pattern = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""
    found = pages.select(url_host(F.col("url")).alias("source"), F.explode(
        F.regexp_extract_all("html", F.lit(pattern), F.lit(1))).alias("link"))
    target = url_host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return (found.select("source", target.alias("target")).where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(hosts: DataFrame, links: DataFrame, seed: str) -> DataFrame:
    """Personalised PageRank: ``host``, ``score``, and ``highest``, its score if every host were a seed.

    ``hosts`` has ``host`` and the column ``seed``, 1 for seeds and 0 for others. Every seed gives out the same
    amount, however many there are, so seeds that don't lead to a host leave its score alone. What hosts without
    links would pass on goes back to the seeds: that raises all scores by one factor, which is left out
    here, as it would be in ``highest`` too. Scaled to a sum of 1, the scores are the usual ones.
    """
    start = hosts.select("host", ((1 - DAMPING) * F.col(seed)).alias("start"))
    shares = links.join(links.groupBy("source").agg(F.sum("links").alias("all")), "source").select(
        "source", "target", (F.col("links") / F.col("all")).alias("share"))
    score = start.select("host", F.col("start").alias("score"), F.lit(1 - DAMPING).alias("highest"), F.lit(0.0).alias("before"))
    settled = links.isEmpty()
    while not settled:
        for _ in range(STORE_EVERY):
            passed = (shares.join(score.withColumnRenamed("host", "source"), "source").groupBy(F.col("target").alias("host"))
                      .agg(F.sum(F.col("share") * F.col("score")).alias("got"), F.sum(F.col("share") * F.col("highest")).alias("most")))
            score = (start.join(score.select("host", F.col("highest").alias("before")), "host").join(passed, "host", "left").select(
                "host", (F.col("start") + DAMPING * F.coalesce("got", F.lit(0.0))).alias("score"),
                (1 - DAMPING + DAMPING * F.coalesce("most", F.lit(0.0))).alias("highest"), "before"))
        score = stored(score, "url_trust")
        # Every round adds to ``highest`` at least what it adds to the score.
        settled = score.agg(F.max(1 - F.col("before") / F.col("highest"))).first()[0] <= SETTLED
    return score.select("host", "score", "highest")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page's ``url``; returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``distrust``.

    The longest fitting rule decides. Other pages follow their host. Trust spreads along links from
    hosts with an allowed page that no rule blocks whole; distrust spreads against the links, from
    hosts that a rule blocks whole to those that link there. Each is measured as a part of the highest score
    that its host could have, so the two compare. A host whose distrust reaches ``BLOCK_SHARE`` of both, and
    ``LEAST_DISTRUST``, is blocked, every other one allowed, also when neither reaches it. A rule
    for part of a host's paths says nothing about the rest. Pages with a null or malformed url have
    an empty host and path and are allowed; a null html has no links. Repeated pages are judged alike, each
    with its own row.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = placed.withColumn("rule", rule).withColumn("verdict", verdict)
    links = stored(host_links(pages), "url_trust")
    whole = matching_rule(F.col("host"), F.lit("/"), [rule for rule in rules if rule.path == "/"])[1]
    seen = judged.where("host <> ''").groupBy("host").agg(F.max((F.coalesce("verdict", F.lit("")) == ALLOW).cast("int")).alias("allowed"))
    linked = links.select(F.explode(F.array("source", "target")).alias("host")).distinct().withColumn("allowed", F.lit(0))
    hosts = seen.unionByName(linked).groupBy("host").agg(F.max("allowed").alias("allowed"))
    blocked = F.coalesce(whole == BLOCK, F.lit(False)).cast("int")
    hosts = stored(hosts.select("host", blocked.alias("blocked"), (F.col("allowed") * (1 - blocked)).alias("trusted")), "url_trust")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    part = F.col("score") / F.col("highest")
    trust = spread(hosts, links, "trusted").select("host", part.alias("trust"))
    doubt = spread(hosts, back, "blocked").select("host", part.alias("doubt"))
    both = F.col("trust") + F.col("doubt")
    share = trust.join(doubt, "host").select("host", "doubt", F.when(both > 0, F.col("doubt") / both).otherwise(0.0).alias("distrust"))
    by_host = F.when((F.col("distrust") >= BLOCK_SHARE) & (F.col("doubt") >= LEAST_DISTRUST), BLOCK).otherwise(ALLOW)
    return (judged.join(share, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "distrust"))
