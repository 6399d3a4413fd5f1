"""URL filtering by rules, and by trust that spreads over links between hosts.

A rule names a host and the beginning of a path; it fits the host itself and
all its subdomains, and the longest fitting rule decides. Pages that no rule
fits are judged by their host. Two personalised PageRank vectors are computed
over the links between hosts: trust starts at hosts whose pages the rules
mostly allow and follows links forwards; distrust starts at hosts whose pages
they mostly block and follows links backwards, to those who link to them. A
host with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.operators.components import checkpointed

DAMPING = 0.85
#: Ranks are final once a step changes none of them by more than this part of it.
TOLERANCE = 1e-6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://"


def url_host(url):
    """Host of a URL column: between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case."""
    host = F.regexp_extract(url, AFTER_SCHEME + r"([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url):
    """Path of a URL column: what follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME + r"[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    read. ``rules`` are ``(verdict, host, path)`` with the verdict ``allow`` or
    ``block``. ``rule`` is the deciding rule's host and path, else NULL. Of
    equally long rules the one named first decides. A NULL url, or one without
    ``://``, has an empty host and path, fits no rule, and is allowed, as is
    every page whose host has no evidence against it. A repeated row is judged
    like the first.
    """
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = placed.withColumns(_by_rule(rules))
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("rule_verdict") == "allow").alias("allowed"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked"),
    )
    hosts = checkpointed(
        hosts.select(
            "host",
            (2 * F.col("allowed") > F.col("pages")).cast("double").alias("trusted"),
            (2 * F.col("blocked") > F.col("pages")).cast("double").alias("blocked"),
        )
    )
    links = checkpointed(host_links(pages))
    trust = personal_rank(links.select("source", "target", "weight"), hosts.select("host", F.col("trusted").alias("seed")))
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = personal_rank(backwards, hosts.select("host", F.col("blocked").alias("seed")))
    scores = hosts.select("host").join(trust.withColumnRenamed("rank", "trust"), "host", "left")
    scores = scores.join(distrust.withColumnRenamed("rank", "distrust"), "host", "left")
    scored = judged.join(scores, "host", "left").withColumns(
        {x: F.coalesce(x, F.lit(0.0)) for x in ("trust", "distrust")}
    )
    verdict = F.coalesce("rule_verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def _by_rule(rules: Sequence[tuple[str, str, str]]) -> dict:
    """Columns ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``."""
    rule = verdict = F.lit(None).cast("string")
    for kind, host, path in sorted(reversed(rules), key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, f"{host}{path}").otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return {"rule": rule, "rule_verdict": verdict}


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: links from pages of one host to another, as a share of the source's.

    Only links that name a host count; others stay on their own host and
    carry no trust anywhere.
    """
    named = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    found = pages.select(url_host(F.col("url")).alias("source"), F.explode(named).alias("link"))
    target = url_host(F.regexp_replace("link", "^//", "http://"))
    found = found.select("source", target.alias("target")).where("source <> target and source <> '' and target <> ''")
    counted = found.groupBy("source", "target").agg(F.count("*").alias("n"))
    totals = counted.groupBy("source").agg(F.sum("n").alias("total"))
    return counted.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def personal_rank(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(host, rank)`` of every host reached from the seeds by a walk that returns to them.

    ``links`` has ``source``, ``target`` and ``weight``; ``seeds`` has ``host``
    and ``seed``, scaled here to sum to one. Ranks over links are summed per
    target and task before the shuffle, so a much linked host is no hot spot.
    A walk that reaches a host without links ends there. Steps go on until no
    further host is reached and the ranks stop changing. Without seeds the
    result is empty.
    """
    outgoing = links.groupBy("source").agg(F.sum("weight").alias("out"))
    links = links.join(outgoing, "source").select("source", "target", (F.col("weight") / F.col("out")).alias("weight"))
    links = checkpointed(links)
    seeded = seeds.where("seed > 0")
    total = seeded.agg(F.sum("seed")).first()[0]
    start = seeded.select("host", (F.col("seed") / F.lit(total)).alias("rank"))
    if total is None or links.isEmpty():
        return start
    rank = start
    back = start.select("host", (F.col("rank") * (1 - damping)).alias("rank"), F.lit(0.0).alias("before"))
    while True:
        moved = links.join(rank, links["source"] == rank["host"]).select(
            F.col("target").alias("host"), (F.col("weight") * F.col("rank") * damping).alias("rank"), F.lit(0.0).alias("before")
        )
        before = rank.select("host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        sums = moved.union(back).union(before).groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        sums = checkpointed(sums)
        rank = sums.select("host", "rank")
        if sums.where(F.abs(F.col("rank") - F.col("before")) > TOLERANCE * F.col("rank")).isEmpty():
            return rank
