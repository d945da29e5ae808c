"""Allow or block web pages by rules, and elsewhere by the company their host keeps.

Rules decide the pages that they fit. The other pages follow their host: trust
spreads from hosts with allowed pages along links (a site vouches for what it links
to), distrust spreads from hosts with blocked pages against the links (a site answers
for what it links to). Both are personalised PageRanks over edges between hosts. An
edge is a hyperlink to another host, or leads between a host and its parent domain.

Everything is built from Spark's own functions; each round is a join and a sum.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import join_dimension
from basketry.session import materialize

#: (host and path, verdict)
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
DAMPING = 0.85
#: The scores have settled when ``ROUNDS_AT_ONCE`` rounds change them by less than this and reach no new host.
TOLERANCE = 0.02
ROUNDS_AT_ONCE = 4
#: A host is blocked when distrust is at least this part of its trust and distrust.
BLOCK_SHARE = 0.8

_LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fit = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fit = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fit)
    return fit


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges ``source`` to ``target`` between hosts, one each, from ``host`` and ``html``."""
    linked = F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)), _lower)
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(linked)).alias("target"))
    links = materialize(links.where("source <> ''").union(pages.select("host", "host").distinct()).distinct())
    hosts = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    # a host of three or more labels belongs to the domain without its first label
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    chain = hosts.where(F.size(labels) > 2).select(above.alias("chain"))
    steps = chain.select(F.explode(F.zip_with(F.slice("chain", 1, F.size("chain") - 1), F.slice("chain", 2, F.size("chain")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("s"))
    family = steps.select(F.explode(F.array(F.struct("s.a", "s.b"), F.struct(F.col("s.b").alias("a"), F.col("s.a").alias("b")))).alias("s")).select("s.a", "s.b")
    return links.union(family).where("source <> target").distinct()


def host_scores(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``trust`` and ``distrust`` of each host that any seed reaches, however many links away.

    ``seeds`` has ``host``, ``allowed`` and ``blocked``, the numbers of its pages.
    """
    forward = edges.select(F.lit("trust").alias("kind"), "source", "target")
    steps = forward.union(edges.select(F.lit("distrust"), "target", "source"))
    out = steps.groupBy("kind", "source").agg(F.count("*").alias("links"))
    steps = materialize(steps.join(out, ["kind", "source"]).toDF("step", "source", "target", "links"))
    total = seeds.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))  # one row
    start = seeds.crossJoin(total).select(
        F.explode(
            F.array(
                F.struct(F.lit("trust").alias("kind"), "host", F.try_divide("allowed", "all_allowed").alias("score")),
                F.struct(F.lit("distrust").alias("kind"), "host", F.try_divide("blocked", "all_blocked").alias("score")),
            )
        ).alias("s")
    )
    start = materialize(start.select("s.*").where("score > 0"))
    scores = start
    base = start.withColumn("score", F.col("score") * (1 - damping))
    hosts, settled = 0, False
    while not settled:
        before = scores
        for _ in range(ROUNDS_AT_ONCE):
            moved = scores.join(steps, (F.col("kind") == F.col("step")) & (F.col("host") == F.col("source"))).select(
                "kind", F.col("target").alias("host"), (F.col("score") * damping / F.col("links")).alias("score")
            )
            scores = moved.union(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = materialize(scores)
        both = scores.union(before.select("kind", "host", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("change"))
        reached, left = both.agg(F.count("*"), F.coalesce(F.sum(F.abs("change")), F.lit(0.0))).first()
        settled, hosts = reached == hosts and left <= tolerance, reached
    kinds = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")}
    return scores.groupBy("host").agg(*kinds.values())


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's scores.

    A page that no rule fits is blocked when its host's distrust reaches
    ``block_share``; hosts that no seed reaches are allowed. A null url, or one
    without ``://``, has an empty host and path, which no seed reaches. Repeated rows
    each get a row. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = named.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.col("fit.verdict")
    seeds = judged.where("host <> ''").groupBy("host").agg(F.count_if(by_rule == "allow").alias("allowed"), F.count_if(by_rule == "block").alias("blocked"))
    scores = host_scores(host_edges(named), seeds)
    blocked = F.col("distrust") >= block_share * (F.col("trust") + F.col("distrust"))
    # a host may have a third of all pages
    return join_dimension(judged.select("page_id", "host", "path", "fit"), scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce(by_rule, F.when(blocked, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
