"""Filter URLs with allow/block rules, falling back to trust and distrust scores from the host link graph.

Trust is personalized PageRank from trusted seeds (TrustRank; Gyongyi et al., 2004). Distrust is the same walk from
blocked seeds over reversed links (Anti-TrustRank; Krishnan and Raj, 2006), so a host is penalized for its outbound
links, not its inbound links. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import ascii_lower
from tastemill.operators.frames import union_tables
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's absolute or scheme-relative URL. Relative URLs stay on the same host and are skipped.
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
# Words in a host name that suggest gambling, pornography, drug sales or spam.
SUSPICIOUS_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class UrlRule(NamedTuple):
    """An allow or block rule matching the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. Each seed contributes unit mass, so the threshold is independent of graph size.

    Attributes:
        damping: The fraction of a host's incoming mass that is propagated along its links.
        steps: The maximum number of hops to propagate.
        block_at: The distrust threshold for blocking a host. Its distrust must also exceed its trust.
    """

    damping: float = 0.85
    steps: int = 20
    block_at: float = 0.06


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPICIOUS_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for each ``page_id, url, html`` row.

    The longest matching rule applies, with block rules winning ties. If no rule matches, the host's scores
    determine the verdict. A host's trust seed weight is the fraction of its pages allowed by rules. Its distrust
    seed weight is the fraction blocked, or 1 if its name contains one of ``suspect_words``. ``seeds`` supplies
    additional ``host, verdict`` rows, such as a blocklist of any size.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Null or empty HTML has no
    links, and long HTML is scanned in full. Duplicate rows get the same verdict, a null ``page_id`` is passed
    through, other columns are ignored, and empty input gives empty output.
    """
    url_parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed_pages = pages.select(
        "page_id",
        ascii_lower(url_parts[0]).alias("host"),
        url_parts[1].alias("path"),
        "html",
    )
    rule_matches = parsed_pages.select(
        "page_id", "host", "path", _match_longest_rule(rules).alias("ruling")
    )
    seed_weights = _compute_seed_weights(
        rule_matches.filter("host != ''"), seeds, suspect_words
    )
    host_scores = propagate_host_scores(
        extract_host_links(parsed_pages), seed_weights, propagation
    )
    scored_pages = lookup_join(rule_matches, host_scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= propagation.block_at) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "ruling.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source, target`` host edges from the anchors in ``host, html`` rows, excluding self-links."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(LINK_HOST_PATTERN)))
    )
    links = pages.select(F.col("host").alias("source"), targets.alias("target"))
    return (
        links.withColumn("target", ascii_lower("target"))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``host, trust, distrust`` for hosts reachable from ``host, verdict, mass`` seeds over distinct links.

    Trust and distrust propagate in the same iterations, and each iteration joins only the current frontier. Mass
    at dangling nodes is not redistributed.
    """
    edges_expr = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (verdict, host, onward)"
    edges = materialize(links.selectExpr(edges_expr))
    join_keys = ["verdict", "host"]
    out_degrees = materialize(edges.groupBy(*join_keys).count())
    frontiers = [materialize(seeds.select(*join_keys, "mass"))]
    for _ in range(propagation.steps):
        mass_per_edge = propagation.damping * F.col("mass") / F.col("count")
        outgoing = materialize(
            frontiers[-1]
            .join(out_degrees, join_keys)
            .select(*join_keys, mass_per_edge.alias("mass"))
        )
        if outgoing.isEmpty():
            break
        incoming = lookup_join(edges, outgoing, join_keys).groupBy(
            "verdict", F.col("onward").alias("host")
        )
        frontiers.append(materialize(incoming.agg(F.sum("mass").alias("mass"))))

    def score(verdict: str) -> Column:
        return (1 - propagation.damping) * F.sum(
            F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)
        )

    return materialize(
        union_tables(frontiers)
        .groupBy("host")
        .agg(score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"))
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _compute_seed_weights(
    rule_matches: DataFrame, extra_seeds: DataFrame | None, suspect_words: Sequence[str]
) -> DataFrame:
    verdict_fractions = (
        F.avg(F.col("ruling.verdict").eqNullSafe(verdict).cast("double")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    is_suspicious = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(suspect_words)).cast("array<string>")
    )
    hosts = (
        rule_matches.groupBy("host")
        .agg(*verdict_fractions)
        .withColumn(BLOCK, F.when(is_suspicious, 1.0).otherwise(F.col(BLOCK)))
    )
    weights = hosts.unpivot("host", [ALLOW, BLOCK], "verdict", "mass").filter(
        "mass > 0"
    )
    if extra_seeds is None:
        return weights
    extra_weights = extra_seeds.select(
        ascii_lower("host").alias("host"), "verdict", F.lit(1.0).alias("mass")
    ).filter("host != ''")
    return (
        union_tables([weights, extra_weights])
        .groupBy("host", "verdict")
        .agg(F.max("mass").alias("mass"))
    )
