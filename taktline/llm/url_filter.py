"""URL filtering by allow and block rules, falling back to host reputation in the link graph when no rule matches.

Trust is personalised PageRank from trusted seeds: good hosts link to good hosts (Gyöngyi et al., 2004). Distrust is
the same from blocked seeds with all edges reversed: a host that links to bad ones is suspect (Krishnan and Raj, 2006).
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)

from taktline.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    with_struct_fields,
)
from taktline.operators.relational import aggregate, distinct, union_all
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import advance_state, keeps_only_result, materialize

ALLOW, BLOCK = "allow", "block"

# Words that mark a domain as gambling, pornography, pill selling, advertising or spam.
ABUSE_WORDS = frozenset(
    "ads adult bets betting casino escort payday pills poker porn spam viagra warez xxx".split()
)

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Propagation settings. Scores are expected visit counts of random walks that continue with probability ``damping``.

    One walk starts at each seed, so a seed scores at least 1 regardless of graph size. Iteration stops once the total
    residual mass is at most ``tolerance``, which bounds each score's error by ``tolerance * damping / (1 - damping)``
    for any number of seeds. A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.25

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("walks only end if 0 <= damping < 1 and tolerance > 0")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches. Block rules win ties."""
    cases = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    ]
    return coalesce(*cases, lit(None).cast("STRUCT<rule STRING, verdict STRING>"))


@keeps_only_result
def personalised_ranks(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` (unnormalized personalised PageRank) for each ``host`` reached from a seed.

    ``edges`` has ``source`` and ``target``; ``seeds`` has ``host`` and ``blocked`` (false means trusted). Duplicates,
    rows with nulls and self-loops are ignored. Each iteration propagates only the mass received in the previous one.
    """
    bidirectional_expr = (
        "stack(2, false, source, target, true, target, source) AS (blocked, host, next)"
    )
    transitions = materialize(
        distinct(edges.filter("source != target"), bidirectional_expr)
    )
    degrees = materialize(
        aggregate(transitions, ["blocked", "host"], "count(*) AS degree")
    )
    state = materialize(
        distinct(seeds, "blocked", "host")
        .dropna()
        .selectExpr("*", "1D AS arrived", "1D AS visits")
    )
    residual_mass = state.count()
    while residual_mass > settings.tolerance:
        frontier = state.filter("arrived > 0").join(degrees, ["blocked", "host"])
        contributions = frontier.selectExpr(
            "blocked", "host", f"{settings.damping}D * arrived / degree AS arrived"
        )
        messages = lookup_join(
            transitions, contributions, ["blocked", "host"]
        ).selectExpr("blocked", "next AS host", "arrived", "arrived AS visits")
        sum_exprs = ("coalesce(sum(arrived), 0D) AS arrived", "sum(visits) AS visits")
        state = advance_state(
            state,
            aggregate(
                union_all([messages, state.drop("arrived")]),
                ["blocked", "host"],
                *sum_exprs,
            ),
        )
        residual_mass = state.agg(F.sum("arrived")).first()[0]
    # Floating-point sums vary slightly between runs, so round them to keep ties deterministic.
    trust, distrust = (
        f"round(sum(if({predicate}, visits, 0)), 10)"
        for predicate in ("NOT blocked", "blocked")
    )
    return aggregate(state, ["host"], f"{trust} AS trust", f"{distrust} AS distrust")


@keeps_only_result
def rank_hosts(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    abuse_words: Collection[str] = ABUSE_WORDS,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for each ``host`` reached from a seed, using ``url`` and ``html``.

    A host has an edge to each host its pages link to, and to each of its parent domains with at least two labels.
    Hosts are normalized by stripping user info, ports and trailing dots. In addition to the given ``seeds`` (``host``,
    ``blocked``), a host is a seed if rules allow or block a majority of its pages, and a blocked seed if its first label
    contains one of the ``abuse_words``. Blocked seeds are never trusted. They stay blocked, as do their subdomains unless
    a more specific given seed is trusted. Seeds derived only from rules are exempt, as rules cover only their own paths.
    """
    parsed_pages = pages.select(
        url_host(col("url")).alias("host"), url_path(col("url")).alias("path"), "html"
    )
    crawl = materialize(
        parsed_pages.select(
            _normalize_host(col("host")).alias("host"),
            longest_matching_rule(col("host"), col("path"), rules).verdict.alias(
                "verdict"
            ),
            array_distinct(
                regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1)
            ).alias("targets"),
        ).filter("host != ''")
    )
    links = crawl.selectExpr("host AS source", "explode(targets) AS target")
    links = links.withColumn(
        "target", _normalize_host(_lower_ascii(col("target")))
    ).filter("target != ''")
    hosts = crawl.select("host").union(links.select("target")).distinct()
    label_count = "size(split(host, '[.]'))"
    domains_expr = f"explode(transform(sequence(least(2, {label_count}), {label_count}), n -> substring_index(host, '.', -n)))"
    domain_edges = materialize(
        hosts.selectExpr("host AS source", f"{domains_expr} AS target")
    )

    has_majority = {
        verdict: f"2 * count_if(verdict = '{verdict}') > count(*)"
        for verdict in (ALLOW, BLOCK)
    }
    majority_expr = f"CASE WHEN {has_majority[BLOCK]} THEN true WHEN {has_majority[ALLOW]} THEN false END AS blocked"
    rule_seeds = aggregate(crawl, ["host"], majority_expr)
    abuse_pattern = f"^([^.]*[^.a-z])?({'|'.join(map(re.escape, sorted(abuse_words))) or '(?!)'})(?![a-z])"
    keyword_seeds = domain_edges.filter(col("target").rlike(abuse_pattern)).selectExpr(
        "target AS host", "true AS blocked"
    )
    domain_seeds = (
        keyword_seeds
        if seeds is None
        else keyword_seeds.union(
            seeds.select(_normalize_host(_lower_ascii(col("host"))), "blocked")
        )
    )
    domain_seeds = domain_seeds.union(
        _find_blocked_subdomains(domain_edges, domain_seeds)
    )
    all_seeds = union_all(
        [rule_seeds, domain_seeds.withColumn("banned", col("blocked"))]
    ).filter("blocked IS NOT NULL")
    merged_seeds = materialize(
        aggregate(
            all_seeds, ["host"], "any(blocked) AS blocked", "any(banned) AS banned"
        )
    )

    block_condition = (
        f"banned OR distrust >= {settings.min_distrust}D AND distrust > trust"
    )
    ranks = personalised_ranks(
        links.unionByName(domain_edges), merged_seeds, settings
    ).join(merged_seeds, "host", "left")
    return ranks.selectExpr(
        "host",
        "trust",
        "distrust",
        f"if({block_condition}, '{BLOCK}', '{ALLOW}') AS verdict",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], hosts: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` columns based on each row's ``url``.

    The verdict comes from the longest matching rule (block rules win ties), falls back to ``hosts`` (the output of
    ``rank_hosts``), and defaults to allow. A null URL, or one without ``://``, has an empty host and path and is allowed.
    URLs are never truncated, and duplicate rows get the same result. Existing columns with these names are
    overwritten, and empty input gives empty output.
    """
    parsed_pages = with_struct_fields(
        pages,
        struct(url_host(col("url")).alias("host"), url_path(col("url")).alias("path")),
    )
    temp_column = unique_column_name(parsed_pages, "standing")
    host_ranks = broadcast_if_small(
        hosts.select(struct("host", "trust", "distrust", "verdict").alias(temp_column))
    )
    host_rank = col(temp_column)
    rule = longest_matching_rule(col("host"), col("path"), rules)
    classification = struct(
        rule.rule.alias("rule"),
        coalesce(rule.verdict, host_rank.verdict, lit(ALLOW)).alias("verdict"),
        *(
            coalesce(host_rank[score], lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ),
    )
    return with_struct_fields(
        parsed_pages.join(
            host_ranks, _normalize_host(col("host")) == host_rank.host, "left"
        ),
        classification,
    ).drop(temp_column)


def _find_blocked_subdomains(
    domain_edges: DataFrame, domain_seeds: DataFrame
) -> DataFrame:
    """Find hosts whose most specific seed domain is blocked. Propagation alone would dilute distrust across them."""
    domains = aggregate(
        domain_seeds.dropna(), ["host AS target"], "any(blocked) AS blocked"
    )
    longest_match_expr = "max_by(blocked, length(target)) AS blocked"
    return aggregate(
        lookup_join(domain_edges, domains, ["target"]),
        ["source AS host"],
        longest_match_expr,
    ).filter("blocked")


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, none of which identifies a different host."""
    return regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
