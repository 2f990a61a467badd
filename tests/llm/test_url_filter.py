import numpy as np
import pytest

from taktline.llm import queries, queries_sql
from taktline.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    classify_urls,
    personalised_ranks,
    rank_hosts,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import collect_by_id, with_conflicting_columns

# All hosts and pages in these tests are synthetic.
PAGES_SCHEMA = "url STRING, html STRING"
SEEDS_SCHEMA = "host STRING, blocked BOOLEAN"


def page(host, *targets):
    return f"https://{host}/", "".join(
        f"<p><A class='x' HREF=\"//{target}/page\">link</A>" for target in targets
    )


def test_ranks_match_closed_form_pagerank(spark):
    adjacency = np.random.default_rng(0).random((25, 25)) < 0.12
    adjacency[:, 3] = True
    rows = [
        (str(source), str(target)) for source, target in zip(*np.nonzero(adjacency))
    ]
    edges_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, "1"), ("1", None)], "source STRING, target STRING"
    )
    seeds_df = spark.createDataFrame(
        [("0", False), ("1", False), ("1", False), ("3", True), (None, True)],
        SEEDS_SCHEMA,
    )
    ranks = collect_by_id(
        personalised_ranks(
            edges_df, seeds_df, PropagationConfig(damping=0.3, tolerance=1e-4)
        ),
        "host",
    )

    np.fill_diagonal(adjacency, False)
    for score_col, graph, seed_nodes in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [3]),
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(25) - 0.3 * transition_matrix.T, np.isin(np.arange(25), seed_nodes)
        )
        assert [ranks[str(host)][score_col] for host in range(25)] == pytest.approx(
            expected, abs=1e-3
        )


def test_distrust_propagates_to_link_sources_but_not_targets(spark):
    rows = [
        page("farm.test", "BAD.test", "victim.test"),
        page("feeder.test", "farm.test"),
        page("bad.test", "victim.test"),
        page("victim.test"),
        page("library.test", "reporter.test"),
        page("reporter.test", "bad.test"),
        page("www.free-casino.test"),
        page("roads.test"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    seeds_df = spark.createDataFrame(
        [("bad.test", True), ("library.test", False)], SEEDS_SCHEMA
    )
    results = classify_urls(
        pages_df, [], rank_hosts(pages_df, seeds=seeds_df)
    ).collect()
    blocked_hosts = {row.host for row in results if row.verdict == BLOCK}
    assert blocked_hosts == {
        "bad.test",
        "farm.test",
        "feeder.test",
        "www.free-casino.test",
    }


def test_unrelated_seeds_do_not_limit_distrust_propagation(spark):
    chain = [page("a.test", "b.test"), page("b.test", "casino.test")]
    pages_df = spark.createDataFrame(
        [*chain, *(page(f"s{i}.org") for i in range(30_000))], PAGES_SCHEMA
    )
    results = (
        rank_hosts(pages_df, [Rule(ALLOW, "org")]).filter("host = 'a.test'").collect()
    )
    assert [(row.verdict, row.distrust) for row in results] == [
        (BLOCK, pytest.approx(0.85**2))
    ]


def test_high_distrust_propagates_to_end_of_long_chain(spark):
    blocked_hosts = [f"bad{i}" for i in range(10)]
    links = [
        *(("1", host) for host in blocked_hosts),
        *((str(hop + 1), str(hop)) for hop in range(1, 21)),
    ]
    edges_df = spark.createDataFrame(links, "source STRING, target STRING")
    ranks_df = personalised_ranks(
        edges_df,
        spark.createDataFrame([(host, True) for host in blocked_hosts], SEEDS_SCHEMA),
    )
    assert [
        row.distrust for row in ranks_df.filter("host = '21'").collect()
    ] == pytest.approx([10 * 0.85**21])


@pytest.mark.parametrize("settings", [{"damping": 1}, {"tolerance": 0}])
def test_rejects_config_that_may_not_converge(settings):
    with pytest.raises(ValueError):
        PropagationConfig(**settings)


def test_blocks_domain_regardless_of_subdomain_port_or_userinfo(spark):
    blocked_hosts = [
        f"w{i}.{domain}" for domain in ("bad.test", "poker.test") for i in range(9)
    ]
    blocked_hosts += [
        "bad.test:8080",
        "bad.test.",
        "library.test@bad.test",
        "a:b@w1.bad.test.:443",
    ]
    allowed_hosts = [
        "notbad.test",
        "bad.test@library.test",
        "good.bad.test",
        "www.good.bad.test",
        ":80",
    ]
    rows = [
        *map(page, blocked_hosts + allowed_hosts),
        page("farm.test", "Worse.test:81"),
        page("worse.test", "@"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    seeds_df = spark.createDataFrame(
        [("bad.test", True), ("good.bad.test", False), ("WORSE.test.", True)],
        SEEDS_SCHEMA,
    )
    results = classify_urls(
        pages_df, [], rank_hosts(pages_df, seeds=seeds_df)
    ).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if row.verdict == ALLOW} == set(allowed_hosts)


def test_longest_matching_rule_takes_precedence_over_link_graph(spark):
    expected = {
        "HTTP://A.Example.ORG/es/x?q=/en/1#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "https://casino.example.com/it/": ("casino.example.com", "/it/", None, BLOCK),
        "https://example.org?u=http://b.com/de/": ("example.org", "", None, ALLOW),
        "x://Ä.com:80/de/": ("Ä.com:80", "/de/", None, ALLOW),
        "://com/de/"
        + "a\n" * 50_000: ("com", "/de/" + "a\n" * 50_000, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = spark.createDataFrame(
        [(url, None) for url in expected] * 2, PAGES_SCHEMA
    )
    pages_df = with_conflicting_columns(
        pages_df, "host", "Verdict", "standing", "source"
    )
    results = classify_urls(
        pages_df, queries.URL_RULES, rank_hosts(pages_df, queries.URL_RULES)
    ).collect()
    assert len(results) == 2 * len(expected) and {row.standing for row in results} == {
        "own"
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected


def test_tied_rules_block_and_empty_input_returns_no_rows(spark):
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")]
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    hosts_df = rank_hosts(empty_df, rules)
    assert classify_urls(empty_df, rules, hosts_df).collect() == []
    assert (
        classify_urls(
            spark.createDataFrame([page("a.test")], PAGES_SCHEMA), rules, hosts_df
        )
        .first()
        .verdict
        == BLOCK
    )


def test_query_matches_reference_sql(spark, medium):
    actual_df = queries.url_verdicts(spark, medium).select(
        "page_id", "host", "path", "rule"
    )
    assert_same_rows(actual_df, run_sql(medium, queries_sql.URL_RULE_MATCHES))
