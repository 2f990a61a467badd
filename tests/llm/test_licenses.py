import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taktline.llm import queries, queries_sql
from taktline.llm.license_rules import SIGNATURES, Evidence, Signature
from taktline.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# These license notices are synthetic test data and do not apply to this file.
NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3.0"
    ],
    "Apache License, Version 2.0 or the GPLv3": ["apache-2.0", "gpl-3.0"],
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Creative Commons Attribution Share Alike; some rights reserved": [
        "cc-by-sa",
        "creative-commons",
    ],
    "Neither the name of Example Ltd nor its staff may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Ich fahre mit dem Bus. Submit license plates to the Apache helicopter's general public.": [],
}


def signature_to_regex(signature: Signature) -> str:
    return signature.pattern.replace("_", "[^ ]+")


def brute_force_licenses(text, signatures):
    """Match every rule against the text and resolve overlaps by pairwise comparison, flagging suppressed matches."""
    normalized_text = " ".join(alphanumeric_words((text or "").lower()))
    candidates = [
        (
            start := normalized_text.count(" ", 0, match.start()),
            start + match[0].count(" ") + 1,
            rule_index,
            signature.evidence,
        )
        for rule_index, signature in enumerate(signatures)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature_to_regex(signature)})(?![^ ])", normalized_text
        )
    ]

    def has_higher_priority(match, other):
        return (-match[3], match[2]) < (-other[3], other[2])

    def subsumes(match, other):
        return (
            match[0] <= other[0]
            and other[1] <= match[1]
            and (match[:2] != other[:2] or has_higher_priority(match, other))
        )

    outermost = [
        m for m in candidates if not any(subsumes(other, m) for other in candidates)
    ]
    unsuppressed = [
        m
        for m in outermost
        if not any(
            o[0] < m[1] and m[0] < o[1] and has_higher_priority(o, m) for o in outermost
        )
    ]
    return sorted((*match[:3], match not in unsuppressed) for match in candidates)


def matches(row):
    return [
        (match.start, match.end, match.rule, match.suppressed) for match in row.matches
    ]


def test_labels_notices_with_expected_licenses(spark):
    texts = [*NOTICES, " ".join(NOTICES), *EDGE_CASE_TEXTS]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [results[doc_id].licenses for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )
    for doc_id, text in enumerate(texts):
        assert matches(results[doc_id]) == brute_force_licenses(text, SIGNATURES)
        assert results[doc_id].n_words == len(alphanumeric_words(text))
        assert (results[doc_id].license_score > 0) == bool(results[doc_id].licenses)


@settings(
    database=None,
    deadline=None,
    max_examples=5,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_match_contains_rule_keywords(data):
    for signature in SIGNATURES:
        text = data.draw(st.from_regex(signature.pattern, fullmatch=True))
        assert set(signature.keywords.split()) <= set(text.split()), signature


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(1)
    patterns = [
        "a b",
        "b c",
        "a b c",
        "c _ a",
        "b",
        "a b",
        "c(?: c)+",
        "b (?:_ ){0,2}b",
        "c a",
    ]
    signatures = [
        Signature(f"rule{n}", p[0], p, rng.choice(list(Evidence)[:3]))
        for n, p in enumerate(patterns)
    ]
    texts = [
        " ".join(rng.choices(["a", "b", "c", "ab"], k=rng.randint(0, 40)))
        for _ in range(200)
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts), signatures))
    assert [matches(results[doc_id]) for doc_id in range(200)] == [
        brute_force_licenses(text, signatures) for text in texts
    ]


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        generate_text(1, 200_000) + " MIT License",
        "mit license " * 30_000,
        "mit license " * 30_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, None, None]),
        "words",
        "Matches",
        "rules",
        "m",
        "found",
    )
    scanned = scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "size(matches)", "matches[0].start", "words"
    )
    assert scanned.collect() == [
        (1, 200_002, 1, 200_000, "own"),
        *[(None, 60_000, 30_000, 0, "own")] * 2,
    ]


def test_empty_input_returns_no_rows_and_empty_rule_set_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [])


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(spark, medium):
    findings = queries.license_findings(spark, medium)
    assert not any(
        operator in get_physical_plan(findings)
        for operator in ("EvalPython", "MapIn", "Exchange")
    )
    assert_same_rows(
        findings.drop("labels", "score"),
        run_sql(medium, queries_sql.LICENSE_FAMILY_PLACES),
    )
