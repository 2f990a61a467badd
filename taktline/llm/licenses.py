"""Detect license statements using ordered signature rules. The scan is a single SQL expression with no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.literals import literal
from taktline.llm.frames import with_struct_fields
from taktline.llm.license_rules import SIGNATURES, Signature

WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

_RULES_SCHEMA = "ARRAY<STRUCT<rule INT, label STRING, evidence INT, keywords ARRAY<STRING>, pattern STRING>>"
_MATCHES_SCHEMA = "ARRAY<STRUCT<start INT, end INT, rule INT, label STRING, evidence INT, suppressed BOOLEAN>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each row's full text and add ``n_words``, ``matches``, ``licenses`` and ``license_score``.

    Each match has zero-based word offsets ``start`` and ``end`` (exclusive), a ``rule`` index, a ``label``, its
    ``evidence`` and a ``suppressed`` flag. Matches contained in another match are suppressed first, so the Lesser
    General Public License is not also reported as the General Public License. Among the remaining matches, any that
    overlaps one with stronger evidence is then suppressed. Ties are broken by rule order. ``licenses`` holds the sorted,
    distinct labels of the unsuppressed matches, and ``license_score`` is their highest evidence, scaled to [0, 1].

    Words are case-insensitive sequences of digits, letters A-Z and non-ASCII characters. Null or empty text has no
    words, no matches and a score of 0. Duplicate rows get identical results. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    if not signatures:
        raise ValueError("a scan needs at least one signature")
    rules = [
        _compile_rule(rule_index, signature)
        for rule_index, signature in enumerate(signatures)
    ]
    keywords_sql = ", ".join(
        map(
            literal, sorted({keyword for rule in rules for keyword in rule["keywords"]})
        )
    )
    scan_expr = _let(
        """named_struct(
            'n_words', bigint(size(words)),
            'matches', matches,
            'licenses', sort_array(array_distinct(standing.label)),
            'license_score', coalesce(array_max(standing.evidence) / 100, 0))""",
        words=f"regexp_extract_all(lower(coalesce(text, '')), {literal(WORD_PATTERN)}, 0)",
        present=f"array_distinct(filter(words, word -> word IN ({keywords_sql})))",
        rules=f"if(size(present) > 0, from_json({literal(json.dumps(rules))}, '{_RULES_SCHEMA}'), NULL)",
        gated="filter(rules, r -> forall(r.keywords, keyword -> array_contains(present, keyword)))",
        matches=f"if(array_size(gated) > 0, {_flag_suppressed_matches(_find_matches('words', 'gated'))}, CAST(array() AS {_MATCHES_SCHEMA}))",
        standing="filter(matches, m -> NOT m.suppressed)",
    )
    return with_struct_fields(docs, F.expr(scan_expr))


def _compile_rule(rule_index: int, signature: Signature) -> dict:
    """Compile a signature to match position-tagged text, where each word is written as ``word#position``."""
    pattern = signature.pattern.replace(" ", r"(?:#\d+ )").replace("_", "[^ #]+")
    return {
        "rule": rule_index,
        "label": signature.label,
        "evidence": signature.evidence,
        "keywords": signature.keywords.split(),
        "pattern": rf"(?<![^ ])(?:{pattern})#\d+",
    }


def _find_matches(words: str, rules: str) -> str:
    """Build SQL that returns all rule matches, sorted by position. Offsets are parsed from the position tags."""
    extract_expr = "regexp_extract_all(numbered, r.pattern, 0)"
    match_struct = """named_struct(
        'start', int(substring_index(substring_index(hit, ' ', 1), '#', -1)),
        'end', int(substring_index(hit, '#', -1)) + 1,
        'rule', r.rule, 'label', r.label, 'evidence', r.evidence)"""
    return _let(
        f"sort_array(flatten(transform({rules}, r -> transform({extract_expr}, hit -> {match_struct}))))",
        numbered=f"concat_ws(' ', transform({words}, (word, place) -> concat(word, '#', place)))",
    )


def _flag_suppressed_matches(all_matches: str) -> str:
    """Build SQL that adds the ``suppressed`` flag to each match."""

    def with_suppressed_flag(matches: str, suppressed: str) -> str:
        return f"transform({matches}, m -> (m.start, m.end, m.rule, m.label, m.evidence, {suppressed} AS suppressed))"

    # A match is contained in another if and only if the other covers its first word and ends no earlier.
    contained_matches = _find_outranked_matches(
        "found", "-m.end, m.start, -m.evidence, m.rule", "claim.place = claim.m.start"
    )
    return _let(
        f"sort_array(concat({with_suppressed_flag('winners', 'false')}, {with_suppressed_flag(_exclude_matches('found', 'winners'), 'true')}))",
        found=all_matches,
        outermost=_exclude_matches("found", contained_matches),
        winners=_exclude_matches(
            "outermost",
            _find_outranked_matches("outermost", "-m.evidence, m.rule", "true"),
        ),
    )


def _find_outranked_matches(matches: str, order_by: str, condition: str) -> str:
    """Build SQL that returns the matches not ranked first by ``order_by`` at a word where ``condition`` holds.

    Sorting avoids a pairwise comparison of all matches.
    """
    position_struct = f"named_struct('place', place, 'rank', array({order_by}), 'm', m)"
    covered_positions = (
        f"transform(sequence(m.start, m.end - 1), place -> {position_struct})"
    )
    return _let(
        f"filter(claims, (claim, i) -> get(claims, i - 1).place = claim.place AND {condition}).m",
        claims=f"sort_array(flatten(transform({matches}, m -> {covered_positions})))",
    )


def _exclude_matches(matches: str, excluded: str) -> str:
    """Build SQL that removes ``excluded``, which must be a subset of ``matches``.

    This avoids the quadratic cost of ``array_except``.
    """
    return _let(
        "filter(pooled, (m, i) -> NOT (m <=> get(pooled, i - 1) OR m <=> get(pooled, i + 1)))",
        pooled=f"sort_array(concat({matches}, {excluded}))",
    )


def _let(body: str, **bindings: str) -> str:
    """Wrap a SQL expression in let bindings. Each binding is evaluated once and may reference earlier ones."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
