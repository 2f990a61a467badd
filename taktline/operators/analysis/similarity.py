"""Similarity search for patterns on different lines that serve nearly the same stations."""

from fractions import Fraction

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.relational import aggregate, distinct
from taktline.operators.skew import salted_join, lookup_join
from taktline.operators.views import PATTERN_KEY_COLUMNS
from taktline.sources.scratch import materialize
from taktline.tables import Tables


def find_similar_patterns(
    warehouse: Tables, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pattern pairs on different lines whose station sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before the search. Each step joins a pattern to other *lines* before
    expanding to their patterns, so duplicates and variants within a line are never paired with each other.
    """
    pattern_points = views.scheduled_points(warehouse).join(
        views.pattern_lines(warehouse), list(PATTERN_KEY_COLUMNS)
    )
    patterns = aggregate(
        pattern_points,
        [*PATTERN_KEY_COLUMNS, "lineref"],
        "sort_array(collect_set(station)) AS stations",
    )
    station_sets = aggregate(
        patterns,
        ["stations"],
        "min(journeypatternref) AS set_id",
        "min(lineref) < max(lineref) AS on_many_lines",
    )
    with_set_id = materialize(lookup_join(patterns, station_sets, ["stations"]))
    owner_expr = (
        "struct(on_many_lines, if(on_many_lines, set_id, lineref) AS id) AS owner"
    )
    similar_sets = _find_similar_sets(
        with_set_id.filter("journeypatternref = set_id").selectExpr(
            "set_id", owner_expr, "stations"
        ),
        threshold,
    )

    set_patterns = with_set_id.selectExpr("set_id", "lineref", "journeypatternref")
    set_matches = materialize(
        salted_join(
            set_patterns.toDF("set_a", "line_a", "one"),
            similar_sets,
            ["set_a"],
            spread_by="one",
        )
    )
    set_lines = distinct(with_set_id, "set_id AS set_b", "lineref AS line_b")
    line_matches = salted_join(set_matches, set_lines, ["set_b"], spread_by="one")
    cross_line_matches = materialize(
        line_matches.filter("if(set_a = set_b, line_a < line_b, line_a != line_b)")
    )
    return salted_join(
        cross_line_matches,
        set_patterns.toDF("set_b", "line_b", "other"),
        ["set_b", "line_b"],
        spread_by="one",
    ).selectExpr(
        "least(one, other) AS pattern_a",
        "greatest(one, other) AS pattern_b",
        "shared_stations",
        "similarity",
    )


def _find_similar_sets(station_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the unique pairs of sets that meet the threshold, using prefix filtering (Chaudhuri et al. 2006).

    With stations sorted by ascending frequency, two sets can only meet the threshold if their prefixes
    overlap. Frequent stations sort last and so generate no candidates, yet no matching pair is missed.
    Sets with the same ``owner`` are not paired, except that a set used by multiple lines is paired with itself.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    members = station_sets.selectExpr("set_id", "owner", "explode(stations) AS station")
    with_frequency = lookup_join(
        members, aggregate(members, ["station"], "count(*) AS frequency"), ["station"]
    )
    sorted_stations_expr = (
        "sort_array(collect_list(struct(frequency, station))).station AS stations"
    )
    sorted_sets = materialize(
        aggregate(with_frequency, ["set_id", "owner"], sorted_stations_expr)
    )
    prefix_expr = f"slice(stations, 1, CAST(size(stations) * {denominator - numerator} DIV {denominator} AS INT) + 1)"
    prefix_index = sorted_sets.selectExpr(
        "*", f"{prefix_expr} AS rarest", f"explode({prefix_expr}) AS station"
    )

    left, right = (
        prefix_index.toDF(
            f"set_{side}",
            f"owner_{side}",
            f"stations_{side}",
            f"rarest_{side}",
            "station",
        )
        for side in "ab"
    )
    owner_matches = salted_join(
        left, distinct(right, "station", "owner_b"), ["station"], spread_by="set_a"
    )
    candidates = owner_matches.filter(
        "owner_a < owner_b OR owner_a = owner_b AND owner_a.on_many_lines"
    )
    sizes = "size(stations_a), size(stations_b)"
    return (
        salted_join(candidates, right, ["station", "owner_b"], spread_by="set_a")
        .filter(f"least({sizes}) * {denominator} >= greatest({sizes}) * {numerator}")
        .filter("station = get(array_intersect(rarest_a, rarest_b), 0)")
        .selectExpr(
            "*",
            "CAST(size(array_intersect(stations_a, stations_b)) AS BIGINT) AS shared_stations",
        )
        .selectExpr(
            "*", "size(stations_a) + size(stations_b) - shared_stations AS all_stations"
        )
        .filter(f"shared_stations * {denominator} >= all_stations * {numerator}")
        .selectExpr(
            "set_a",
            "set_b",
            "shared_stations",
            "shared_stations / all_stations AS similarity",
        )
    )
