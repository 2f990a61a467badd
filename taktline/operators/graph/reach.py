"""Reachability searches: fewest boardings, shortest in-vehicle time and earliest arrival.

All three searches are round-based, like RAPTOR (Delling, Pajor and Werneck 2012): each round boards at
the stations whose labels just improved and scans each pattern to its end. The number of rounds
therefore depends on the maximum number of transfers on an optimal path, not on the number of stops.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.relational import (
    aggregate,
    distinct,
    over_clause,
    cumulative_over_clause,
    union_all,
)
from taktline.operators.skew import lookup_join
from taktline.operators.views import PATTERN_KEY_COLUMNS, RUN_KEY_COLUMNS
from taktline.sources.scratch import advance_state, keeps_only_result, materialize
from taktline.tables import Tables


def get_fare_stations(warehouse: Tables) -> DataFrame:
    """Return the IDs of the stop areas in the rail fare table as a ``station`` column."""
    return (
        views.stop_areas(warehouse).filter("isfarestation").selectExpr("id AS station")
    )


def relax_until_converged(
    origins: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the minimum ``label`` of each reachable ``station`` by iterative relaxation.

    ``expand_frontier`` takes the stations whose labels just improved and returns candidate labels for
    other stations, with the same schema.
    """
    labels = materialize(
        aggregate(origins, ["station"], "min(label) AS label").selectExpr(
            "*", "true AS improved"
        )
    )
    while not (frontier := labels.filter("improved").drop("improved")).isEmpty():
        candidates = union_all(
            [
                labels.selectExpr("station", "label", "label AS known"),
                expand_frontier(frontier),
            ]
        )
        best_labels = aggregate(
            candidates,
            ["station"],
            "min(label) AS label",
            "NOT (min(label) <=> min(known)) AS improved",
        )
        labels = advance_state(labels, best_labels)
    return labels.drop("improved")


@keeps_only_result
def fewest_boardings(warehouse: Tables) -> DataFrame:
    """Compute the fewest boardings to each reachable station from the one with the most journeys, ignoring times."""
    pattern_counts = aggregate(
        views.service_journeys(warehouse), PATTERN_KEY_COLUMNS, "count(*) AS journeys"
    )
    points = materialize(
        views.scheduled_points(warehouse)
        .join(pattern_counts, list(PATTERN_KEY_COLUMNS))
        .selectExpr(
            *PATTERN_KEY_COLUMNS,
            "pointorder",
            "station",
            "forboarding",
            "foralighting",
            "journeys",
        )
    )
    station_traffic = aggregate(
        distinct(points, *PATTERN_KEY_COLUMNS, "station", "journeys"),
        ["station"],
        "sum(journeys) AS journeys",
    )
    busiest_station = station_traffic.selectExpr(
        "min_by(station, struct(-journeys, station)) AS station"
    ).filter("station IS NOT NULL")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = lookup_join(points.filter("forboarding"), frontier, ["station"])
        boarded_patterns = aggregate(
            boardings,
            PATTERN_KEY_COLUMNS,
            "min(pointorder) AS boarded_at",
            "min(label) + 1 AS label",
        )
        return (
            points.join(boarded_patterns, list(PATTERN_KEY_COLUMNS))
            .filter("foralighting AND pointorder > boarded_at")
            .selectExpr("station", "label")
        )

    labels = relax_until_converged(
        busiest_station.selectExpr("station", "0 AS label"), expand_frontier
    )
    origin = labels.filter("label = 0").selectExpr("min(station)").scalar()
    return labels.selectExpr("station", "label AS boardings").withColumn(
        "origin", origin
    )


@keeps_only_result
def shortest_ride_times(warehouse: Tables, origins: DataFrame) -> DataFrame:
    """Compute each station's shortest in-vehicle time from any origin, and the lowest origin ID that achieves it.

    Transfers have no cost, so each link is weighted by its minimum run time across all runs. With these
    costs accumulated along each run, the shortest path to a call is a running minimum over preceding calls.
    """
    run_window = over_clause(RUN_KEY_COLUMNS, "pointorder")
    links = materialize(
        views.build_calls(
            warehouse, views.get_distinct_runs(views.service_journeys(warehouse))
        ).selectExpr(
            *RUN_KEY_COLUMNS,
            "pointorder",
            "station",
            f"lag(station, 1, station) {run_window} AS previous",
            f"greatest(arrives - lag(departs) {run_window}, 0) AS cost",
        )
    )
    link_keys = ["previous", "station"]
    min_cost_links = lookup_join(
        links.drop("cost"), aggregate(links, link_keys, "min(cost) AS cost"), link_keys
    )
    cumulative_costs = materialize(
        min_cost_links.selectExpr(
            *RUN_KEY_COLUMNS,
            "pointorder",
            "station",
            f"sum(cost) {cumulative_over_clause(RUN_KEY_COLUMNS, 'pointorder')} AS elapsed",
        )
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        start_label_expr = (
            "struct(label.seconds - elapsed AS seconds, label.origin AS origin)"
        )
        return (
            lookup_join(cumulative_costs, frontier, ["station"], "left")
            .selectExpr(
                "*",
                f"min(if(label IS NULL, NULL, {start_label_expr})) {cumulative_over_clause(RUN_KEY_COLUMNS, 'pointorder')} AS best",
            )
            .filter("best IS NOT NULL")
            .selectExpr(
                "station",
                "struct(best.seconds + elapsed AS seconds, best.origin AS origin) AS label",
            )
        )

    initial_labels = origins.selectExpr(
        "station", "struct(0L AS seconds, station AS origin) AS label"
    )
    return relax_until_converged(initial_labels, expand_frontier).selectExpr(
        "station", "label.*"
    )


@keeps_only_result
def earliest_arrivals(
    warehouse: Tables,
    origins: DataFrame,
    day: date,
    start_second: int,
    change_seconds: int = 120,
) -> DataFrame:
    """Compute the earliest scheduled arrival at each station, leaving any origin at or after ``start_second``.

    Journeys of the same run differ only in departure time, so only the earliest feasible one matters.
    Each run stores its distinct departure seconds in an array, which avoids building per-journey stop times.
    """
    journeys = views.get_journeys_on_date(warehouse, day)
    departures = materialize(
        aggregate(journeys, RUN_KEY_COLUMNS, "collect_set(departuretime) AS departures")
    )
    calls = materialize(
        views.build_calls(warehouse, departures).selectExpr(
            *RUN_KEY_COLUMNS,
            "pointorder",
            "station",
            "arrives",
            "departs",
            "forboarding",
            "foralighting",
        )
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boarding_candidates = aggregate(
            lookup_join(calls.filter("forboarding"), frontier, ["station"]),
            RUN_KEY_COLUMNS,
            "collect_list(struct(pointorder, departs, label)) AS waiting",
        )
        next_departure_expr = "array_min(filter(departures, departure -> departure + at.departs >= at.label))"
        boarded_runs = boarding_candidates.join(
            departures, list(RUN_KEY_COLUMNS)
        ).selectExpr(
            *RUN_KEY_COLUMNS,
            f"transform(waiting, at -> struct(at.pointorder, at.departs, {next_departure_expr} AS caught)) AS boardings",
        )
        # Times are not always monotonic along a run, so exclude rides that would arrive before they depart.
        earliest_departure_expr = "array_min(filter(boardings, at -> at.pointorder < pointorder AND at.departs <= arrives).caught)"
        alighting_calls = calls.filter("foralighting").join(
            boarded_runs, list(RUN_KEY_COLUMNS)
        )
        return alighting_calls.selectExpr(
            "station",
            f"{earliest_departure_expr} + arrives + {change_seconds} AS label",
        ).filter("label IS NOT NULL")

    # A label is the earliest boarding time in seconds. It includes the transfer time, except at the origins.
    labels = relax_until_converged(
        origins.selectExpr("station", f"{start_second}L AS label"), expand_frontier
    )
    return labels.selectExpr(
        "station",
        f"greatest(label - {change_seconds}, {start_second}) AS arrival_seconds",
    )
