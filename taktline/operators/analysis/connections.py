"""Passenger wait times for transfers between lines."""

from datetime import date

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.relational import (
    aggregate,
    prevent_filter_pushdown,
    over_clause,
)
from taktline.operators.skew import salted_join, lookup_join
from taktline.operators.views import PATTERN_KEY_COLUMNS, RUN_KEY_COLUMNS
from taktline.sources.scratch import keeps_only_result, materialize
from taktline.tables import Tables


@keeps_only_result
def line_connections(
    warehouse: Tables, day: date, change_seconds: int = 120
) -> DataFrame:
    """Aggregate waits from each arrival to the next feasible departure, by station and line pair, for one service day.

    A line's arrivals and departures at a station are two arrays with at most one entry per second, regardless of
    traffic. For each line pair the arrays are merged and scanned once, avoiding a pairwise join of journeys.
    """
    station_events = materialize(_build_station_events(warehouse, day, change_seconds))
    arrivals = station_events.filter("arriving").selectExpr(
        "station", "lineref AS from_line", "events AS ready", "arrivals"
    )
    departures = station_events.filter("NOT arriving").selectExpr(
        "station", "lineref AS to_line", "events AS departures"
    )
    line_pairs = salted_join(
        arrivals,
        departures,
        ["station"],
        spread_by="from_line",
        detail_size="size(departures)",
    )

    # Scan in reverse time order, so ``upcoming`` is the next departure. On ties, departures are processed first.
    wait_expr = (
        f"if(event.departs, NULL, seen.upcoming - event.moment + {change_seconds})"
    )
    wait_stats_expr = f"""aggregate(
        sort_array(concat(ready, departures), false),
        (bigint(NULL) AS upcoming, 0L AS connected, bigint(NULL) AS shortest, bigint(NULL) AS longest, 0D AS total),
        (seen, event) -> (
            if(event.departs, event.moment, seen.upcoming) AS upcoming,
            seen.connected + nvl2(seen.upcoming, event.arrivals, 0) AS connected,
            least(seen.shortest, {wait_expr}) AS shortest,
            greatest(seen.longest, {wait_expr}) AS longest,
            seen.total + coalesce(double(event.arrivals) * {wait_expr}, 0) AS total))"""
    return (
        line_pairs.filter("from_line != to_line")
        .selectExpr(
            "station",
            "from_line",
            "to_line",
            "arrivals",
            f"{prevent_filter_pushdown(wait_stats_expr)} AS waits",
        )
        .selectExpr(
            "* EXCEPT (waits)",
            "waits.connected",
            "waits.shortest AS min_wait",
            "waits.longest AS max_wait",
            "try_divide(waits.total, waits.connected) AS mean_wait",
        )
    )


def _build_station_events(
    warehouse: Tables, day: date, change_seconds: int
) -> DataFrame:
    """Collect departure and arrival ``events`` per station and line, with arrivals shifted by ``change_seconds``."""
    journey_starts = materialize(
        aggregate(
            views.get_journeys_on_date(warehouse, day),
            [*RUN_KEY_COLUMNS, "departuretime"],
            "count(*) AS copies",
        )
    )
    runs = lookup_join(
        views.get_distinct_runs(journey_starts),
        views.pattern_lines(warehouse),
        PATTERN_KEY_COLUMNS,
    )
    run_window = over_clause(RUN_KEY_COLUMNS, "pointorder")
    offsets = (
        views.build_calls(warehouse, runs)
        .selectExpr(
            "*",
            f"if(foralighting AND lag(true) {run_window}, arrives + {change_seconds}, NULL) AS ready",
            f"if(forboarding AND lead(true) {run_window}, departs, NULL) AS leaves",
        )
        .selectExpr(
            *runs.columns,
            "station",
            "stack(2, true, ready, false, leaves) AS (arriving, seconds)",
        )
        .filter("seconds IS NOT NULL")
    )
    group_keys = ["station", "lineref", "arriving"]
    stop_events = salted_join(
        journey_starts,
        offsets,
        RUN_KEY_COLUMNS,
        spread_by="departuretime",
        row_count="journeys",
    )
    arrivals_expr = "sum(if(arriving, copies, 0)) AS arrivals"
    events_by_second = aggregate(
        stop_events, [*group_keys, "departuretime + seconds AS moment"], arrivals_expr
    )
    events_expr = "collect_list((moment, NOT arriving AS departs, arrivals)) AS events"
    return aggregate(
        events_by_second, group_keys, events_expr, "sum(arrivals) AS arrivals"
    )
