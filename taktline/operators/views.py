"""Common warehouse views used by exports and analyses.

A *run* is a pattern combined with a timing profile. Journeys far outnumber runs, so anything that does
not depend on the departure time is computed per run and joined to the journeys last, if at all.
A *call* is a run's point at a scheduled stop that has a timing; a *hop* connects two consecutive calls.
"""

from datetime import date

from pyspark.sql import DataFrame

from taktline.functions.literals import literal
from taktline.operators.relational import (
    aggregate,
    distinct,
    first_per_key,
    over_clause,
)
from taktline.operators.skew import lookup_join
from taktline.tables import Tables

CONDITION_KEY_COLUMNS = ("availabilityconditionref",)
PATTERN_KEY_COLUMNS = ("journeypatternref",)
PROFILE_KEY_COLUMNS = ("timedemandgroupref",)
RUN_KEY_COLUMNS = (*PATTERN_KEY_COLUMNS, *PROFILE_KEY_COLUMNS)


def stop_points(warehouse: Tables) -> DataFrame:
    """Return all stop points (platforms), including unscheduled ones."""
    return warehouse["stopplace"].filter("NOT isarea")


def stop_areas(warehouse: Tables) -> DataFrame:
    """Return all stop areas (groups of platforms)."""
    return warehouse["stopplace"].filter("isarea")


def scheduled_stops(warehouse: Tables) -> DataFrame:
    """Return passenger stop points, with ``station`` set to the stop area id or, if null, the stop's own id."""
    return (
        stop_points(warehouse)
        .filter("isscheduled")
        .selectExpr("*", "coalesce(stoparearef, id) AS station")
    )


def service_journeys(warehouse: Tables) -> DataFrame:
    """Return non-virtual journeys. Journeys with a null ``isvirtual`` are excluded."""
    return warehouse["journey"].filter("NOT isvirtual")


def get_latest_ids(revisions: DataFrame, key_column: str, ref_column: str) -> DataFrame:
    """Return each natural key as ``key_column`` and its maximum id as ``ref_column``."""
    return aggregate(
        revisions.filter("operator_id IS NOT NULL"),
        [f"operator_id AS {key_column}"],
        f"max(id) AS {ref_column}",
    )


def with_available_days(conditions: DataFrame, date_predicate: str) -> DataFrame:
    """Replace ``validdays`` with the sorted available ``days`` matching the predicate; drop conditions with none."""
    filter_lambda = f"entry -> entry.isavailable AND entry.validdate {date_predicate}"
    return conditions.filter(f"exists(validdays, {filter_lambda})").selectExpr(
        "* EXCEPT (validdays)",
        f"sort_array(filter(validdays, {filter_lambda}).validdate) AS days",
    )


def active_conditions(warehouse: Tables, since: date | None = None) -> DataFrame:
    """Return conditions that have available days (on or after ``since``, if given), with a sorted ``days`` array."""
    return with_available_days(
        warehouse["availabilitycondition"],
        f">= {literal(since)}" if since else "IS NOT NULL",
    )


def condition_days(warehouse: Tables, since: date | None = None) -> DataFrame:
    """Return the ``days`` of each active condition, keyed by ``availabilityconditionref``."""
    return active_conditions(warehouse, since).selectExpr(
        "id AS availabilityconditionref", "days"
    )


def service_days(warehouse: Tables) -> DataFrame:
    """Return one row per condition and available day."""
    entries = warehouse["availabilitycondition"].selectExpr(
        "id AS availabilityconditionref", "inline(validdays)"
    )
    return entries.filter("isavailable").selectExpr(
        *CONDITION_KEY_COLUMNS, "validdate AS service_date"
    )


def active_availability(warehouse: Tables, first_day: date) -> DataFrame:
    """Return the effective date range of each active condition, both overall and from ``first_day`` onwards."""
    upcoming_expr = (
        f"filter(days, served -> served >= {literal(first_day)}) AS upcoming"
    )
    return (
        active_conditions(warehouse)
        .selectExpr("*", upcoming_expr)
        .selectExpr(
            "id",
            "operator_id",
            "unitcode",
            "version_key",
            "array_min(days) AS startdate",
            "array_max(days) AS todate",
            "CAST(size(days) AS BIGINT) AS day_count",
            "array_min(upcoming) AS current_startdate",
            "CAST(size(upcoming) AS BIGINT) AS current_day_count",
        )
    )


def service_periods(warehouse: Tables) -> DataFrame:
    """Return the ``first_day``, ``last_day`` and ``day_count`` of each active condition."""
    return condition_days(warehouse).selectExpr(
        *CONDITION_KEY_COLUMNS,
        "array_min(days) AS first_day",
        "array_max(days) AS last_day",
        "CAST(size(days) AS BIGINT) AS day_count",
    )


def active_journeys(warehouse: Tables) -> DataFrame:
    """Return non-virtual journeys whose calendar is not fully superseded, joined to their service period."""
    return lookup_join(
        service_journeys(warehouse), service_periods(warehouse), CONDITION_KEY_COLUMNS
    )


def get_journeys_on_date(warehouse: Tables, service_date: date) -> DataFrame:
    """Return non-virtual journeys that have a departure time and operate on ``service_date``."""
    conditions = with_available_days(
        warehouse["availabilitycondition"], f"= {literal(service_date)}"
    )
    condition_ids = conditions.selectExpr("id AS availabilityconditionref")
    return lookup_join(
        service_journeys(warehouse).filter("departuretime IS NOT NULL"),
        condition_ids,
        CONDITION_KEY_COLUMNS,
        "left_semi",
    )


def operators_of_routes(line_route: DataFrame) -> DataFrame:
    """Return one row per referenced operator revision, with attributes from its route with the lowest id."""
    return first_per_key(
        line_route.filter("operatorref IS NOT NULL"), ["operatorref"], "id"
    ).selectExpr(
        "operatorref AS id",
        "operator_key AS operator_id",
        "operator_name AS name",
        "operator_url AS url",
        "operator_timezone AS timezone",
        "operator_phone AS phone",
    )


def lines_of_routes(line_route: DataFrame) -> DataFrame:
    """Return one row per referenced line, with attributes from its route with the lowest id."""
    return first_per_key(
        line_route.filter("lineref IS NOT NULL"), ["lineref"], "id"
    ).selectExpr(
        "lineref AS id",
        "line_key AS operator_id",
        "operatorref",
        "operator_key",
        "publiccode",
        "line_name AS name",
        "transportmode",
        "color_shield",
        "color_text",
        "line_url AS url",
    )


def pattern_routes(warehouse: Tables, *route_columns: str) -> DataFrame:
    """Return each pattern that has a stored route, with ``routeref`` and the given route columns."""
    patterns = warehouse["journeypattern"].selectExpr(
        "id AS journeypatternref", "routeref"
    )
    return lookup_join(
        patterns,
        warehouse["line_route"].selectExpr("id AS routeref", *route_columns),
        ["routeref"],
    )


def pattern_lines(warehouse: Tables) -> DataFrame:
    """Return the ``lineref`` of each pattern that has one."""
    return (
        pattern_routes(warehouse, "lineref")
        .filter("lineref IS NOT NULL")
        .drop("routeref")
    )


def profile_durations(warehouse: Tables) -> DataFrame:
    """Return each timing profile's maximum arrival offset as ``duration``."""
    return aggregate(
        warehouse["pointintimedemandgroup"],
        PROFILE_KEY_COLUMNS,
        "CAST(max(totaldrivetime) AS BIGINT) AS duration",
    )


def scheduled_points(warehouse: Tables) -> DataFrame:
    """Return the pattern points at scheduled stops, with each stop's ``stop_key`` and ``station``."""
    stops = scheduled_stops(warehouse).selectExpr(
        "id AS pointref", "operator_id AS stop_key", "station"
    )
    return lookup_join(warehouse["pointinjourneypattern"], stops, ["pointref"])


def timing_offsets(warehouse: Tables) -> DataFrame:
    """Return each timing point's ``arrives`` and ``departs`` offsets, in seconds from the journey's departure time."""
    return warehouse["pointintimedemandgroup"].selectExpr(
        *PROFILE_KEY_COLUMNS,
        "pointorder",
        "CAST(totaldrivetime AS BIGINT) AS arrives",
        "CAST(totaldrivetime AS BIGINT) + stopwaittime AS departs",
    )


def get_distinct_runs(journeys: DataFrame) -> DataFrame:
    """Return the distinct runs of the given journeys, with a ``journeys`` count for each."""
    return aggregate(journeys, RUN_KEY_COLUMNS, "count(*) AS journeys")


def build_calls(warehouse: Tables, runs: DataFrame) -> DataFrame:
    """Expand runs to one row per call, preserving their other columns. ``runs`` must be distinct."""
    return lookup_join(
        lookup_join(runs, scheduled_points(warehouse), PATTERN_KEY_COLUMNS),
        timing_offsets(warehouse),
        [*PROFILE_KEY_COLUMNS, "pointorder"],
    )


def build_hops(calls: DataFrame) -> DataFrame:
    """Add each call's previous stop and the ``run_seconds`` and ``run_metres`` from it; drop each run's first call."""
    run_window = over_clause(RUN_KEY_COLUMNS, "pointorder")
    return calls.selectExpr(
        "*",
        f"lag(pointref) {run_window} AS from_pointref",
        f"lag(station) {run_window} AS from_station",
        f"arrives - lag(departs) {run_window} AS run_seconds",
        f"CAST(distancefromstartroute AS BIGINT) - lag(distancefromstartroute) {run_window} AS run_metres",
    ).filter("from_pointref IS NOT NULL")


def scheduled_links(warehouse: Tables) -> DataFrame:
    """Return the directed edges between consecutive scheduled stops, with a ``patterns`` count for each."""
    links = _pattern_links(warehouse).distinct()
    return aggregate(links, ["from_pointref", "to_pointref"], "count(*) AS patterns")


def line_links(warehouse: Tables) -> DataFrame:
    """Return the edges of each line's directed stop graph."""
    links = _pattern_links(warehouse).join(
        pattern_lines(warehouse), list(PATTERN_KEY_COLUMNS)
    )
    return distinct(links, "lineref", "from_pointref", "to_pointref")


def _pattern_links(warehouse: Tables) -> DataFrame:
    next_stop_expr = f"lead(pointref) {over_clause(PATTERN_KEY_COLUMNS, 'pointorder')} AS to_pointref"
    links = scheduled_points(warehouse).selectExpr(
        *PATTERN_KEY_COLUMNS, "pointref AS from_pointref", next_stop_expr
    )
    return links.filter("to_pointref IS NOT NULL")
