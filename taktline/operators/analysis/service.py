"""How much service there is: at stops, on lines and on links."""

from datetime import date

from pyspark.sql import DataFrame

from taktline.functions.clock import SECONDS_PER_DAY
from taktline.functions.keys import CONDITION_KEY, LINE_KEY
from taktline.functions.literals import literal
from taktline.operators import views
from taktline.operators.merge.notices import group_members
from taktline.operators.relational import aggregate, cumulative_over_clause, union_all
from taktline.operators.skew import (
    salted_join,
    lookup_join,
    lookup_by_distinct_keys,
    running_total,
)
from taktline.operators.views import (
    CONDITION_KEY_COLUMNS,
    PATTERN_KEY_COLUMNS,
    PROFILE_KEY_COLUMNS,
    RUN_KEY_COLUMNS,
)
from taktline.sources.scratch import keeps_only_result, materialize
from taktline.tables import Tables


@keeps_only_result
def departure_board(warehouse: Tables, day: date) -> DataFrame:
    """Every stop's numbered departures on one calendar date, including trips of earlier service days.

    A journey can reach the date only from the few service days that its own times allow. Those are
    checked against its calendar before it is multiplied by its calls.
    """
    journeys = views.service_journeys(warehouse).filter("departuretime IS NOT NULL")
    ends = aggregate(
        views.timing_offsets(warehouse),
        PROFILE_KEY_COLUMNS,
        "max(departs) AS last_departs",
    )
    days_back = f"sequence(departuretime DIV {SECONDS_PER_DAY}, (departuretime + last_departs) DIV {SECONDS_PER_DAY})"
    candidates = (
        lookup_join(journeys, ends, PROFILE_KEY_COLUMNS)
        .selectExpr("*", f"explode({days_back}) AS days_back")
        .selectExpr(
            "id",
            *RUN_KEY_COLUMNS,
            *CONDITION_KEY_COLUMNS,
            f"date_sub({literal(day)}, CAST(days_back AS INT)) AS service_date",
            f"departuretime - days_back * {SECONDS_PER_DAY} AS start",
        )
    )
    with_days = lookup_join(
        candidates, views.condition_days(warehouse), CONDITION_KEY_COLUMNS
    )
    dated = materialize(
        with_days.filter("array_contains(days, service_date)").drop("days")
    )
    calls = views.build_calls(warehouse, views.get_distinct_runs(dated)).filter(
        "forboarding"
    )
    patterns = warehouse["journeypattern"].selectExpr(
        "id AS journeypatternref", "destination AS pattern_destination"
    )
    signed = lookup_join(calls, patterns, PATTERN_KEY_COLUMNS, "left").selectExpr(
        *RUN_KEY_COLUMNS,
        "journeys",
        "pointorder",
        "pointref",
        "departs",
        "coalesce(destination, pattern_destination) AS sign",
    )
    departures = (
        salted_join(
            dated, signed, RUN_KEY_COLUMNS, spread_by="id", row_count="journeys"
        )
        .filter(f"start + departs BETWEEN 0 AND {SECONDS_PER_DAY - 1}")
        .selectExpr(
            "pointref AS stop_id",
            "id AS journey_id",
            "pointorder",
            "service_date",
            "CAST(start + departs AS INT) AS second_of_day",
            "trim(sign) AS headsign",
        )
    )
    return running_total(
        materialize(departures),
        ["stop_id"],
        ["second_of_day", "journey_id", "pointorder"],
        "1",
        "board_position",
    )


def line_daily_service(warehouse: Tables) -> DataFrame:
    """Per line and service day: trips, calls, and the seconds and metres between first and last calls.

    Totals are formed per line and calendar, and only those are multiplied by the days.
    """
    journeys = views.service_journeys(warehouse)
    calls = views.build_calls(warehouse, views.get_distinct_runs(journeys))
    spans = aggregate(
        calls.selectExpr("*", "CAST(distancefromstartroute AS BIGINT) AS distance"),
        RUN_KEY_COLUMNS,
        "count(*) AS calls",
        "max_by(arrives, pointorder) - min_by(arrives, pointorder) AS seconds",
        "max_by(distance, pointorder) - min_by(distance, pointorder) AS metres",
    )
    counted = aggregate(
        journeys, [*RUN_KEY_COLUMNS, *CONDITION_KEY_COLUMNS], "count(*) AS trips"
    )
    per_calendar = aggregate(
        lookup_join(
            counted,
            lookup_join(spans, views.pattern_lines(warehouse), PATTERN_KEY_COLUMNS),
            RUN_KEY_COLUMNS,
        ),
        ["lineref", *CONDITION_KEY_COLUMNS],
        "sum(trips) AS trips",
        "sum(trips * calls) AS calls",
        "sum(trips * seconds) AS vehicle_seconds",
        "sum(trips * coalesce(metres, 0)) AS vehicle_metres",
    )
    measures = ["trips", "calls", "vehicle_seconds", "vehicle_metres"]
    return _sum_by_day(
        lookup_join(
            per_calendar, views.condition_days(warehouse), CONDITION_KEY_COLUMNS
        ),
        "lineref",
        measures,
    )


def datasource_daily_journeys(warehouse: Tables) -> DataFrame:
    """Per datasource and service day, the number of real journeys."""
    return _sum_by_day(
        _count_journeys_per_calendar(warehouse), "datasource", ["journeys"]
    )


def daily_load_effects(before: Tables, after: Tables) -> DataFrame:
    """Per datasource and day with service: the journeys that a load has ``kept``, ``withdrawn`` and ``added``."""
    old_ids = (
        before["availabilitycondition"].selectExpr("id", "true AS is_old").distinct()
    )
    earlier = _count_journeys_per_calendar(before).selectExpr(
        "datasource", "days", "journeys AS earlier"
    )
    later = (
        _count_journeys_per_calendar(after)
        .join(old_ids.hint("merge"), "id", "left")
        .selectExpr(
            "datasource",
            "days",
            "if(is_old, journeys, 0) AS kept",
            "if(is_old, 0, journeys) AS added",
        )
    )
    pooled = (
        union_all([earlier, later])
        .fillna(0)
        .selectExpr("* EXCEPT (days)", "explode(days) AS service_date")
    )
    measures = (
        "sum(kept) AS kept",
        "sum(earlier - kept) AS withdrawn",
        "sum(added) AS added",
    )
    return aggregate(pooled, ["datasource", "service_date"], *measures)


def summarize_journeys(warehouse: Tables) -> DataFrame:
    """Per stored journey: its pattern's key, its number of days, its notices, and its transfers each way."""
    patterns = warehouse["journeypattern"].selectExpr(
        "id AS journeypatternref", "operator_id AS pattern_key"
    )
    joined_texts = "array_join(sort_array(collect_list(name)), '|') AS notice_texts"
    texts = aggregate(group_members(warehouse), ["id AS noticegroupref"], joined_texts)
    assigned = warehouse["noticeassignment"].selectExpr(
        "journeyref AS id", "noticegroupref"
    )
    noticed = lookup_join(assigned, texts, ["noticegroupref"])
    both_ends = "stack(2, journeyref, true, onwardjourneyref, false) AS (id, outward)"
    ends = warehouse["journeytransfers"].selectExpr(both_ends)
    changes = aggregate(
        ends, ["id"], "count_if(outward) AS outward", "count_if(NOT outward) AS inward"
    )

    def described(keys: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(
                keys, views.service_periods(warehouse), CONDITION_KEY_COLUMNS, "left"
            ),
            patterns,
            PATTERN_KEY_COLUMNS,
            "left",
        )

    dated = lookup_by_distinct_keys(
        warehouse["journey"], [*CONDITION_KEY_COLUMNS, *PATTERN_KEY_COLUMNS], described
    )
    return (
        dated.join(noticed, "id", "left")
        .join(changes, "id", "left")
        .selectExpr(
            "operator_id",
            "departuretime",
            "pattern_key",
            "coalesce(day_count, 0) AS service_days",
            "notice_texts",
            "coalesce(outward, 0) AS transfers_out",
            "coalesce(inward, 0) AS transfers_in",
        )
    )


def delivery_service_changes(
    warehouse: Tables,
    rec_trip: DataFrame,
    calendars: DataFrame,
    datasource: str,
    since: date,
) -> DataFrame:
    """The dates from ``since`` on when a line would gain or lose trips if a delivery replaced the datasource."""
    trips = aggregate(
        rec_trip,
        [f"{LINE_KEY} AS line_key", f"{CONDITION_KEY} AS operator_id"],
        "count(*) AS delivered",
    )
    upcoming = calendars.selectExpr(
        "operator_id", f"filter(days, served -> served >= {literal(since)}) AS days"
    )
    delivered = lookup_join(trips, upcoming, ["operator_id"]).selectExpr(
        "line_key", "days", "delivered", "0L AS stored"
    )

    journeys = aggregate(
        views.service_journeys(warehouse),
        [*PATTERN_KEY_COLUMNS, *CONDITION_KEY_COLUMNS],
        "count(*) AS stored",
    )
    keyed = lookup_join(
        journeys,
        views.pattern_routes(warehouse, "line_key").filter("line_key IS NOT NULL"),
        PATTERN_KEY_COLUMNS,
    )
    per_calendar = aggregate(
        keyed, ["line_key", "availabilityconditionref AS id"], "sum(stored) AS stored"
    )
    own = views.active_conditions(warehouse, since).filter(
        f"datasource = {literal(datasource)}"
    )
    stored = lookup_join(per_calendar, own, ["id"]).selectExpr(
        "line_key", "days", "0L AS delivered", "stored"
    )

    both = _sum_by_day(
        union_all([delivered, stored]), "line_key", ["delivered", "stored"]
    )
    return both.filter("delivered != stored").selectExpr(
        "*", "delivered - stored AS difference"
    )


def stop_headways(warehouse: Tables, day: date) -> DataFrame:
    """Per line and stop on one service day: its departures, and the longest and median gap between them.

    Departures are shuffled as sets of times, which hold one entry per second at most, whatever the line.
    """
    starts = materialize(
        aggregate(
            views.get_journeys_on_date(warehouse, day),
            [*RUN_KEY_COLUMNS, "departuretime"],
            "count(*) AS copies",
        )
    )
    runs = lookup_join(
        views.get_distinct_runs(starts),
        views.pattern_lines(warehouse),
        PATTERN_KEY_COLUMNS,
    )
    calls = (
        views.build_calls(warehouse, runs)
        .filter("forboarding")
        .select(*runs.columns, "pointref", "departs")
    )
    served = aggregate(
        salted_join(
            starts,
            calls,
            RUN_KEY_COLUMNS,
            spread_by="departuretime",
            row_count="journeys",
        ),
        ["lineref", "pointref AS stop_id"],
        "sum(copies) AS departures",
        "sort_array(collect_set(departuretime + departs)) AS times",
    )
    gaps = "sort_array(transform(slice(times, 2, size(times)), (later, place) -> later - times[place])) AS gaps"
    return served.selectExpr("*", gaps).selectExpr(
        "* EXCEPT (times, gaps)",
        "array_min(times) AS first_departure",
        "array_max(times) AS last_departure",
        "array_max(gaps) AS max_gap",
        "(get(gaps, shiftright(size(gaps) - 1, 1)) + get(gaps, shiftright(size(gaps), 1))) / 2 AS median_gap",
    )


def link_run_times(warehouse: Tables) -> DataFrame:
    """Per directed link between stops: its runs over all available days, and their scheduled seconds."""
    counted = aggregate(
        views.service_journeys(warehouse),
        [*RUN_KEY_COLUMNS, *CONDITION_KEY_COLUMNS],
        "count(*) AS journeys",
    )
    runs = aggregate(
        lookup_join(counted, views.service_periods(warehouse), CONDITION_KEY_COLUMNS),
        RUN_KEY_COLUMNS,
        "sum(journeys * day_count) AS runs",
    )
    return aggregate(
        views.build_hops(views.build_calls(warehouse, runs)),
        ["from_pointref", "pointref AS to_pointref"],
        "sum(runs) AS runs",
        "min(run_seconds) AS min_seconds",
        "max(run_seconds) AS max_seconds",
        "sum(CAST(run_seconds AS DOUBLE) * runs) / sum(runs) AS mean_seconds",
    )


def peak_vehicles(warehouse: Tables, day: date) -> DataFrame:
    """Per line on one service day: the most journeys under way at once, and the first second with that many.

    Starts and ends are netted per second and swept in order, so no two journeys are ever compared.
    """
    starts = aggregate(
        views.get_journeys_on_date(warehouse, day),
        [*RUN_KEY_COLUMNS, "departuretime"],
        "count(*) AS copies",
    )
    timed = lookup_join(
        starts,
        views.profile_durations(warehouse).filter("duration > 0"),
        PROFILE_KEY_COLUMNS,
    )
    events = lookup_join(
        timed, views.pattern_lines(warehouse), PATTERN_KEY_COLUMNS
    ).selectExpr(
        "lineref",
        "stack(2, CAST(departuretime AS BIGINT), copies, departuretime + duration, -copies) AS (moment, change)",
    )
    netted = aggregate(
        events,
        ["lineref", "moment"],
        "sum(change) AS change",
        "sum(greatest(change, 0)) AS started",
    )
    return aggregate(
        netted.selectExpr(
            "*",
            f"sum(change) {cumulative_over_clause(['lineref'], 'moment')} AS under_way",
        ),
        ["lineref"],
        "sum(started) AS journeys",
        "max(under_way) AS peak",
        "max_by(moment, struct(under_way, -moment)) AS peak_second",
    )


def _count_journeys_per_calendar(warehouse: Tables) -> DataFrame:
    """The active conditions with their real ``journeys``. Lists of days compress too well to risk a broadcast."""
    counted = aggregate(
        views.service_journeys(warehouse),
        ["availabilityconditionref AS id"],
        "count(*) AS journeys",
    )
    return counted.join(views.active_conditions(warehouse).hint("merge"), "id")


def _sum_by_day(rows: DataFrame, key: str, measures: list[str]) -> DataFrame:
    dated = rows.selectExpr(key, *measures, "explode(days) AS service_date")
    return aggregate(
        dated,
        [key, "service_date"],
        *(f"sum({measure}) AS {measure}" for measure in measures),
    )
