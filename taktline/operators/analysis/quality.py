"""Data quality checks for timetable errors that table constraints do not catch."""

from collections import ChainMap

from pyspark.sql import DataFrame

from taktline.functions.literals import first_matching_label
from taktline.operators import views
from taktline.operators.merge.transfers import explode_transfers
from taktline.operators.relational import aggregate, distinct, over_clause
from taktline.operators.skew import lookup_join
from taktline.operators.views import (
    CONDITION_KEY_COLUMNS,
    PATTERN_KEY_COLUMNS,
    PROFILE_KEY_COLUMNS,
    RUN_KEY_COLUMNS,
)
from taktline.sources.scratch import materialize
from taktline.tables import Tables

MAX_METRES_PER_SECOND = 55

_SLOT_COLUMNS = (*RUN_KEY_COLUMNS, "departuretime")
_GROUP_COLUMNS = (*_SLOT_COLUMNS, *CONDITION_KEY_COLUMNS)


def find_duplicate_journeys(warehouse: Tables) -> DataFrame:
    """Find journeys that share a slot (pattern, timing and departure time) and a service day with a lower-id journey.

    To avoid a self-join, journeys are grouped by slot and calendar. The lowest id is the group's *leader*, and the rest
    are duplicates on every day. A leader is a duplicate on the days it shares with a lower-id leader in its slot.
    """
    journeys = (
        views.service_journeys(warehouse)
        .filter("departuretime IS NOT NULL")
        .selectExpr("id", *_GROUP_COLUMNS)
    )
    shared_slots = aggregate(journeys, _SLOT_COLUMNS, "count(*) AS journeys").filter(
        "journeys > 1"
    )
    candidates = materialize(
        lookup_join(journeys, shared_slots, _SLOT_COLUMNS, "left_semi")
    )
    leaders = aggregate(candidates, _GROUP_COLUMNS, "min(id) AS leader")
    leader_periods = lookup_join(
        leaders, views.service_periods(warehouse), CONDITION_KEY_COLUMNS
    )
    leader_overlaps = leader_periods.join(
        _find_overlapping_days(leaders, warehouse), "leader", "left"
    )
    return (
        lookup_join(candidates, leader_overlaps, _GROUP_COLUMNS)
        .selectExpr(
            "id AS journey_id",
            "least(leader, lost_to) AS duplicate_of",
            "if(id = leader, lost_days, day_count) AS shared_days",
            "if(id = leader, first_lost_day, first_day) AS first_shared_day",
        )
        .filter("duplicate_of < journey_id")
    )


def _find_overlapping_days(leaders: DataFrame, warehouse: Tables) -> DataFrame:
    """For each leader overlapping lower-id leaders in its slot, return their lowest id, the day count and first day.

    Days are packed into 32-day bitmasks. Most calendars in a slot are consecutive rather than overlapping, so
    the lowest leader per day is computed only for the bitmasks that overlap.
    """
    epoch_days = views.service_days(warehouse).selectExpr(
        "*", "unix_date(service_date) AS serial"
    )
    calendar_masks = aggregate(
        epoch_days,
        [*CONDITION_KEY_COLUMNS, "shiftright(serial, 5) AS word"],
        "bit_or(shiftleft(1L, serial & 31)) AS bits",
    )
    leader_masks = lookup_join(leaders, calendar_masks, CONDITION_KEY_COLUMNS)
    period_keys = [*_SLOT_COLUMNS, "word"]
    overlaps = aggregate(
        leader_masks,
        period_keys,
        "sum(bit_count(bits)) > bit_count(bit_or(bits)) AS overlap",
    ).filter("overlap")
    overlapping_masks = materialize(
        lookup_join(leader_masks, overlaps, period_keys, "left_semi")
    )
    min_leader_exprs = ", ".join(
        f"min(if(getbit(bits, {bit}) = 1, leader, NULL))" for bit in range(32)
    )
    duplicate_days = (
        lookup_join(
            overlapping_masks,
            aggregate(
                overlapping_masks, period_keys, f"array({min_leader_exprs}) AS owners"
            ),
            period_keys,
        )
        .selectExpr("leader", "word", "bits", "posexplode(owners) AS (place, owner)")
        .filter("getbit(bits, place) = 1 AND owner < leader")
    )
    first_day_expr = "date_from_unix_date(min(word * 32 + place)) AS first_lost_day"
    return aggregate(
        duplicate_days,
        ["leader"],
        "min(owner) AS lost_to",
        "count(*) AS lost_days",
        first_day_expr,
    )


def transfer_waits(warehouse: Tables) -> DataFrame:
    """Return each listed transfer with its scheduled wait, the number of days both journeys run, and a status."""
    journey_columns = [*RUN_KEY_COLUMNS, *CONDITION_KEY_COLUMNS, "departuretime"]
    journeys = warehouse["journey"]
    transfers = lookup_join(
        explode_transfers(journeys, *journey_columns),
        views.get_latest_ids(journeys, "onward_journey_key", "onward_id"),
        ["onward_journey_key"],
        "left",
    )
    transfers = materialize(
        lookup_join(
            transfers,
            _with_onward_prefix(journeys.selectExpr("id", *journey_columns)),
            ["onward_id"],
            "left",
        )
    )

    both_run_keys = ", ".join(
        [*RUN_KEY_COLUMNS, *(f"onward_{column}" for column in RUN_KEY_COLUMNS)]
    )
    calls = views.build_calls(
        warehouse,
        distinct(
            transfers, f"stack(2, {both_run_keys}) AS ({', '.join(RUN_KEY_COLUMNS)})"
        ),
    )
    run_stop_keys = [*RUN_KEY_COLUMNS, "stop_key"]
    stop_offsets = aggregate(
        calls, run_stop_keys, "min(arrives) AS arrives", "max(departs) AS departs"
    )
    for lookup, join_keys in (
        (stop_offsets, run_stop_keys),
        (views.condition_days(warehouse), CONDITION_KEY_COLUMNS),
    ):
        transfers = lookup_join(
            lookup_join(transfers, lookup, join_keys, "left"),
            _with_onward_prefix(lookup),
            [f"onward_{key}" for key in join_keys],
            "left",
        )

    status_expr = first_matching_label(
        {
            "unresolved": "wait_seconds IS NULL",
            "no_common_day": "shared_days = 0",
            "missed": "wait_seconds < 0",
        },
        otherwise="'ok'",
    )
    return transfers.selectExpr(
        "journeyref AS journey_id",
        "entry_no",
        "onward_id",
        "(onward_departuretime + onward_departs) - (departuretime + arrives) AS wait_seconds",
        "CAST(coalesce(array_size(array_intersect(days, onward_days)), 0) AS BIGINT) AS shared_days",
    ).selectExpr("*", f"{status_expr} AS status")


def find_timetable_defects(
    warehouse: Tables, max_speed: float = MAX_METRES_PER_SECOND
) -> DataFrame:
    """Find points with a missing timing, a negative run time or a speed above ``max_speed``, for each run in use.

    Points and timings compress so well that Spark would underestimate their size and broadcast millions of rows.
    Sort-merge joins are used instead, as they can spill to disk. One window pass per run finds all three defects.
    """
    runs = views.get_distinct_runs(views.service_journeys(warehouse))
    table_overrides = {"stopplace": warehouse["stopplace"].hint("merge")}
    points = lookup_join(
        runs,
        views.scheduled_points(ChainMap(table_overrides, warehouse)).hint("merge"),
        PATTERN_KEY_COLUMNS,
    )
    timings = views.timing_offsets(warehouse).selectExpr("*", "true AS is_call")
    timed_points = lookup_join(
        points, timings.hint("merge"), [*PROFILE_KEY_COLUMNS, "pointorder"], "left"
    )
    call_expr = "if(is_call, struct(departs, distancefromstartroute), NULL)"
    preceding_window = over_clause(
        RUN_KEY_COLUMNS, "pointorder ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    hops = timed_points.selectExpr(
        "*", f"last({call_expr}, true) {preceding_window} AS previous"
    ).selectExpr(
        "*",
        "arrives - previous.departs AS run_seconds",
        "CAST(distancefromstartroute AS BIGINT) - previous.distancefromstartroute AS run_metres",
    )
    defect_expr = first_matching_label(
        {
            "no_timing": "is_call IS NULL",
            "backwards": "run_seconds < 0",
            "too_fast": f"run_metres > {max_speed} * run_seconds",
        }
    )
    checked_points = hops.selectExpr(
        *RUN_KEY_COLUMNS,
        "pointorder",
        f"{defect_expr} AS defect",
        "run_seconds",
        "journeys",
    )
    return checked_points.filter("defect IS NOT NULL")


def _with_onward_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"onward_{column}" for column in df.columns))
