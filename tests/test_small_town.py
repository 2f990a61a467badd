"""Query tests on a small timetable with hand-calculated expected values. The reference date is March 15.

Line 5 runs A, B, C and back; line 6 runs from C to D. An unscheduled point lies between A and B.
"""

import csv

import pytest

from taktline.operators.analysis.service import delivery_service_changes
from taktline.queries import analysis, feed, warehouse
from taktline.queries.example import FEED_CONFIG
from taktline.sources.parquet import read_timetable
from tests.builders import (
    make_calendar,
    make_conversion,
    march_date,
    make_timing_profile,
    collect_sorted,
    make_timetable,
    values,
)

A, B, C, D, UNSCHEDULED, AREA = 1, 2, 3, 4, 5, 9


def journey(
    journey_id: int, pattern_id: int, departure_time: int, condition: int = 1, **columns
) -> dict:
    references = {
        "journeypatternref": pattern_id,
        "timedemandgroupref": pattern_id,
        "availabilityconditionref": condition,
    }
    return {
        "id": journey_id,
        "operator_id": f"J{journey_id}",
        "departuretime": departure_time,
        **references,
        **columns,
    }


def make_town_transfer(
    onward_journey_key: str, transfer_type: int | None = None, stop: str = "C"
) -> dict:
    return {
        "stop_key": stop,
        "onward_journey_key": onward_journey_key,
        "onward_stop_key": "C",
        "transfer_type": transfer_type,
    }


def points(
    pattern_id: int, stops: list[int], distances_m: list[int | None]
) -> list[dict]:
    return [
        {
            "journeypatternref": pattern_id,
            "pointorder": order,
            "pointref": stop,
            "distancefromstartroute": distance,
        }
        for order, (stop, distance) in enumerate(zip(stops, distances_m), 1)
    ]


def shape(num_points: int) -> list[dict]:
    return [
        {"pointorder": order, "latitude": 51.0, "longitude": 7.0 + order}
        for order in range(num_points)
    ]


TOWN = {
    "stopplace": [
        {"id": A, "operator_id": "A", "timezone": "Europe/Berlin"},
        {"id": B, "operator_id": "B"},
        {"id": C, "operator_id": "C", "stoparearef": AREA, "timezone": "Europe/Berlin"},
        {"id": D, "operator_id": "D"},
        {"id": UNSCHEDULED, "isscheduled": False},
        {"id": AREA, "isarea": True, "timezone": "Europe/Paris"},
    ],
    "availabilitycondition": [
        make_calendar(1, [13, 15, 16], superseded=(17,)),
        make_calendar(2, [2, 3]),
        make_calendar(3, [], superseded=(15,)),
        make_calendar(4, [18, 19, 25, 39]),
    ],
    "line_route": [
        {
            "id": 1,
            "lineref": 5,
            "line_key": "X:1:1",
            "transportmode": "TRAM",
            "points": shape(7),
        }
        | {"operatorref": 1, "operator_key": "T", "operator_name": "Old name"},
        {
            "id": 2,
            "lineref": 5,
            "line_key": "X:1:1",
            "transportmode": "TRAM",
            "points": shape(4),
        },
        {"id": 3, "lineref": 6},
        {
            "id": 4,
            "lineref": 7,
            "operatorref": 2,
            "operator_key": "T",
            "operator_name": "New name",
        },
        {
            "id": 5,
            "lineref": 8,
            "operatorref": 3,
            "operator_key": "U",
            "operator_name": "Unused",
        },
    ],
    "journeypattern": [
        {"id": n, "routeref": n, "directiontype": n, "destination": " End "}
        for n in (1, 2, 3)
    ],
    "pointinjourneypattern": [
        *points(1, [A, UNSCHEDULED, B, C], [0, 300, 1000, 9000]),
        *points(2, [C, B, A], [0, None, None]),
        *points(3, [C, D], [100, 600]),
    ],
    "pointintimedemandgroup": [
        *(
            point | {"stopwaittime": 20}
            for point in make_timing_profile(1, [0, 30, 100, 200])
        ),
        *make_timing_profile(2, [50, 40]),
        *make_timing_profile(3, [0, 60]),
    ],
    "journey": [
        journey(
            1,
            1,
            3600,
            blockref="NET:1",
            transfers=[
                make_town_transfer("J4", 2),
                make_town_transfer("J4", 0),
                make_town_transfer("J6"),
                make_town_transfer("J0"),
            ],
        ),
        journey(
            2,
            1,
            7200,
            blockref="NET:1",
            lowfloor=False,
            transfers=[
                make_town_transfer("J4", 0),
                make_town_transfer("J5", 7, stop="D"),
            ],
        ),
        journey(
            3, 2, 90_000, blockref="RAIL:1", bicycleallowed=True, hasliftorramp=True
        ),
        journey(4, 3, 3920),
        journey(5, 3, 7519),
        journey(6, 3, 9000, condition=2),
        journey(7, 3, 9000, condition=3),
        journey(8, 3, 9000, isvirtual=None),
        journey(9, 99, 0, condition=4),
    ],
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write the TOWN timetable to Parquet and return a function that runs a query against it."""
    data_dir = tmp_path_factory.mktemp("town")
    for name, df in make_timetable(spark, **TOWN).items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return lambda query: query(spark, str(data_dir))


def test_transfers_require_both_trips_active_except_in_full_export(town):
    columns = (
        "from_trip_id",
        "to_trip_id",
        "from_stop_id",
        "to_stop_id",
        "transfer_type",
    )
    active_transfers = [(1, 4, C, C, 1), (2, 4, C, C, 3), (2, 5, D, C, None)]
    assert collect_sorted(town(feed.gtfs_transfers), *columns) == active_transfers
    assert set(collect_sorted(town(feed.full_transfers), *columns)) == {
        *active_transfers,
        (1, 6, C, C, None),
    }


def test_agency_uses_latest_name_even_from_unused_line(town):
    assert collect_sorted(town(feed.gtfs_agency), "agency_id", "agency_name") == [
        ("T", "New name")
    ]
    assert values(town(feed.full_agency), "agency_name") == [
        "New name",
        "Old name",
        "Unused",
    ]


def test_feed_audit_counts(town):
    assert collect_sorted(town(feed.audit_feed)) == [(6, 12, 1, 1, 1, 1, 0, 0)]


def test_full_export_includes_all_real_journeys_stops_lines_and_dates(town):
    trips_df = town(feed.full_trips)
    assert values(trips_df, "trip_id") == [1, 2, 3, 4, 5, 6, 7, 9]
    columns = (
        "route_id",
        "trip_headsign",
        "direction_id",
        "block_id",
        "wheelchair_accessible",
        "trip_bikes_allowed",
    )
    assert collect_sorted(
        trips_df.filter("trip_id IN (2, 3, 9)"), "trip_id", *columns
    ) == [
        (2, 5, " End ", 0, None, 2, None),
        (3, 5, " End ", 1, "RAIL:1", 1, 2),
        (9, None, None, None, None, 0, None),
    ]
    assert collect_sorted(
        town(feed.full_stops), "stop_id", "parent_station", "stop_timezone"
    ) == [
        ("1", None, "Europe/Berlin"),
        ("2", None, None),
        ("3", "stoparea:9", None),
        ("4", None, None),
        ("stoparea:9", None, "Europe/Paris"),
    ]
    assert collect_sorted(town(feed.full_routes), "route_id", "route_type") == [
        (5, 0),
        (6, None),
        (7, None),
        (8, None),
    ]
    assert values(town(feed.full_shapes), "shape_id") == [1] * 7 + [2] * 4
    assert values(town(feed.full_calendar_dates), "service_id") == [
        1,
        1,
        1,
        2,
        2,
        4,
        4,
        4,
        4,
    ]
    assert collect_sorted(
        town(feed.full_feed_info), "feed_start_date", "feed_end_date"
    ) == [("20240314", "20240408")]


def test_rebased_trip_starts_at_journey_departure_time(town):
    assert values(town(feed.full_stop_times).filter("trip_id = 3"), "arrival_time") == [
        "25:00:40",
        "25:00:50",
    ]
    assert values(
        town(feed.rebased_stop_times).filter("trip_id = 3"), "arrival_time"
    ) == ["24:59:50", "25:00:00"]


def test_links_skip_unscheduled_points(town):
    assert collect_sorted(town(warehouse.line_links)) == [
        (5, A, B),
        (5, B, A),
        (5, B, C),
        (5, C, B),
        (6, C, D),
    ]


def test_active_calendars_and_journeys(town):
    columns = (
        "id",
        "startdate",
        "todate",
        "day_count",
        "current_startdate",
        "current_day_count",
    )
    assert collect_sorted(town(warehouse.active_availability), *columns) == [
        (1, march_date(13), march_date(16), 3, march_date(15), 2),
        (2, march_date(2), march_date(3), 2, None, 0),
        (4, march_date(18), march_date(39), 4, march_date(18), 4),
    ]
    assert collect_sorted(town(warehouse.active_journeys), "id", "is_current") == [
        (n, n != 6) for n in (1, 2, 3, 4, 5, 6, 9)
    ]


def test_daily_service(town):
    expected = [(5, march_date(day), 3, 8, 390, 18_000) for day in (13, 15, 16)]
    expected += [(6, march_date(day), 1, 2, 60, 500) for day in (2, 3)]
    expected += [(6, march_date(day), 2, 4, 120, 1000) for day in (13, 15, 16)]
    assert collect_sorted(town(analysis.line_daily_service)) == expected


def test_run_times_exclude_dwell_time(town):
    assert collect_sorted(town(analysis.link_run_times)) == [
        (A, B, 6, 80, 80, 80),
        (B, C, 6, 80, 80, 80),
        (C, B, 3, -10, -10, -10),
        (C, D, 8, 60, 60, 60),
    ]
    assert collect_sorted(
        town(analysis.approx_run_time_quantiles),
        "transportmode",
        "hour_of_day",
        "hops",
        "p50",
    ) == [
        ("(unknown)", 1, 1, 60),
        ("(unknown)", 2, 3, 60),
        ("TRAM", 1, 3, 80),
        ("TRAM", 2, 2, 80),
    ]


def test_transfer_waits(town):
    assert collect_sorted(town(analysis.transfer_waits)) == [
        (1, 1, 4, 120, 3, "ok"),
        (1, 2, 4, 120, 3, "ok"),
        (1, 3, 6, 5200, 0, "no_common_day"),
        (1, 4, None, None, 0, "unresolved"),
        (2, 1, 4, -3480, 3, "missed"),
        (2, 2, 5, None, 3, "unresolved"),
    ]


def test_connections_require_transfer_time_of_at_least_two_minutes(town):
    assert collect_sorted(town(analysis.line_connections)) == [
        (AREA, 5, 6, 2, 1, 120, 120, 120)
    ]


def test_timetable_defects(town):
    assert collect_sorted(town(analysis.timetable_defects)) == [
        (1, 1, 4, "too_fast", 80, 2),
        (2, 2, 2, "backwards", -10, 1),
        (2, 2, 3, "no_timing", None, 1),
    ]


def test_delivery_is_compared_with_stored_service_from_reference_date(spark, town):
    conversion = make_conversion(
        spark,
        set_day_attribute=[{}],
        day_type_2_day_attribute=[{}],
        calendar_of_the_company=[{"day": march_date(day)} for day in (14, 15, 17)],
        rec_trip=[{}] * 3,
    )
    changes_df = delivery_service_changes(
        town(read_timetable),
        conversion.staging["rec_trip"],
        conversion.availabilitycondition,
        "NET",
        march_date(15),
    )
    assert collect_sorted(changes_df) == [
        ("X:1:1", march_date(16), 0, 3, -3),
        ("X:1:1", march_date(17), 3, 0, 3),
    ]
