from datetime import date, timedelta
from decimal import Decimal

import pytest

from taktline import schemas
from taktline.errors import MissingInputError
from taktline.operators.convert import calendars, journeys, validation
from tests.builders import make_conversion, collect_sorted, values

JANUARY = [date(2024, 1, day) for day in range(1, 8)]


def course(stops: dict[int, int]) -> list[dict]:
    return [
        {"line_consec_nr": position, "stop_nr": stop}
        for position, stop in stops.items()
    ]


def make_platform(stop: int, x: int | None, y: int | None, **overrides) -> dict:
    return {
        "stop_nr": stop,
        "stopping_point_pos_x": x,
        "stopping_point_pos_y": y,
        **overrides,
    }


def make_trip(departure_stop: int, arrival_stop: int, **overrides) -> dict:
    return {"dep_stop_nr": departure_stop, "arr_stop_nr": arrival_stop, **overrides}


def test_validation_error_lists_missing_columns():
    columns = {
        name: schema.names
        for name, schema in schemas.STAGING.items()
        if name != "set_day_attribute"
    }
    columns["branch"] = ["version", "branch_nr"]
    with pytest.raises(
        MissingInputError, match="branch.branch_name, set_day_attribute.version"
    ):
        validation.require_columns(columns)


def test_line_uses_max_transport_mode_and_defaults_to_bus(spark):
    converted = make_conversion(
        spark,
        rec_lin_ber=[
            {"line_nr": 1},
            {"line_nr": 1, "line_name": "S1"},
            {"line_nr": 2},
            {"line_nr": 3},
        ],
        set_vehicle_type=[
            {"veh_type_nr": 1, "veh_type_text": "Schiff"},
            {"veh_type_nr": 2, "veh_type_text": "Zug"},
        ],
        rec_trip=[
            {"line_nr": line, "veh_type_nr": vehicle}
            for line, vehicle in [(1, 1), (1, 2), (2, 1), (2, None)]
        ],
    )
    assert collect_sorted(
        converted.line, "operator_id", "publiccode", "transportmode"
    ) == [
        ("X:1:1", "S1", "TRAIN"),
        ("X:1:2", "", "BUS"),
        ("X:1:3", "", "BUS"),
    ]


def test_stop_names_use_latest_version_and_area_coordinates_use_all_versions(spark):
    converted = make_conversion(
        spark,
        rec_stop=[
            {"version": 1, "stop_name": "Old", "place": "Town"},
            {"version": 3, "stop_name": "New", "place": "Town"},
            {"stop_nr": 2, "stop_name": "Without platforms", "place": "Town"},
        ],
        rec_stopping_points=[
            make_platform(1, -1, 1),
            make_platform(1, -2, 2, stopping_point_nr=2),
            make_platform(1, 9, None, version=2),
        ],
    )
    coordinate = Decimal("0.000002")
    assert collect_sorted(
        converted.stoparea, "operator_id", "name", "latitude", "longitude"
    ) == [("X:1", "Town, New", coordinate, -coordinate)]
    assert collect_sorted(converted.stoppoint, "operator_id", "name", "longitude") == [
        ("X:1:1", "Town, New", None),
        ("X:1:2", "Town, New", -coordinate),
    ]


def test_stop_with_null_place_leaves_dangling_headsign_reference(spark):
    places = {1: "A", 2: "A", 3: "B", 4: None}
    converted = make_conversion(
        spark,
        rec_stop=[
            {"stop_nr": stop, "stop_name": f"Stop {stop}", "place": place}
            for stop, place in places.items()
        ],
        rec_trip=[make_trip(1, 2), make_trip(3, 2), make_trip(1, 4), make_trip(1, 99)],
    )
    assert collect_sorted(converted.destinationdisplay, "operator_id", "name") == [
        ("X:2", "Stop 2"),
        ("X:P2", "A, Stop 2"),
    ]
    assert values(converted.journeypattern, "destinationdisplayref") == [
        "X:2",
        "X:P2",
        "X:P4",
    ]


def test_restriction_masks_exclude_days_and_invalid_masks_are_reported(spark):
    masks = {
        "some": "a0",
        "all": "FF",
        "broken": "F G",
        "none": None,
        "long": "0" * 255 + "1F",
    }
    converted = make_conversion(
        spark,
        set_day_attribute=[{}],
        day_type_2_day_attribute=[{}, {}, {"day_attribute_nr": 2}],
        calendar_of_the_company=[{"day": day} for day in JANUARY[:4]],
        service_restriction=[
            {"restriction": code, "restriction_days": mask, "date_from": JANUARY[0]}
            for code, mask in masks.items()
        ],
        rec_trip=[
            *(
                {"restriction": code}
                for code in ("some", "all", "broken", "SOME", None)
            ),
            {"day_attribute_nr": 2},
        ],
    )
    assert dict(
        collect_sorted(converted.availabilitycondition, "operator_id", "days")
    ) == {
        "X:1:1:some": [JANUARY[1], JANUARY[3]],
        **dict.fromkeys(["X:1:1", "X:1:1:broken", "X:1:1:SOME"], JANUARY[:4]),
    }
    restrictions_df = converted.staging["service_restriction"]
    assert dict(
        collect_sorted(
            calendars.decode_restriction_days(restrictions_df), "restriction", "marked"
        )
    )["long"] == [JANUARY[0] + timedelta(1023)]
    assert collect_sorted(
        calendars.find_invalid_masks(restrictions_df), "restriction", "problem"
    ) == [
        ("broken", "not_hexadecimal"),
        ("none", "no_mask"),
    ]


def test_sequence_gaps_and_missing_coordinates_add_no_distance(spark):
    converted = make_conversion(
        spark,
        lid_course=course({0: 1, 1: 2, 3: 3, 4: 9, 5: 2, 6: 3}) * 2,
        rec_stopping_points=[
            make_platform(stop, 7_000_000, 50_990_000 + stop * 10_000)
            for stop in (1, 2, 3)
        ],
    )
    assert values(converted.pointinroute, "round(distancefromstart)") == [
        0,
        1112,
        1112,
        1112,
        1112,
        2225,
    ]


def test_journey_patterns_on_loop_route(spark):
    converted = make_conversion(
        spark,
        lid_course=course({1: 1, 2: 2, 3: 3, 4: 1, 6: 3})
        + [{"line_consec_nr": 5, "stop_nr": 2, "stop_type_nr": 2}],
        rec_stopping_points=[
            make_platform(stop, stop * 8983, 0, stop_type_nr=stop_type)
            for stop in (1, 2, 3)
            for stop_type in (1, 2)
        ],
        rec_trip=[
            make_trip(1, 1),
            make_trip(2, 3, dep_stop_type_nr=2),
            make_trip(3, 2),
            make_trip(1, 99),
        ],
    )
    distance_km_expr = "round(distancefromstartroute / 1000)"
    assert collect_sorted(
        converted.served_points,
        "right(journeypatternref, 3)",
        "pointorder",
        "onwardpointref",
        distance_km_expr,
    ) == [
        ("1:1", 1, None, 0),
        ("1:1", 2, "X:1:1", 1),
        ("1:1", 3, "X:2:1", 2),
        ("1:1", 4, "X:3:1", 4),
        ("2:3", 5, "X:1:1", 1),
        ("2:3", 6, "X:2:1", 2),
    ]


def test_first_stop_dwell_time_does_not_delay_later_stops(spark):
    timings = [(1, 0, 30), (2, 120, 20), (4, None, None), (5, 180, 0)]
    converted = make_conversion(
        spark,
        lid_course=course({position: position for position in range(1, 6)}),
        lid_travel_time_type=[
            {
                "line_consec_nr": position,
                "tt_rel": travel_time,
                "stopping_time": dwell_time,
            }
            for position, travel_time, dwell_time in timings
        ]
        * 2,
        rec_trip=[make_trip(3, 5, departure_time=1000)],
    )
    assert collect_sorted(converted.timing_points, "pointorder", "totaldrivetime") == [
        (1, 0),
        (2, 120),
        (4, 140),
        (5, 320),
    ]
    stop_times_df = journeys.build_delivery_stop_times(
        converted.staging["rec_trip"], converted.course, converted.timing_points
    )
    assert collect_sorted(
        stop_times_df, "stop_sequence", "arrival_seconds", "rebased_arrival_seconds"
    ) == [
        (4, 1140, 1000),
        (5, 1320, 1180),
    ]


def test_duplicate_trip_ids_are_numbered_by_line_then_departure_time(spark):
    trips = [
        {"line_nr": 2},
        {"departure_time": 9},
        {"departure_time": 9},
        {"departure_time": 9, "train_nr": 44},
    ]
    journeys_df = make_conversion(spark, rec_trip=trips).journey
    assert collect_sorted(
        journeys_df, "operator_id", "privatecode", "name", "lowfloor", "ondemand"
    ) == [
        ("X:1:1:1", "X:1:1:1", "44", None, None),
        ("X:1:1:2", "X:1:1:1", "1", None, None),
        ("X:1:1:3", "X:1:1:1", "1", None, None),
        ("X:1:1:4", "X:1:2:1", "1", None, None),
    ]
