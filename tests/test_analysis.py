import random

import pytest

from taktline.operators.analysis import estimates, quality, service
from tests.builders import (
    make_calendar,
    march_date,
    pattern,
    make_timing_profile,
    collect_sorted,
    make_timetable,
)


def make_single_line_timetable(
    spark, departures: list[int | None], days: list[int], offsets: list[int]
):
    return make_timetable(
        spark,
        journey=[
            {"id": journey_id, "departuretime": time}
            for journey_id, time in enumerate(departures)
        ],
        availabilitycondition=[make_calendar(1, days)],
        journeypattern=[{"routeref": 1}],
        line_route=[{"lineref": 5}],
        pointinjourneypattern=pattern(1, [1] * len(offsets)),
        pointintimedemandgroup=make_timing_profile(1, offsets),
        stopplace=[{}],
    )


def test_departure_board_includes_trips_from_earlier_service_days(spark):
    timetable = make_single_line_timetable(
        spark,
        [86_390, 4 * 86_400 + 5, 2 * 86_400, None],
        days=[12, 15, 16],
        offsets=[0, 10],
    )
    board_df = service.departure_board(timetable, march_date(16))
    assert collect_sorted(
        board_df, "board_position", "journey_id", "service_date", "second_of_day"
    ) == [
        (1, 0, march_date(15), 0),
        (2, 1, march_date(12), 5),
        (3, 1, march_date(12), 15),
        (4, 0, march_date(16), 86_390),
    ]


def test_simultaneous_departures_are_counted_but_add_no_headway(spark):
    timetable = make_single_line_timetable(
        spark, [0, 0, 10, 20, 50, 150], days=[15], offsets=[0]
    )
    assert collect_sorted(service.stop_headways(timetable, march_date(15))) == [
        (5, 1, 6, 0, 150, 100, 20.0)
    ]


def test_back_to_back_journeys_do_not_overlap(spark):
    timetable = make_single_line_timetable(
        spark, [0, 100, 100, 200, 250, 400, 400], days=[15], offsets=[0, 100]
    )
    assert collect_sorted(service.peak_vehicles(timetable, march_date(15))) == [
        (5, 7, 2, 100)
    ]


def test_duplicate_journeys_match_brute_force(spark):
    rng = random.Random(3)
    service_days = {
        calendar_id: rng.sample(range(-40, 60), rng.choice([0, 1, 3, 30]))
        for calendar_id in range(25)
    }
    journeys = {
        journey_id: (rng.randrange(27), rng.choice([0, 0, 0, 1, journey_id]))
        for journey_id in range(150)
    }
    timetable = make_timetable(
        spark,
        availabilitycondition=[
            make_calendar(calendar_id, days)
            for calendar_id, days in service_days.items()
        ],
        journey=[
            {
                "id": journey_id,
                "availabilityconditionref": calendar_id,
                "departuretime": departure,
            }
            for journey_id, (calendar_id, departure) in journeys.items()
        ],
    )
    expected = []
    for journey_id, (calendar_id, departure) in journeys.items():
        duplicates = [
            (other_id, day)
            for other_id, (other_calendar_id, other_departure) in journeys.items()
            if other_id < journey_id and other_departure == departure
            for day in set(service_days.get(calendar_id, ()))
            & set(service_days.get(other_calendar_id, ()))
        ]
        if duplicates:
            shared_days = {day for _, day in duplicates}
            expected.append(
                (
                    journey_id,
                    min(duplicates)[0],
                    len(shared_days),
                    march_date(min(shared_days)),
                )
            )
    assert collect_sorted(quality.find_duplicate_journeys(timetable)) == expected


def test_reloads_and_repeat_visits_count_as_calls_but_not_distinct_trips(spark):
    keys = ["", "a", "A", *map(str, range(20_000))]
    journeys = [
        {"id": journey_id, "operator_id": key} for journey_id, key in enumerate(keys)
    ]
    reloaded_journeys = [
        {"id": -index, "operator_id": key, "journeypatternref": 2}
        for index, key in enumerate(keys[:3] * 2, 1)
    ]
    timetable = make_timetable(
        spark,
        journey=[
            *journeys,
            *reloaded_journeys,
            {
                "id": -99,
                "operator_id": "virtual",
                "journeypatternref": 2,
                "isvirtual": None,
            },
        ],
        pointinjourneypattern=pattern(1, [1, 2]) + pattern(2, [1, 3, 4]),
        pointintimedemandgroup=make_timing_profile(1, [0, 60]),
        stopplace=[
            {"id": 1, "stoparearef": 9},
            {"id": 2, "stoparearef": 9},
            {"id": 3},
            {"id": 4},
        ],
    )
    assert collect_sorted(estimates.estimate_station_trips(timetable)) == [
        (3, 6, 3),
        (9, 40_012, pytest.approx(20_003, rel=0.04)),
    ]
