"""Tests for warehouse constraints, views and cleanup."""

from taktline.operators import views
from taktline.queries.example import RETENTION_CONFIG
from tests.builders import pattern, collect_sorted, make_timetable, values


def test_links_skip_unscheduled_and_missing_stops(spark):
    timetable = make_timetable(
        spark,
        stopplace=[
            {"id": 1},
            {"id": 2, "isscheduled": None},
            {"id": 3},
            {"id": 4, "isarea": True},
        ],
        pointinjourneypattern=pattern(1, [1, 2, 99, 3, 3, 4, 1, 3])
        + pattern(2, [1, 3]),
    )
    assert collect_sorted(views.scheduled_links(timetable)) == [
        (1, 3, 2),
        (3, 1, 1),
        (3, 3, 1),
    ]
