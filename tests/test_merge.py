from dataclasses import replace

import pytest
from taktline.operators import views
from taktline.operators.analysis.service import datasource_daily_journeys
from taktline.operators.merge.ids import get_max_ids
from taktline.plans.warehouse import get_id_high_water_marks
from tests.builders import (
    make_conversion,
    staging,
    make_warehouse,
    make_timetable,
    values,
)


def test_max_ids_include_dangling_foreign_keys(spark):
    timetable = make_timetable(
        spark,
        availabilitycondition=[{"id": 5}],
        journey=[{"availabilityconditionref": 70}],
    )
    assert get_max_ids(timetable, "availabilitycondition", "line") == {
        "availabilitycondition": 70,
        "line": 0,
    }


def test_id_high_water_marks_never_decrease(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, journey=[{"id": 9}])
    for journey_id, expected in ((3, 9), (12, 9), (1, 12)):
        draft = warehouse.draft()
        assert get_id_high_water_marks(draft, "journey") == {"journey": expected}
        draft.overwrite(
            "journey", make_timetable(spark, journey=[{"id": journey_id}])["journey"]
        )
        draft.publish()
