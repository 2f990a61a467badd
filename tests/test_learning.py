import pytest

from taktline.operators.learning import run_times
from taktline.plans import learn
from taktline.queries import example, learning, learning_sql
from taktline.sources.parquet import read_timetable
from taktline.sources.store import TableStore
from tests.builders import (
    make_conversion,
    make_dataframe,
    collect_sorted,
    make_timetable,
    values,
)
from tests.comparison import assert_same_rows, run_sql


def test_run_time_model_beats_median_baseline_on_held_out_lines(
    spark, medium, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    staging = example.create_conversion(spark, medium).staging
    release = learn.learn_run_times(staging, store)
    evaluation = release["evaluation"].first()
    assert evaluation.examples > 200
    assert evaluation.model_error < 0.4 * evaluation.baseline_error

    rescored_df = learn.score_run_times(staging, store).filter(
        "line_nr % 5 = 0 OR tt_rel IS NULL"
    )
    assert values(rescored_df, "predicted_seconds") == pytest.approx(
        values(release["predictions"], "predicted_seconds")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (learning.learn_run_times, learning_sql.PREDICTED_TIMINGS),
        (learning.learn_route_modes, learning_sql.PREDICTED_ROUTES),
    ],
    ids=["run times", "route modes"],
)
def test_every_missing_or_held_out_value_gets_a_prediction(
    spark, small, query, statement
):
    result = query(spark, small).toArrow()
    *input_columns, prediction_column = result.column_names
    assert result[prediction_column].null_count == 0
    assert_same_rows(result.select(input_columns), run_sql(small, statement))


def test_run_time_model_trains_on_all_examples_and_distinguishes_timing_groups(spark):
    expected_seconds = {(30.0, 1): 40, (30.0, 9): 80, (800.0, 1): 100, (800.0, 9): 200}
    hop_metres, timing_groups = map(list, zip(*expected_seconds))
    train_df = make_dataframe(
        spark,
        hop_metres=hop_metres * 99,
        timing_group_nr=timing_groups * 99,
        tt_rel=[*expected_seconds.values()] * 99,
    )
    train_df = train_df.selectExpr("*", "'BUS' AS mode")
    model = run_times.fit_run_times(train_df)
    assert model.stages[-1].summary.numInstances == 396
    predictions_df = run_times.predict_run_times(model, train_df.distinct())
    assert {
        row[:2]: row.predicted_seconds for row in predictions_df.collect()
    } == pytest.approx(expected_seconds, rel=0.03)


def test_held_out_run_times_are_excluded_from_training(spark, tmp_path):
    held_out_line = {"line_nr": 5}
    staging = make_conversion(
        spark,
        lid_course=[
            {**held_out_line, "line_consec_nr": stop, "stop_nr": stop}
            for stop in (1, 2)
        ],
        lid_travel_time_type=[
            {**held_out_line, "line_consec_nr": stop, "tt_rel": 9999} for stop in (1, 2)
        ],
        rec_stopping_points=[
            {
                "stop_nr": stop,
                "stopping_point_pos_x": 8983 * stop,
                "stopping_point_pos_y": 0,
            }
            for stop in (1, 2)
        ],
    ).staging
    predictions_df = learn.learn_run_times(staging, TableStore(spark, str(tmp_path)))[
        "predictions"
    ]
    seconds_per_km_at_30_kmh = 120
    assert values(predictions_df, "predicted_seconds") == [
        pytest.approx(seconds_per_km_at_30_kmh, abs=0.1)
    ]


def test_route_mode_model_beats_majority_class_baseline_on_held_out_lines(
    spark, medium, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    warehouse = read_timetable(spark, medium)
    release = learn.learn_route_modes(warehouse, store)
    evaluation = release["evaluation"].first()
    assert evaluation.routes > 50
    assert 1 - evaluation.model_accuracy < 0.4 * (1 - evaluation.baseline_accuracy)

    rescored_rows = collect_sorted(
        learn.score_route_modes(warehouse, store), "route_id", "predicted_mode"
    )
    assert set(
        collect_sorted(release["predictions"], "route_id", "predicted_mode")
    ) < set(rescored_rows)


def test_predicted_mode_defaults_to_bus_without_labelled_routes(spark, tmp_path):
    timetable = make_timetable(
        spark,
        journey=[{}],
        journeypattern=[{"routeref": 1}],
        line_route=[{"transportmode": "Gondel"}, {"id": 2}],
    )
    predictions_df = learn.learn_route_modes(
        timetable, TableStore(spark, str(tmp_path))
    )["predictions"]
    assert collect_sorted(predictions_df, "route_id", "held_out", "predicted_mode") == [
        (1, False, "BUS")
    ]
