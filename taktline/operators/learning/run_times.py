"""Predict run times between stops from distance, vehicle mode and timing group."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from taktline.functions.keys import LINE
from taktline.functions.literals import is_in
from taktline.functions.modes import DEFAULT_MODE, ROUTE_TYPES
from taktline.operators.convert.lines import VEHICLE_TYPE, build_vehicle_types
from taktline.operators.convert.routes import (
    POSITION,
    add_hop_distances,
    deduplicate_route_stops,
)
from taktline.operators.relational import aggregate, literal_table
from taktline.operators.skew import lookup_join
from taktline.tables import Tables

EXAMPLE_KEY_COLUMNS = (*POSITION, "timing_group_nr")

# Baseline that the model corrects: travel time at 30 km/h, plus one second to keep it positive.
BASELINE_RUN_TIME_EXPR = "(1 + hop_metres * 0.12)"
# Hop distances in metres at which the modelled speed may change. Mode has no effect beyond the last threshold.
DISTANCE_THRESHOLDS_METRES = (5, 50, 250, 500, 1000, 2000, 4000)

_MODE_PREDICATES = (
    "true",
    *(f"mode = '{mode}'" for mode in ROUTE_TYPES),
    f"NOT {is_in('mode', ROUTE_TYPES)}",
)
_STEP_FEATURE_EXPRS = [
    f"double({predicate} AND hop_metres < {threshold})"
    for predicate in _MODE_PREDICATES
    for threshold in DISTANCE_THRESHOLDS_METRES
]


def build_run_time_examples(staging: Tables) -> DataFrame:
    """Return one row per timing entry with a known hop distance, including its line's most frequent trip ``mode``."""
    hops = add_hop_distances(
        deduplicate_route_stops(staging["lid_course"]), staging["rec_stopping_points"]
    ).filter("hop_metres IS NOT NULL")
    timings = aggregate(
        staging["lid_travel_time_type"], EXAMPLE_KEY_COLUMNS, "max(tt_rel) AS tt_rel"
    )
    vehicle_types = build_vehicle_types(staging["set_vehicle_type"]).filter(
        "veh_type_text IS NOT NULL"
    )
    trips_by_vehicle_type = lookup_join(
        aggregate(staging["rec_trip"], [*LINE, "veh_type_nr"], "count(*) AS trips"),
        vehicle_types,
        VEHICLE_TYPE,
    )
    trips_by_mode = aggregate(
        trips_by_vehicle_type, [*LINE, "mode"], "sum(trips) AS trips"
    )
    line_modes = aggregate(
        trips_by_mode, LINE, "max_by(mode, struct(trips, mode)) AS mode"
    )
    return lookup_join(
        timings.join(hops, list(POSITION)), line_modes, LINE, "left"
    ).selectExpr(
        *EXAMPLE_KEY_COLUMNS,
        "tt_rel",
        "hop_metres",
        f"coalesce(mode, '{DEFAULT_MODE}') AS mode",
    )


def fit_run_times(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression to the log ratio of actual to baseline run time.

    The model is a step function of distance, with smaller per-mode adjustments and an offset per timing group.
    Ridge regularization shrinks modes and distances with few examples towards the shared steps. Solving the
    normal equations takes a single pass over the data. Without labelled examples, the model predicts the baseline.
    """
    label_expr = f"ln((greatest(tt_rel, 0) + 1D) / {BASELINE_RUN_TIME_EXPR}) AS label"
    labelled = examples.filter("tt_rel IS NOT NULL").selectExpr("*", label_expr)
    labelled_count = labelled.count()
    if not labelled_count:
        columns = ["hop_metres", "mode", "timing_group_nr", "label"]
        labelled = literal_table(
            examples.sparkSession, columns, [(0, DEFAULT_MODE, 0, 0)]
        )
    stages = [
        StringIndexer(
            inputCol="timing_group_nr", outputCol="group", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="group", outputCol="groups"),
        VectorSizeHint(inputCol="steps", size=len(_STEP_FEATURE_EXPRS)),
        VectorAssembler(inputCols=["steps", "groups"], outputCol="features"),
        LinearRegression(regParam=1 / max(labelled_count, 1), standardization=False),
    ]
    return Pipeline(stages=stages).fit(_with_step_features(labelled))


def predict_run_times(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to within a factor of 20 of the baseline run time."""
    factor_expr = f"exp(least(greatest(prediction, {-math.log(20)}D), {math.log(20)}D))"
    return model.transform(_with_step_features(examples)).selectExpr(
        *examples.columns,
        f"greatest({BASELINE_RUN_TIME_EXPR} * {factor_expr} - 1, 0D) AS predicted_seconds",
    )


def evaluate_run_times(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row comparing the model's mean absolute error with that of predicting the training median."""
    with_baseline = predictions.withColumn(
        "guess", training.selectExpr("median(tt_rel)").scalar()
    )
    return with_baseline.selectExpr(
        "count(tt_rel) AS examples",
        "avg(abs(tt_rel - predicted_seconds)) AS model_error",
        "avg(abs(tt_rel - guess)) AS baseline_error",
    )


def _with_step_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "steps", array_to_vector(expr(f"array({', '.join(_STEP_FEATURE_EXPRS)})"))
    )
