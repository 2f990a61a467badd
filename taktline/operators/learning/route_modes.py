"""Classify a route's transport mode from its stop spacing and speed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from taktline.functions.literals import is_in, recode
from taktline.functions.modes import DEFAULT_MODE, ROUTE_TYPES
from taktline.operators import views
from taktline.operators.relational import aggregate, literal_table, over_clause
from taktline.operators.skew import lookup_join
from taktline.operators.views import (
    PATTERN_KEY_COLUMNS,
    PROFILE_KEY_COLUMNS,
    RUN_KEY_COLUMNS,
)
from taktline.tables import Tables

IS_LABELLED = f"coalesce({is_in('transportmode', ROUTE_TYPES)}, false)"

# Per-run aggregations. A route's features are their averages across its runs, plus its journey count.
RUN_AGGREGATIONS = {
    "stops": "count(*)",
    "least_spacing": "min(metres)",
    "typical_spacing": "median(metres)",
    "greatest_spacing": "max(metres)",
    "least_speed": "min(metres / seconds)",
    "typical_speed": "median(metres / seconds)",
    "overall_speed": "sum(metres) / sum(seconds)",
    "typical_run_time": "median(seconds)",
    "mean_dwell": "avg(departs - arrives)",
}
FEATURE_COLUMNS = (*RUN_AGGREGATIONS, "journeys")
MISSING_VALUE = -1


def build_route_features(warehouse: Tables) -> DataFrame:
    """Return the mode, line and numeric features of each route that has at least one journey."""
    runs = views.get_distinct_runs(warehouse["journey"])
    runs_with_routes = lookup_join(
        runs,
        views.pattern_routes(warehouse, "lineref", "transportmode"),
        PATTERN_KEY_COLUMNS,
    )
    points = lookup_join(runs, warehouse["pointinjourneypattern"], PATTERN_KEY_COLUMNS)
    run_window = over_clause(RUN_KEY_COLUMNS, "pointorder")
    hop_distance_expr = f"CAST(distancefromstartroute AS BIGINT) - lag(distancefromstartroute) {run_window}"
    hops = lookup_join(
        points,
        views.timing_offsets(warehouse),
        [*PROFILE_KEY_COLUMNS, "pointorder"],
        "left",
    ).selectExpr(
        "*",
        f"nullif(greatest({hop_distance_expr}, 0), 0) AS metres",
        f"nullif(greatest(arrives - lag(departs) {run_window}, 0), 0) AS seconds",
    )
    run_features = aggregate(
        hops,
        RUN_KEY_COLUMNS,
        *(f"{agg_expr} AS {name}" for name, agg_expr in RUN_AGGREGATIONS.items()),
    )
    return aggregate(
        runs_with_routes.join(run_features, list(RUN_KEY_COLUMNS), "left"),
        ["routeref AS route_id", "lineref", "transportmode"],
        *(
            f"coalesce(avg({name}), {MISSING_VALUE}) AS {name}"
            for name in RUN_AGGREGATIONS
        ),
        "sum(journeys) AS journeys",
    )


def fit_route_modes(routes: DataFrame) -> PipelineModel:
    """Fit a random forest on routes labelled with one of the five modes. Without labels, it always predicts bus."""
    labelled = routes.filter(IS_LABELLED)
    if labelled.isEmpty():
        labelled = literal_table(
            routes.sparkSession,
            ["transportmode", *FEATURE_COLUMNS],
            [(DEFAULT_MODE, *[MISSING_VALUE] * len(FEATURE_COLUMNS))],
        )
    classifier = RandomForestClassifier(numTrees=30, maxDepth=7, seed=1)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
            classifier,
        ]
    )
    return pipeline.fit(
        labelled.selectExpr(
            "*", f"CAST({recode('transportmode', ROUTE_TYPES)} AS DOUBLE) AS label"
        )
    )


def predict_route_modes(model: PipelineModel, routes: DataFrame) -> DataFrame:
    """Add a ``predicted_mode`` column to the routes."""
    mode_expr = recode(
        "prediction", {route_type: mode for mode, route_type in ROUTE_TYPES.items()}
    )
    return model.transform(routes).selectExpr(
        *routes.columns, f"{mode_expr} AS predicted_mode"
    )


def evaluate_route_modes(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row comparing model accuracy with a baseline that predicts the training set's majority class."""
    majority_class = (
        training.filter(IS_LABELLED).selectExpr("mode(transportmode, true)").scalar()
    )
    return predictions.withColumn("guess", majority_class).selectExpr(
        "count(*) AS routes",
        "avg(CAST(predicted_mode = transportmode AS INT)) AS model_accuracy",
        "avg(CAST(guess = transportmode AS INT)) AS baseline_accuracy",
    )
