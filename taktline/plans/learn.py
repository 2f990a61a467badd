"""Training jobs. Each saves its model and publishes ``predictions`` and ``evaluation`` tables."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from taktline.operators.learning import route_modes, run_times
from taktline.sources.scratch import materialize, scratch_scope
from taktline.sources.store import Draft, Release, TableStore
from taktline.tables import Tables

# Hold out every fifth line. Splitting by line prevents data leakage between a line's directions and variants.
HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def learn_run_times(staging: Tables, store: TableStore) -> Release:
    """Train on a delivery, and predict its missing run times and those of the held-out lines."""
    with store.draft() as draft, scratch_scope():
        examples = materialize(
            run_times.build_run_time_examples(staging).selectExpr(
                "*", f"line_nr % {HOLDOUT_MODULUS} = 0 AS held_out"
            )
        )
        training = examples.filter("NOT held_out")
        model = run_times.fit_run_times(training)
        predictions = draft.put(
            "predictions",
            run_times.predict_run_times(
                model, examples.filter("held_out OR tt_rel IS NULL")
            ),
        )
        return _publish_model(
            draft,
            model,
            run_times.evaluate_run_times(training, predictions.filter("held_out")),
        )


def score_run_times(staging: Tables, store: TableStore) -> DataFrame:
    """Predict the run times of a later delivery with the published model."""
    model = PipelineModel.load(_get_model_path(store))
    return run_times.predict_run_times(
        model, run_times.build_run_time_examples(staging)
    )


def learn_route_modes(warehouse: Tables, store: TableStore) -> Release:
    """Train on the warehouse, and predict modes for routes with a free-text mode and for the held-out lines."""
    holdout_expr = f"{route_modes.IS_LABELLED} AND coalesce(lineref % {HOLDOUT_MODULUS} = 0, false) AS held_out"
    with store.draft() as draft, scratch_scope():
        routes = materialize(
            route_modes.build_route_features(warehouse).selectExpr("*", holdout_expr)
        )
        training = routes.filter("NOT held_out")
        model = route_modes.fit_route_modes(training)
        routes_to_score = routes.filter(f"held_out OR NOT {route_modes.IS_LABELLED}")
        predictions = draft.put(
            "predictions", route_modes.predict_route_modes(model, routes_to_score)
        )
        return _publish_model(
            draft,
            model,
            route_modes.evaluate_route_modes(training, predictions.filter("held_out")),
        )


def score_route_modes(warehouse: Tables, store: TableStore) -> DataFrame:
    """Predict modes for the routes of a later load with the published model."""
    return route_modes.predict_route_modes(
        PipelineModel.load(_get_model_path(store)),
        route_modes.build_route_features(warehouse),
    )


def _publish_model(draft: Draft, model: MLWritable, evaluation: DataFrame) -> Release:
    model_folder = f"models/{uuid.uuid4().hex}"
    model.save(f"{draft.store.root}/{model_folder}")
    log.info(
        "on the held-out lines: %s",
        draft.put("evaluation", evaluation).first().asDict(),
    )
    return draft.publish(model=model_folder)


def _get_model_path(store: TableStore) -> str:
    return f"{store.root}/{store.published().marks['model']}"
