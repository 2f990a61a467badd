"""Incremental updates of stop times and load counts as journeys are loaded into the warehouse."""

from pyspark.sql import DataFrame

from taktline.functions.dates import utc_date
from taktline.operators import views
from taktline.operators.relational import aggregate, distinct, first_per_key, union_all
from taktline.operators.skew import salted_join, lookup_join
from taktline.sources.scratch import materialize
from taktline.sources.store import Draft
from taktline.streaming.state import replace_state, read_state
from taktline.tables import Tables

CURRENT_JOURNEYS = "current_journeys"
STOP_TIMES = "stop_times"
LOAD_COUNTS = "load_counts"


def refresh_stop_times(journeys: DataFrame, draft: Draft, warehouse: Tables) -> None:
    """Replace the ``stop_times`` of each natural key that receives a newer journey.

    ``current_journeys`` tracks the latest journey even if it has no stop times, so that a late-arriving
    older journey cannot overwrite it.
    """
    latest_journeys = first_per_key(journeys, ["operator_id"], "id DESC").selectExpr(
        "operator_id", "id", *views.RUN_KEY_COLUMNS, "departuretime", "isvirtual"
    )
    if CURRENT_JOURNEYS in draft:
        stored_journeys = draft.rows_with(
            CURRENT_JOURNEYS, distinct(journeys, "operator_id")
        )
        joined_df = latest_journeys.join(
            stored_journeys.selectExpr("operator_id", "id AS known_id"),
            "operator_id",
            "left",
        )
        latest_journeys = materialize(
            joined_df.filter("known_id IS NULL OR id > known_id").drop("known_id")
        )
    affected_keys = latest_journeys.selectExpr("operator_id")
    scheduled_journeys = replace_state(
        draft, CURRENT_JOURNEYS, affected_keys, latest_journeys
    ).filter("NOT isvirtual AND departuretime IS NOT NULL")
    calls = views.build_calls(warehouse, views.get_distinct_runs(scheduled_journeys))
    call_offsets = calls.select(
        *views.RUN_KEY_COLUMNS,
        "journeys",
        "pointorder",
        "pointref",
        "arrives",
        "departs",
    )
    stop_times = salted_join(
        scheduled_journeys,
        call_offsets,
        views.RUN_KEY_COLUMNS,
        spread_by="id",
        row_count="journeys",
    ).selectExpr(
        "operator_id",
        "pointorder AS stop_sequence",
        "id AS journey_id",
        "pointref AS stop_id",
        "departuretime + arrives AS arrival_seconds",
        "departuretime + departs AS departure_seconds",
    )
    replace_state(draft, STOP_TIMES, affected_keys, stop_times)


def count_loads(journeys: DataFrame, draft: Draft, conditions: DataFrame) -> None:
    """Add the batch's journey counts to ``load_counts``, per datasource and UTC load date."""
    condition_counts = aggregate(
        journeys,
        [f"{utc_date('loaded_at')} AS load_date", *views.CONDITION_KEY_COLUMNS],
        "count(*) AS journeys",
        "count_if(NOT isvirtual) AS service_journeys",
        "count_if(departuretime IS NULL) AS untimed",
        "max(loaded_at) AS last_loaded_at",
    )
    datasources = conditions.selectExpr("id AS availabilityconditionref", "datasource")
    enriched_counts = lookup_join(
        condition_counts, datasources, views.CONDITION_KEY_COLUMNS, "left"
    ).fillna("(unknown)", ["datasource"])
    group_key = ["load_date", "datasource"]
    agg_exprs = [
        *(
            f"sum({column}) AS {column}"
            for column in ("journeys", "service_journeys", "untimed")
        ),
        "max(last_loaded_at) AS last_loaded_at",
    ]
    batch_counts = materialize(aggregate(enriched_counts, group_key, *agg_exprs))
    affected_keys = distinct(batch_counts, *group_key)
    totals = aggregate(
        union_all([batch_counts, *read_state(draft, LOAD_COUNTS, affected_keys)]),
        group_key,
        *agg_exprs,
    )
    replace_state(draft, LOAD_COUNTS, affected_keys, totals)
