"""Streaming ingestion of trip records."""

from pyspark.sql import DataFrame

from taktline import schemas
from taktline.functions.keys import ROUTE
from taktline.operators.relational import aggregate, distinct, union_all
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import materialize
from taktline.sources.store import Draft, Partitioning
from taktline.streaming.state import replace_state, read_state

ACCEPTED = "rec_trip"
QUARANTINED = "quarantined_trips"
INTAKE_COUNTS = "intake_counts"

_COLUMNS = schemas.STAGING["rec_trip"].names
_LINE_KEY = ("version", "line_nr")
_TRIP_KEY = ("version", "trip_id")
_ROUTE_KEY = ROUTE[1:]
_COUNT_COLUMNS = ("received", "repeats", "accepted", "quarantined")


def take_in_trips(trips: DataFrame, draft: Draft, lid_course: DataFrame) -> None:
    """Deduplicate trips and append them to ``rec_trip``, or to ``quarantined_trips`` if their route is unknown.

    Rows are duplicates if they match on every column. ``intake_counts`` holds the cumulative counts per line.
    """
    trip_struct_expr = f"struct({', '.join(_COLUMNS)}) AS trip"
    incoming = aggregate(trips, [trip_struct_expr], "count(*) AS received")
    existing_dfs = []
    for table_name in (ACCEPTED, QUARANTINED):
        draft.declare(
            table_name,
            schemas.STAGING["rec_trip"],
            Partitioning.by_hash(trips.sparkSession, *_TRIP_KEY),
        )
        existing_dfs.append(
            draft.rows_with(table_name, distinct(trips, *_TRIP_KEY)).selectExpr(
                trip_struct_expr, "true AS seen"
            )
        )
    with_seen_flag = incoming.join(union_all(existing_dfs), "trip", "left")
    routes = distinct(lid_course, *_ROUTE_KEY, "true AS routed")
    classified = materialize(
        lookup_join(
            with_seen_flag.selectExpr("trip.*", "received", "seen"),
            routes,
            _ROUTE_KEY,
            "left",
        ).selectExpr(
            *_COLUMNS,
            "received",
            "received - if(seen, 0, 1) AS repeats",
            "if(seen IS NOT TRUE AND routed, 1L, 0L) AS accepted",
            "if(seen IS NOT TRUE AND routed IS NULL, 1L, 0L) AS quarantined",
        )
    )
    draft.append_all(
        {
            ACCEPTED: classified.filter("accepted = 1").drop(*_COUNT_COLUMNS),
            QUARANTINED: classified.filter("quarantined = 1").drop(*_COUNT_COLUMNS),
        }
    )
    line_keys = distinct(trips, *_LINE_KEY)
    counts = union_all([classified, *read_state(draft, INTAKE_COUNTS, line_keys)])
    sum_exprs = (f"sum({column}) AS {column}" for column in _COUNT_COLUMNS)
    replace_state(
        draft, INTAKE_COUNTS, line_keys, aggregate(counts, _LINE_KEY, *sum_exprs)
    )
