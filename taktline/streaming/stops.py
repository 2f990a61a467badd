"""Incrementally maintain the revision history (SCD Type 2) of stops and stop areas."""

from pyspark.sql import DataFrame

from taktline.operators.relational import distinct, union_all
from taktline.operators.skew import running_total
from taktline.sources.scratch import materialize
from taktline.sources.store import Draft
from taktline.streaming.state import replace_state, read_state

STOP_HISTORY = "stop_history"

_HISTORY_KEY = ("isarea", "operator_id")
_TRACKED_COLUMNS = ("name", "latitude", "longitude")


def extend_stop_history(places: DataFrame, draft: Draft) -> None:
    """Rebuild ``stop_history`` for every key in the batch, so late-arriving revisions also correct adjacent ones.

    Adjacent revisions are self-joined on revision number, which spreads even a heavily skewed key across all tasks.
    """
    columns = ("id", *_HISTORY_KEY, *_TRACKED_COLUMNS, "valid_from")
    incoming = places.filter("operator_id IS NOT NULL").withColumnRenamed(
        "loaded_at", "valid_from"
    )
    affected_keys = distinct(incoming, *_HISTORY_KEY)
    revisions = union_all(
        df.selectExpr(*columns)
        for df in [incoming, *read_state(draft, STOP_HISTORY, affected_keys)]
    )
    numbered = materialize(
        running_total(revisions, _HISTORY_KEY, ["valid_from", "id"], "1", "revision")
    )

    join_keys = [*_HISTORY_KEY, "revision"]
    previous_revisions = numbered.selectExpr(
        *_HISTORY_KEY,
        "revision + 1 AS revision",
        f"struct({', '.join(_TRACKED_COLUMNS)}) AS previous",
    )
    next_revisions = numbered.selectExpr(
        *_HISTORY_KEY, "revision - 1 AS revision", "valid_from AS valid_to"
    )
    history = (
        numbered.join(previous_revisions, join_keys, "left")
        .join(next_revisions, join_keys, "left")
        .selectExpr(
            *columns,
            "CAST(revision AS INT) AS revision",
            "valid_to",
            "revision > 1 AND NOT name <=> previous.name AS renamed",
            "revision > 1 AND NOT (latitude <=> previous.latitude AND longitude <=> previous.longitude) AS moved",
        )
    )
    replace_state(draft, STOP_HISTORY, affected_keys, history)
