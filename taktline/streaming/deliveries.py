"""Deliveries whose files arrive one by one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from taktline import schemas
from taktline.config import DeliveryConfig
from taktline.functions.literals import is_in, literal
from taktline.operators import views
from taktline.operators.relational import aggregate, distinct, union_all
from taktline.operators.skew import MAX_BROADCAST_DETAILS, lookup_join
from taktline.plans import stage
from taktline.plans.load import LoadOptions, load_deliveries
from taktline.sources import din
from taktline.sources.scratch import materialize
from taktline.sources.store import Draft, Partitioning
from taktline.streaming.state import replace_state, read_state, aggregate_utc_timestamp
from taktline.tables import LazyTables, Tables

RECEIVED_FILES = "received_files"
DELIVERY_STATUS = "delivery_status"
DELIVERY_KEY = ("delivery_id",)


def track_deliveries(files: DataFrame, draft: Draft) -> None:
    """Update ``received_files``, one row per delivery and file name, and ``delivery_status``."""
    copies = materialize(
        files.selectExpr(
            *din.FILE_KEY,
            "1L AS copies",
            "received_at AS first_received_at",
            "struct(received_at, file_id, CAST(length(file_bytes) AS BIGINT) AS size) AS latest",
        )
    )
    touched = distinct(copies, *DELIVERY_KEY)
    received = aggregate(
        union_all([copies, *read_state(draft, RECEIVED_FILES, touched)]),
        din.FILE_KEY,
        "sum(copies) AS copies",
        "min(first_received_at) AS first_received_at",
        "max(latest) AS latest",
    )
    required = is_in("file_name", stage.KNOWN_FILES)
    missing = f"{len(stage.KNOWN_FILES)} - count_if({required})"
    status = aggregate(
        replace_state(draft, RECEIVED_FILES, touched, received),
        DELIVERY_KEY,
        "count(*) AS files",
        "sum(copies - 1) AS resent",
        "sum(latest.size) AS total_bytes",
        f"{missing} AS missing",
        f"if({missing} = 0, max(first_received_at) FILTER (WHERE {required}), NULL) AS completed_at",
    )
    replace_state(draft, DELIVERY_STATUS, touched, status)


def import_complete_deliveries(
    files: DataFrame,
    draft: Draft,
    prefix: str = "D",
    config: DeliveryConfig = DeliveryConfig(),
) -> None:
    """Stage arriving files in a warehouse draft, and load each complete delivery that they change.

    A delivery is the datasource ``prefix`` plus its id, so loading it again supersedes only its own days.
    All deliveries due in a batch are converted and loaded together. A stale copy of a file is ignored.
    """
    track_deliveries(files, draft)
    touched = materialize(distinct(files, *DELIVERY_KEY))
    current = files.join(
        draft.rows_with(RECEIVED_FILES, touched).selectExpr("latest.file_id"),
        "file_id",
        "left_semi",
    )
    replaced = materialize(current.selectExpr(*din.FILE_KEY, "received_at"))
    parsed = stage.parse_blocks(din.split_files_into_blocks(current), profile=False)
    stage.write_staged(
        draft,
        parsed,
        replaced.drop("received_at"),
        Partitioning.by_hash(files.sparkSession, *DELIVERY_KEY),
    )

    changed = aggregate(
        replaced.filter(is_in("file_name", stage.KNOWN_FILES)),
        DELIVERY_KEY,
        "max(received_at) AS received_at",
    )
    complete = draft.rows_with(DELIVERY_STATUS, touched).filter("missing = 0")
    due = materialize(changed.join(complete, list(DELIVERY_KEY), "left_semi"))
    loaded_at = aggregate_utc_timestamp(due, "max(received_at)")
    if loaded_at is None:
        return
    # Every read of a staged table is joined to these ids, and would otherwise be shuffled just to learn their size.
    if due.count() <= MAX_BROADCAST_DETAILS:
        due = broadcast(due)
    named = due.selectExpr(*DELIVERY_KEY, f"{_datasource_expr(prefix)} AS datasource")
    keys = due.select(*DELIVERY_KEY)
    staging = LazyTables(
        schemas.STAGING,
        lambda name: lookup_join(draft.rows_with(name, keys), named, DELIVERY_KEY),
    )
    load_deliveries(
        draft,
        staging,
        named.drop(*DELIVERY_KEY),
        LoadOptions(loaded_at, delivery=config),
    )


def get_import_progress(warehouse: Tables, prefix: str = "D") -> DataFrame:
    """Per delivery: whether it is complete, and how many of its journeys are available."""
    counted = aggregate(
        views.service_journeys(warehouse),
        ["availabilityconditionref AS id"],
        "count(*) AS journeys",
    )
    available = aggregate(
        counted.join(views.active_conditions(warehouse), "id"),
        ["datasource"],
        "sum(journeys) AS journeys",
    )
    deliveries = warehouse[DELIVERY_STATUS].selectExpr(
        "*", f"{_datasource_expr(prefix)} AS datasource"
    )
    return deliveries.join(available, "datasource", "left").selectExpr(
        "delivery_id", "missing = 0 AS complete", "coalesce(journeys, 0) AS journeys"
    )


def _datasource_expr(prefix: str) -> str:
    return f"concat({literal(prefix)}, delivery_id)"
