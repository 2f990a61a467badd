"""The warehouse: a table store with versioned releases."""

from pyspark.sql import SparkSession

from taktline import schemas
from taktline.operators import views
from taktline.operators.merge import network
from taktline.operators.merge.ids import get_max_ids
from taktline.sources.parquet import table_path
from taktline.sources.store import Draft, Partitioning, TableStore
from taktline.tables import LazyTables, Tables, map_concurrently

# A load removes service days only for its own datasources, so other calendar partitions are not rewritten.
PARTITIONINGS = {"availabilitycondition": Partitioning.by_value("datasource")}
# Registries that can be derived from a timetable table: name -> (source table, derivation function).
DERIVED_REGISTRIES = {
    "operator": ("line_route", views.operators_of_routes),
    "line": ("line_route", views.lines_of_routes),
    "timedemandgroup": ("pointintimedemandgroup", network.profile_hashes),
    "patterncontent": ("pointinjourneypattern", network.pattern_hashes),
}


class Warehouse(TableStore):
    """A warehouse that starts empty, or from a ``seed`` folder with the seven timetable tables.

    The seed is read in place and never modified.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        super().__init__(spark, root)
        self._seed = seed

    def draft(self) -> Draft:
        draft = super().draft()
        if self._seed and draft.number == 1:
            for name, schema in schemas.TIMETABLE.items():
                draft.adopt(name, schema, table_path(self._seed, name))
        for name, schema in schemas.WAREHOUSE.items():
            draft.declare(name, schema, PARTITIONINGS.get(name))
        return draft


def backfill_registries(draft: Draft, *names: str) -> None:
    """Backfill the given registries if the warehouse was seeded without them. Later jobs keep them up to date."""

    def backfill(name: str) -> None:
        source_table, derive = DERIVED_REGISTRIES[name]
        if draft.folders(source_table) and not draft.folders(name):
            draft.append(name, derive(draft[source_table]))

    map_concurrently(draft.store.spark, names, backfill)


def read_stored_tables(draft: Draft) -> Tables:
    """Return a snapshot of the warehouse that excludes later writes. Each table is opened once, on first access."""
    snapshot = draft.frozen()
    return LazyTables(snapshot, snapshot.__getitem__)


def get_id_high_water_marks(
    draft: Draft, *entities: str, finished: bool = False
) -> dict[str, int]:
    """Return the highest id ever assigned for each entity, above which new ids can be safely allocated.

    The result is checkpointed in the release metadata, so the next job scans only the folders written since.
    If the draft is ``finished`` writing, that scan also skips the draft's own folders.
    """
    checkpoints = {
        entity: draft.marks.get(f"ids of {entity}", {"release": 0, "highest": 0})
        for entity in entities
    }
    recent_max_ids = get_max_ids(
        draft.written_since(min(state["release"] for state in checkpoints.values())),
        *entities,
    )
    max_ids = {
        entity: max(recent_max_ids[entity], state["highest"])
        for entity, state in checkpoints.items()
    }
    scan_from = draft.number + finished
    draft.marks.update(
        {
            f"ids of {entity}": {"release": scan_from, "highest": max_ids[entity]}
            for entity in entities
        }
    )
    return max_ids
