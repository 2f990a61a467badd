"""Convert a staged delivery to the timetable model, using natural keys."""

from taktline import schemas
from taktline.config import DeliveryConfig
from taktline.operators.convert.model import Conversion
from taktline.operators.convert.validation import require_columns
from taktline.sources.scratch import materialize, scratch_scope
from taktline.sources.store import Release, TableStore
from taktline.tables import Tables

NOTICE_TABLES = ("notice", "noticegroup", "noticeassignment")


def convert_delivery(
    staging: Tables,
    store: TableStore,
    prefix: str,
    config: DeliveryConfig = DeliveryConfig(),
) -> Release:
    """Convert and publish one delivery. The notice tables are empty because deliveries contain no notice text."""
    require_columns(
        {name: staging[name].columns for name in schemas.STAGING if name in staging}
    )
    with store.draft() as draft, scratch_scope():
        draft.put_all(
            Conversion.of_one(staging, prefix, config, share=materialize).tables()
        )
        for name in NOTICE_TABLES:
            draft.declare(name, schemas.REGISTRIES[name])
        return draft.publish()
