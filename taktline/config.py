"""Job configuration. Jobs never read the system clock or hard-code company names."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal


@dataclass(frozen=True)
class DeliveryConfig:
    """Metadata that the timetable model requires but a delivery does not provide."""

    website: str = "http://www.example.com"
    language: str = "mul"
    timezone: str = "Etc/UTC"
    filename: str = ""


@dataclass(frozen=True)
class SupersedeConfig:
    """Settings that select the stored operating days a load supersedes.

    Without ``fromdate`` all days of the named datasource or business unit are selected and
    ``todate`` is ignored. Both bounds are inclusive.
    """

    scope: Literal["datasource", "unitcode"]
    name: str
    fromdate: date | None = None
    todate: date | None = None

    def __post_init__(self) -> None:
        if self.scope not in ("datasource", "unitcode"):
            raise ValueError(
                f"scope must be 'datasource' or 'unitcode', not {self.scope!r}"
            )


@dataclass(frozen=True)
class RunDateConfig:
    """Settings that depend on a job's logical run date."""

    as_of: date

    @property
    def first_day(self) -> date:
        """The earliest active service day. This is the day before ``as_of``, since trips may run past midnight."""
        return self.as_of - timedelta(days=1)


@dataclass(frozen=True)
class RetentionConfig(RunDateConfig):
    """Retention rules for warehouse cleanup.

    Attributes:
        exempt_journey_prefixes: Journeys whose privatecode has one of these prefixes never expire.
        exempt_stop_prefixes: Stops and areas with these key prefixes are retained even when unused.
        latest_only_stop_prefixes: Prefixes of stop points whose unused older revisions are removed.
    """

    exempt_journey_prefixes: tuple[str, ...] = ()
    exempt_stop_prefixes: tuple[str, ...] = ()
    latest_only_stop_prefixes: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeedConfig(RunDateConfig):
    """Settings for exporting a GTFS feed.

    Attributes:
        home_prefix: Key prefix of the publisher's own network. Its last available day is the feed's
            end date, and its stops are exported even when no trip serves them.
        excluded_datasources: Datasources whose service is excluded from the feed.
        block_journey_patterns: LIKE patterns on privatecode that allow a block id outside the
            home network.
        parentless_prefixes, parentless_names: Platforms exported without a parent station.
        stop_zone_sources: Datasources in which each platform is its own fare zone.
        area_zone_sources: Datasources in which a platform's fare zone is its station.
        dump_block_prefixes: Prefixes of the blocks identified in the full dump.
        shape_ratio: A route is exported as a shape if it has more than this many points per stop.
        rebase_offsets: Interpret a journey's departure time as the time at its own first stop
            rather than at the start of its route.
    """

    home_prefix: str
    publisher_name: str
    publisher_url: str
    feed_id: str = ""
    feed_language: str = "mul"
    feed_version: int = 1
    excluded_datasources: tuple[str, ...] = ()
    block_journey_patterns: tuple[str, ...] = ()
    parentless_prefixes: tuple[str, ...] = ()
    parentless_names: tuple[str, ...] = ()
    stop_zone_sources: tuple[str, ...] = ()
    area_zone_sources: tuple[str, ...] = ()
    dump_block_prefixes: tuple[str, ...] = ()
    shape_ratio: float = 1.5
    rebase_offsets: bool = False
