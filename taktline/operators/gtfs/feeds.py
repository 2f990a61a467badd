"""The active and full GTFS feeds, each consisting of nine tables."""

from functools import partial

from pyspark.sql import DataFrame

from taktline.config import FeedConfig
from taktline.functions.literals import literal, starts_with
from taktline.operators import views
from taktline.operators.gtfs import blocks, lines, services, stops, trips
from taktline.operators.merge import transfers
from taktline.operators.relational import distinct, union_all
from taktline.operators.skew import lookup_join, lookup_by_distinct_keys
from taktline.tables import LazyTables, Share, Tables, once, unshared

FEED_FILES = (
    "feed_info",
    "agency",
    "routes",
    "trips",
    "stop_times",
    "stops",
    "calendar_dates",
    "shapes",
    "transfers",
)


class Feed:
    """Base class for feeds with lazily built tables. ``share`` is applied to results reused by multiple tables."""

    def __init__(
        self, warehouse: Tables, config: FeedConfig, share: Share = unshared
    ) -> None:
        self._warehouse = warehouse
        self._config = config
        self._share = share

    def tables(self) -> Tables:
        return LazyTables(FEED_FILES, partial(getattr, self))

    def _calls(self, journeys: DataFrame, headers: DataFrame) -> DataFrame:
        runs = lookup_join(
            views.get_distinct_runs(journeys),
            headers,
            views.PATTERN_KEY_COLUMNS,
            "left",
        )
        calls = trips.with_stop_headsigns(views.build_calls(self._warehouse, runs))
        return (
            trips.rebase_call_offsets(calls) if self._config.rebase_offsets else calls
        )

    def _stored_transfers(self) -> DataFrame:
        return transfers.deduplicate_transfers(
            transfers.resolve_entries(self._warehouse)
        )


class ActiveFeed(Feed):
    """Feed limited to active service and the lines, shapes and stops it requires."""

    @once
    def calendars(self) -> DataFrame:
        """Availability conditions active in the feed period, with their service days clipped to that period."""
        return self._share(services.clip_calendars(self._warehouse, self._config))

    @once
    def journeys(self) -> DataFrame:
        """Active journeys, projected to the columns needed for stop times."""
        active_journeys = lookup_join(
            views.service_journeys(self._warehouse),
            self.calendars,
            views.CONDITION_KEY_COLUMNS,
            "left_semi",
        )
        return self._share(
            active_journeys.selectExpr(
                "id", *views.RUN_KEY_COLUMNS, "departuretime", "ondemand"
            )
        )

    @once
    def calls(self) -> DataFrame:
        """Calls of active journeys, projected to the columns needed for stop times and stops."""
        calls = self._calls(self.journeys, self.headers)
        return self._share(
            calls.select(
                *views.RUN_KEY_COLUMNS,
                "journeys",
                *trips.CALL_COLUMNS,
                "stop_headsign",
                "shape_id",
            )
        )

    @once
    def detailed_routes(self) -> DataFrame:
        return lines.detailed_routes(self._warehouse, self._config.shape_ratio)

    @once
    def headers(self) -> DataFrame:
        """Each pattern's line, headsign and direction, plus a ``shape_id`` if its route has detailed geometry."""
        route_shapes = self.detailed_routes.selectExpr(
            "shape_id AS stored_route", "shape_id"
        )
        return self._share(
            lookup_join(
                trips.get_pattern_headers(self._warehouse),
                route_shapes,
                ["stored_route"],
                "left",
            )
        )

    @once
    def used_headers(self) -> DataFrame:
        return self.headers.join(
            distinct(self.journeys, *views.PATTERN_KEY_COLUMNS),
            list(views.PATTERN_KEY_COLUMNS),
            "left_semi",
        )

    @once
    def exported_stops(self) -> DataFrame:
        return self._share(
            stops.exported_stops(self._warehouse, self.calls, self._config)
        )

    @once
    def feed_info(self) -> DataFrame:
        last_day = services.get_last_available_day(
            self._warehouse, f"{self._config.home_prefix}:"
        )
        return services.feed_info(last_day, literal(self._config.as_of), self._config)

    @once
    def calendar_dates(self) -> DataFrame:
        return services.calendar_dates(services.merge_services(self.calendars))

    @once
    def unblocked_trips(self) -> DataFrame:
        """Trips without ``block_id``, since computing it requires scanning all journeys, including inactive ones."""
        return self._trip_rows(
            self._with_service_and_header(views.service_journeys(self._warehouse))
        )

    @once
    def trips(self) -> DataFrame:
        block_keys = [*blocks.BLOCK_KEY_COLUMNS, *views.CONDITION_KEY_COLUMNS]

        def enrich_keys(keys: DataFrame) -> DataFrame:
            return self._with_service_and_header(
                lookup_join(
                    keys,
                    blocks.get_linkable_blocks(self._warehouse),
                    block_keys,
                    "left",
                )
            )

        active_journeys = lookup_by_distinct_keys(
            views.service_journeys(self._warehouse),
            [*block_keys, *views.PATTERN_KEY_COLUMNS],
            enrich_keys,
        )
        return self._trip_rows(
            active_journeys, blocks.allowed_block_id_expr(self._config)
        )

    def _with_service_and_header(self, journeys: DataFrame) -> DataFrame:
        active_journeys = lookup_join(
            journeys,
            services.assign_service_ids(self.calendars),
            views.CONDITION_KEY_COLUMNS,
        )
        return lookup_join(
            active_journeys, self.headers, views.PATTERN_KEY_COLUMNS, "left"
        )

    def _trip_rows(self, active_journeys: DataFrame, *block_exprs: str) -> DataFrame:
        return active_journeys.selectExpr(
            "route_id",
            "service_id",
            "id AS trip_id",
            "privatecode AS realtime_trip_id",
            "trim(headsign) AS trip_headsign",
            "name AS trip_short_name",
            "productcategory AS trip_long_name",
            "direction_id",
            *block_exprs,
            "shape_id",
            trips.WHEELCHAIR_ACCESSIBLE_EXPR,
            "CASE bicycleallowed WHEN true THEN 1 WHEN false THEN 2 END AS bikes_allowed",
        )

    @once
    def stop_times(self) -> DataFrame:
        distance_expr = "if(shape_id IS NULL, NULL, distancefromstartroute)"
        return trips.stop_times(
            self.journeys,
            self.calls,
            headsign="trim(stop_headsign)",
            distance=distance_expr,
        )

    @once
    def routes(self) -> DataFrame:
        return lines.build_all_routes(self._warehouse).join(
            distinct(self.used_headers, "route_id"), "route_id", "left_semi"
        )

    @once
    def agency(self) -> DataFrame:
        return lines.build_latest_agencies(self._warehouse).join(
            distinct(self.routes, "agency_id"), "agency_id", "left_semi"
        )

    @once
    def shapes(self) -> DataFrame:
        used_shape_ids = distinct(self.used_headers, "shape_id AS id")
        return lines.build_shape_points(
            self._warehouse["line_route"].join(used_shape_ids, "id", "left_semi")
        )

    @once
    def platforms(self) -> DataFrame:
        return stops.platforms(self._warehouse, self.exported_stops, self._config)

    @once
    def stations(self) -> DataFrame:
        return stops.build_parent_stations(self._warehouse, self.platforms)

    @once
    def stops(self) -> DataFrame:
        return union_all([self.platforms, self.stations])

    @once
    def transfers(self) -> DataFrame:
        active_transfers = transfers.filter_transfers_by_journeys(
            self._stored_transfers(), self.journeys
        )
        for stop_column in ("pointref", "onwardpointref"):
            active_transfers = lookup_join(
                active_transfers,
                self.exported_stops.selectExpr(f"id AS {stop_column}"),
                [stop_column],
                "left_semi",
            )
        return trips.to_gtfs_transfers(active_transfers)


class FullFeed(Feed):
    """Full warehouse export with all revisions, all service journeys and one service per calendar."""

    @once
    def journeys(self) -> DataFrame:
        return views.service_journeys(self._warehouse)

    @once
    def headers(self) -> DataFrame:
        return trips.get_pattern_headers(self._warehouse)

    @once
    def feed_info(self) -> DataFrame:
        last_day = self._warehouse["availabilitycondition"].selectExpr(
            "max(array_max(validdays.validdate)) AS last_day"
        )
        return services.feed_info(
            last_day, literal(self._config.first_day), self._config
        ).drop("feed_id")

    @once
    def calendar_dates(self) -> DataFrame:
        return services.calendar_dates(
            views.active_conditions(self._warehouse).selectExpr(
                "id AS service_id", "days"
            )
        )

    @once
    def trips(self) -> DataFrame:
        return lookup_join(
            self.journeys, self.headers, views.PATTERN_KEY_COLUMNS, "left"
        ).selectExpr(
            "route_id",
            "availabilityconditionref AS service_id",
            "id AS trip_id",
            "headsign AS trip_headsign",
            "name AS trip_short_name",
            "productcategory AS trip_long_name",
            "direction_id",
            f"if({starts_with('blockref', *self._config.dump_block_prefixes)}, blockref, NULL) AS block_id",
            "stored_route AS shape_id",
            trips.WHEELCHAIR_ACCESSIBLE_EXPR,
            "if(bicycleallowed, 2, NULL) AS trip_bikes_allowed",
        )

    @once
    def stop_times(self) -> DataFrame:
        calls = self._calls(self.journeys, self.headers)
        stop_times_df = trips.stop_times(
            self.journeys,
            calls,
            headsign="stop_headsign",
            distance="distancefromstartroute",
        )
        return stop_times_df.drop("fare_units_traveled")

    @once
    def routes(self) -> DataFrame:
        return lines.build_all_routes(self._warehouse).drop(
            "route_color", "route_text_color", "route_url"
        )

    @once
    def agency(self) -> DataFrame:
        return lines.build_agency_revisions(self._warehouse)

    @once
    def shapes(self) -> DataFrame:
        return lines.build_shape_points(self._warehouse["line_route"]).selectExpr(
            "shape_id",
            "shape_pt_lat",
            "shape_pt_lon",
            "shape_pt_sequence",
            "shape_dist_traveled",
        )

    @once
    def stops(self) -> DataFrame:
        return stops.build_all_stops(self._warehouse)

    @once
    def transfers(self) -> DataFrame:
        return trips.to_gtfs_transfers(self._stored_transfers())
