"""Convert a complete staged delivery to the timetable model."""

from functools import partial

from pyspark.sql import DataFrame

from taktline.config import DeliveryConfig
from taktline.functions.literals import literal
from taktline.operators.convert import (
    calendars,
    journeys,
    lines,
    patterns,
    routes,
    stops,
    timing,
)
from taktline.operators.relational import literal_table
from taktline.tables import LazyTables, Share, Tables, once, unshared

MODEL_TABLES = (
    "datasource",
    "administrativezone",
    "version",
    "operator",
    "productcategory",
    "line",
    "stoparea",
    "stoppoint",
    "destinationdisplay",
    "availabilitycondition",
    "route",
    "pointinroute",
    "timedemandgroup",
    "pointintimedemandgroup",
    "journeypattern",
    "pointinjourneypattern",
    "journey",
)


def assign_datasource(staging: Tables, prefix: str) -> Tables:
    """Add a ``datasource`` column set to ``prefix`` to every staging table."""
    return LazyTables(
        staging,
        lambda name: staging[name].selectExpr(f"{literal(prefix)} AS datasource", "*"),
    )


class Conversion:
    """Lazily builds the model tables from staging tables.

    Args:
        staging: The 13 staging tables, each with a ``datasource`` column.
        datasources: The delivered datasource names, in a ``datasource`` column. They cannot be
            inferred from the staging tables because a delivery may be empty.
        share: Callback applied to intermediate results that several tables reuse.
    """

    def __init__(
        self,
        staging: Tables,
        datasources: DataFrame,
        config: DeliveryConfig,
        share: Share = unshared,
    ) -> None:
        self.staging = staging
        self._datasources = datasources
        self._config = config
        self._share = share

    @classmethod
    def of_one(
        cls,
        staging: Tables,
        prefix: str,
        config: DeliveryConfig,
        share: Share = unshared,
    ) -> "Conversion":
        """Create a conversion that assigns all staging rows to the single datasource ``prefix``."""
        datasources = literal_table(
            staging["set_version"].sparkSession, ["datasource"], [[prefix]]
        )
        return cls(assign_datasource(staging, prefix), datasources, config, share)

    def tables(self) -> Tables:
        return LazyTables(MODEL_TABLES, partial(getattr, self))

    @once
    def datasource(self) -> DataFrame:
        return self._datasources.selectExpr(
            "datasource AS operator_id", "datasource AS name"
        )

    @once
    def administrativezone(self) -> DataFrame:
        """One zone per datasource, since deliveries contain no zone data."""
        return self.datasource

    @once
    def version(self) -> DataFrame:
        return lines.build_versions(self.staging["set_version"], self._config)

    @once
    def operator(self) -> DataFrame:
        return lines.build_operators(self.staging["branch"], self._config)

    @once
    def productcategory(self) -> DataFrame:
        return lines.build_product_categories(self.staging["set_vehicle_type"])

    @once
    def line(self) -> DataFrame:
        return lines.build_lines(
            self.staging["rec_lin_ber"],
            self.staging["rec_trip"],
            self.staging["set_vehicle_type"],
        )

    @once
    def stop_names(self) -> DataFrame:
        return self._share(stops.stop_names(self.staging["rec_stop"]))

    @once
    def stoparea(self) -> DataFrame:
        return stops.build_stop_areas(
            self.stop_names, self.staging["rec_stopping_points"]
        )

    @once
    def stoppoint(self) -> DataFrame:
        return stops.build_stop_points(
            self.stop_names, self.staging["rec_stopping_points"]
        )

    @once
    def destinationdisplay(self) -> DataFrame:
        return stops.build_destinations(self.staging["rec_trip"], self.stop_names)

    @once
    def availabilitycondition(self) -> DataFrame:
        return calendars.build_calendars(self.staging)

    @once
    def course(self) -> DataFrame:
        return routes.deduplicate_route_stops(self.staging["lid_course"])

    @once
    def located_course(self) -> DataFrame:
        return self._share(
            routes.add_cumulative_distances(
                self.course, self.staging["rec_stopping_points"]
            )
        )

    @once
    def route(self) -> DataFrame:
        return routes.build_routes(self.staging["lid_course"])

    @once
    def pointinroute(self) -> DataFrame:
        return routes.build_route_points(self.located_course)

    @once
    def timing_points(self) -> DataFrame:
        return self._share(
            timing.build_timing_points(self.staging["lid_travel_time_type"])
        )

    @once
    def timedemandgroup(self) -> DataFrame:
        """Mapping from each delivered profile's key to the hash under which its points are stored."""
        return self._share(timing.fingerprint_profiles(self.timing_points))

    @once
    def pointintimedemandgroup(self) -> DataFrame:
        points = timing.get_distinct_profile_points(
            self.timing_points, timing.deduplicate_profiles(self.timedemandgroup)
        )
        return points.selectExpr("profile_hash", *timing.PROFILE_CONTENT_COLUMNS)

    @once
    def journeypattern(self) -> DataFrame:
        return self._share(
            patterns.build_patterns(self.staging["rec_trip"], self.stop_names)
        )

    @once
    def served_points(self) -> DataFrame:
        """Points of every pattern referenced by a trip, including patterns with unknown end stops."""
        return patterns.locate_pattern_points(
            self.staging["rec_trip"], self.located_course
        ).selectExpr(
            "*", "true AS foralighting", "true AS forboarding", "0 AS fareunitspassed"
        )

    @once
    def pointinjourneypattern(self) -> DataFrame:
        pattern_keys = self.journeypattern.selectExpr(
            "operator_id AS journeypatternref"
        )
        return self.served_points.join(pattern_keys, "journeypatternref")

    @once
    def journey(self) -> DataFrame:
        return journeys.build_journeys(
            self.staging["rec_trip"], self.staging["set_vehicle_type"]
        )
