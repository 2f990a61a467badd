"""Adapt another converter's timetable from the seven warehouse tables to a loadable model."""

from functools import partial

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.convert import timing
from taktline.operators.convert.model import MODEL_TABLES
from taktline.operators.merge.revisions import LINK_COLUMN
from taktline.operators.relational import aggregate, distinct, first_per_key, union_all
from taktline.tables import LazyTables, Share, Tables, once, unshared


class LinkedModel:
    """Lazily builds the model tables from an external timetable. Source ids are join keys only and are not stored.

    Natural keys may be null or duplicated. Categories and headsigns are keyed by their text. Journeys and pattern
    points may have ``notice_key``, ``notices``, ``validfrom`` and ``validthru`` columns.
    """

    def __init__(self, timetable: Tables, share: Share = unshared) -> None:
        self._timetable = timetable
        self._share = share

    def tables(self) -> Tables:
        return LazyTables(MODEL_TABLES, partial(getattr, self))

    @once
    def datasource(self) -> DataFrame:
        return _build_name_lookup(
            self._timetable["availabilitycondition"].select("datasource")
        )

    @once
    def administrativezone(self) -> DataFrame:
        return _build_name_lookup(
            self.pointinjourneypattern.select("administrativezoneref")
        )

    @once
    def productcategory(self) -> DataFrame:
        return _build_name_lookup(self._timetable["journey"].select("productcategory"))

    @once
    def destinationdisplay(self) -> DataFrame:
        headsign_tables = (self.journeypattern, self.pointinjourneypattern)
        return _build_name_lookup(
            union_all(df.select("destinationdisplayref") for df in headsign_tables)
        )

    @once
    def version(self) -> DataFrame:
        return aggregate(
            self._timetable["availabilitycondition"].filter("version_key IS NOT NULL"),
            ["version_key AS operator_id"],
            "min(datasource) AS datasource",
            "min(fromdate) AS startdate",
            "max(todate) AS enddate",
        ).selectExpr("*", "operator_id AS privatecode", "string(NULL) AS description")

    @once
    def operator(self) -> DataFrame:
        return _rename_id_to_link(
            views.operators_of_routes(self._timetable["line_route"])
        )

    @once
    def line(self) -> DataFrame:
        return _rename_id_to_link(
            views.lines_of_routes(self._timetable["line_route"])
        ).drop("operator_key")

    @once
    def route(self) -> DataFrame:
        return _rename_id_to_link(
            self._timetable["line_route"].select("id", "operator_id", "lineref")
        )

    @once
    def pointinroute(self) -> DataFrame:
        return self._timetable["line_route"].selectExpr(
            "id AS routeref", "inline(points)"
        )

    @once
    def stoparea(self) -> DataFrame:
        return _rename_id_to_link(views.stop_areas(self._timetable)).drop("stoparearef")

    @once
    def stoppoint(self) -> DataFrame:
        return _rename_id_to_link(views.stop_points(self._timetable))

    @once
    def availabilitycondition(self) -> DataFrame:
        return _rename_id_to_link(self._timetable["availabilitycondition"]).selectExpr(
            "* EXCEPT (version_key, validdays)",
            "version_key AS versionref",
            "filter(validdays, entry -> entry.isavailable).validdate AS days",
        )

    @once
    def timing_points(self) -> DataFrame:
        return self._timetable["pointintimedemandgroup"].withColumnRenamed(
            "timedemandgroupref", "profile_key"
        )

    @once
    def timedemandgroup(self) -> DataFrame:
        return self._share(timing.fingerprint_profiles(self.timing_points))

    @once
    def pointintimedemandgroup(self) -> DataFrame:
        return timing.get_distinct_profile_points(
            self.timing_points, timing.deduplicate_profiles(self.timedemandgroup)
        )

    @once
    def journeypattern(self) -> DataFrame:
        return _with_headsign_ref(_rename_id_to_link(self._timetable["journeypattern"]))

    @once
    def pointinjourneypattern(self) -> DataFrame:
        return _with_headsign_ref(self._timetable["pointinjourneypattern"]).selectExpr(
            "* EXCEPT (administrativezoneref)",
            "'zone:' || administrativezoneref AS administrativezoneref",
        )

    @once
    def journey(self) -> DataFrame:
        """Journeys deduplicated by natural key, keeping the row with the highest id."""
        latest_journeys = first_per_key(
            self._timetable["journey"], ["operator_id"], "id DESC"
        )
        return latest_journeys.drop("id", "loaded_at").withColumnRenamed(
            "productcategory", "productcategoryref"
        )


def _rename_id_to_link(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", LINK_COLUMN).drop("loaded_at")


def _with_headsign_ref(df: DataFrame) -> DataFrame:
    return df.drop("destinationdisplayref").withColumnRenamed(
        "destination", "destinationdisplayref"
    )


def _build_name_lookup(names: DataFrame) -> DataFrame:
    return distinct(
        names.toDF("name").dropna(), "name AS operator_id", "name", "name AS shortname"
    )
