"""Schema definitions for delivery files, staging tables and the warehouse.

The timetable model follows two conventions. ``operator_id`` is an entity's natural key, such as
``NET:1000:2``, not a reference to a transit operator. A column ending in ``ref`` is a foreign key:
it holds a natural key in a converted delivery and a surrogate id in the warehouse.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOL = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()

# Maximum lengths of names and colour codes in the warehouse, in code points.
MAX_TEXT_LENGTH = 255
MAX_COLOR_LENGTH = 6


def _required(data_type: DataType) -> tuple[DataType, bool]:
    return data_type, False


def _struct(**fields: DataType | tuple[DataType, bool]) -> StructType:
    field_specs = {
        name: spec if isinstance(spec, tuple) else (spec, True)
        for name, spec in fields.items()
    }
    return StructType([StructField(name, *spec) for name, spec in field_specs.items()])


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


DELIVERY_FILES = _struct(
    file_id=_required(LONG),
    delivery_id=_required(LONG),
    file_name=_required(TEXT),
    received_at=_required(TIMESTAMP),
    file_bytes=_required(BinaryType()),
)

_VERSION_FIELDS = {"version": _required(LONG)}
_ROUTE_FIELDS = {
    **_VERSION_FIELDS,
    "line_nr": _required(INT),
    "line_dir_nr": _required(INT),
    "str_line_var": _required(TEXT),
}
_PLATFORM_FIELDS = {
    "stop_nr": _required(LONG),
    "stop_type_nr": _required(INT),
    "stopping_point_nr": _required(INT),
}

# Schemas of the 13 files in a delivery. Non-nullable fields are required in the source file.
STAGING = {
    "set_version": _struct(
        **_VERSION_FIELDS, version_text=TEXT, period_date_from=DATE, period_date_to=DATE
    ),
    "branch": _struct(**_VERSION_FIELDS, branch_nr=_required(LONG), branch_name=TEXT),
    "set_vehicle_type": _struct(
        **_VERSION_FIELDS,
        veh_type_nr=_required(INT),
        veh_type_text=TEXT,
        str_veh_type=TEXT,
    ),
    "rec_lin_ber": _struct(
        **_VERSION_FIELDS,
        line_nr=_required(INT),
        branch_nr=_required(LONG),
        line_name=TEXT,
    ),
    "set_day_attribute": _struct(**_VERSION_FIELDS, day_attribute_nr=_required(INT)),
    "day_type_2_day_attribute": _struct(
        **_VERSION_FIELDS, day_type_nr=_required(INT), day_attribute_nr=_required(INT)
    ),
    "calendar_of_the_company": _struct(
        **_VERSION_FIELDS, day=_required(DATE), day_type_nr=_required(INT)
    ),
    "service_restriction": _struct(
        **_VERSION_FIELDS,
        restriction=_required(TEXT),
        restriction_days=TEXT,
        date_from=DATE,
        date_until=DATE,
    ),
    "rec_stop": _struct(
        **_VERSION_FIELDS, stop_nr=_required(LONG), stop_name=TEXT, place=TEXT
    ),
    "rec_stopping_points": _struct(
        **_VERSION_FIELDS,
        **_PLATFORM_FIELDS,
        stopping_point_pos_x=INT,
        stopping_point_pos_y=INT,
    ),
    "lid_course": _struct(
        **_ROUTE_FIELDS, line_consec_nr=_required(INT), **_PLATFORM_FIELDS
    ),
    "lid_travel_time_type": _struct(
        **_ROUTE_FIELDS,
        line_consec_nr=_required(INT),
        timing_group_nr=_required(INT),
        tt_rel=INT,
        stopping_time=INT,
    ),
    "rec_trip": _struct(
        **_ROUTE_FIELDS,
        timing_group_nr=_required(INT),
        trip_id=_required(LONG),
        trip_id_printing=LONG,
        train_nr=LONG,
        departure_time=_required(INT),
        **{f"dep_{name}": spec for name, spec in _PLATFORM_FIELDS.items()},
        **{f"arr_{name}": spec for name, spec in _PLATFORM_FIELDS.items()},
        veh_type_nr=INT,
        day_attribute_nr=_required(INT),
        restriction=TEXT,
        notice=TEXT,
    ),
}

# Core timetable tables. Small child tables are nested in their parent as array columns. A natural key
# may have multiple revisions, one row each; the row with the highest id is the latest.
TIMETABLE = {
    "journey": _struct(
        id=_required(LONG),
        privatecode=_required(TEXT),
        operator_id=_required(TEXT),
        availabilityconditionref=_required(LONG),
        journeypatternref=_required(LONG),
        timedemandgroupref=_required(LONG),
        productcategory=TEXT,
        departuretime=INT,
        blockref=TEXT,
        name=TEXT,
        lowfloor=BOOL,
        hasliftorramp=BOOL,
        haswifi=BOOL,
        bicycleallowed=BOOL,
        ondemand=BOOL,
        isvirtual=BOOL,
        notice_key=TEXT,
        notices=ArrayType(TEXT),
        transfers=_array_of_structs(
            stop_key=TEXT,
            onward_journey_key=TEXT,
            onward_stop_key=TEXT,
            transfer_type=INT,
        ),
        loaded_at=_required(TIMESTAMP),
    ),
    "journeypattern": _struct(
        id=_required(LONG),
        operator_id=TEXT,
        routeref=LONG,
        directiontype=INT,
        destinationdisplayref=LONG,
        destination=TEXT,
    ),
    "pointinjourneypattern": _struct(
        journeypatternref=_required(LONG),
        pointorder=_required(INT),
        pointref=_required(LONG),
        onwardpointref=LONG,
        destinationdisplayref=LONG,
        destination=TEXT,
        administrativezoneref=LONG,
        iswaitpoint=BOOL,
        requeststop=BOOL,
        foralighting=_required(BOOL),
        forboarding=_required(BOOL),
        distancefromstartroute=INT,
        fareunitspassed=INT,
    ),
    "pointintimedemandgroup": _struct(
        timedemandgroupref=_required(LONG),
        pointorder=_required(INT),
        totaldrivetime=_required(INT),
        stopwaittime=_required(INT),
    ),
    "availabilitycondition": _struct(
        id=_required(LONG),
        operator_id=TEXT,
        unitcode=TEXT,
        version_key=TEXT,
        datasource=_required(TEXT),
        fromdate=DATE,
        todate=DATE,
        loaded_at=_required(TIMESTAMP),
        validdays=_array_of_structs(validdate=DATE, isavailable=BOOL),
    ),
    "stopplace": _struct(
        id=_required(LONG),
        isarea=_required(BOOL),
        operator_id=TEXT,
        publiccode=TEXT,
        isscheduled=BOOL,
        stoparearef=LONG,
        name=TEXT,
        town=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        timezone=TEXT,
        platformcode=TEXT,
        restrictedmobilitysuitable=BOOL,
        isfarestation=BOOL,
        loaded_at=_required(TIMESTAMP),
    ),
    "line_route": _struct(
        id=_required(LONG),
        operator_id=_required(TEXT),
        lineref=LONG,
        line_key=TEXT,
        publiccode=TEXT,
        line_name=TEXT,
        transportmode=TEXT,
        color_shield=TEXT,
        color_text=TEXT,
        line_url=TEXT,
        operatorref=LONG,
        operator_key=TEXT,
        operator_name=TEXT,
        operator_url=TEXT,
        operator_timezone=TEXT,
        operator_phone=TEXT,
        points=_array_of_structs(
            pointorder=INT, latitude=DOUBLE, longitude=DOUBLE, distancefromstart=INT
        ),
    ),
}

_KEY_FIELDS = {"id": _required(LONG), "operator_id": TEXT}
_VERSION_HEADER_FIELDS = {
    **_KEY_FIELDS,
    "privatecode": TEXT,
    "datasource": _required(TEXT),
    "startdate": DATE,
    "enddate": DATE,
    "description": TEXT,
}
_NOTICE_ASSIGNMENT_FIELDS = {
    "noticegroupref": _required(LONG),
    "validfrom": DATE,
    "validthru": DATE,
}

# Master data maintained alongside the timetable to keep ids stable across loads. Not needed by exports.
REGISTRIES = {
    "datasource": _struct(**_KEY_FIELDS, name=_required(TEXT)),
    "administrativezone": _struct(**_KEY_FIELDS, name=TEXT),
    "version": _struct(**_VERSION_HEADER_FIELDS),
    "rejectedversion": _struct(**_VERSION_HEADER_FIELDS, error=TEXT),
    "operator": _struct(
        **_KEY_FIELDS,
        privatecode=TEXT,
        name=_required(TEXT),
        url=_required(TEXT),
        timezone=_required(TEXT),
        language=TEXT,
        phone=TEXT,
    ),
    "line": _struct(
        **_KEY_FIELDS,
        privatecode=TEXT,
        operatorref=LONG,
        publiccode=_required(TEXT),
        name=TEXT,
        transportmode=_required(TEXT),
        monitored=BOOL,
    ),
    "productcategory": _struct(**_KEY_FIELDS, shortname=TEXT, name=TEXT),
    "destinationdisplay": _struct(
        **_KEY_FIELDS, privatecode=TEXT, name=_required(TEXT), shortname=_required(TEXT)
    ),
    "notice": _struct(id=_required(LONG), name=_required(TEXT)),
    "noticegroup": _struct(**_KEY_FIELDS, noticeref=_required(LONG)),
    "noticeassignment": _struct(
        journeyref=_required(LONG), **_NOTICE_ASSIGNMENT_FIELDS
    ),
    "pointnoticeassignment": _struct(
        journeypatternref=_required(LONG),
        pointorder=_required(INT),
        **_NOTICE_ASSIGNMENT_FIELDS,
    ),
    # Content hashes of each profile's and pattern's points, so loads can avoid scanning the stored points.
    "timedemandgroup": _struct(id=_required(LONG), profile_hash=_required(TEXT)),
    "patterncontent": _struct(id=_required(LONG), points_hash=TEXT),
    "journeytransfers": _struct(
        journeyref=_required(LONG),
        pointref=_required(LONG),
        onwardjourneyref=_required(LONG),
        onwardpointref=_required(LONG),
        transfer_type=INT,
    ),
}

WAREHOUSE = {**TIMETABLE, **REGISTRIES}
