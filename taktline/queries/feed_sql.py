"""DuckDB SQL equivalents of the GTFS queries. Each service uses its lowest condition ID as its service ID."""

from taktline.queries.shared_sql import (
    OUTCOME_CTES,
    STAGING_CTES,
    TIMETABLE_CTES,
    TRIP_DAY_CTES,
)
from taktline.queries.warehouse_sql import JOURNEY_RETENTION_CTES


def _active_feed_ctes(days: str = "available") -> str:
    """Build CTEs for services, trips, detailed routes and exported stops from ``days``, a table of available dates."""
    return f"""
clipped AS (
    SELECT condition_id, list(validdate ORDER BY validdate) AS days FROM {days}
    WHERE datasource != 'EXT' AND validdate BETWEEN DATE '2024-03-14'
        AND (SELECT max(validdate) FROM {days} WHERE operator_id LIKE 'NET%')
    GROUP BY 1),
services AS (SELECT *, min(condition_id) OVER (PARTITION BY days) AS service_id FROM clipped),
detailed AS (
    SELECT id AS shape_id FROM line_route r WHERE 2 * len(points) > 3 * (
        SELECT max(n) FROM journeypattern p
        JOIN (SELECT journeypatternref, count(*) AS n FROM pointinjourneypattern GROUP BY 1) ON journeypatternref = p.id
        WHERE p.routeref = r.id)),
trips AS (SELECT j.*, service_id, len(days) AS service_days, shape_id
          FROM real_journeys j JOIN services ON condition_id = availabilityconditionref
          LEFT JOIN detailed ON shape_id = route),
trip_calls AS (FROM calls JOIN trips USING (id)),
exported AS (FROM scheduled WHERE operator_id LIKE 'NET%' OR id IN (SELECT pointref FROM trip_calls)),
exported_lines AS (FROM line_route WHERE lineref IN (SELECT lineref FROM trips)
    QUALIFY id = min(id) OVER (PARTITION BY lineref))"""


def _format_time_expr(seconds: str) -> str:
    return f"printf('%02d:%02d:%02d', {seconds} // 3600, {seconds} // 60 % 60, {seconds} % 60)"


def _stop_time_columns(headsign: str) -> str:
    pickup_drop_off_expr = "if(ondemand, 2, if(requeststop, 3, 0))"
    return f"""id AS trip_id, pointorder AS stop_sequence, pointref AS stop_id,
       if(destinationdisplayref != headsign_ref, {headsign}, NULL) AS stop_headsign,
       {_format_time_expr("arrival")} AS arrival_time, {_format_time_expr("departure")} AS departure_time,
       if(forboarding, {pickup_drop_off_expr}, 1) AS pickup_type, if(foralighting, {pickup_drop_off_expr}, 1) AS drop_off_type,
       iswaitpoint::INT AS timepoint"""


_FEED_WITH_CLAUSE = f"WITH {TIMETABLE_CTES}, {_active_feed_ctes()}"
_DIRECTION_EXPR = (
    "CASE abs(directiontype % 2) WHEN 0 THEN 1 WHEN 1 THEN 0 END AS direction_id"
)
_WHEELCHAIR_EXPR = "coalesce(2 - greatest(hasliftorramp::INT, lowfloor::INT), 0) AS wheelchair_accessible"
_LOCATION_COLUMNS = "s.publiccode AS stop_code, s.name AS stop_name, s.latitude AS stop_lat, s.longitude AS stop_lon"

_BLOCK_CTES = """
in_blocks AS (FROM real_journeys LEFT JOIN (SELECT timedemandgroupref, max(totaldrivetime) AS longest
                                            FROM pointintimedemandgroup GROUP BY 1) USING (timedemandgroupref)
              WHERE blockref IS NOT NULL),
starts AS (SELECT blockref, departuretime, count(*) AS n, departuretime + max(longest) AS arrival,
                  rank() OVER (PARTITION BY blockref ORDER BY departuretime) AS turn
           FROM in_blocks WHERE departuretime + longest IS NOT NULL GROUP BY 1, 2),
blocks AS (
    SELECT blockref, count(*) AS journeys,
           (SELECT count(*) FROM starts a JOIN starts b ON a.blockref = b.blockref AND a.turn + 1 = b.turn
            WHERE a.blockref = j.blockref AND b.n = 1 AND a.arrival > b.departuretime) AS conflicts
    FROM in_blocks j GROUP BY 1)"""

EXPORT_FEED = f"""{_FEED_WITH_CLAUSE}
SELECT id AS trip_id, lineref AS route_id, nullif(trim(headsign, ' '), '') AS trip_headsign, service_days,
       count(pointorder) AS stop_count, nullif(last(stop_name ORDER BY pointorder), '') AS last_stop_name,
       {_format_time_expr("last(arrival ORDER BY pointorder)")} AS last_arrival
FROM trips LEFT JOIN calls USING (id) GROUP BY 1, 2, 3, 4"""

EXPORT_FULL_FEED = f"""
WITH {TIMETABLE_CTES}
SELECT 'feed_info' AS file_name, 1::BIGINT AS row_count, '20240314' AS start_date,
       strftime(max(validdate), '%Y%m%d') AS end_date
FROM stored_days
UNION ALL SELECT 'calendar_dates', count(*), strftime(min(validdate), '%Y%m%d'), strftime(max(validdate), '%Y%m%d')
FROM available
UNION ALL SELECT 'agency', count(DISTINCT operatorref), NULL, NULL FROM line_route
UNION ALL SELECT 'routes', count(DISTINCT lineref), NULL, NULL FROM line_route
UNION ALL SELECT 'stops', count(*), NULL, NULL FROM stopplace WHERE isarea OR isscheduled
UNION ALL SELECT 'shapes', count(*), NULL, NULL FROM (SELECT unnest(line_route.points) FROM line_route)
UNION ALL SELECT 'trips', count(*), NULL, NULL FROM real_journeys
UNION ALL SELECT 'stop_times', count(*), NULL, NULL FROM calls JOIN real_journeys USING (id)
UNION ALL SELECT 'transfers', count(*), NULL, NULL FROM resolved"""

CLEAN_AND_EXPORT = f"""
WITH {TIMETABLE_CTES}, {JOURNEY_RETENTION_CTES},
kept_days AS (FROM available WHERE condition_id IN (SELECT availabilityconditionref FROM kept_journeys)),
{_active_feed_ctes("kept_days")}
SELECT s.id AS stop_id, count(c.id) AS stop_times, count(DISTINCT c.id) AS trips
FROM exported s LEFT JOIN trip_calls c ON c.pointref = s.id WHERE s.id IN (FROM named_points) GROUP BY 1"""

AUDIT_FEED = f"""{_FEED_WITH_CLAUSE}
SELECT count(*) AS trips, (SELECT count(*) FROM trip_calls) AS stop_times,
       (SELECT count(*) FROM detailed) AS detailed_shapes,
       count(DISTINCT shape_id) AS shapes_in_trips, count(*) - count(lineref) AS trips_without_route,
       count(*) - (SELECT count(*) FROM (SELECT id FROM trip_calls GROUP BY 1 HAVING count(*) > 1)) AS short_trips,
       0::BIGINT AS trips_without_service, 0::BIGINT AS stop_times_without_trip
FROM trips"""

GTFS_FEED_INFO = f"""
WITH {TIMETABLE_CTES}
SELECT 'Example Transit Data' AS feed_publisher_name, 'NL' AS feed_id, 'http://www.example.com' AS feed_publisher_url,
       'nl' AS feed_lang, '20240315' AS feed_start_date, strftime(max(validdate), '%Y%m%d') AS feed_end_date,
       1::BIGINT AS feed_version
FROM available WHERE operator_id LIKE 'NET:%'"""

ASSIGN_SERVICE_IDS = f"""{_FEED_WITH_CLAUSE}
SELECT condition_id, service_id AS first_condition, days[1] AS validfrom, len(days) AS day_count, service_id
FROM services"""

GTFS_CALENDAR_DATES = f"""{_FEED_WITH_CLAUSE}
SELECT service_id AS first_condition, service_id, strftime(unnest(days), '%Y%m%d') AS date, 1 AS exception_type
FROM services WHERE service_id = condition_id"""

SELECT_DETAILED_SHAPES = f"{_FEED_WITH_CLAUSE} FROM detailed"

GTFS_SHAPES = f"""{_FEED_WITH_CLAUSE}
SELECT id AS shape_id, p.pointorder AS shape_pt_sequence, p.latitude AS shape_pt_lat, p.longitude AS shape_pt_lon,
       p.distancefromstart AS shape_dist_traveled
FROM (SELECT id, unnest(line_route.points) AS p FROM line_route WHERE id IN (SELECT shape_id FROM trips))"""

CHECK_BLOCK_COHERENCE = f"WITH {TIMETABLE_CTES}, {_BLOCK_CTES} SELECT *, conflicts = 0 AS coherent FROM blocks"

ASSIGN_BLOCK_IDS = f"""
WITH {TIMETABLE_CTES}, {_BLOCK_CTES}
SELECT id AS trip_id, blockref,
       if(conflicts = 0 AND count(*) OVER (PARTITION BY blockref, availabilityconditionref) > 1
          AND (blockref LIKE 'NET:%' OR privatecode LIKE 'COACH:1__:%'), reached, NULL) AS block_id
FROM in_blocks JOIN (SELECT *, sum(journeys) OVER (ORDER BY blockref)::BIGINT AS reached
    FROM blocks) USING (blockref)"""

GTFS_TRIPS = f"""{_FEED_WITH_CLAUSE}
SELECT lineref AS route_id, service_id, id AS trip_id, privatecode AS realtime_trip_id,
       trim(headsign, ' ') AS trip_headsign,
       name AS trip_short_name, productcategory AS trip_long_name, {_DIRECTION_EXPR}, shape_id, {_WHEELCHAIR_EXPR},
       CASE bicycleallowed WHEN true THEN 1 WHEN false THEN 2 END AS bikes_allowed
FROM trips"""

_ROUTE_COLUMNS = """lineref AS route_id, operator_key AS agency_id, publiccode AS route_short_name,
       line_name AS route_long_name, NULL::VARCHAR AS route_desc,
       list_position(['TRAM', 'METRO', 'TRAIN', 'BUS', 'BOAT'], transportmode) - 1 AS route_type"""

GTFS_ROUTES = f"""{_FEED_WITH_CLAUSE}
SELECT {_ROUTE_COLUMNS}, color_shield AS route_color, color_text AS route_text_color, line_url AS route_url
FROM exported_lines"""

_AGENCY_COLUMNS = """operator_key AS agency_id, operator_name AS agency_name, operator_url AS agency_url,
       operator_timezone AS agency_timezone, operator_phone AS agency_phone"""

GTFS_AGENCY = f"""{_FEED_WITH_CLAUSE}
SELECT {_AGENCY_COLUMNS}
FROM line_route WHERE operator_key IN (SELECT operator_key FROM exported_lines)
QUALIFY row_number() OVER (PARTITION BY operator_key ORDER BY operatorref DESC NULLS LAST, id) = 1"""

GTFS_STOP_TIMES = f"""{_FEED_WITH_CLAUSE}
SELECT {_stop_time_columns("trim(destination, ' ')")},
       if(shape_id IS NULL, NULL, distancefromstartroute) AS shape_dist_traveled, fareunitspassed AS fare_units_traveled
FROM trip_calls"""

REBASED_STOP_TIMES = f"""{_FEED_WITH_CLAUSE},
started AS (SELECT *, first(drive) OVER (PARTITION BY id ORDER BY pointorder) AS head_start FROM trip_calls),
rebased AS (SELECT * REPLACE (if(arrival >= head_start, arrival - head_start, NULL) AS arrival,
                              if(departure >= head_start, departure - head_start, NULL) AS departure) FROM started)
SELECT {_stop_time_columns("trim(destination, ' ')")},
       if(shape_id IS NULL, NULL, distancefromstartroute) AS shape_dist_traveled, fareunitspassed AS fare_units_traveled
FROM rebased"""

_WEEKDAY_COLUMNS = ", ".join(
    f"count(*) FILTER (weekday = '{name}' AND by_rule)::INT AS {name.lower()}"
    for name in (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    )
)
WEEKLY_CALENDARS = f"""{_FEED_WITH_CLAUSE},
spans AS (SELECT service_id, days, unnest(generate_series(days[1], days[-1], INTERVAL 1 DAY))::DATE AS day
          FROM services WHERE service_id = condition_id),
weekdays AS (SELECT service_id, days, dayname(day) AS weekday, count(*) AS dates,
                    count(*) FILTER (list_contains(days, day)) AS runs, 2 * runs > dates AS by_rule
             FROM spans GROUP BY 1, 2, 3)
SELECT service_id AS first_condition, {_WEEKDAY_COLUMNS},
       strftime(days[1], '%Y%m%d') AS start_date, strftime(days[-1], '%Y%m%d') AS end_date,
       sum(if(by_rule, 0, runs))::BIGINT AS added_days, sum(if(by_rule, dates - runs, 0))::BIGINT AS removed_days
FROM weekdays GROUP BY service_id, days"""

# Excludes feed_trip_id because its value is arbitrary for new trips.
REPUBLISH_FEED = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}, {OUTCOME_CTES},
keyed AS (
    SELECT trip_row, concat_ws(':', 'NET', version, line_nr, trip_id) AS realtime_trip_id,
           concat_ws(':', 'NET', version, trip_id, row_number() OVER (
               PARTITION BY version, trip_id ORDER BY line_nr, departure_time, line_dir_nr, str_line_var,
               timing_group_nr, trip_id_printing, train_nr, dep_stop_nr, dep_stop_type_nr, dep_stopping_point_nr,
               arr_stop_nr, arr_stop_type_nr, arr_stopping_point_nr, veh_type_nr, day_attribute_nr, restriction,
               notice)) AS operator_id
    FROM delivered)
SELECT operator_id, realtime_trip_id, count(*) AS service_days, kept_id
FROM keyed JOIN dated_trips USING (trip_row) JOIN outcomes USING (trip_row)
LEFT JOIN (SELECT operator_id, max(id) AS kept_id FROM journey GROUP BY 1) USING (operator_id)
WHERE outcome = 'loaded' AND day >= DATE '2024-03-14' GROUP BY ALL"""

GTFS_PLATFORMS = f"""{_FEED_WITH_CLAUSE}
SELECT s.id::VARCHAR AS stop_id, {_LOCATION_COLUMNS}, 0 AS location_type,
       if(s.name IS NOT NULL AND s.operator_id NOT LIKE 'PORT:%', 'stoparea:' || s.stoparearef, NULL) AS parent_station,
       if(s.stoparearef IS NULL, s.timezone, NULL) AS stop_timezone,
       s.restrictedmobilitysuitable::INT AS wheelchair_boarding,
       s.platformcode AS platform_code,
       CASE split_part(s.operator_id, ':',
           1) WHEN 'ZONE' THEN s.operator_id WHEN 'RAIL' THEN a.operator_id END AS zone_id
FROM exported s LEFT JOIN areas a ON a.id = s.stoparearef"""

GTFS_STATIONS = f"""{_FEED_WITH_CLAUSE}
SELECT 'stoparea:' || id AS stop_id, {_LOCATION_COLUMNS}, 1 AS location_type, timezone AS stop_timezone, 0 AS wheelchair_boarding,
       if(isfarestation, operator_id, NULL) AS zone_id
FROM areas s WHERE id IN (SELECT stoparearef FROM exported WHERE name IS NOT NULL AND operator_id NOT LIKE 'PORT:%')"""

GTFS_STOPS = f"({GTFS_PLATFORMS}) UNION ALL BY NAME ({GTFS_STATIONS})"

_TRANSFER_COLUMNS = """pointref AS from_stop_id, onwardpointref AS to_stop_id, NULL::VARCHAR AS from_route_id,
       NULL::VARCHAR AS to_route_id, journeyref AS from_trip_id, onwardjourneyref AS to_trip_id,
       MAP {0: 3, 1: 0, 2: 1}[transfer_type] AS transfer_type"""

GTFS_TRANSFERS = f"""{_FEED_WITH_CLAUSE}
SELECT {_TRANSFER_COLUMNS}
FROM resolved SEMI JOIN trips a ON a.id = journeyref SEMI JOIN trips b ON b.id = onwardjourneyref
SEMI JOIN exported c ON c.id = pointref SEMI JOIN exported d ON d.id = onwardpointref"""

FULL_FEED_INFO = f"""
WITH {TIMETABLE_CTES}
SELECT 'Example Transit Data' AS feed_publisher_name, 'http://www.example.com' AS feed_publisher_url, 'nl' AS feed_lang,
       '20240314' AS feed_start_date, strftime(max(validdate), '%Y%m%d') AS feed_end_date, 1::BIGINT AS feed_version
FROM stored_days"""

FULL_AGENCY = f"""
SELECT {_AGENCY_COLUMNS} FROM line_route WHERE operatorref IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY operatorref)"""

FULL_ROUTES = f"""
SELECT {_ROUTE_COLUMNS} FROM line_route WHERE lineref IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY lineref)"""

FULL_SHAPES = """
SELECT id AS shape_id, p.latitude AS shape_pt_lat, p.longitude AS shape_pt_lon, p.pointorder AS shape_pt_sequence,
       p.distancefromstart AS shape_dist_traveled
FROM (SELECT id, unnest(points) AS p FROM line_route)"""

FULL_CALENDAR_DATES = f"""
WITH {TIMETABLE_CTES}
SELECT condition_id AS service_id, strftime(validdate, '%Y%m%d') AS date, 1 AS exception_type FROM available"""

FULL_TRANSFERS = f"WITH {TIMETABLE_CTES} SELECT {_TRANSFER_COLUMNS} FROM resolved"

FULL_STOPS = f"""
SELECT if(isarea, 'stoparea:', '') || id AS stop_id, {_LOCATION_COLUMNS}, isarea::INT AS location_type,
       if(isarea, NULL, 'stoparea:' || stoparearef) AS parent_station,
       if(isarea OR stoparearef IS NULL, timezone, NULL) AS stop_timezone, 0 AS wheelchair_boarding,
       if(isarea, NULL, platformcode) AS platform_code
FROM stopplace s WHERE isarea OR isscheduled"""

FULL_TRIPS = f"""
WITH {TIMETABLE_CTES}
SELECT lineref AS route_id, availabilityconditionref AS service_id, id AS trip_id, headsign AS trip_headsign,
       name AS trip_short_name, productcategory AS trip_long_name, {_DIRECTION_EXPR},
       if(blockref LIKE 'RAIL:%', blockref, NULL) AS block_id, route AS shape_id, {_WHEELCHAIR_EXPR},
       if(bicycleallowed, 2, NULL) AS trip_bikes_allowed
FROM real_journeys"""

FULL_STOP_TIMES = f"""
WITH {TIMETABLE_CTES}
SELECT {_stop_time_columns("destination")}, distancefromstartroute AS shape_dist_traveled FROM calls
JOIN real_journeys USING (id)"""
