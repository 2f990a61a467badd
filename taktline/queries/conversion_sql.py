"""DuckDB reference SQL for the conversion queries."""

from taktline.queries.shared_sql import ROUTE_KEY_COLUMNS, STAGING_CTES, TRIP_DAY_CTES

PATTERN_KEY = (
    f"concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}, dep_stop_nr, arr_stop_nr, notice)"
)
PROFILE_KEY = (
    f"concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}, line_dir_nr, timing_group_nr)"
)

# One row per trip and route position it covers.
PATTERN_COVERAGE_CTES = f"""
spans AS (
    SELECT trip_row,
           min(line_consec_nr) FILTER ((stop_nr, stop_type_nr, stopping_point_nr)
                                       = (dep_stop_nr, dep_stop_type_nr, dep_stopping_point_nr)) AS low,
           max(line_consec_nr) FILTER ((stop_nr, stop_type_nr, stopping_point_nr)
                                       = (arr_stop_nr, arr_stop_type_nr, arr_stopping_point_nr)) AS high
    FROM delivered JOIN course USING ({ROUTE_KEY_COLUMNS}) GROUP BY 1),
covered AS (
    SELECT * EXCLUDE (lid_travel_time_type), {PATTERN_KEY} AS pattern_key,
           concat_ws(':', 'NET', stop_nr, stopping_point_nr) AS stop_key
    FROM delivered JOIN spans USING (trip_row) JOIN course USING ({ROUTE_KEY_COLUMNS}) WHERE line_consec_nr BETWEEN low AND high),
pattern_points AS (SELECT DISTINCT pattern_key, {ROUTE_KEY_COLUMNS}, line_consec_nr, stop_key FROM covered)"""

PROFILE_CTES = f"""
offsets AS (
    SELECT {ROUTE_KEY_COLUMNS}, timing_group_nr, {PROFILE_KEY} AS profile_key, a.line_consec_nr,
           coalesce(a.stopping_time, 0) AS dwell,
           (sum(coalesce(b.tt_rel, 0))
               + coalesce(list_sum(list(b.stopping_time ORDER BY b.line_consec_nr)[2:-2]), 0))::BIGINT AS drive
    FROM timings a JOIN timings b USING ({ROUTE_KEY_COLUMNS}, timing_group_nr) WHERE b.line_consec_nr <= a.line_consec_nr
    GROUP BY ALL),
profiles AS (SELECT profile_key, count(*) AS point_count,
    list([line_consec_nr, drive, dwell] ORDER BY line_consec_nr) AS content
             FROM offsets GROUP BY 1)"""

STOP_POINT_CTES = """
delivered_points AS (
    SELECT concat_ws(':', 'NET', stop_nr, stopping_point_nr) AS operator_id,
           stop_nr || ':' || stopping_point_nr AS privatecode,
           'NET:' || stop_nr AS stoparearef, full_name AS name, place AS town,
           ((stopping_point_pos_y + 0 * stopping_point_pos_x) * 0.000001)::DECIMAL(10, 6) AS latitude,
           ((stopping_point_pos_x + 0 * stopping_point_pos_y) * 0.000001)::DECIMAL(10, 6) AS longitude
    FROM platforms JOIN named_stops USING (stop_nr)
    QUALIFY row_number() OVER (PARTITION BY stop_nr, stopping_point_nr ORDER BY version DESC, stop_type_nr) = 1)"""

# One iteration of Vincenty's formula for the distance on the WGS84 ellipsoid.
_VINCENTY_STEP = """
    SELECT route_key, line_consec_nr, u1, u2, gap, f,
           sqrt((cos(u2) * sin(s.lam)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(s.lam)) ** 2) AS sine{n},
           sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(s.lam) AS cosine{n}, atan2(sine{n}, cosine{n}) AS sigma{n},
           cos(u1) * cos(u2) * sin(s.lam) / nullif(sine{n}, 0) AS bearing{n}, 1 - bearing{n} ** 2 AS slant{n},
           if(slant{n} = 0, 0, cosine{n} - 2 * sin(u1) * sin(u2) / slant{n}) AS mid{n},
           f / 16 * slant{n} * (4 + f * (4 - 3 * slant{n})) AS c{n},
           gap + (1 - c{n}) * f * bearing{n}
               * (sigma{n} + c{n} * sine{n} * (mid{n} + c{n} * cosine{n} * (2 * mid{n} ** 2 - 1))) AS lam"""
_VINCENTY_CTES = ",".join(
    f"step{n} AS ({_VINCENTY_STEP.format(n=n)} FROM step{n - 1} s)" for n in range(1, 7)
)

ROUTE_POINT_CTES = f"""
located AS (
    SELECT concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}) AS route_key, * EXCLUDE (lid_travel_time_type),
           concat_ws(':', 'NET', stop_nr, stopping_point_nr) AS stop_key,
           stopping_point_pos_y * 0.000001 AS lat, stopping_point_pos_x * 0.000001 AS lon
    FROM course LEFT JOIN (SELECT DISTINCT * FROM platforms WHERE stopping_point_pos_x IS NOT NULL
                           AND stopping_point_pos_y IS NOT NULL) USING (version, stop_nr, stop_type_nr,
                           stopping_point_nr)),
step0 AS (
    SELECT b.route_key, b.line_consec_nr, 1 / 298.257223563 AS f, atan((1 - f) * tan(radians(a.lat))) AS u1,
           atan((1 - f) * tan(radians(b.lat))) AS u2, radians(b.lon - a.lon) AS gap, gap AS lam
    FROM located a JOIN located b ON a.route_key = b.route_key AND a.line_consec_nr + 1 = b.line_consec_nr),
{_VINCENTY_CTES},
lengths AS (
    SELECT route_key, line_consec_nr, slant6 * (1 / (1 - f) ** 2 - 1) AS u,
           u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS k,
           6378137 * (1 - f) * (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))))
               * (sigma6 - k * sine6 * (mid6 + k / 4 * (cosine6 * (2 * mid6 ** 2 - 1)
                  - k / 6 * mid6 * (4 * sine6 ** 2 - 3) * (4 * mid6 ** 2 - 3)))) AS metres
    FROM step6),
route_points AS (
    SELECT *, list_sum(list(coalesce(metres, 0)) OVER (PARTITION BY route_key ORDER BY line_consec_nr)) AS distance
    FROM located LEFT JOIN lengths USING (route_key, line_consec_nr))"""

CONVERT_DELIVERY = f"""
WITH {STAGING_CTES}
SELECT 'version' AS entity, 'NET:' || version AS natural_key, NULL::VARCHAR AS parent_key FROM set_version
UNION SELECT 'operator', 'NET:' || branch_nr, NULL FROM branches
UNION SELECT 'productcategory', concat_ws(':', 'NET', version, str_veh_type), NULL FROM vehicles
UNION SELECT 'line', concat_ws(':', 'NET', version, line_nr), NULL FROM lines
UNION SELECT 'stoppoint', concat_ws(':', 'NET', stop_nr, stopping_point_nr), 'NET:' || stop_nr FROM platforms
UNION SELECT 'stoparea', 'NET:' || stop_nr, NULL FROM platforms
UNION SELECT 'route', concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}), concat_ws(':', 'NET', version, line_nr) FROM course
UNION SELECT 'journeypattern', {PATTERN_KEY}, concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}) FROM rec_trip
      WHERE dep_stop_nr IN (SELECT stop_nr FROM stops) AND arr_stop_nr IN (SELECT stop_nr FROM stops)
UNION SELECT 'journey', concat_ws(':', 'NET', version, trip_id, row_number() OVER (PARTITION BY version, trip_id)), NULL
      FROM rec_trip"""

VALIDATE_DELIVERY = f"""
WITH {STAGING_CTES},
findings AS (
    SELECT version, 'trip_route' AS rule FROM rec_trip ANTI JOIN course USING ({ROUTE_KEY_COLUMNS})
    UNION ALL SELECT version, 'trip_timing' FROM rec_trip ANTI JOIN timings USING ({ROUTE_KEY_COLUMNS}, timing_group_nr)
    UNION ALL SELECT version, 'trip_stop' FROM rec_trip
              WHERE dep_stop_nr NOT IN (SELECT stop_nr FROM stops) OR arr_stop_nr NOT IN (SELECT stop_nr FROM stops)
    UNION ALL SELECT version, 'trip_vehicle' FROM rec_trip ANTI JOIN vehicles USING (version, veh_type_nr)
    UNION ALL (SELECT version, 'trip_repeat' FROM rec_trip
        QUALIFY row_number() OVER (PARTITION BY version, trip_id) > 1)
    UNION ALL SELECT version, 'course_line' FROM course ANTI JOIN lines USING (version, line_nr)
    UNION ALL SELECT version, 'course_position' FROM course
              ANTI JOIN (FROM platforms WHERE stopping_point_pos_x IS NOT NULL AND stopping_point_pos_y IS NOT NULL)
              USING (version, stop_nr, stop_type_nr, stopping_point_nr)
    UNION ALL SELECT version, 'stop_name_missing' FROM stops WHERE stop_name IS NULL OR place IS NULL
    UNION ALL SELECT version, 'stop_name_long' FROM stops WHERE length(place) + length(stop_name) + 2 > 255
    UNION ALL SELECT version, 'line_branch' FROM lines ANTI JOIN branches USING (branch_nr))
SELECT version, rule, count(*) AS violations FROM findings GROUP BY ALL"""

BUILD_VERSIONS = """
SELECT 'NET:' || version AS operator_id, version || ':' AS privatecode, 'NET' AS datasource,
       period_date_from AS startdate, period_date_to AS enddate, version_text AS description
FROM set_version"""

BUILD_OPERATORS = f"""
WITH {STAGING_CTES}
SELECT 'NET:' || branch_nr AS operator_id, branch_nr::VARCHAR AS privatecode,
       first(branch_name ORDER BY version DESC, branch_name NULLS LAST) AS name,
       'http://www.example.com' AS url, 'de' AS language, 'Europe/Amsterdam' AS timezone
FROM branches GROUP BY branch_nr"""

BUILD_PRODUCT_CATEGORIES = f"""
WITH {STAGING_CTES}
SELECT concat_ws(':', 'NET', version, str_veh_type) AS operator_id, str_veh_type AS shortname,
       min(veh_type_text) AS name
FROM vehicles GROUP BY version, str_veh_type"""

_MODE_EXPR = """CASE
    WHEN veh_type_text IS NULL OR veh_type_text = 'SEV' OR regexp_matches(lower(veh_type_text), 'bus|taxi') THEN 'BUS'
    WHEN regexp_matches(lower(veh_type_text), 'straßenbahn|strassenbahn|tangobahn|variobahn') THEN 'TRAM'
    WHEN regexp_matches(lower(veh_type_text), 'schwebebahn|u-bahn') THEN 'METRO'
    WHEN regexp_matches(lower(veh_type_text), 'bahn|zug') THEN 'TRAIN'
    WHEN regexp_matches(lower(veh_type_text), 'schiff') THEN 'BOAT' ELSE veh_type_text END"""

CLASSIFY_VEHICLE_MODES = (
    f"WITH {STAGING_CTES} SELECT *, {_MODE_EXPR} AS mode FROM vehicles"
)

BUILD_LINES = f"""
WITH {STAGING_CTES},
modes AS (
    SELECT version, line_nr, max({_MODE_EXPR}) AS greatest_mode
    FROM rec_trip LEFT JOIN vehicles USING (version, veh_type_nr) GROUP BY ALL)
SELECT concat_ws(':', 'NET', version, line_nr) AS operator_id, branch_nr AS operatorref,
       coalesce(line_name, '') AS publiccode, coalesce(greatest_mode, 'BUS') AS transportmode
FROM lines LEFT JOIN modes USING (version, line_nr)
QUALIFY row_number() OVER (PARTITION BY version, line_nr ORDER BY branch_nr, line_name NULLS LAST) = 1"""

BUILD_STOP_POINTS = f"WITH {STAGING_CTES}, {STOP_POINT_CTES} FROM delivered_points"

BUILD_STOP_AREAS = f"""
WITH {STAGING_CTES}
SELECT 'NET:' || stop_nr AS operator_id, stop_nr::VARCHAR AS privatecode, full_name AS name, place AS town,
       (round(avg(stopping_point_pos_y + 0 * stopping_point_pos_x))::BIGINT * 0.000001)::DECIMAL(10, 6) AS latitude,
       (round(avg(stopping_point_pos_x + 0 * stopping_point_pos_y))::BIGINT * 0.000001)::DECIMAL(10, 6) AS longitude
FROM platforms JOIN named_stops USING (stop_nr) GROUP BY stop_nr, full_name, place"""

BUILD_DESTINATIONS = f"""
WITH {STAGING_CTES},
ends AS (SELECT b.*, a.place AS origin FROM rec_trip
         JOIN named_stops a ON a.stop_nr = dep_stop_nr JOIN named_stops b ON b.stop_nr = arr_stop_nr)
SELECT 'NET:' || stop_nr AS operator_id, stop_nr::VARCHAR AS privatecode, stop_name AS name, stop_name AS shortname
FROM ends WHERE origin = place
UNION SELECT 'NET:P' || stop_nr, stop_nr::VARCHAR, full_name, place FROM ends WHERE origin != place"""

BUILD_ROUTES = f"""
SELECT DISTINCT concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}) AS operator_id, concat_ws(':', 'NET', version, line_nr) AS lineref
FROM lid_course"""

BUILD_ROUTE_POINTS = f"""
WITH {STAGING_CTES}, {ROUTE_POINT_CTES}
SELECT route_key AS routeref, concat_ws(':', 'NET', version, line_nr) AS lineref, line_consec_nr AS pointorder,
       stop_key AS privatecode, round(lat, 5)::DECIMAL(9, 5) AS latitude, round(lon, 5)::DECIMAL(9, 5) AS longitude,
       distance AS distancefromstart
FROM route_points"""

BUILD_PATTERNS = f"""
WITH {STAGING_CTES}
SELECT {PATTERN_KEY} AS operator_id, concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}) AS routeref, line_dir_nr AS directiontype,
       if(a.place = b.place, 'NET:', 'NET:P') || arr_stop_nr AS destinationdisplayref, count(*) AS trip_count
FROM rec_trip JOIN named_stops a ON a.stop_nr = dep_stop_nr JOIN named_stops b ON b.stop_nr = arr_stop_nr
GROUP BY ALL"""

BUILD_PATTERN_POINTS = f"""
WITH {STAGING_CTES}, {PATTERN_COVERAGE_CTES}
SELECT pattern_key AS journeypatternref, line_consec_nr AS pointorder, stop_key AS pointref, onwardpointref
FROM pattern_points LEFT JOIN (
    SELECT {ROUTE_KEY_COLUMNS}, line_consec_nr + 1 AS line_consec_nr,
           concat_ws(':', 'NET', stop_nr, stopping_point_nr) AS onwardpointref
    FROM course) USING ({ROUTE_KEY_COLUMNS}, line_consec_nr)"""

LOCATE_PATTERN_POINTS = f"""
WITH RECURSIVE {STAGING_CTES}, {PATTERN_COVERAGE_CTES}, {ROUTE_POINT_CTES},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY pattern_key ORDER BY line_consec_nr) AS step
    FROM pattern_points JOIN (SELECT {ROUTE_KEY_COLUMNS}, stop_key, list(distance ORDER BY line_consec_nr) AS visits
                              FROM route_points GROUP BY ALL) USING ({ROUTE_KEY_COLUMNS}, stop_key)),
walk AS (
    SELECT pattern_key, step, line_consec_nr, visits[1] AS reached FROM steps WHERE step = 1
    UNION ALL
    SELECT s.pattern_key, s.step, s.line_consec_nr, [metres FOR metres IN s.visits IF metres >= w.reached][1]
    FROM walk w JOIN steps s ON s.pattern_key = w.pattern_key AND s.step = w.step + 1)
SELECT pattern_key AS journeypatternref, line_consec_nr AS pointorder, reached AS distancefromstartroute FROM walk"""

EXPAND_RESTRICTIONS = f"WITH {STAGING_CTES}, {TRIP_DAY_CTES} SELECT version, restriction, day AS marked_day FROM marked"

BUILD_SERVICE_DAYS = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}
SELECT concat_ws(':', 'NET', version, day_attribute_nr, restriction) AS condition_key, day AS service_date
FROM trip_days"""

BUILD_AVAILABILITY = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}
SELECT concat_ws(':', 'NET', version, day_attribute_nr, restriction) AS operator_id, 'NET' AS unitcode,
       'NET:' || version AS versionref, min(day) AS fromdate, max(day) AS todate, count(*) AS day_count
FROM trip_days GROUP BY version, day_attribute_nr, restriction"""

BUILD_TIMING_POINTS = f"""
WITH {STAGING_CTES}, {PROFILE_CTES}
SELECT profile_key, line_consec_nr AS pointorder, drive AS totaldrivetime, dwell AS stopwaittime FROM offsets"""

# Omits profile_hash, whose value is implementation-specific.
DEDUPE_TIMING_PROFILES = f"""
WITH {STAGING_CTES}, {PROFILE_CTES}
SELECT profile_key, point_count, count(*) OVER w AS group_size, min(profile_key) OVER w AS first_key
FROM profiles WINDOW w AS (PARTITION BY content)"""

BUILD_JOURNEYS = f"""
WITH {STAGING_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY version, trip_id ORDER BY line_nr, departure_time, line_dir_nr,
        str_line_var,
        timing_group_nr, trip_id_printing, train_nr, dep_stop_nr, dep_stop_type_nr, dep_stopping_point_nr, arr_stop_nr,
        arr_stop_type_nr, arr_stopping_point_nr, veh_type_nr, day_attribute_nr, restriction, notice) AS n
    FROM rec_trip)
SELECT concat_ws(':', 'NET', version, trip_id, n) AS operator_id,
       concat_ws(':', 'NET', version, line_nr, trip_id) AS privatecode,
       concat_ws(':', 'NET', version, day_attribute_nr, restriction) AS availabilityconditionref,
       {PATTERN_KEY} AS journeypatternref, {PROFILE_KEY} AS timedemandgroupref,
       concat_ws(':', 'NET', version, str_veh_type) AS productcategoryref, departure_time AS departuretime,
       coalesce(trip_id_printing, train_nr, trip_id)::VARCHAR AS name,
       CASE WHEN regexp_matches(lower(veh_type_text), 'niederflurbus') THEN true END AS lowfloor,
       regexp_matches(lower(veh_type_text), 'taxi|rufbus') AS ondemand
FROM numbered LEFT JOIN vehicles USING (version, veh_type_nr)"""

DELIVERY_STOP_TIMES = f"""
WITH {STAGING_CTES}, {PATTERN_COVERAGE_CTES}, {PROFILE_CTES}
SELECT version, line_nr, trip_id, line_consec_nr AS stop_sequence, stop_key, departure_time + drive AS arrival_seconds,
       arrival_seconds + dwell AS departure_seconds,
       arrival_seconds - arg_min(drive, line_consec_nr) OVER (PARTITION BY trip_row) AS rebased_arrival_seconds
FROM covered JOIN offsets USING ({ROUTE_KEY_COLUMNS}, timing_group_nr, line_consec_nr)"""
