"""DuckDB SQL equivalents of the merge queries."""

from taktline.queries.conversion_sql import (
    PATTERN_COVERAGE_CTES,
    PROFILE_CTES,
    STOP_POINT_CTES,
)
from taktline.queries.shared_sql import (
    OUTCOME_CTES,
    ROUTE_KEY_COLUMNS,
    STAGING_CTES,
    TIMETABLE_CTES,
    TRIP_DAY_CTES,
)

IMPORT_DELIVERY = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}, {OUTCOME_CTES}, {TIMETABLE_CTES}
SELECT 'NET' AS datasource, day AS service_date, count(*) AS journeys
FROM dated_trips JOIN outcomes USING (trip_row) WHERE outcome = 'loaded' GROUP BY day
UNION ALL
SELECT datasource, validdate, count(*) FROM real_journeys JOIN available ON condition_id = availabilityconditionref
WHERE datasource != 'NET' GROUP BY ALL"""

IMPORT_DELIVERY_RANGE = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}, {OUTCOME_CTES}, {TIMETABLE_CTES},
effects AS (
    SELECT 'NET' AS datasource, day, 'added' AS effect
    FROM dated_trips JOIN outcomes USING (trip_row) WHERE outcome = 'loaded'
    UNION ALL
    SELECT datasource, validdate,
           if(datasource = 'NET' AND validdate BETWEEN DATE '2024-03-25' AND DATE '2024-04-07'
              OR unitcode = 'CITY:NORTH' AND validdate >= DATE '2024-04-01', 'withdrawn', 'kept')
    FROM real_journeys JOIN available ON condition_id = availabilityconditionref)
SELECT datasource, day AS service_date, count(*) FILTER (effect = 'kept') AS kept,
       count(*) FILTER (effect = 'withdrawn') AS withdrawn, count(*) FILTER (effect = 'added') AS added
FROM effects GROUP BY ALL"""

IMPORT_TIMETABLE_MODEL = f"""
WITH {TIMETABLE_CTES},
loaded AS (
    FROM journey WHERE id IN (SELECT onward_id FROM newest_journeys)
    AND availabilityconditionref IN (SELECT id FROM availabilitycondition)
    AND journeypatternref IN (SELECT id FROM journeypattern)
    AND timedemandgroupref IN (SELECT timedemandgroupref FROM pointintimedemandgroup)),
changes AS (
    SELECT DISTINCT id, stop_key, onward_journey_key, onward_stop_key FROM entries
    WHERE id IN (SELECT id FROM loaded) AND onward_journey_key IN (SELECT operator_id FROM loaded)
    AND stop_key IN (SELECT operator_id FROM points) AND onward_stop_key IN (SELECT operator_id FROM points))
SELECT j.operator_id, departuretime, p.operator_id AS pattern_key,
       (SELECT count(*) FROM available WHERE condition_id = availabilityconditionref) AS service_days,
       if(notice_key IS NOT NULL AND list_unique(notices) > 0,
          array_to_string(list_sort(list_distinct(notices)), '|'), NULL) AS notice_texts,
       (SELECT count(*) FROM changes WHERE changes.id = j.id) AS transfers_out,
       (SELECT count(*) FROM changes WHERE onward_journey_key = j.operator_id) AS transfers_in
FROM loaded j JOIN journeypattern p ON p.id = journeypatternref"""

RELOAD_DELIVERY = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}
SELECT 'operator' AS item, count(DISTINCT branch_nr) AS row_count FROM branches
UNION ALL SELECT 'line', count(DISTINCT (version, line_nr)) FROM lines
UNION ALL SELECT 'route', count(DISTINCT ({ROUTE_KEY_COLUMNS})) FROM course
UNION ALL SELECT 'stoppoint', count(DISTINCT (stop_nr, stopping_point_nr)) FROM platforms
UNION ALL SELECT 'stoparea', count(DISTINCT stop_nr) FROM platforms
UNION ALL SELECT 'condition', 2 * count(DISTINCT (version, day_attribute_nr, restriction)) FROM trip_days
UNION ALL SELECT 'available_day', count(*) FROM trip_days
UNION ALL SELECT 'superseded_day', count(*) FROM trip_days"""

SCREEN_VERSIONS = """
SELECT 'NET:' || version AS operator_id, version || ':' AS privatecode, period_date_from AS startdate,
       period_date_to AS enddate, version_text AS description, version_key IS NOT NULL AS seen,
       CASE WHEN enddate - startdate IS NULL THEN 'missing_date' WHEN enddate < startdate THEN 'reversed_period'
            WHEN length(version_text) > 255 THEN 'long_description' END AS error,
       if(error IS NULL, if(seen, 'known', 'new'), 'rejected') AS status
FROM set_version LEFT JOIN (SELECT DISTINCT version_key
    FROM availabilitycondition) ON version_key = 'NET:' || version"""

KNOWN_VERSIONS = """
SELECT DISTINCT datasource, version_key AS operator_id, true AS accepted
FROM availabilitycondition WHERE version_key IS NOT NULL"""

UPSERT_STOP_AREAS = f"""
WITH {STAGING_CTES}, {TIMETABLE_CTES}
SELECT 'NET:' || stop_nr AS operator_id, full_name AS name, place AS town,
       max(id) FILTER (a.name IS NOT DISTINCT FROM full_name AND a.town IS NOT DISTINCT FROM place) AS reused_id,
       if(reused_id IS NULL, if(count(id) > 0, 'revised', 'inserted'), 'reused') AS action,
       count(id) + (reused_id IS NULL)::INT AS revisions
FROM named_stops LEFT JOIN areas a ON a.operator_id = 'NET:' || stop_nr
WHERE stop_nr IN (SELECT stop_nr FROM platforms) GROUP BY stop_nr, full_name, place"""

UPSERT_STOP_POINTS = f"""
WITH {STAGING_CTES}, {STOP_POINT_CTES}, {TIMETABLE_CTES},
parented AS (
    SELECT *, (SELECT max(id) FROM areas a WHERE a.operator_id = d.stoparearef AND a.name IS NOT DISTINCT FROM d.name
               AND a.town IS NOT DISTINCT FROM d.town) AS area_id
    FROM delivered_points d)
SELECT operator_id, area_id,
       max(id) FILTER (isscheduled AND publiccode IS NULL AND s.stoparearef = area_id
           AND s.name IS NOT DISTINCT FROM d.name AND s.town IS NOT DISTINCT FROM d.town
           AND round(s.latitude * 1e6) IS NOT DISTINCT FROM (d.latitude * 1000000)::BIGINT
           AND round(s.longitude * 1e6) IS NOT DISTINCT FROM (d.longitude * 1000000)::BIGINT) AS reused_id,
       if(reused_id IS NULL, if(count(id) > 0, 'revised', 'inserted'), 'reused') AS action
FROM parented d LEFT JOIN points s USING (operator_id) GROUP BY operator_id, area_id"""

UPSERT_ROUTES = f"""
WITH {STAGING_CTES},
placed AS (SELECT DISTINCT version, stop_nr, stop_type_nr, stopping_point_nr, true AS is_placed FROM platforms
           WHERE stopping_point_pos_x IS NOT NULL AND stopping_point_pos_y IS NOT NULL),
routes AS (
    SELECT concat_ws(':', 'NET', {ROUTE_KEY_COLUMNS}) AS operator_id, concat_ws(':', 'NET', version, line_nr) AS line_key,
           count(*) AS delivered_points, count(*) - count(is_placed) AS unplaced_points
    FROM course LEFT JOIN placed USING (version, stop_nr, stop_type_nr, stopping_point_nr) GROUP BY ALL)
SELECT operator_id, line_key, id AS reused_id, if(id IS NULL, 'inserted', 'reused') AS action, delivered_points,
       unplaced_points, if(id IS NULL, delivered_points - unplaced_points, coalesce(len(points), 0)) AS points_after
FROM routes LEFT JOIN line_route USING (operator_id, line_key)
QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY id DESC) = 1"""

UPSERT_TIMING_PROFILES = f"""
WITH {STAGING_CTES}, {PROFILE_CTES},
kept AS (SELECT timedemandgroupref,
    list([pointorder, totaldrivetime::BIGINT, stopwaittime] ORDER BY pointorder) AS content
         FROM pointintimedemandgroup GROUP BY 1)
SELECT profile_key, reused_id,
       CASE WHEN reused_id IS NOT NULL THEN 'reused'
            WHEN profile_key = min(profile_key) OVER (PARTITION BY content) THEN 'inserted' ELSE 'shared' END AS action,
       point_count
FROM profiles LEFT JOIN (SELECT content, max(timedemandgroupref) AS reused_id FROM kept GROUP BY 1) USING (content)"""

UPSERT_PATTERNS = f"""
WITH {STAGING_CTES}, {PATTERN_COVERAGE_CTES}, {TIMETABLE_CTES},
known AS (SELECT operator_id FROM points WHERE operator_id IS NOT NULL
          UNION SELECT concat_ws(':', 'NET', stop_nr, stopping_point_nr) FROM platforms),
offered AS (SELECT pattern_key AS operator_id, line_dir_nr, count(*) AS point_count,
                   count(*) FILTER (stop_key NOT IN (FROM known)) AS unknown_stops,
                   list((line_consec_nr, stop_key) ORDER BY line_consec_nr) AS content
            FROM pattern_points GROUP BY ALL),
kept AS (SELECT journeypatternref AS id, list((pointorder, coalesce(operator_id, '')) ORDER BY pointorder) AS content
         FROM pointinjourneypattern LEFT JOIN points ON points.id = pointref GROUP BY 1)
SELECT operator_id, point_count,
       max(id) FILTER (directiontype = line_dir_nr AND kept.content = offered.content) AS reused_id,
       if(reused_id IS NULL, if(count(id) > 0, 'revised', 'inserted'), 'reused') AS action, unknown_stops
FROM offered LEFT JOIN journeypattern USING (operator_id) LEFT JOIN kept USING (id)
GROUP BY operator_id, point_count, unknown_stops"""

LOAD_JOURNEYS = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}, {OUTCOME_CTES}
SELECT version, line_nr, trip_id, departure_time, outcome FROM outcomes"""

REPLACE_JOURNEYS = f"""
WITH {TIMETABLE_CTES},
swaps AS (
    SELECT operator_id, first(id ORDER BY loaded_at, id) AS old_id, last(id ORDER BY loaded_at, id) AS new_id,
           max(loaded_at) AS swapped_at
    FROM journey GROUP BY 1 HAVING max(loaded_at) > min(loaded_at))
SELECT if(j.id = new_id, old_id, j.id) AS id, j.id AS source_id, operator_id, availabilityconditionref, departuretime,
       (SELECT count(*) FROM entries e LEFT JOIN swaps t ON t.operator_id = e.onward_journey_key
        WHERE e.id = j.id AND (t.swapped_at IS NULL OR j.loaded_at >= t.swapped_at)) AS transfer_count
FROM journey j LEFT JOIN swaps USING (operator_id) WHERE j.id IS DISTINCT FROM old_id"""

SUPERSEDE_BY_SOURCE = f"""
WITH {TIMETABLE_CTES},
chosen AS (SELECT *, datasource IN ('NET', 'PORT') OR (datasource = 'RAIL' AND validdate >= DATE '2024-04-01')
                     OR (datasource = 'ZONE' AND validdate BETWEEN DATE '2024-03-25' AND DATE '2024-04-07') AS withdrawn
           FROM stored_days)
SELECT condition_id, validdate, c.isavailable AND NOT withdrawn AS isavailable, withdrawn
       AND c.isavailable IS NOT FALSE AS changed
FROM chosen c"""

SUPERSEDE_BY_UNIT = f"""
WITH {TIMETABLE_CTES},
chosen AS (SELECT condition_id, validdate, coalesce(unitcode = 'CITY:NORTH'
                  OR (unitcode = 'ZONE:NORTH' AND validdate >= DATE '2024-04-01')
                  OR (unitcode = 'COACH:NORTH' AND validdate BETWEEN DATE '2024-03-25' AND DATE '2024-04-14'),
                  false) AS withdrawn
           FROM available)
SELECT id AS condition_id, unitcode, count(*) FILTER (withdrawn) AS withdrawn_days,
       count(*) FILTER (NOT withdrawn) AS available_days, max(validdate) FILTER (NOT withdrawn) AS last_available
FROM availabilitycondition LEFT JOIN chosen ON chosen.condition_id = id GROUP BY id, unitcode"""

# Excludes group_id because its value is arbitrary.
MERGE_NOTICE_GROUPS = """
SELECT notice_key, first_journey, unnest(members) AS notice, journeys, action FROM (
    SELECT notice_key, list_sort(list_distinct(notices)) AS members, min(id) AS first_journey, count(*) AS journeys,
           CASE WHEN max(loaded_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'kept'
                WHEN min(loaded_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'reused' ELSE 'added' END AS action
    FROM journey WHERE notice_key IS NOT NULL GROUP BY 1, 2)"""

LOAD_TRANSFERS = f"WITH {TIMETABLE_CTES} FROM resolved"
