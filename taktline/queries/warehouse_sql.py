"""DuckDB SQL for the warehouse queries."""

from taktline.queries.shared_sql import TIMETABLE_CTES

# Each entry is (table, column, rule, SQL clause that selects the violating rows).
_CONSTRAINTS = (
    *(
        (table, "id", "primary_key", "QUALIFY row_number() OVER (PARTITION BY id) > 1")
        for table in (
            "journey",
            "journeypattern",
            "availabilitycondition",
            "stopplace",
            "line_route",
        )
    ),
    *(
        (
            table,
            column,
            "foreign_key",
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target})",
        )
        for table, column, target in (
            ("journey", "availabilityconditionref", "id FROM availabilitycondition"),
            ("journey", "journeypatternref", "id FROM journeypattern"),
            (
                "journey",
                "timedemandgroupref",
                "timedemandgroupref FROM pointintimedemandgroup",
            ),
            ("journeypattern", "routeref", "id FROM line_route"),
            ("pointinjourneypattern", "journeypatternref", "id FROM journeypattern"),
            ("pointinjourneypattern", "pointref", "id FROM points"),
            ("pointinjourneypattern", "onwardpointref", "id FROM points"),
            ("stopplace", "stoparearef", "id FROM areas"),
        )
    ),
    ("stopplace", "latitude", "not_null", "WHERE NOT isarea AND latitude IS NULL"),
    ("stopplace", "longitude", "not_null", "WHERE NOT isarea AND longitude IS NULL"),
    (
        "line_route",
        "publiccode",
        "not_null",
        "WHERE lineref IS NOT NULL AND publiccode IS NULL",
    ),
    (
        "line_route",
        "transportmode",
        "not_null",
        "WHERE lineref IS NOT NULL AND transportmode IS NULL",
    ),
    ("stopplace", "name", "length", "WHERE length(name) > 255"),
    ("journeypattern", "destination", "length", "WHERE length(destination) > 255"),
    ("line_route", "line_name", "length", "WHERE length(line_name) > 255"),
    ("line_route", "color_shield", "length", "WHERE length(color_shield) > 6"),
    ("line_route", "color_text", "length", "WHERE length(color_text) > 6"),
)

CHECK_CONSTRAINTS = f"WITH {TIMETABLE_CTES} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations"
    f" FROM (FROM {table} {violation_filter})"
    for table, column, rule, violation_filter in _CONSTRAINTS
)

SCHEDULED_STOP_POINTS = f"""
WITH {TIMETABLE_CTES} SELECT * EXCLUDE (isarea, isscheduled, isfarestation, loaded_at) FROM scheduled"""

SERVICE_JOURNEYS = "SELECT * EXCLUDE (isvirtual, notices, transfers, loaded_at) FROM journey WHERE isvirtual = false"

SERVICE_DAYS = f"""
WITH {TIMETABLE_CTES} SELECT condition_id AS availabilityconditionref, validdate AS service_date FROM available"""

ACTIVE_AVAILABILITY = f"""
WITH {TIMETABLE_CTES}
SELECT condition_id AS id, operator_id, unitcode, version_key, min(validdate) AS startdate, max(validdate) AS todate,
       count(*) AS day_count, min(validdate) FILTER (validdate >= DATE '2024-03-14') AS current_startdate,
       count(*) FILTER (validdate >= DATE '2024-03-14') AS current_day_count
FROM available GROUP BY 1, 2, 3, 4"""

ACTIVE_JOURNEYS = f"""
WITH {TIMETABLE_CTES}
SELECT id, j.operator_id, journeypatternref, departuretime, min(validdate) AS first_day, max(validdate) AS last_day,
       max(validdate) >= DATE '2024-03-14' AS is_current
FROM real_journeys j JOIN available ON condition_id = availabilityconditionref GROUP BY ALL"""

_LINKS_CTE = """
links AS (SELECT journeypatternref, a.pointref AS from_pointref, arg_min(b.pointref, b.pointorder) AS to_pointref
          FROM served a JOIN served b USING (journeypatternref) WHERE b.pointorder > a.pointorder
          GROUP BY journeypatternref, a.pointorder, a.pointref)"""

SCHEDULED_LINKS = f"""
WITH {TIMETABLE_CTES}, {_LINKS_CTE}
SELECT from_pointref, to_pointref, count(DISTINCT journeypatternref) AS patterns FROM links GROUP BY ALL"""

LINE_LINKS = f"""
WITH {TIMETABLE_CTES}, {_LINKS_CTE}
SELECT DISTINCT lineref, from_pointref, to_pointref
FROM links JOIN journeypattern p ON p.id = journeypatternref JOIN line_route r ON r.id = routeref
WHERE lineref IS NOT NULL"""

ENCODE_CALENDAR_BITMAPS = f"""
WITH {TIMETABLE_CTES},
spans AS (SELECT condition_id, min(validdate) AS validfrom, max(validdate) AS validto, list(validdate) AS days
    FROM available GROUP BY 1)
SELECT condition_id, validfrom,
       array_to_string([list_contains(days, validfrom + i::INT)::INT FOR i IN range(validto - validfrom + 1)],
           '') AS bitmap,
       len(days) AS day_count
FROM spans"""

# Each journey's retention status, and the journeys and pattern points retained after cleanup.
JOURNEY_RETENTION_CTES = """
verdicts AS (
    SELECT id, last_day, CASE WHEN last_day >= DATE '2024-03-14' THEN 'current'
                              WHEN privatecode LIKE 'CITY:%' THEN 'exempt' ELSE 'expired' END AS status
    FROM journey LEFT JOIN (SELECT condition_id, max(validdate) AS last_day FROM available GROUP BY 1)
        ON condition_id = availabilityconditionref),
kept_journeys AS (FROM journey WHERE id IN (SELECT id FROM verdicts WHERE status != 'expired')),
kept_points AS (FROM pointinjourneypattern SEMI JOIN kept_journeys USING (journeypatternref)),
named_points AS (SELECT pointref AS id FROM kept_points UNION SELECT onwardpointref FROM kept_points)"""

EXPIRE_JOURNEYS = f"""
WITH {TIMETABLE_CTES}, {JOURNEY_RETENTION_CTES}
SELECT v.id, v.last_day, v.status, count(entry_no) FILTER ('expired' IN (v.status, onward.status)) AS transfers_removed
FROM verdicts v LEFT JOIN entries e ON e.id = v.id LEFT JOIN newest_journeys USING (onward_journey_key)
LEFT JOIN verdicts onward ON onward.id = onward_id GROUP BY ALL"""

KEEP_LATEST_STOP_POINTS = f"""
WITH {TIMETABLE_CTES},
dated AS (SELECT id, operator_id, if(operator_id IS NULL, id, max(id) OVER (PARTITION BY operator_id)) AS newest_id
    FROM points)
SELECT *, CASE WHEN id = newest_id THEN 'newest' WHEN operator_id NOT LIKE 'RAIL:%' THEN 'other_source'
               WHEN id IN (SELECT unnest([pointref, onwardpointref]) FROM pointinjourneypattern) THEN 'referenced'
               ELSE 'removed' END AS action
FROM dated"""

CLEAN_WAREHOUSE = f"""
WITH {TIMETABLE_CTES}, {JOURNEY_RETENTION_CTES},
kept_patterns AS (FROM journeypattern WHERE id IN (SELECT journeypatternref FROM kept_journeys)),
kept_routes AS (FROM line_route WHERE id IN (SELECT routeref FROM kept_patterns)),
idle AS (FROM points ANTI JOIN named_points USING (id)),
unused AS (FROM idle WHERE operator_id NOT LIKE 'RAIL%'),
gone AS (
    SELECT 'journey' AS table_name, id FROM verdicts WHERE status = 'expired'
    UNION ALL SELECT 'availabilitycondition', c.id FROM availabilitycondition c
    ANTI JOIN kept_journeys ON availabilityconditionref = c.id
    UNION ALL SELECT 'journeypattern', id FROM journeypattern ANTI JOIN kept_patterns USING (id)
    UNION ALL SELECT 'pointinjourneypattern', journeypatternref FROM pointinjourneypattern
    ANTI JOIN kept_journeys USING (journeypatternref)
    UNION ALL SELECT 'pointintimedemandgroup', timedemandgroupref FROM pointintimedemandgroup
              ANTI JOIN kept_journeys USING (timedemandgroupref)
    UNION ALL SELECT 'line_route', id FROM line_route ANTI JOIN kept_routes USING (id)
    UNION ALL SELECT 'stopplace', id FROM unused
    UNION ALL SELECT 'stopplace', a.id FROM areas a
    ANTI JOIN (FROM points ANTI JOIN unused USING (id)) p ON p.stoparearef = a.id
              WHERE a.operator_id NOT LIKE 'RAIL%'
    UNION ALL SELECT 'stopplace', i.id FROM idle i SEMI JOIN points p ON p.operator_id = i.operator_id AND p.id > i.id
              WHERE i.operator_id LIKE 'RAIL:%'
    UNION ALL (SELECT 'line', lineref FROM line_route EXCEPT SELECT 'line', lineref FROM kept_routes)
    UNION ALL (SELECT 'administrativezone', administrativezoneref FROM pointinjourneypattern
               EXCEPT SELECT 'administrativezone', administrativezoneref FROM kept_points))
SELECT table_name, id, count(*) AS removed_rows FROM gone WHERE id IS NOT NULL GROUP BY ALL"""
