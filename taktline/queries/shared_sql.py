"""Common table expressions (CTEs) shared by the DuckDB queries.

The queries favour readability over performance: they join each journey to all of its calls and service
days, whereas the Spark jobs aggregate first.
"""

ROUTE_KEY_COLUMNS = "version, line_nr, line_dir_nr, str_line_var"

# Flatten the nested delivery tables.
STAGING_CTES = f"""
branches AS (SELECT version, unnest(branch, recursive := true) FROM set_version),
vehicles AS (SELECT DISTINCT * FROM (SELECT version, unnest(set_vehicle_type, recursive := true) FROM set_version)),
lines AS (SELECT DISTINCT * FROM (SELECT version, unnest(rec_lin_ber, recursive := true) FROM set_version)),
attributes AS (SELECT version, unnest(set_day_attribute, recursive := true) FROM set_version),
day_types AS (SELECT version, unnest(day_type_2_day_attribute, recursive := true) FROM set_version),
company_days AS (SELECT version, unnest(calendar_of_the_company, recursive := true) FROM set_version),
restrictions AS (SELECT version, unnest(service_restriction, recursive := true) FROM set_version),
stops AS (SELECT DISTINCT * FROM rec_stop),
platforms AS (SELECT version, stop_nr, unnest(rec_stopping_points, recursive := true) FROM stops),
named_stops AS (
    SELECT stop_nr, stop_name, place, place || ', ' || stop_name AS full_name FROM stops s
    WHERE version = (SELECT max(version) FROM stops WHERE stop_nr = s.stop_nr)),
course AS (SELECT DISTINCT * FROM lid_course),
timings AS (SELECT {ROUTE_KEY_COLUMNS}, line_consec_nr, unnest(lid_travel_time_type, recursive := true) FROM course),
delivered AS (SELECT *, row_number() OVER () AS trip_row FROM rec_trip)"""

# Requires the restrictions, attributes, day_types, company_days and delivered CTEs.
TRIP_DAY_CTES = """
marked AS (
    SELECT DISTINCT version, restriction, date_from + i::INT AS day
    FROM (SELECT *, unnest(range(least(4 * length(restriction_days), 1024))) AS i FROM restrictions
          WHERE regexp_full_match(restriction_days, '[0-9a-fA-F]+') AND date_from IS NOT NULL)
    WHERE (strpos('0123456789abcdef', lower(restriction_days[i // 4 + 1])) - 1) & (8 >> (i % 4)) > 0),
trip_days AS (
    SELECT DISTINCT version, day_attribute_nr, restriction, day
    FROM (SELECT DISTINCT version, day_attribute_nr, restriction FROM delivered) t
    JOIN attributes USING (version, day_attribute_nr)
    JOIN day_types USING (version, day_attribute_nr)
    JOIN company_days c USING (version, day_type_nr)
    WHERE NOT EXISTS (FROM marked m WHERE m.version = t.version AND m.restriction = t.restriction AND m.day = c.day)),
dated_trips AS (
    SELECT t.*, d.day FROM delivered t JOIN trip_days d ON t.version = d.version
        AND t.day_attribute_nr = d.day_attribute_nr AND t.restriction IS NOT DISTINCT FROM d.restriction)"""

# Requires TRIP_DAY_CTES and the stops, timings and vehicles CTEs.
OUTCOME_CTES = f"""
outcomes AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM trip_days d WHERE t.version = d.version AND t.day_attribute_nr = d.day_attribute_nr
                         AND t.restriction IS NOT DISTINCT FROM d.restriction) THEN 'no_calendar'
        WHEN dep_stop_nr NOT IN (SELECT stop_nr FROM stops) OR arr_stop_nr NOT IN (SELECT stop_nr FROM stops)
            THEN 'no_pattern'
        WHEN timed IS NULL THEN 'no_profile'
        WHEN NOT EXISTS (FROM vehicles v WHERE v.version = t.version
                         AND (v.veh_type_nr = t.veh_type_nr OR v.str_veh_type IS NULL)) THEN 'no_category'
        ELSE 'loaded' END AS outcome
    FROM delivered t LEFT JOIN (SELECT DISTINCT {ROUTE_KEY_COLUMNS}, timing_group_nr, true AS timed FROM timings)
        USING ({ROUTE_KEY_COLUMNS}, timing_group_nr))"""

# CTEs over the stored timetable: available days, non-virtual journeys, calls and stop-to-stop segments.
TIMETABLE_CTES = """
stored_days AS (SELECT id AS condition_id, * EXCLUDE (id, validdays), unnest(validdays, recursive := true)
                FROM availabilitycondition),
available AS (FROM stored_days WHERE isavailable),
points AS (FROM stopplace WHERE NOT isarea),
areas AS (FROM stopplace WHERE isarea),
scheduled AS (SELECT *, coalesce(stoparearef, id) AS station FROM points WHERE isscheduled),
served AS (SELECT p.*, s.station, s.operator_id AS stop_key, s.name AS stop_name
           FROM pointinjourneypattern p JOIN scheduled s ON s.id = p.pointref),
real_journeys AS (
    SELECT j.*, p.directiontype, p.destination AS headsign, p.destinationdisplayref AS headsign_ref,
           r.id AS route, r.lineref, r.line_key, r.transportmode
    FROM journey j LEFT JOIN journeypattern p ON p.id = j.journeypatternref LEFT JOIN line_route r ON r.id = p.routeref
    WHERE NOT j.isvirtual),
calls AS (
    SELECT j.id, p.* EXCLUDE (journeypatternref), t.totaldrivetime::BIGINT AS drive, t.stopwaittime AS dwell,
           j.departuretime + drive AS arrival, arrival + dwell AS departure
    FROM journey j JOIN served p USING (journeypatternref)
    JOIN pointintimedemandgroup t USING (timedemandgroupref, pointorder)),
hops AS (
    SELECT *, lag(pointref) OVER w AS from_pointref, lag(station) OVER w AS from_station,
           drive - lag(drive + dwell) OVER w AS run, distancefromstartroute - lag(distancefromstartroute) OVER w AS gain
    FROM calls WINDOW w AS (PARTITION BY id ORDER BY pointorder) QUALIFY from_pointref IS NOT NULL),
entries AS (SELECT id, generate_subscripts(transfers, 1)::INT AS entry_no, unnest(transfers, recursive := true)
    FROM journey),
newest_journeys AS (SELECT operator_id AS onward_journey_key, max(id) AS onward_id FROM journey GROUP BY 1),
resolved AS (
    SELECT e.id AS journeyref, a.id AS pointref, onward_id AS onwardjourneyref, b.id AS onwardpointref,
           first(transfer_type ORDER BY entry_no) AS transfer_type
    FROM entries e JOIN newest_journeys USING (onward_journey_key)
    JOIN (SELECT operator_id, max(id) AS id FROM points GROUP BY 1) a ON a.operator_id = stop_key
    JOIN (SELECT operator_id, max(id) AS id FROM points GROUP BY 1) b ON b.operator_id = onward_stop_key
    GROUP BY ALL),
today AS (FROM real_journeys WHERE departuretime IS NOT NULL
          AND availabilityconditionref IN (SELECT condition_id FROM available WHERE validdate = DATE '2024-03-15'))"""
