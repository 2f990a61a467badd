"""DuckDB reference SQL for the analysis queries."""

from taktline.queries.shared_sql import STAGING_CTES, TIMETABLE_CTES, TRIP_DAY_CTES

DEPARTURE_BOARD = f"""
WITH {TIMETABLE_CTES}
SELECT pointref AS stop_id, id AS journey_id, pointorder, validdate AS service_date,
       (departure % 86400)::INT AS second_of_day,
       trim(coalesce(destination, j.headsign), ' ') AS headsign,
       row_number() OVER (PARTITION BY pointref ORDER BY departure % 86400, id, pointorder) AS board_position
FROM calls JOIN real_journeys j USING (id)
JOIN available ON condition_id = availabilityconditionref AND validdate = DATE '2024-03-16' - (departure // 86400)::INT
WHERE forboarding"""

LINE_DAILY_SERVICE = f"""
WITH {TIMETABLE_CTES},
spans AS (SELECT id, count(*) AS n, last(drive ORDER BY pointorder) - first(drive ORDER BY pointorder) AS seconds,
                 last(distancefromstartroute ORDER BY pointorder)
                     - first(distancefromstartroute ORDER BY pointorder) AS metres
          FROM calls GROUP BY 1)
SELECT lineref, validdate AS service_date, count(*) AS trips, sum(n)::BIGINT AS calls,
       sum(seconds)::BIGINT AS vehicle_seconds,
       coalesce(sum(metres), 0)::BIGINT AS vehicle_metres
FROM real_journeys JOIN spans USING (id) JOIN available ON condition_id = availabilityconditionref
WHERE lineref IS NOT NULL GROUP BY 1, 2"""

STOP_HEADWAYS = f"""
WITH {TIMETABLE_CTES},
gaps AS (SELECT lineref, pointref, departure,
                nullif(departure - lag(departure) OVER (PARTITION BY lineref, pointref ORDER BY departure), 0) AS gap
         FROM calls JOIN today USING (id) WHERE forboarding AND lineref IS NOT NULL)
SELECT lineref, pointref AS stop_id, count(*) AS departures, min(departure) AS first_departure,
       max(departure) AS last_departure,
       max(gap) AS max_gap, median(gap) AS median_gap
FROM gaps GROUP BY 1, 2"""

LINK_RUN_TIMES = f"""
WITH {TIMETABLE_CTES}
SELECT from_pointref, pointref AS to_pointref, count(*) AS runs, min(run) AS min_seconds, max(run) AS max_seconds,
       avg(run) AS mean_seconds
FROM hops JOIN real_journeys USING (id) JOIN available ON condition_id = availabilityconditionref GROUP BY 1, 2"""

PEAK_VEHICLES = f"""
WITH {TIMETABLE_CTES},
spans AS (SELECT lineref, departuretime::BIGINT AS start, departuretime + longest AS finish
          FROM today JOIN (SELECT timedemandgroupref, max(totaldrivetime) AS longest FROM pointintimedemandgroup
              GROUP BY 1)
              USING (timedemandgroupref)
          WHERE longest > 0 AND lineref IS NOT NULL),
loads AS (SELECT lineref, moment, count(*) AS journeys,
    count(*) FILTER (start <= moment AND moment < finish) AS under_way
          FROM (SELECT DISTINCT lineref, start AS moment FROM spans) JOIN spans USING (lineref) GROUP BY ALL)
SELECT lineref, journeys, max(under_way) AS peak, first(moment ORDER BY under_way DESC, moment) AS peak_second
FROM loads GROUP BY ALL"""

DELIVERY_SERVICE_CHANGES = f"""
WITH {STAGING_CTES}, {TRIP_DAY_CTES}, {TIMETABLE_CTES},
sides AS (
    SELECT concat_ws(':', 'NET', version, line_nr) AS line_key, day AS service_date, 1 AS side FROM dated_trips
    UNION ALL SELECT line_key, validdate, -1 FROM real_journeys
    JOIN available ON condition_id = availabilityconditionref
              WHERE datasource = 'NET' AND line_key IS NOT NULL)
SELECT line_key, service_date, count(*) FILTER (side = 1) AS delivered, count(*) FILTER (side = -1) AS stored,
       sum(side)::BIGINT AS difference
FROM sides WHERE service_date >= DATE '2024-03-15' GROUP BY 1, 2 HAVING sum(side) != 0"""

DUPLICATE_JOURNEYS = f"""
WITH {TIMETABLE_CTES},
dated AS (SELECT id, journeypatternref, timedemandgroupref, departuretime, validdate
          FROM real_journeys JOIN available ON condition_id = availabilityconditionref)
SELECT a.id AS journey_id, min(b.id) AS duplicate_of, count(DISTINCT validdate) AS shared_days,
       min(validdate) AS first_shared_day
FROM dated a JOIN dated b USING (journeypatternref, timedemandgroupref, departuretime, validdate) WHERE b.id < a.id
GROUP BY 1"""

TRANSFER_WAITS = f"""
WITH {TIMETABLE_CTES},
waits AS (
    SELECT e.id AS journey_id, entry_no, onward_id,
           (SELECT max(departure) FROM calls c WHERE c.id = onward_id AND c.stop_key = e.onward_stop_key)
               - (SELECT min(arrival) FROM calls c WHERE c.id = e.id AND c.stop_key = e.stop_key) AS wait_seconds,
           (SELECT count(*) FROM available a JOIN available b USING (validdate)
            WHERE a.condition_id = j.availabilityconditionref
            AND b.condition_id = o.availabilityconditionref) AS shared_days
    FROM entries e JOIN journey j ON j.id = e.id LEFT JOIN newest_journeys USING (onward_journey_key)
    LEFT JOIN journey o ON o.id = onward_id)
SELECT *, CASE WHEN wait_seconds IS NULL THEN 'unresolved' WHEN shared_days = 0 THEN 'no_common_day'
               WHEN wait_seconds < 0 THEN 'missed' ELSE 'ok' END AS status
FROM waits"""

LINE_CONNECTIONS = f"""
WITH {TIMETABLE_CTES},
visits AS (SELECT station, lineref, arrival, departure, foralighting AND pointorder > min(pointorder) OVER w AS alights,
                  forboarding AND pointorder < max(pointorder) OVER w AS boards
           FROM calls JOIN today USING (id) WHERE lineref IS NOT NULL WINDOW w AS (PARTITION BY id)),
leaving AS (SELECT station, lineref AS to_line, departure FROM visits WHERE boards),
wishes AS (SELECT station, lineref AS from_line, to_line, arrival, arrival + 120 AS ready
           FROM visits JOIN (SELECT DISTINCT station, to_line FROM leaving) USING (station)
           WHERE alights AND lineref != to_line)
SELECT w.station, from_line, w.to_line, count(*) AS arrivals, count(departure) AS connected,
       min(departure - arrival) AS min_wait, max(departure - arrival) AS max_wait, avg(departure - arrival) AS mean_wait
FROM wishes w ASOF LEFT JOIN leaving l ON w.station = l.station AND w.to_line = l.to_line AND ready <= departure
GROUP BY ALL"""

TIMETABLE_DEFECTS = f"""
WITH {TIMETABLE_CTES},
defects AS (
    SELECT id, pointorder, 'no_timing' AS defect, NULL::BIGINT AS run_seconds
    FROM real_journeys JOIN served USING (journeypatternref) ANTI JOIN calls USING (id, pointorder)
    UNION ALL SELECT id, pointorder, if(run < 0, 'backwards', 'too_fast'), run FROM hops
    WHERE run < 0 OR gain > 55 * run)
SELECT journeypatternref, timedemandgroupref, pointorder, defect, run_seconds, count(*) AS journeys
FROM defects JOIN real_journeys USING (id) GROUP BY ALL"""

# The exact counts that approx_station_trips estimates.
STATION_TRIPS = f"""
WITH {TIMETABLE_CTES}
SELECT station, count(*) AS calls, count(DISTINCT operator_id) AS distinct_trips FROM calls
JOIN real_journeys USING (id) GROUP BY 1"""

APPROX_RUN_TIME_QUANTILES = f"""
WITH {TIMETABLE_CTES},
ordered AS (SELECT coalesce(transportmode, '(unknown)') AS transportmode, departuretime // 3600 % 24 AS hour_of_day,
                   count(*) AS hops, list(run ORDER BY run) AS runs
            FROM hops JOIN real_journeys USING (id) WHERE departuretime IS NOT NULL GROUP BY 1, 2)
SELECT transportmode, hour_of_day, hops, runs[(hops * 50 + 99) // 100] AS p50, runs[(hops * 90 + 99) // 100] AS p90,
       runs[(hops * 99 + 99) // 100] AS p99
FROM ordered"""
