"""DuckDB SQL for the final output of the streaming queries after all input has been processed."""

from taktline.plans.stage import KNOWN_FILES
from taktline.queries.shared_sql import ROUTE_KEY_COLUMNS, TIMETABLE_CTES
from taktline.queries.staging_sql import staged_file_ctes

STREAM_DELIVERY_INTAKE = f"""
WITH per_name AS (
    SELECT delivery_id, file_name IN {KNOWN_FILES} AS required, count(*) AS copies, min(received_at) AS earliest,
           last(octet_length(file_bytes) ORDER BY received_at, file_id) AS size
    FROM delivery_files GROUP BY delivery_id, file_name)
SELECT delivery_id, count(*) AS files, (sum(copies) - count(*))::BIGINT AS resent, sum(size)::BIGINT AS total_bytes,
       13 - count(*) FILTER (required) AS missing,
       if(missing = 0, max(earliest) FILTER (required), NULL) AS completed_at
FROM per_name GROUP BY 1"""

STREAM_IMPORT_DELIVERIES = f"""
WITH {staged_file_ctes(apart=True)},
states AS (SELECT delivery_id, count(*) FILTER (file_name IN {KNOWN_FILES}) = 13 AS complete FROM latest GROUP BY 1)
SELECT delivery_id, complete, count(*) FILTER (complete AND outcome = 'loaded') AS journeys
FROM states LEFT JOIN outcomes USING (delivery_id) GROUP BY 1, 2"""

STREAM_TRIP_INTAKE = f"""
WITH different AS (SELECT *, count(*) AS copies FROM rec_trip GROUP BY ALL)
SELECT version, line_nr, sum(copies)::BIGINT AS received, sum(copies - 1)::BIGINT AS repeats, count(routed) AS accepted,
       count(*) - count(routed) AS quarantined
FROM different LEFT JOIN (SELECT DISTINCT {ROUTE_KEY_COLUMNS}, true AS routed FROM lid_course) USING ({ROUTE_KEY_COLUMNS}) GROUP BY 1, 2"""

STREAM_STOP_TIMES = f"""
WITH {TIMETABLE_CTES}
SELECT operator_id, pointorder AS stop_sequence, id AS journey_id, pointref AS stop_id, arrival AS arrival_seconds,
       departure AS departure_seconds
FROM calls JOIN real_journeys USING (id) WHERE arrival IS NOT NULL AND id IN (SELECT onward_id FROM newest_journeys)"""

STREAM_STOP_REVISIONS = """
SELECT id, operator_id, row_number() OVER w::INT AS revision, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to,
       lag(name, 1, name) OVER w IS DISTINCT FROM name AS renamed,
       lag(latitude, 1, latitude) OVER w IS DISTINCT FROM latitude
           OR lag(longitude, 1, longitude) OVER w IS DISTINCT FROM longitude AS moved
FROM stopplace WHERE operator_id IS NOT NULL WINDOW w AS (PARTITION BY isarea, operator_id ORDER BY loaded_at, id)"""

STREAM_LOAD_COUNTS = """
SELECT make_timestamp(epoch_us(j.loaded_at))::DATE AS load_date, coalesce(datasource, '(unknown)') AS datasource,
       count(*) AS journeys, count(*) FILTER (NOT isvirtual) AS service_journeys,
       count(*) - count(departuretime) AS untimed,
       max(j.loaded_at) AS last_loaded_at
FROM journey j LEFT JOIN availabilitycondition c ON c.id = availabilityconditionref GROUP BY 1, 2"""
