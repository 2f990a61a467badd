"""DuckDB SQL for the queries over raw delivery files."""

from taktline import schemas
from taktline.queries.shared_sql import OUTCOME_CTES, TRIP_DAY_CTES

RECORD_CTES = r"""
latest AS (FROM delivery_files
           QUALIFY row_number() OVER (PARTITION BY delivery_id, file_name ORDER BY received_at DESC, file_id DESC) = 1),
texts AS (
    SELECT delivery_id, file_name, regexp_split_to_array(array_to_string(
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''), '\r?\n') AS all_lines
    FROM latest WHERE file_name LIKE '%.din'),
filled AS (
    SELECT delivery_id, file_name, file_line, [nullif(trim(field, ' '), '') FOR field IN split(line, ';')] AS fields
    FROM (SELECT delivery_id, file_name, generate_subscripts(all_lines, 1) AS file_line, unnest(all_lines) AS line
        FROM texts)
    WHERE trim(line, ' ') != ''),
headers AS (SELECT delivery_id, file_name, min(file_line) AS header_line,
                   [lower(name) FOR name IN arg_min(fields, file_line)] AS header
            FROM filled GROUP BY 1, 2),
records AS (FROM filled JOIN headers USING (delivery_id, file_name) WHERE file_line > header_line)"""


def _typed_records_sql(table: str) -> str:
    """Build a subquery that casts records to their staging schema, with the first invalid field in ``bad_column``."""
    select_exprs, error_cases = [], []
    for field in schemas.STAGING[table]:
        raw_expr = f"fields[list_position(header, '{field.name}')]"
        type_name = field.dataType.simpleString()
        typed_expr = {
            "string": raw_expr,
            "date": f"if(length({raw_expr}) IN (8, 10), try_strptime({raw_expr}, ['%Y%m%d', '%Y-%m-%d'])::DATE, NULL)",
        }.get(
            type_name,
            f"if(regexp_full_match({raw_expr}, '[+-]?[0-9]+'), try_cast({raw_expr} AS {type_name}), NULL)",
        )
        select_exprs.append(f"{typed_expr} AS {field.name}")
        null_allowed_expr = f"{raw_expr} IS NULL" if field.nullable else "false"
        error_cases.append(
            f"WHEN {typed_expr} IS NULL AND NOT ({null_allowed_expr}) THEN '{field.name}'"
        )
    return (
        f"(SELECT delivery_id, file_line, {', '.join(select_exprs)}, CASE {' '.join(error_cases)} END AS bad_column"
        f" FROM records WHERE file_name = '{table}.din')"
    )


def staged_file_ctes(apart: bool) -> str:
    """Build CTEs that expose valid records under the names expected by the shared CTEs.

    If ``apart`` is true, prefix version and stop keys with the delivery id to prevent joins across deliveries.
    """
    cte_names = {
        "set_vehicle_type": "vehicles",
        "set_day_attribute": "attributes",
        "day_type_2_day_attribute": "day_types",
        "calendar_of_the_company": "company_days",
        "service_restriction": "restrictions",
        "rec_stop": "stops",
        "lid_travel_time_type": "timings",
        "rec_trip": "delivered",
    }
    ctes = []
    for table, cte_name in cte_names.items():
        key_columns = [
            column
            for column in schemas.STAGING[table].names
            if column.endswith(("version", "stop_nr"))
        ]
        prefixed_keys = ", ".join(
            f"delivery_id || '/' || {column} AS {column}" for column in key_columns
        )
        columns = f"* REPLACE ({prefixed_keys})" if apart else "*"
        ctes.append(
            f"{cte_name} AS (SELECT {columns} FROM {_typed_records_sql(table)} WHERE bad_column IS NULL)"
        )
    return ",\n".join([RECORD_CTES, *ctes, TRIP_DAY_CTES, OUTCOME_CTES])


STAGE_DELIVERIES = f"""
WITH {RECORD_CTES},
named AS (SELECT delivery_id, file_name, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
    FROM headers)
SELECT delivery_id, file_name, split_part(file_name, '.', 1) AS table_name, column_name, count(file_line) AS row_count,
       count(fields[place]) AS filled_count, count(DISTINCT fields[place]) AS distinct_count,
       max(fields[place]) AS max_text
FROM named LEFT JOIN records USING (delivery_id, file_name) WHERE column_name IS NOT NULL GROUP BY ALL"""

STAGE_TRIP_RECORDS = f"WITH {RECORD_CTES} FROM {_typed_records_sql('rec_trip')}"

NORMALIZE_CLOCK_TIMES = f"""
WITH {RECORD_CTES},
clocks AS (SELECT delivery_id, file_line, fields[list_position(header, 'clock_text')] AS clock_text,
                  coalesce(fields[list_position(header, 'day_shift')], '0') AS shift,
                  try_cast(split(clock_text || ':0', ':') AS BIGINT[]) AS parts
           FROM records WHERE file_name = 'service_hours.din')
SELECT delivery_id, file_line, clock_text,
       CASE WHEN regexp_full_match(clock_text, '[0-9]{{1,4}}:[0-9]{{1,4}}(:[0-9]{{1,4}})?')
             AND regexp_full_match(shift, '[0-9]{{1,4}}')
            THEN parts[1] * 3600 + parts[2] * 60 + parts[3] + shift::BIGINT * 86400 END AS total_seconds,
       printf('%02d:%02d:%02d', total_seconds // 3600, total_seconds // 60 % 60, total_seconds % 60) AS clock_time
FROM clocks"""

FILES_TO_FEED = f"""
WITH {staged_file_ctes(apart=False)}
SELECT concat_ws(':', 'NET', t.version, t.line_nr, t.trip_id) AS realtime_trip_id,
       count(DISTINCT (delivery_id, file_line)) AS trips, count(DISTINCT day) AS service_days,
       strftime(min(day), '%Y%m%d') AS first_date, strftime(max(day), '%Y%m%d') AS last_date
FROM dated_trips t JOIN outcomes USING (delivery_id, file_line)
WHERE outcome = 'loaded' AND day >= DATE '2024-03-14' GROUP BY 1"""
