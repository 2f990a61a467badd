"""DuckDB SQL for the network queries that do not require graph traversal."""

from taktline.queries.shared_sql import TIMETABLE_CTES


def neighbour_ctes(stops_table: str, metres: int) -> str:
    """Build CTEs for the latest stop per key (``taken``) and their ordered pairs within ``metres`` (``near``)."""
    return f"""
taken AS (FROM {stops_table} WHERE operator_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY operator_id)),
placed AS (SELECT *, floor(latitude * 100000 / {metres}) AS band FROM taken
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
near AS (
    SELECT a.id AS a, b.id AS b, coalesce(a.stoparearef, a.id) != coalesce(b.stoparearef, b.id) AS apart,
           2 * 6371000 * asin(least(1, sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(a.longitude - b.longitude) / 2) ** 2))) AS metres
    FROM (SELECT *, band + unnest([-1, 0, 1]) AS adjacent FROM placed) a JOIN placed b ON b.band = a.adjacent
    WHERE metres <= {metres})"""


NEARBY_STOPS = f"""
WITH {TIMETABLE_CTES}, {neighbour_ctes("scheduled", 150)}
SELECT a AS from_stop, b AS to_stop, metres FROM near WHERE apart AND a < b"""

SIMILAR_PATTERNS = f"""
WITH {TIMETABLE_CTES},
members AS (
    SELECT p.id, lineref, station, count(*) OVER (PARTITION BY p.id) AS n
    FROM served JOIN journeypattern p ON p.id = journeypatternref JOIN line_route r ON r.id = routeref GROUP BY 1, 2, 3)
SELECT a.id AS pattern_a, b.id AS pattern_b, count(*) AS shared_stations,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b USING (station) WHERE a.id < b.id AND a.lineref != b.lineref
GROUP BY a.id, b.id, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""
