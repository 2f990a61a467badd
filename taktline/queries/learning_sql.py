"""DuckDB SQL that selects the rows scored by the machine learning queries."""

from taktline.queries.conversion_sql import ROUTE_POINT_CTES
from taktline.queries.shared_sql import ROUTE_KEY_COLUMNS, STAGING_CTES

PREDICTED_TIMINGS = f"""
WITH {STAGING_CTES}, {ROUTE_POINT_CTES},
measurable AS (
    SELECT b.* FROM located a JOIN located b ON a.route_key = b.route_key AND a.line_consec_nr + 1 = b.line_consec_nr
    WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL)
SELECT {ROUTE_KEY_COLUMNS}, line_consec_nr, timing_group_nr, tt_rel
FROM timings SEMI JOIN measurable USING ({ROUTE_KEY_COLUMNS}, line_consec_nr) WHERE line_nr % 5 = 0 OR tt_rel IS NULL"""

PREDICTED_ROUTES = """
WITH used AS (
    SELECT *, coalesce(transportmode IN ('BUS', 'TRAM', 'METRO', 'TRAIN', 'BOAT'), false) AS labelled FROM line_route
    WHERE id IN (SELECT routeref FROM journeypattern WHERE id IN (SELECT journeypatternref FROM journey)))
SELECT id AS route_id, transportmode, labelled AS held_out FROM used WHERE NOT labelled OR lineref % 5 = 0"""
