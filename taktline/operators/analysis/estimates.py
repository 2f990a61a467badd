"""Stop time statistics computed without expanding journeys into individual stop times."""

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.relational import aggregate, cumulative_over_clause
from taktline.operators.skew import lookup_join
from taktline.operators.views import PATTERN_KEY_COLUMNS, RUN_KEY_COLUMNS
from taktline.tables import Tables

# 2^13 registers give a standard error of about 1.2 %, and small sets are counted almost exactly.
SKETCH_BITS = 13
PERCENTILES = (50, 90, 99)


def estimate_station_trips(warehouse: Tables) -> DataFrame:
    """Return the exact call count and approximate distinct trip count for each station.

    Reloads of a trip share its natural key and count once. Keys are aggregated into one HyperLogLog
    sketch per run, and the sketches are then merged per station.
    """
    journeys = views.service_journeys(warehouse)
    sketches = aggregate(
        journeys,
        RUN_KEY_COLUMNS,
        f"hll_sketch_agg(xxhash64(operator_id), {SKETCH_BITS}) AS trips",
    )
    call_counts = aggregate(
        views.build_calls(warehouse, views.get_distinct_runs(journeys)),
        [*RUN_KEY_COLUMNS, "station"],
        "sum(journeys) AS calls",
    )
    return aggregate(
        call_counts.join(sketches, list(RUN_KEY_COLUMNS)),
        ["station"],
        "sum(calls) AS calls",
        "hll_sketch_estimate(hll_union_agg(trips)) AS distinct_trips",
    )


def run_time_quantiles(warehouse: Tables) -> DataFrame:
    """Compute percentiles of the run time between consecutive stops, by transport mode and departure hour.

    Run times are whole seconds with low cardinality, so a weighted histogram is as compact as a
    quantile sketch and gives exact results.
    """
    journeys = views.service_journeys(warehouse).filter("departuretime IS NOT NULL")
    hourly_departures = aggregate(
        journeys,
        [*RUN_KEY_COLUMNS, "CAST(departuretime DIV 3600 % 24 AS INT) AS hour_of_day"],
        "count(*) AS departures",
    )
    runs = lookup_join(
        views.get_distinct_runs(journeys),
        views.pattern_routes(warehouse, "transportmode"),
        PATTERN_KEY_COLUMNS,
        "left",
    )
    histogram = aggregate(
        views.build_hops(views.build_calls(warehouse, runs)).join(
            hourly_departures, list(RUN_KEY_COLUMNS)
        ),
        [
            "coalesce(transportmode, '(unknown)') AS transportmode",
            "hour_of_day",
            "run_seconds",
        ],
        "sum(departures) AS weight",
    )
    group_keys = ["transportmode", "hour_of_day"]
    cumulative = histogram.selectExpr(
        "*",
        f"sum(weight) {cumulative_over_clause(group_keys, 'run_seconds')} AS reached",
        f"sum(weight) OVER (PARTITION BY {', '.join(group_keys)}) AS total",
    )
    percentile_exprs = (
        f"min(run_seconds) FILTER (WHERE reached * 100 >= total * {level}) AS p{level}"
        for level in PERCENTILES
    )
    return aggregate(cumulative, group_keys, "sum(weight) AS hops", *percentile_exprs)
