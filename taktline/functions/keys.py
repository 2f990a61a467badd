"""Natural keys and content fingerprints for the timetable model."""


def natural_key(*parts: str) -> str:
    """Build a colon-separated key from the row's datasource and ``parts``, skipping nulls and their separators."""
    return f"concat_ws(':', datasource, {', '.join(parts)})"


# Staging columns that identify a version, a line, a route and a platform.
VERSION = ("datasource", "version")
LINE = (*VERSION, "line_nr")
ROUTE = (*LINE, "line_dir_nr", "str_line_var")
PLATFORM = ("stop_nr", "stop_type_nr", "stopping_point_nr")

VERSION_KEY = natural_key("version")
OPERATOR_KEY = natural_key("branch_nr")
CATEGORY_KEY = natural_key("version", "str_veh_type")
LINE_KEY = natural_key("version", "line_nr")
ROUTE_KEY = natural_key(*ROUTE[1:])
PROFILE_KEY = natural_key(*ROUTE[1:], "line_dir_nr", "timing_group_nr")
PATTERN_KEY = natural_key(*ROUTE[1:], "dep_stop_nr", "arr_stop_nr", "notice")
CONDITION_KEY = natural_key("version", "day_attribute_nr", "restriction")
STOP_AREA_KEY = natural_key("stop_nr")
STOP_POINT_KEY = natural_key("stop_nr", "stopping_point_nr")


def fingerprint(*columns: str) -> str:
    """Build an aggregate expression that hashes a group's set of rows to 32 hex digits.

    Rows are hashed individually and combined with XOR, so the aggregation buffer has a fixed size,
    supports partial aggregation before the shuffle and needs no sort. Rows must be unique within
    a group; for an ordered list, include the position in ``columns``.
    """
    fields = ", ".join(
        f"CAST({column} AS STRING), {column} IS NULL" for column in columns
    )
    return " || ".join(
        f"lpad(hex(bit_xor(xxhash64({seed}, {fields}))), 16, '0')" for seed in (1, 2)
    )
