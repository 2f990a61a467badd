"""Infer transport modes from vehicle descriptions."""

import re

from taktline.functions.literals import first_matching_label, literal
from taktline.functions.text import lower_latin

# Keywords that identify the mode in a lowercased vehicle description. Earlier modes take precedence.
MODE_KEYWORDS = {
    "BUS": ("bus", "taxi"),
    "TRAM": ("straßenbahn", "strassenbahn", "tangobahn", "variobahn"),
    "METRO": ("schwebebahn", "u-bahn"),
    "TRAIN": ("bahn", "zug"),
    "BOAT": ("schiff",),
}
# The exact description of a rail replacement bus, and the keywords for low-floor and on-demand vehicles.
REPLACEMENT_BUS = "SEV"
LOW_FLOOR_KEYWORDS = ("niederflurbus",)
ON_DEMAND_KEYWORDS = ("taxi", "rufbus")

DEFAULT_MODE = "BUS"

# GTFS route_type of each mode.
ROUTE_TYPES = {"TRAM": 0, "METRO": 1, "TRAIN": 2, "BUS": 3, "BOAT": 4}


def contains_any_keyword(text: str, keywords: tuple[str, ...]) -> str:
    """Check whether the lowercased text contains any of the keywords. Null text yields null."""
    return f"({lower_latin(text)} RLIKE {literal('|'.join(map(re.escape, keywords)))})"


def vehicle_mode(text: str) -> str:
    """Infer the mode from a vehicle description, falling back to the description itself if no keyword matches."""
    matched_mode = first_matching_label(
        {
            mode: contains_any_keyword(text, keywords)
            for mode, keywords in MODE_KEYWORDS.items()
        },
        otherwise=text,
    )
    return f"if({text} IS NULL OR {text} = {literal(REPLACEMENT_BUS)}, {literal(DEFAULT_MODE)}, {matched_mode})"
