"""Column expressions, all built from Spark's own functions (no Python UDFs)."""

from dimcraft.functions.bands import (
    QUALITY_BANDS,
    QUALITY_LABELS,
    SCORING_BANDS,
    SCORING_LABELS,
    band,
    quality_class,
    scoring_class,
)
from dimcraft.functions.clock import clock_minutes
from dimcraft.functions.markers import ABSENCE_MARKERS, marker_flag
from dimcraft.functions.times import EVENT_TIME_PATTERN, parse_event_time
from dimcraft.functions.json import json_object, json_field

__all__ = [
    "QUALITY_BANDS", "QUALITY_LABELS", "SCORING_BANDS", "SCORING_LABELS", "band",
    "quality_class", "scoring_class", "clock_minutes", "ABSENCE_MARKERS", "marker_flag",
    "EVENT_TIME_PATTERN", "parse_event_time", "json_object", "json_field",
]
