"""Free-text markers turned into boolean dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absence markers written in box-score comments: did not play, did not dress,
# not with team. Matching is case-sensitive and may occur anywhere in the text.
ABSENCE_MARKERS = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}


def marker_flag(text: Column, marker: str) -> Column:
    """True when ``text`` contains ``marker``; NULL text gives False."""
    return F.coalesce(text.contains(marker), F.lit(False))
