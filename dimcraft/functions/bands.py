"""Banded classification of a measure into labelled tiers.

A band list is checked top to bottom; the first band whose test holds gives the
label. ``("gt", 20, "star")`` means "above 20"; ``("eq", 6, "bad")`` means
"exactly 6". Values that match no band get ``default``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Player scoring tiers on points per game, strictly above each edge; anything else
# (NULL included) is 'bad'. Labels of the scoring_class type, lowest first.
SCORING_BANDS = [("gt", 20, "star"), ("gt", 15, "good"), ("gt", 10, "average")]
SCORING_DEFAULT = "bad"
SCORING_LABELS = ["bad", "average", "good", "star"]

# Actor quality tiers on mean film rating: above 8 star, above 7 good, above 6
# average, exactly 6 bad; lower means and NULL get no class. Labels of the
# quality_class type, highest first.
QUALITY_BANDS = [("gt", 8, "star"), ("gt", 7, "good"), ("gt", 6, "average"), ("eq", 6, "bad")]
QUALITY_DEFAULT = None
QUALITY_LABELS = ["star", "good", "average", "bad"]


def band(measure: Column, bands: Sequence[tuple[str, float, str]], default: str | None = None) -> Column:
    """First matching band's label, else ``default`` (NULL measures never match a band)."""
    expr = None
    for op, edge, label in bands:
        if op == "gt":
            test = measure > F.lit(edge)
        elif op == "ge":
            test = measure >= F.lit(edge)
        elif op == "eq":
            test = measure == F.lit(edge)
        else:
            raise ValueError(f"unknown band test {op!r}")
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def scoring_class(pts: Column) -> Column:
    """Player tier from points; compares the stored value in its own precision."""
    return band(pts, SCORING_BANDS, SCORING_DEFAULT)


def quality_class(mean_rating: Column) -> Column:
    """Actor tier from a mean rating (double precision)."""
    return band(mean_rating, QUALITY_BANDS, QUALITY_DEFAULT)
