"""Clock text (``MM:SS``) to decimal minutes, as an additive measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def clock_minutes(text: Column) -> Column:
    """``first + second / 60`` of the ``:``-separated fields, as float.

    A missing second field counts 0 (``'12'`` is 12.0); fields after the second are
    ignored (``'34:30:00'`` is 34.5). An empty or non-numeric first or second field,
    or NULL text, gives NULL instead of failing the job.
    """
    parts = F.split(text, ":", -1)
    first = F.try_element_at(parts, F.lit(1))
    second = F.try_element_at(parts, F.lit(2))
    first_ok = first.rlike(_PLAIN_DECIMAL)
    second_ok = second.isNull() | second.rlike(_PLAIN_DECIMAL)
    value = first.cast("double") + F.coalesce(second.cast("double"), F.lit(0.0)) / F.lit(60.0)
    return F.when(first_ok & second_ok, value).cast("float")
