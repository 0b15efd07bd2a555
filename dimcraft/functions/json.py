"""JSON property objects for the property graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column) -> Column:
    """A JSON object text with the given keys in order; NULL values are kept as ``null``."""
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]),
        {"ignoreNullFields": "false"},
    )


def json_field(properties: Column, key: str) -> Column:
    """One property as text (NULL if missing or JSON null)."""
    return F.get_json_object(properties, f"$.{key}")
