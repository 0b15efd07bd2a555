"""Reference SQL (DuckDB dialect) for the enum-domain checks."""

from __future__ import annotations

from dimcraft.plans.actors_sql import ACTORS_CLASS_DOMAIN_VIOLATIONS
from dimcraft.plans.players_sql import PLAYERS_CLASS_DOMAIN_VIOLATIONS

CLASS_DOMAIN_VIOLATIONS = (
    f"SELECT * FROM ({PLAYERS_CLASS_DOMAIN_VIOLATIONS}) UNION ALL SELECT * FROM ({ACTORS_CLASS_DOMAIN_VIOLATIONS})"
)
