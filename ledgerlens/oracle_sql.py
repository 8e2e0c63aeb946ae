"""Reference SQL for the named queries, collected from the ``*_sql`` modules beside their code.

Each constant ``<QUERY>_SQL`` states in DuckDB SQL what the query of that name returns,
over the project's tables registered as views under their names. Tests compare every
query with its SQL.
"""

from __future__ import annotations

from .operators import analytics_sql, ledger_sql, registry_sql, validation_sql, warehouse_sql


def _collect() -> dict[str, str]:
    found: dict[str, str] = {}
    for module in (analytics_sql, ledger_sql, registry_sql, validation_sql, warehouse_sql):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found


ORACLES: dict[str, str] = _collect()
