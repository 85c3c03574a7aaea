"""DuckDB reference queries that independently verify the Spark results expressible in SQL.

Each package stores one query per result in its ``sql`` folder, written for clarity rather than performance.
A query may reference the input tables and other results by name. A name with one of the ``_STAGES``
suffixes refers to that result after pending input data has been loaded into bronze.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_STAGES = {
    "_after_price_load": {"market_prices_raw": "bronze_prices_load"},
    "_after_load": {
        "market_prices_raw": "bronze_prices_load",
        "trades_raw": "bronze_trades_load",
    },
}


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by result name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def build_sql_statement(name: str) -> str:
    """Build a result's query with its dependencies as CTEs. Expects views named after the input tables."""
    queries = _load_sql_with_stages()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            source
            for source in _SOURCE_TABLE_PATTERN.findall(queries[current])
            if source in queries
        ]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_with_stages() -> dict[str, str]:
    queries = dict(definitions())
    for suffix, loaded_tables in _STAGES.items():
        table_mapping = {name: name + suffix for name in definitions()} | loaded_tables
        for name, sql in definitions().items():
            queries[name + suffix] = _SOURCE_TABLE_PATTERN.sub(
                lambda match: table_mapping.get(match[0], match[0]), sql
            )
    return queries
