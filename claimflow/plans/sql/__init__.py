"""DuckDB SQL that states what a query returns, one file per query.

Each file computes its query's result over views named after the tables,
so tests can compare a Spark plan with an independent engine.
"""

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every query with a stated result."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
