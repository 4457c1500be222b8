"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` directory. They are written for DuckDB, favouring clarity
over scalability, so that tests can compare the Spark results against them. A ``${name}``
placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively inline the definitions it references."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition named {name!r}")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
