"""Reference SQL implementations of the queries, written in DuckDB's dialect against the exported tables.

They live in each package's ``sql`` folder, favour simplicity over speed, and serve as an independent check
of the Spark jobs. A statement declares its dependencies in a line such as ``-- uses: a, b as c``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return a self-contained query with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        sql = _SQL_FILES[source].read_text()
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for tokens in map(str.split, line.split(",")):
                if tokens[-1] not in ctes:
                    add_cte(tokens[0], tokens[-1])
        ctes[alias] = sql

    add_cte(name, name)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
