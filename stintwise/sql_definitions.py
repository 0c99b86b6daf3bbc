"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each `.sql` file is stored next to the job it describes and is named after what it computes. The files are written
for clarity, not for scale, and the tests validate the Spark jobs against them. A `-- uses: a, b` line declares the
other files that a statement depends on.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
DEFINITION_NAMES = frozenset(_FILES)


def sql_definition(name: str) -> str:
    """Build the query for `name` with its dependencies as CTEs. Input tables must be registered under their names."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
