"""Reference SQL definitions stored alongside the queries.

`NAME.sql` defines the expected result of query NAME in DuckDB SQL and is not optimized for scale.
Tests validate the Spark plan against it. A definition may reference other definitions as tables,
declaring those dependencies on a line that starts with `-- uses:`.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_statement(name: str) -> str:
    """Build one SQL statement for definition `name`, including its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            uses_lines = re.findall(
                r"^-- uses: (.*)$", SQL_FILES[current].read_text("utf-8"), re.MULTILINE
            )
            dependencies[current] = re.findall(r"\w+", " ".join(uses_lines))
            pending += dependencies[current]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{SQL_FILES[cte_name].read_text('utf-8')})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
