"""Reference implementations of the queries in DuckDB SQL over the feeds, used by tests to verify results.

The statements favour readability over performance. A statement declares its dependencies on its first
line as `-- uses: a, b` and can then query them as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the SQL in this package and `extra_folders`, keyed by name, with dependencies included as CTEs."""
    files = [
        path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def resolve_cte_order(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        deps = (
            first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
            if first_line.startswith(_USES_PREFIX)
            else []
        )
        return list(
            dict.fromkeys(
                [cte for dep in deps for cte in resolve_cte_order(dep)] + [name]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_cte_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
