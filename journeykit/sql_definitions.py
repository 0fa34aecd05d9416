"""Reference SQL definitions of the queries, in DuckDB's dialect, to test the Spark code against.

Each lives in ``sql/<name>.sql`` next to its Spark implementation. It selects from the extracts and
from the other definitions listed as dependencies in its ``-- uses:`` line.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlDefinitions:
    """Registry of the definitions in this package and in ``sql`` folders under any extra roots."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained SELECT for ``name``, with all of its dependencies as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    self._gather(dependency.strip(), ctes)
        ctes.setdefault(name, sql)
