"""Reference implementations of the queries in plain DuckDB SQL.

Each statement lives in the ``sql`` folder next to its query's code. They are written for clarity
on a single machine, not for scale, and the tests compare the Spark jobs against them. A first line
such as ``-- uses: a, b`` declares other statements that this one reads as tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def names() -> list[str]:
    return sorted(_find_sql_files())


def compose_query(name: str) -> str:
    """The statement as one self-contained query over the stored tables."""
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
