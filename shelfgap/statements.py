"""Plain SQL statements of what the queries return.

Each `sql/NAME.sql` beside a query restates it for DuckDB as directly as possible, with no regard for
scale. The tests compare both. A statement that builds on others names them in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses = _USES_DIRECTIVE.search(_load_sql_files()[name])
    inputs = [
        found
        for used in (uses[1].split(", ") if uses else [])
        for found in _resolve_dependencies(used)
    ]
    return list(dict.fromkeys([*inputs, name]))


def names() -> list[str]:
    """The names of all statements."""
    return sorted(_load_sql_files())


def build_query(name: str) -> str:
    """The statement `name` as one self-contained query over the input tables."""
    steps = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
