"""Reference DuckDB queries used to verify job results in tests. They are not designed to scale.

Each query is a ``.sql`` file next to its job. A ``-- uses: a, b`` directive includes other files as
CTEs named after them, and ``a as b`` substitutes file ``a`` for ``b``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        if alias not in ctes:
            for directive in _USES_PATTERN.findall(_load_statements()[query_name]):
                for dependency in directive.split(", "):
                    add_cte(dependency.split()[0], dependency.split()[-1])
            ctes[alias] = f"{alias} as (\n{_load_statements()[query_name]})"

    add_cte(name, name)
    return "with " + ",\n".join(ctes.values()) + f"\nselect * from {name}"
