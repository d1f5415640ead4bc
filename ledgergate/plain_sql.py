"""Reference implementations of each query in plain DuckDB SQL over the input tables.

The statements are in the ``sql`` directory of each query's package. They are written for clarity
rather than scale, and the tests compare the Spark jobs against them. A statement can read other
statements as tables by declaring them in a ``-- uses:`` line. It can also inline one with a
``{{name}}`` placeholder; the inlined statement then reads any CTEs in the enclosing ``WITH`` clause
that shadow the input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def plain_sql(name: str) -> str:
    """Build a single query for the statement ``name``, with its dependencies as CTEs."""
    files = statement_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, _PLACEHOLDER_PATTERN.sub(lambda match: plain_sql(match[1]), sql)
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
