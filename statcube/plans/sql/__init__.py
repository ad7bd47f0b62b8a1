"""DuckDB SQL equivalents of the queries, run against views named after the input tables.

Each query is defined in `<query>.sql`. A `{{part}}` placeholder expands to the contents of
`parts/<part>.sql`, and `{{part argument}}` also replaces each `@` in that part with the argument.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_query(name: str) -> str:
    """Return the fully expanded SQL for a query."""
    return expand_template((_SQL_DIR / f"{name}.sql").read_text())


def expand_template(template: str) -> str:
    """Recursively expand all placeholders in a SQL template."""

    def expand_placeholder(match: re.Match[str]) -> str:
        fragment = (_SQL_DIR / "parts" / f"{match[1]}.sql").read_text().strip()
        return expand_template(fragment.replace("@", match[2]))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
