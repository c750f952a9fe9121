"""DuckDB SQL statements stored alongside the named queries. They expect a UTC connection.

In a statement, ``{name}`` references the result of another statement, and ``{name:other}``
references the result of ``name`` with ``other`` substituted for its ``$input`` placeholder.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z]\w+)(?::(\w+))?\}")


def find_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def statement(name: str) -> str:
    """Render a statement with its includes as CTEs, so it depends only on the input tables."""
    files, definitions = find_statement_files(), {}

    def add_cte(statement_name: str, source: str | None = None) -> str:
        alias = f"{statement_name}_of_{source}" if source else statement_name
        if alias not in definitions:
            sql = (
                files[statement_name]
                .read_text(encoding="utf-8")
                .replace("$input", source or "")
            )
            definitions[alias] = _INCLUDE_PATTERN.sub(
                lambda match: add_cte(*match.groups()), sql
            )
        return alias

    add_cte(name)
    ctes = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
