"""Reference DuckDB SQL for the job outputs, serving as executable documentation verified by the tests.

Each definition is a file in the ``sql`` directory next to its job. A ``${name}`` placeholder references
the result of another definition.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_definition(name: str) -> str:
    """Load the named SQL definition, expanded into a query over the input tables."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each ``${name}`` placeholder with that definition as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )
