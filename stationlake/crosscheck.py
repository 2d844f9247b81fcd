"""Reference SQL for cross-checking the results of the named queries in DuckDB.

Each statement is stored in a ``sql`` directory next to the code it checks, and refers to the input
tables by name. The SQL favours readability over performance. A ``${name}`` placeholder expands to
the contents of another SQL file.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _files()


def get_sql(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"\n{get_sql(match.group(1))}", template
    )
