"""Load the `.sql` files next to the reports: independent reference implementations in DuckDB SQL.

The tests compare each report with its reference statement. Within a file, `{{name}}` is a
placeholder for the result of `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_files())


def load(name: str) -> str:
    """Return the SQL of the named statement with all placeholders expanded."""
    return expand(_files()[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Replace each `{{name}}` in `sql` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load(match[1])})", sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
