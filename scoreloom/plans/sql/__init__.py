"""Independent DuckDB SQL reference implementations of each query, over views named after the input tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)

# Reusable views in `shared/`, in dependency order: each may reference the ones listed before it.
_SHARED_VIEWS = (
    "line_fields",
    "checked_lines",
    "logged_events",
    "timed_logged_events",
    "checked_feed_lines",
    "live_events",
    "timed_live_events",
    "contest_entries",
    "repaired_hours",
    "moments",
    "sessions",
)


def load_statement(name: str) -> str:
    """Load the self-contained SQL statement for the query function called `name`."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_views(query: str) -> str:
    """Prepend the shared views that `query` depends on as CTEs."""
    ctes = []
    for name in reversed(_SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(
                0, f"{name} AS (\n{(_SQL_DIR / 'shared' / f'{name}.sql').read_text()})"
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
