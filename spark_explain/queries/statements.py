"""DuckDB reference SQL for the queries. The tests run both on the same tables and compare the results."""

from __future__ import annotations

import re
from pathlib import Path

QUERY_FOLDER = Path(__file__).parent / "sql"
JOB_FOLDER = Path(__file__).parents[1] / "jobs" / "sql"
SHARED_FOLDER = QUERY_FOLDER / "shared"


def _files() -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (QUERY_FOLDER, JOB_FOLDER)
        for path in folder.glob("*.sql")
    }


def _expand_includes(path: Path) -> str:
    return re.sub(
        r"\{(\w+)\}",
        lambda match: _expand_includes(SHARED_FOLDER / f"{match[1]}.sql"),
        path.read_text().strip(),
    )


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``{part}`` placeholder with ``sql/shared/<part>.sql``."""
    return _expand_includes(_files()[name])


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries and jobs that have reference SQL."""
    return sorted(_files())
