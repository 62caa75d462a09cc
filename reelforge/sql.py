"""Simple DuckDB reference queries used to validate each job's output.

The `.sql` file next to a job contains a single SELECT over the input tables. A `{{name}}`
placeholder expands to the SELECT in the file of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_names() -> set[str]:
    """Return the names of all SQL files, covering both jobs and shared subqueries."""
    return set(_files())


def load_job_sql(name: str) -> str:
    """Load the SQL file `name`, recursively expanding its placeholders."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_job_sql(match[1])}", template
    )
