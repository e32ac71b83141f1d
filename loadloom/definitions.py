"""Reference SQL definitions of the job outputs.

The ``sql`` directories next to the jobs contain one DuckDB query per result, written against views
named after the input tables. The queries are not meant to scale; the tests use them as an oracle
for the jobs. A query can include another as a subquery with a ``{{name}}`` placeholder.
"""

import re
from pathlib import Path


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return all queries keyed by name, with subquery placeholders recursively expanded."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    templates = {
        path.stem: path.read_text()
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
