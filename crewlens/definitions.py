"""Reference SQL definitions for the queries.

Each query with an exact result has a ``.sql`` file of the same name next to its code. The SQL uses the DuckDB
dialect and favors clarity over scalability, and the tests validate each query against it. A ``{{name}}``
placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definitions(root_dir: Path = Path(__file__).parent) -> dict[str, str]:
    """Recursively load the SQL definitions in a directory, keyed by name and with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(root_dir.rglob("*.sql"))
    }

    def expand(template: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand(templates[match[1]])})",
            template,
        )

    return {name: expand(template) for name, template in templates.items()}
