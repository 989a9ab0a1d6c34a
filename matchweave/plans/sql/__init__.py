"""Reference implementations of the jobs in plain DuckDB SQL over the input tables, not designed to scale.

Each file is named after its result. A `{{name}}` placeholder includes another file as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the named query as a self-contained SELECT, expanding placeholders recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({get_statement(match[1])})", template
    )
