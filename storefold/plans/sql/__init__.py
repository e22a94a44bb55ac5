"""Independent SQL statements of what several models return, for testing.

Each ``<name>.sql`` states the result of the model ``name`` in plain SQL over
the raw tables registered as views under their own names. The test suite runs
them on DuckDB and compares the results with the Spark models. ``{name}`` in a
statement stands for the statement of another model.
"""

from __future__ import annotations

import re
from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stating the result of model ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"({expected_sql(other[1])})", text)


def available() -> list[str]:
    """Names of every model with an expected-result statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
