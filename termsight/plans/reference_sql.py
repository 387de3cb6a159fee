"""Reference SQL: each analysis restated as plain SQL over the raw tables.

The ``.sql`` files beside the jobs state, in a second engine's dialect
(DuckDB), what each deterministic job returns.  Tests run them over small
inputs and compare the results with the Spark jobs.  A file may include
another with ``{{name}}``, which is replaced by that file's text.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """The SQL text of ``name``, with includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)).strip().rstrip(";") + ")", text).strip().rstrip(";")


def available() -> list[str]:
    """Names of the complete queries (fragments whose names start with '_' are excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
