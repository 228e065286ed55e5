"""DuckDB reference SQL for the jobs, one file per query, used by the test suite.

Each ``<name>.sql`` states what the job of the same name returns over the
raw tables registered as views under their table names. A file may embed
another query as ``@other_name@``; files starting with ``_`` are shared
parts only. The SQL measures coverage and orders events by other means than
the Spark jobs (sweeps over interval end points, listing whole seconds), so
agreement is evidence that both are right.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"@([A-Za-z0-9_]+)@")


def _raw() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def _expand(name: str, raw: dict[str, str], stack: tuple = ()) -> str:
    if name in stack:
        raise ValueError(f"circular reference: {' -> '.join(stack + (name,))}")
    text = "\n".join(line for line in raw[name].splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: _expand(m.group(1), raw, stack + (name,)), text)


def reference_sql() -> dict[str, str]:
    """Map of job name to its complete reference SQL text."""
    raw = _raw()
    return {name: _expand(name, raw) for name in sorted(raw) if not name.startswith("_")}
