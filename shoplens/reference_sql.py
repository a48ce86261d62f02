"""Reference SQL for some jobs, kept as ``<job name>.sql`` files beside the operators.

Each file states the job's result in plain SQL over the raw tables
(registered as views under their table names), so tests can compare the
Spark job with an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    """Job name -> SQL text for every ``.sql`` file of the package."""
    out = {}
    for path in sorted(_HERE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
