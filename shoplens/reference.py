"""Reference SQL (DuckDB dialect) stating what several analyses return.

Each ``<analysis>.sql`` file beside the analysis code runs over the raw
exports registered as views under their table names; the tests compare the
Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).parent / "plans"


def reference_sql() -> dict[str, str]:
    """Analysis name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_PLANS.glob("*.sql"))}
