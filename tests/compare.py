"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is not None, round(x, 6) if isinstance(x, float) else x if not isinstance(x, str) else x)
                 for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))


def same_values(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns: list[str]):
    left, right = normalise(spark_rows), normalise(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        for c, a, b in zip(columns, x, y):
            assert same_values(a, b), f"row {i} column {c}: spark {a!r} vs reference {b!r}\n{x}\n{y}"
