"""Column expressions used across the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: str | Column = "order_status", exact: bool = False) -> Column:
    """Status test for delivered orders.

    ``exact=False`` compares without regard to letter case, as a database with a
    case-insensitive collation does; ``exact=True`` compares byte for byte.
    """
    s = col(status)
    return (s == DELIVERED) if exact else (F.lower(s) == DELIVERED)


def is_open(status: str | Column = "order_status") -> Column:
    """True for orders that are neither delivered nor given up; a null status is open."""
    return F.coalesce(~F.lower(col(status)).isin(DELIVERED, "canceled", "unavailable"), F.lit(True))


def month_key(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM' (null stays null)."""
    return F.date_format(col(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """year * 12 + month, for whole-month differences between two timestamps."""
    c = col(ts)
    return F.year(c) * 12 + F.month(c)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (time ignored)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods elapsed from ``start`` to ``end``, rounded down (-1 h gives -1)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round halves away from zero, returned as double (decimal inputs round exactly)."""
    return F.round(col(c), digits).cast("double")


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round halves to the even neighbour, returned as double."""
    return F.bround(col(c), digits).cast("double")


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as double; null when ``whole`` is 0 or null (no ANSI divide error)."""
    return col(part).cast("double") * 100.0 / F.nullif(col(whole).cast("double"), F.lit(0.0))


def ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole as double; null when ``whole`` is 0 or null."""
    return col(part).cast("double") / F.nullif(col(whole).cast("double"), F.lit(0.0))


def money_sum(c: str | Column = "payment_value") -> Column:
    """Exact sum of a money column as decimal(18,2), order-independent."""
    return F.sum(col(c)).cast("decimal(18,2)")


# The seven RFM segment names, in the order their rules are tried.
SEGMENTS = ("Champions", "Loyal Customers", "New Customers", "Potential Loyalists",
            "At Risk", "Churned", "Needs Attention")


def rfm_segment(r: str | Column = "R", f: str | Column = "F", m: str | Column = "M") -> Column:
    """Name of the segment of quartile scores R, F, M (1..4); the first rule that holds wins."""
    r, f, m = col(r), col(f), col(m)
    return (F.when((r >= 4) & (f >= 3) & (m >= 3), "Champions")
            .when((r >= 3) & (f >= 3), "Loyal Customers")
            .when((r >= 4) & (f <= 1), "New Customers")
            .when((r >= 3) & (f <= 2), "Potential Loyalists")
            .when((r == 2) & (f >= 2), "At Risk")
            .when((r <= 2) & (f <= 2), "Churned")
            .otherwise("Needs Attention"))
