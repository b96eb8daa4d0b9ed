"""Typed parsing of text fields, JVM-side and null on bad input.

All helpers ignore surrounding spaces and turn anything unparseable,
impossible or out of range into null, so one bad value loses only itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c, precision: int = 12, scale: int = 2) -> Column:
    """Number text (exponent form allowed, no thousands separators) to a decimal.

    Rounds half away from zero to ``scale`` places; overflow gives null.
    """
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def parse_int(c) -> Column:
    """Digit text with an optional sign to an int."""
    return F.trim(_col(c)).try_cast("int")


def parse_iso_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; other layouts and impossible days give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_iso_timestamp(c) -> Column:
    """ISO date-time text without a zone, read in the session zone (UTC for all jobs)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_TIMESTAMP), t.try_cast("timestamp"))


def snake_case(name: str) -> str:
    """PascalCase extract column name to snake_case: OrderID -> order_id, SKU -> sku."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and (name[i - 1].islower() or (i + 1 < len(name) and name[i + 1].islower() and name[i - 1].isupper())):
            out.append("_")
        out.append(ch.lower())
    return "".join(out)
