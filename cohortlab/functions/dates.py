"""Date arithmetic relative to an index date and to the as-of date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Last day of the extract's history; month counts run up to this date.
AS_OF_DATE = "2023-03-31"


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when later is earlier)."""
    return F.datediff(_col(later), _col(earlier))


def months_to_as_of(start: str | Column, as_of: str = AS_OF_DATE) -> Column:
    """Months from ``start`` to the as-of date, rounded half-up to 1 decimal.

    Whole months when both days are month ends or share the day of month,
    otherwise whole months plus the day difference divided by 31 (Spark's
    ``months_between``).
    """
    return F.round(F.months_between(F.lit(as_of).cast("date"), _col(start)), 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
