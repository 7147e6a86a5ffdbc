"""Calendar arithmetic.

Differences count calendar boundaries crossed, not elapsed time: from
2012-12-31 to 2013-01-01 is one year and one month. Spark's
``months_between`` and ``datediff`` measure elapsed time instead, so they are
not used here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(value: str | _dt.date | None = None) -> Column:
    """The reporting date: today when unset, else the given date."""
    if value is None:
        return F.current_date()
    return F.lit(str(value)).cast("date")


def year_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries between two dates: ``year(end) - year(start)``."""
    return F.year(_col(end)) - F.year(_col(start))


def month_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries between two dates: year difference times 12 plus month difference."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def year_start(d: ColumnOrName) -> Column:
    """1 January of the date's year, as a date."""
    return F.trunc(_col(d), "year")


def month_label(d: ColumnOrName) -> Column:
    """English month text such as ``Sep-2023``."""
    return F.date_format(_col(d), "MMM-yyyy")


def month_key(d: ColumnOrName) -> Column:
    """Sortable month text such as ``2023-09``."""
    return F.date_format(_col(d), "yyyy-MM")
