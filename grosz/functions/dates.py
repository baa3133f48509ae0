"""Calendar expressions over ``DateType`` columns.

Periods are written as date bounds (``d >= start and d < end``) rather than
``year(d) = y``: bounds reach the Parquet reader as pushed filters and let
row-group statistics and clustered layouts skip data, while ``year(d)`` does
not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_year(date_col, year: int) -> Column:
    """True when the date lies in calendar ``year``; NULL dates give NULL (dropped)."""
    d = _col(date_col)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def in_quarter(date_col, year: int, quarter: int) -> Column:
    """True when the date lies in ``quarter`` (1-4) of ``year``."""
    d = _col(date_col)
    start = dt.date(year, 3 * (quarter - 1) + 1, 1)
    end = dt.date(year + 1, 1, 1) if quarter == 4 else dt.date(year, 3 * quarter + 1, 1)
    return (d >= F.lit(start)) & (d < F.lit(end))


def from_year(date_col, year: int) -> Column:
    """True when the date's calendar year is at least ``year``."""
    return _col(date_col) >= F.lit(dt.date(year, 1, 1))


def between_dates(date_col, lo, hi) -> Column:
    """``lo <= d <= hi``, both ends included; NULL dates drop."""
    return _col(date_col).between(F.lit(_as_date(lo)), F.lit(_as_date(hi)))


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def calendar_year(date_col) -> Column:
    return F.year(_col(date_col)).cast("int")


def year_quarter_label(date_col) -> Column:
    """``2019_1``: the year, an underscore and the quarter, no padding."""
    d = _col(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("_"), F.quarter(d).cast("string"))


def year_month_label(date_col) -> Column:
    """``2019_3``: the year, an underscore and the unpadded month."""
    d = _col(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("_"), F.month(d).cast("string"))
