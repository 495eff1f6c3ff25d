"""Reporting periods: two-digit years in workbook names, and period formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborpanel.functions.util import as_col

# The series starts in 1990. Two-digit years are read in the hundred years from FIRST_YEAR on, so
# every later workbook gets a period of its own; LAST_YEAR only ends the list of expected years.
FIRST_YEAR = 1990
LAST_YEAR = 2021


def year_from_two_digits(yy, first: int = FIRST_YEAR, last: int | None = None) -> Column:
    """A two-digit year read in ``[first, last]``; NULL when it falls outside the window.

    Without ``last`` the window is a hundred years long and no year falls outside.

    ``to_date('90', 'yy')`` would give 2090, so the century is chosen arithmetically.
    """
    last = first + 99 if last is None else last
    y = as_col(yy).cast("int")
    century = first - first % 100
    full = F.when(y >= first % 100, y + century).otherwise(y + century + 100)
    return F.when((full >= first) & (full <= last), full)


def period_from_file(
    file, prefix: str = "laucnty", first: int = FIRST_YEAR, last: int | None = None
) -> Column:
    """The period of a workbook from the two digits that follow ``prefix`` in its name."""
    digits = F.regexp_extract(as_col(file), prefix + r"([0-9]{2})", 1)
    return F.when(digits != "", year_from_two_digits(digits, first, last))


def format_period(year, digits: int = 4) -> Column:
    """An integer year as two- or four-digit text, as workbook and dataset names use.

    For a date column pass ``F.year(date)``. Names are formatted from the full year and never
    parsed back, because a two-digit year alone is ambiguous.
    """
    if digits not in (2, 4):
        raise ValueError("digits must be 2 or 4")
    y = as_col(year)
    if digits == 4:
        return F.lpad(y.cast("string"), 4, "0")
    return F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0")
