"""Reporting period definition and calendar label expressions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, lit, quarter, weekday, year

from quayside.functions.arithmetic import as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def parse(cls, interval: str) -> "Period":
        """Parse an ISO interval such as ``2023-01-01/2024-12-31``."""
        start, end = interval.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def month_ends(self) -> list[date]:
        """Return the month-end dates within the period."""
        days = (self.start + timedelta(days=offset) for offset in range(self.days))
        return [day for day in days if (day + timedelta(days=1)).day == 1]

    def holds(self, date_col: Column | str) -> Column:
        """Check whether a date is within the period. Unlike a calendar join, this allows predicate pushdown."""
        return as_column(date_col).between(self.start, self.end)


REPORTING_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 31))


def year_month(date_col: Column | str) -> Column:
    """Format a date as a year and month, such as ``2023-01``."""
    return date_format(date_col, "yyyy-MM")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(date_col, "MMMM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a calendar quarter, such as ``2023-Q1``."""
    return concat(
        year(date_col).cast("string"), lit("-Q"), quarter(date_col).cast("string")
    )


def fiscal_quarter(date_col: Column | str) -> Column:
    """Format a date as a fiscal quarter, such as ``FY2023-Q1``. The fiscal year matches the calendar year."""
    return concat(lit("FY"), quarter_label(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(date_col) >= 5
