"""Date ranges, computed once from the run date so that filters are pushed down as literals."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.settings import CHARGE_ENTRY_DAYS, LOOKBACK_YEARS

DateLike = date | str


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO string to a date; raise ``ValueError`` for anything else."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(f"{value!r} is not a date; write it as YYYY-MM-DD") from None


def add_days(day: DateLike, days: int) -> date:
    """Add a number of days to a date."""
    return as_date(day) + timedelta(days=days)


def add_months(day: DateLike, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of a shorter month."""
    day = as_date(day)
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return date(year, month_index + 1, min(day.day, last_day))


def year_start(day: DateLike, years_back: int = 0) -> date:
    """Return 1 January of the date's year, or of ``years_back`` years earlier."""
    return date(as_date(day).year - years_back, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. A bound of None is open-ended."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def of(
        cls, start: DateLike | None, end: DateLike | None, default: Period | None = None
    ) -> Period:
        """Parse a date range, raising ``ValueError`` for invalid dates or a start after the end.

        ``default`` applies when neither date is given.
        """
        if default and start is None and end is None:
            return default
        start_date, end_date = (
            None if day is None else as_date(day) for day in (start, end)
        )
        if start_date and end_date and start_date > end_date:
            raise ValueError(
                f"the start date {start_date} is after the end date {end_date}"
            )
        return cls(start_date, end_date)

    @classmethod
    def before(cls, day: DateLike) -> Period:
        """Return the period of all dates before ``day``."""
        return cls(end=add_days(day, -1))

    @classmethod
    def since(cls, day: DateLike) -> Period:
        """Return the period of all dates on or after ``day``."""
        return cls(start=as_date(day))

    @classmethod
    def settled(cls, run_date: DateLike) -> Period:
        """Return the period whose deadline for entering charges and no-shows has passed."""
        return cls(end=add_days(run_date, -CHARGE_ENTRY_DAYS))

    @classmethod
    def month_of(cls, day: DateLike, months_back: int = 0) -> Period:
        """Return the calendar month containing ``day``, or ``months_back`` months earlier."""
        month_start = add_months(as_date(day).replace(day=1), -months_back)
        return cls(month_start, add_days(add_months(month_start, 1), -1))

    @classmethod
    def months_before(cls, day: DateLike, months: int) -> Period:
        """Return the trailing ``months`` calendar months up to but excluding ``day``."""
        return cls(add_months(day, -months), add_days(day, -1))

    @classmethod
    def lookback(cls, run_date: DateLike, years: int = LOOKBACK_YEARS) -> Period:
        """Return the last ``years`` full calendar years plus year to date, excluding the run date."""
        return cls(year_start(run_date, years), add_days(run_date, -1))

    @classmethod
    def complete_years(cls, run_date: DateLike, years: int = 1) -> Period:
        """Return the last ``years`` full calendar years."""
        return cls(year_start(run_date, years), add_days(year_start(run_date), -1))

    def within(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        return Period(
            max(filter(None, (self.start, other.start)), default=None),
            min(filter(None, (self.end, other.end)), default=None),
        )

    def covers(self, column: str = "appointmentdate") -> Column:
        """Return a predicate that is true for dates in the period, false for others and nulls."""
        day = F.col(column)
        condition = day.isNotNull()
        if self.start:
            condition &= day >= self.start
        if self.end:
            condition &= day <= self.end
        return condition


@dataclass(frozen=True)
class TemporalSplit:
    """A training period and the test period that follows it."""

    train: Period
    test: Period

    @classmethod
    def rolling(
        cls, run_date: DateLike, train_months: int = 12, test_months: int = 6
    ) -> TemporalSplit:
        """Test from ``test_months`` before the run date on, and train on the preceding months."""
        test_start = add_months(run_date, -test_months)
        train_start = add_months(run_date, -test_months - train_months)
        return cls(
            Period(train_start, add_days(test_start, -1)), Period.since(test_start)
        )

    @classmethod
    def monthly_folds(
        cls, run_date: DateLike, train_months: int = 12, test_months: int = 6
    ) -> list[TemporalSplit]:
        """Return one fold per test month before the run date, trained on the preceding months."""

        def month_range(offset: int, num_months: int) -> Period:
            end_exclusive = add_months(run_date, offset + num_months)
            return Period(add_months(run_date, offset), add_days(end_exclusive, -1))

        return [
            cls(
                month_range(test_offset - train_months, train_months),
                month_range(test_offset, 1),
            )
            for test_offset in range(-test_months, 0)
        ]

    @classmethod
    def calendar_year(cls, year: int) -> TemporalSplit:
        """Train on one calendar year and test on all later dates."""
        return cls(
            Period(date(year, 1, 1), date(year, 12, 31)), Period(date(year + 1, 1, 1))
        )

    @property
    def span(self) -> Period:
        """The period from the first training date through the last test date."""
        return Period(self.train.start, self.test.end)

    def side(self) -> Column:
        """Label rows ``train`` or ``test`` by appointment date, or null if in neither period."""
        return F.when(self.train.covers(), "train").when(self.test.covers(), "test")


def is_training_split() -> Column:
    """Return a predicate for rows whose ``split`` is ``train``."""
    return F.col("split") == "train"


def is_test_split() -> Column:
    """Return a predicate for rows whose ``split`` is ``test``."""
    return F.col("split") == "test"
