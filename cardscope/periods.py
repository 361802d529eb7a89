"""Reporting periods, computed once in Python and passed to query plans as date literals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Default as-of date for the built-in queries. Plans never read the system clock, so results are
# deterministic for the same arguments.
DEFAULT_RUN_DATE = date(2024, 3, 15)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month `offset` months after the month of `day`."""
    return month_start(day, offset + 1) - timedelta(days=1)


def months_later(day: date, months: int) -> date:
    """Add `months` months to `day`, clamping to the last day of the target month."""
    last_day = month_end(day, months)
    return last_day.replace(day=min(day.day, last_day.day))


@dataclass(frozen=True)
class ReportWindow:
    """A date range that includes both `start` and `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def trailing(cls, run_date: date, months: int = 12) -> ReportWindow:
        """Return the window covering the last `months` complete calendar months as of `run_date`."""
        return cls(month_start(run_date, -months), month_end(run_date, -1))

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the window."""
        num_months = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [month_start(self.start, offset) for offset in range(num_months)]

    @property
    def month_keys(self) -> list[str]:
        """The window's months as `YYYY-MM`."""
        return [month.isoformat()[:7] for month in self.months]

    def since(self, start_date: date = date.min) -> ReportWindow:
        """Return a copy that starts no later than `start_date`, covering all history by default."""
        return ReportWindow(min(start_date, self.start), self.end)

    def widened(self, before: int = 0, after: int = 0) -> ReportWindow:
        """Return a copy extended by `before` days at the start and `after` days at the end."""
        return ReportWindow(
            self.start - timedelta(days=before), self.end + timedelta(days=after)
        )
