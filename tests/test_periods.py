from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardscope.periods import ReportWindow, months_later
from tests.support import parse_date


@pytest.mark.parametrize(
    ("run_date", "start", "end"),
    [
        ("2024-03-15", "2023-03-01", "2024-02-29"),
        ("2024-01-01", "2023-01-01", "2023-12-31"),
        ("2023-03-31", "2022-03-01", "2023-02-28"),
        ("1997-01-15", "1996-01-01", "1996-12-31"),
    ],
)
def test_trailing_window_covers_last_twelve_complete_months(run_date, start, end):
    assert ReportWindow.trailing(parse_date(run_date)) == ReportWindow(
        parse_date(start), parse_date(end)
    )


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(1, 60))
def test_trailing_window_covers_complete_months_before_run_month(run_date, months):
    window = ReportWindow.trailing(run_date, months)
    assert window.start.day == 1
    assert window.end + timedelta(days=1) == run_date.replace(day=1)
    assert len(set(window.month_keys)) == months


def test_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        ReportWindow.trailing(parse_date("2024-03-15"), months=0)


def test_months_later_clamps_to_month_end():
    assert months_later(parse_date("2024-01-31"), 1) == parse_date("2024-02-29")
