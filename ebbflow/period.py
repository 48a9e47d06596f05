"""Analysis periods and their lookback windows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

HISTORY_START = date(2022, 1, 1)

# Sentinel for an unbounded lookback: exceeds the number of months between any two dates.
_UNBOUNDED_MONTH = 12 * 10_000


def to_month_index(day: date) -> int:
    """Convert a date to a consecutive month index, so month arithmetic can use integers."""
    return day.year * 12 + day.month - 1


def first_day_of_month(month_index: int) -> date:
    """Return the first day of the month with the given index."""
    return date(month_index // 12, month_index % 12 + 1, 1)


def last_day_of_month(month_index: int) -> date:
    """Return the last day of the month with the given index."""
    return first_day_of_month(month_index + 1) - timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of analysis months, with ``start`` and ``end`` expanded to month boundaries.

    Each analysis month M covers a *slice* of purchases: a lookback window with three parts. By default:

        history: M-24   |   rolling: M-23 .. M-1   |   current: M

    ``window_months`` is the combined length of the rolling and current parts.
    ``history_months`` is the length of the history part; ``None`` includes all history.
    """

    start: date
    end: date
    window_months: int = 24
    history_months: int | None = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", first_day_of_month(self.first))
        object.__setattr__(self, "end", last_day_of_month(self.last))
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )
        if self.window_months < 1 or (
            self.history_months is not None and self.history_months < 1
        ):
            raise ValueError("window_months and history_months must be at least 1")

    @property
    def first(self) -> int:
        """The index of the first analysis month."""
        return to_month_index(self.start)

    @property
    def last(self) -> int:
        """The index of the last analysis month."""
        return to_month_index(self.end)

    @property
    def length(self) -> int:
        """The number of analysis months."""
        return self.last - self.first + 1

    @property
    def months(self) -> list[date]:
        """The first day of every analysis month."""
        return [
            first_day_of_month(month_index)
            for month_index in range(self.first, self.last + 1)
        ]

    @property
    def reach(self) -> int:
        """The lookback length in months, excluding the analysis month itself."""
        return self.window_months - 1 + (self.history_months or _UNBOUNDED_MONTH)

    @property
    def slices_per_purchase(self) -> int:
        """The maximum number of slices that can contain the same purchase."""
        return min(self.reach + 1, self.length)

    @property
    def slice_first(self) -> int:
        """The index of the earliest month included in any slice."""
        return max(self.first - self.reach, to_month_index(date.min))

    @property
    def slice_start(self) -> date:
        """The earliest order date included in any slice."""
        return first_day_of_month(self.slice_first)

    def between(self, start: date, end: date) -> Period:
        """Return a period with new bounds and the same window settings."""
        return replace(self, start=start, end=end)

    def last_months(self, num_months: int) -> Period:
        """Return a period of ``num_months`` months with the same end date."""
        return self.between(first_day_of_month(self.last - num_months + 1), self.end)

    def months_holding(self, order_dates: Iterable[date]) -> list[date]:
        """Return the analysis months whose slice contains any of the order dates."""
        order_month_indices = {to_month_index(order_date) for order_date in order_dates}
        offsets = {
            month: [to_month_index(month) - index for index in order_month_indices]
            for month in self.months
        }
        return [
            month
            for month in self.months
            if any(0 <= offset <= self.reach for offset in offsets[month])
        ]

    def steps(self, months: Sequence[date], batch_size: int) -> list[Period]:
        """Batch ascending months into contiguous periods of at most ``batch_size`` months."""
        batches: list[Period] = []
        for month in months:
            extends_batch = (
                batches
                and batches[-1].length < batch_size
                and batches[-1].last + 1 == to_month_index(month)
            )
            batches.append(
                self.between(batches.pop().start if extends_batch else month, month)
            )
        return batches


# Default reporting period for queries.
REPORTING_PERIOD = Period(HISTORY_START, date(2025, 12, 31))
