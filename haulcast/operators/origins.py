"""Regularly spaced as-of dates (origins), used as cutoffs for snapshots, features and backtests.

The origins relevant to each row are computed arithmetically, which avoids joining to a calendar table.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulcast.functions.numbers import as_column


@dataclass(frozen=True)
class Origins:
    """Ascending dates, ``step_months`` apart. An origin is midnight UTC at the start of its date."""

    days: tuple[date, ...]
    step_months: int = 1

    @classmethod
    def monthly(cls, first: date, last: date) -> Origins:
        """Create monthly origins from ``first`` through ``last``."""
        if last < first:
            raise ValueError(
                f"The last origin, {last}, lies before the first, {first}."
            )
        days = (
            _add_months(first, k)
            for k in range(_month_number(last) - _month_number(first) + 1)
        )
        return cls(tuple(day for day in days if day <= last))

    @classmethod
    def ending_at(cls, last: date, count: int, step_months: int = 1) -> Origins:
        """Create ``count`` origins ending at ``last``."""
        return cls(
            tuple(_add_months(last, -k * step_months) for k in reversed(range(count))),
            step_months,
        )

    @classmethod
    def back_to(cls, first: date, last: date, step_months: int = 1) -> Origins:
        """Create origins by stepping back from ``last`` as far as the month of ``first``."""
        return cls.ending_at(
            last,
            max(_month_number(last) - _month_number(first), 0) // step_months + 1,
            step_months,
        )

    def passed(self, day: Column | str) -> Column:
        """Count the origins on or before ``day``, giving the index of the first origin whose history includes it."""
        day = as_column(day)
        month_offset = (
            F.year(day) * 12 + F.month(day) - (_month_number(self.days[0]) + 1)
        )
        nearest_index = F.greatest(
            F.lit(0),
            F.least(
                (month_offset / self.step_months).cast("int"), F.lit(len(self.days) - 1)
            ),
        )
        return nearest_index + (F.get(self._array(), nearest_index) <= day).cast("int")

    def between(self, start: Column | str, stop: Column | str) -> Column:
        """Return the array of origins with an index in ``[start, stop)``. A null ``stop`` means no upper bound."""
        start = as_column(start)
        length = F.coalesce(stop, F.lit(len(self.days))) - start
        return F.slice(self._array(), start + 1, F.greatest(length, F.lit(0)))

    def _array(self) -> Column:
        return F.split(F.lit(",".join(map(str, self.days))), ",").cast("array<date>")


def _month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def _add_months(day: date, months: int) -> date:
    year, month = divmod(_month_number(day) + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
