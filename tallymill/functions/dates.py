"""Calendar periods and date parsing. Nothing here depends on the session time zone."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def covering(cls, days: Iterable[date]) -> "list[DateRange]":
        """Merge dates into the fewest contiguous ranges that cover exactly those dates."""
        runs = groupby(
            enumerate(sorted(set(days))),
            lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
        )
        return [cls(run[0][1], run[-1][1]) for run in (list(run) for _, run in runs)]

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )

    def covers(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)


def day_of(moment: Column | str) -> Column:
    return F.to_date(moment)


def month_of(moment: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(moment), "month")


def year_and_month(day: Column | str) -> list[Column]:
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def quarter_label(day: Column | str) -> Column:
    """Format a date as year and quarter, such as ``2022-3``."""
    return F.concat(
        F.year(day).cast("string"), F.lit("-"), F.quarter(day).cast("string")
    )


def quarter_number(day: Column | str) -> Column:
    """Return a sequential quarter index for use as a sort key."""
    return F.year(day) * 4 + F.quarter(day)


def midnight(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-dd`` as midnight. Return null for anything else."""
    is_well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
    )
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))
