"""Calendar months: the granularity at which data is delivered, partitioned, overwritten and reported."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["year", "month"]


class Period(NamedTuple):
    """A calendar month. Periods sort chronologically and are formatted as 'YYYY-MM'."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Period:
        match = re.fullmatch(r"(\d{4})-(0[1-9]|1[0-2])", text)
        if not match:
            raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def number(self) -> int:
        """The sequential month index; see `month_number` for the column equivalent."""
        return self.year * 12 + self.month - 1

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return self.plus(1).first_day - timedelta(days=1)

    def plus(self, months: int) -> Period:
        year, month = divmod(self.number + months, 12)
        return Period(year, month + 1)

    def through(self, end: Period) -> list[Period]:
        """Return all periods from this one to `end`, inclusive."""
        if end < self:
            raise ValueError(f"the range {self} to {end} runs backwards")
        return [self.plus(offset) for offset in range(end.number - self.number + 1)]


def periods_for_year(year: int) -> list[Period]:
    """Return the twelve periods of a year."""
    return Period(year, 1).through(Period(year, 12))


def month_number() -> Column:
    """Compute `Period.number` from the `year` and `month` columns."""
    return F.expr("year * 12 + month - 1")


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a predicate for the given periods. It enables partition pruning on tables partitioned by month."""
    month_numbers = ", ".join(str(period.number) for period in periods)
    return F.expr(
        f"year * 12 + month - 1 IN ({month_numbers})" if month_numbers else "false"
    )


def explode_periods(periods: Iterable[Period]) -> Column:
    """Generate one (year, month) row per period for each input row, like a cross join with a calendar."""
    structs_sql = ", ".join(
        f"named_struct('year', {year}, 'month', {month})" for year, month in periods
    )
    return F.expr(f"inline(array({structs_sql}))")


def extract_partition_period(path_col: str) -> list[Column]:
    """Extract `year` and `month` from the path of a file directly under a year=YYYY/month=M partition."""
    pattern = r"/year=(\d+)/month=(\d+)/[^/]*\z"
    return [
        F.regexp_extract(path_col, pattern, group).try_cast("int").alias(name)
        for group, name in enumerate(PERIOD_COLUMNS, start=1)
    ]


def collect_distinct_periods(df: DataFrame) -> list[Period]:
    """Collect the sorted distinct periods. The result size depends on the number of months, not the row count."""
    return sorted(
        Period(*row) for row in df.select(PERIOD_COLUMNS).distinct().collect()
    )
