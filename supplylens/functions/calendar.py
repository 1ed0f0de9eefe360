"""Calendar columns derived from an order, billing or payment date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import ColumnOrName, col


def month_end(c: ColumnOrName) -> Column:
    return F.last_day(F.to_date(col(c)))


def billing_date(c: ColumnOrName) -> Column:
    """Last day of the month after the date: 2024-01-31 gives 2024-02-29."""
    return F.last_day(F.add_months(F.trunc(F.to_date(col(c)), "month"), 1))


def payday(c: ColumnOrName, day: int = 25) -> Column:
    d = F.to_date(col(c))
    return F.make_date(F.year(d), F.month(d), F.lit(day))


def week_start(c: ColumnOrName) -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", col(c)).cast("date")


def calendar_columns(df: DataFrame, ts: str, payday_of_month: int = 25) -> DataFrame:
    """Add order_date, year, year_month, month_end, billing_date and payday for ``ts``."""
    d = F.to_date(F.col(ts))
    return df.withColumns({
        "order_date": d,
        "year": F.year(d),
        "year_month": F.date_format(d, "yyyy-MM"),
        "month_end": F.last_day(d),
        "billing_date": billing_date(d),
        "payday": payday(d, payday_of_month),
    })
