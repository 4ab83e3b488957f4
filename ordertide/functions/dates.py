"""Date expressions on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
SECONDS_PER_DAY = 86_400


def to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def calendar_columns(timestamp_col: str) -> dict[str, Column]:
    """Return the order date and its calendar parts, using ISO weeks and Monday as weekday 0."""
    order_date = to_day(timestamp_col)
    weekday = F.weekday(order_date)
    return {
        "order_date": order_date,
        "order_year": F.year(order_date),
        "order_quarter": F.quarter(order_date),
        "order_month": F.month(order_date),
        "order_week": F.weekofyear(order_date),
        "order_day": F.get(F.lit(WEEKDAYS), weekday),
        "day_of_week_num": weekday,
        "is_weekend": (weekday >= WEEKDAYS.index("Saturday")).cast("int"),
    }


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.date_sub(to_day(timestamp_col), F.weekday(to_day(timestamp_col)))


def elapsed_days(end: Column, start: Column) -> Column:
    """Return the days from ``start`` to ``end``, rounded down: two hours give 0, minus one hour gives -1."""
    seconds = (end - start).cast("decimal(20,6)")
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")
