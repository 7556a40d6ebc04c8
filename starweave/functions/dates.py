"""Date and time expressions.

All are native Catalyst expressions (no Python), so they stay inside
whole-stage code generation.  Calendar parts assume the session time zone is
UTC (see ``starweave.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(ms)


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds (integer division)."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)).cast("bigint"))


def date_key(col: Column) -> Column:
    """A date or timestamp as the integer ``yyyyMMdd``."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


# Weekday styles: the English name, or a number counted from Sunday or Monday.
WEEKDAY_STYLES = ("name", "sunday1", "sunday0", "monday0", "monday1")


def weekday_of(col: Column, style: str = "name") -> Column:
    """Day of the week in one of ``WEEKDAY_STYLES``."""
    if style == "name":
        return F.date_format(col, "EEEE")
    if style == "sunday1":
        return F.dayofweek(col)
    if style == "sunday0":
        return F.dayofweek(col) - 1
    if style == "monday0":
        return F.weekday(col)
    if style == "monday1":
        return F.weekday(col) + 1
    raise ValueError(f"unknown weekday style {style!r}; expected one of {WEEKDAY_STYLES}")


def is_weekend(col: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(col) >= 5


def date_parts(col: Column, weekday_style: str = "name") -> dict[str, Column]:
    """Hour, day, ISO week, month, year and weekday of a timestamp."""
    return {
        "hour": F.hour(col),
        "day": F.dayofmonth(col),
        "week": F.weekofyear(col),
        "month": F.month(col),
        "year": F.year(col),
        "weekday": weekday_of(col, weekday_style),
    }


def parse_yy_dd_mm(col: Column) -> Column:
    """Parse chart dates written ``yy.dd.MM`` (two-digit years are 2000-2099).

    The text must be exactly two digits, a dot, two digits, a dot, two digits;
    anything else, or an impossible day or month, gives null.
    """
    ok = col.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$")
    return F.when(ok, F.try_to_date(col, "yy.dd.MM"))


def month_bounds(col: Column, months_back: int) -> tuple[Column, Column]:
    """First and last day of the calendar month ``months_back`` before ``col``'s month."""
    first = F.add_months(F.trunc(col, "month"), -months_back)
    return first, F.last_day(first)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, cut toward zero (negative when end is earlier)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return (micros / F.lit(86_400_000_000)).cast("bigint")


def overdue_days(start: Column, end: Column, allowed_days: Column) -> Column:
    """Whole days by which ``end - start`` exceeds the allowance, never negative."""
    return F.greatest(whole_days_between(start, end) - allowed_days.cast("bigint"),
                      F.lit(0).cast("bigint"))


def stamp_validity(df, as_of=None, start: str = "start_date", end: str = "end_date"):
    """Set validity start and end to the load date (today unless ``as_of`` is given);
    no history is kept, so both dates are the same."""
    import datetime as _dt
    stamp = F.lit(as_of).cast("date") if isinstance(as_of, _dt.date) else F.current_date()
    return df.withColumn(start, stamp).withColumn(end, stamp)
