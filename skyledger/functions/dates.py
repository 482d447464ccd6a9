"""Date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT_DAY = r"^[0-9]{8}\z"
# yyyy-MM-dd with an optional HH:mm:ss; months, days and clock fields in range.
# Whether the day exists in its month (Feb 30) is left to the strict cast.
_REVIEW_TIME = (r"^[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
                r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z")


def parse_compact_date(col: Column) -> Column:
    """``yyyyMMdd`` text to a date: exactly eight digits forming a real day, else null."""
    return F.when(col.rlike(_COMPACT_DAY), F.try_to_date(col, "yyyyMMdd"))


def review_day(col: Column) -> Column:
    """Calendar day of a ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` time with real values,
    else null. One anchored regex checks the shape and ranges, one strict cast the day, which
    costs a fraction of a parse by pattern."""
    return F.when(col.rlike(_REVIEW_TIME), F.substring(col, 1, 10).try_cast("date"))


def review_time_valid(col: Column) -> Column:
    """True when the text is ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` with real values."""
    return F.coalesce(review_day(col).isNotNull(), F.lit(False))


def review_time(col: Column) -> Column:
    """A valid review time as a local time without zone (date-only means midnight)."""
    full = F.when(F.length(col) == 10, F.concat(col, F.lit(" 00:00:00"))).otherwise(col)
    return F.when(review_time_valid(col), F.to_timestamp_ntz(full, F.lit("yyyy-MM-dd HH:mm:ss")))


def local_time(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or a bare day) as a local time; null when invalid."""
    return review_time(col)


def date_key(col: Column) -> Column:
    """A date as the number yyyyMMdd."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("long")


def date_from_key(col: Column) -> Column:
    """The date of a yyyyMMdd number."""
    return F.make_date((col / 10000).cast("int"), ((col / 100) % 100).cast("int"),
                       (col % 100).cast("int"))


def calendar_columns(day: Column) -> dict:
    """Calendar attributes of a day: numbers, Monday-0 weekday, full names, weekend flag."""
    weekday = F.weekday(day).cast("long")
    return {
        "date_key": date_key(day),
        "full_date": day,
        "year": F.year(day).cast("long"),
        "month": F.month(day).cast("long"),
        "day": F.dayofmonth(day).cast("long"),
        "day_of_week": weekday,
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day).cast("long"),
        "is_weekend": weekday.isin(5, 6),
    }
