"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    regexp_extract,
    unix_seconds,
    when,
    year,
)

_DAY = r"\d{4}-\d{2}-\d{2}"
_SECONDS_PER_DAY = 86_400


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as yyyy-MM-dd, ignoring any time zone; null if invalid."""
    return regexp_extract(text, rf"^(?!0000){_DAY}", 0).try_cast("date")


def date_problem(text: Column) -> Column:
    """Classify an invalid date as PARTIAL, IMPOSSIBLE or NOT_A_DATE; null if valid or null."""
    reason = (
        when(text.rlike(r"^\d{4}(-\d{2})?\z"), "PARTIAL")
        .when(text.rlike(f"^{_DAY}"), "IMPOSSIBLE")
        .otherwise("NOT_A_DATE")
    )
    return when(text.isNotNull() & leading_date(text).isNull(), reason)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, for month arithmetic and comparisons."""
    return year(date) * 12 + month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def completed_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = month(as_of) * 100 + dayofmonth(as_of) < month(
        birth_date
    ) * 100 + dayofmonth(birth_date)
    return year(as_of) - year(birth_date) - before_birthday.cast("int")
