"""Date expressions that do not depend on the session's time zone or ANSI mode."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds, when

from shardmill.functions.text import as_column

_SECONDS_PER_DAY = 86_400
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def date_literal(value: date) -> Column:
    """Create a literal for any date. Plain `lit` uses the JVM's legacy calendar and fails before the year 1000."""
    return lit(value.isoformat()).cast("date")


def try_parse_date(text: Column | str) -> Column:
    """Parse a year-month-day string, returning null unless the entire string is a valid date.

    Month and day need not be zero-padded. A plain cast would also accept `2016`, timestamps and surrounding whitespace.
    """
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def try_parse_date_sql(expr: str) -> str:
    """Build the SQL equivalent of `try_parse_date` for a SQL expression."""
    return f"if({expr} RLIKE r'{_DATE_PATTERN}', try_cast({expr} AS date), NULL)"


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
