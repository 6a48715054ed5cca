"""The register's business rules and keys, as expressions over the columns of `operators.snapshots.flatten_records`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    greatest,
    length,
    lit,
    lpad,
    struct,
    when,
)

from shardmill.functions.dates import try_parse_date
from shardmill.functions.text import compact_text, normalize_text
from shardmill.schema import CONTROLLER_KINDS, MISSING_TEXT

COMPANY_NUMBER_LENGTH = 8

# Share bands in `natures_of_control` mapped to their minimum percentage, highest first.
SHARE_BANDS = {"shares-75-to-100": 75, "shares-50-to-75": 50, "shares-25-to-50": 25}


def is_active() -> Column:
    """Check that the record is not flagged as ceased and has no `ceased_on` value, even an unparseable one."""
    return col("ceased_on").isNull() & ~col("ceased").eqNullSafe(True)


def is_controller() -> Column:
    return col("kind").isin(*CONTROLLER_KINDS)


def kind_or_default() -> Column:
    return coalesce("kind", lit(MISSING_TEXT))


def spell() -> Column:
    """Return the control period as `(start, end)`, or null if unknown. `end` is exclusive, and null while active."""
    start = try_parse_date("notified_on")
    end = try_parse_date("ceased_on")
    is_valid = when(is_active(), start.isNotNull()).otherwise(end > start)
    return when(is_valid, struct(start.alias("start"), end.alias("end")))


def person_name_key() -> Column:
    """Build an individual's normalized `surname|forename` key; null for other kinds or if either name is missing."""
    return when(
        col("kind") == "individual",
        concat(normalize_text("surname"), lit("|"), normalize_text("forename")),
    )


def birth_month_key() -> Column:
    """Build a `year|month` key from the birth date; null if either part is missing."""
    return concat(
        col("birth_year").cast("string"), lit("|"), col("birth_month").cast("string")
    )


def person_key() -> Column:
    """Build the composite key `surname|forename|year|month`, since the register has no person id."""
    return concat(person_name_key(), lit("|"), birth_month_key())


def address_key() -> Column:
    """Build a key from the postal code without spaces and the normalized premises; null if either is missing."""
    return concat(compact_text("postal_code"), lit(" "), normalize_text("premises"))


def parent_number() -> Column:
    """Return a corporate controller's company number: its registration number, stripped of spaces and zero-padded."""
    number = compact_text("registration_number")
    padded = lpad(number, greatest(length(number), lit(COMPANY_NUMBER_LENGTH)), "0")
    return when(col("kind") == "corporate", padded)


def has_nature_of_control(prefix: str) -> Column:
    return coalesce(
        exists("natures_of_control", lambda nature: nature.startswith(prefix)),
        lit(False),
    )


def share_floor() -> Column:
    """Return the minimum percentage of the record's highest share band; null if it has no band."""
    return coalesce(
        *(
            when(has_nature_of_control(band), min_percent)
            for band, min_percent in SHARE_BANDS.items()
        )
    )
