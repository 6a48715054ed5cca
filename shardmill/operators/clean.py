"""Lenient type casting and null filling."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from shardmill.functions.dates import date_literal, try_parse_date
from shardmill.functions.text import validate_integer_text
from shardmill.operators.reshape import flatten_structs
from shardmill.schema import (
    BIRTH_NAMES,
    COLUMN_TYPES,
    CURATED_COLUMNS,
    DATE_FIELDS,
    INTEGER_FIELDS,
    MISSING_DATE,
    MISSING_TEXT,
    quoted,
)


def cast_integers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns, if present, to the given integer types. Invalid or out-of-range values become null."""
    return df.withColumns(
        {
            name: validate_integer_text(col(quoted(name)).cast("string")).try_cast(
                types[name]
            )
            for name in df.columns
            if name in types
        }
    )


def parse_dates(df: DataFrame, columns: Iterable[str] = DATE_FIELDS) -> DataFrame:
    """Parse the listed columns, if present, as year-month-day dates. Invalid values become null."""
    return df.withColumns(
        {
            name: try_parse_date(col(quoted(name)).cast("string"))
            for name in columns
            if name in df.columns
        }
    )


def flatten_and_cast_records(
    records: DataFrame, integer_types: Mapping[str, str] = INTEGER_FIELDS
) -> DataFrame:
    """Flatten nested records and cast date and integer columns. Invalid values become null; no rows are dropped."""
    flattened = flatten_structs(records, BIRTH_NAMES)
    return parse_dates(cast_integers(flattened, integer_types))


def fill_strings(
    df: DataFrame, columns: Sequence[str], value: str = MISSING_TEXT
) -> DataFrame:
    """Fill nulls in the string columns listed in `columns`. Empty strings are preserved."""
    return df.fillna(value, list(columns))


def fill_dates(
    df: DataFrame, columns: Sequence[str], value: date = MISSING_DATE
) -> DataFrame:
    """Fill nulls in the date columns listed in `columns`."""
    default = date_literal(value)
    date_columns = [
        name for name, data_type in df.dtypes if name in columns and data_type == "date"
    ]
    return df.withColumns(
        {name: coalesce(quoted(name), default) for name in date_columns}
    )


def fill_scalars(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in the numeric and boolean columns listed in `columns` with 0 and false, respectively."""
    return df.fillna(0, list(columns)).fillna(False, list(columns))


def curate(
    records: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = CURATED_COLUMNS,
) -> DataFrame:
    """Build the curated table from parsed records: the `keep` columns unchanged, then `columns` with nulls filled."""
    selected = records.select(*keep, *columns)
    return fill_scalars(fill_dates(fill_strings(selected, columns), columns), columns)


def default_value(column_name: str) -> Column:
    """Return the default used for missing values in the given curated column."""
    defaults = {
        "string": MISSING_TEXT,
        "date": MISSING_DATE.isoformat(),
        "int": 0,
        "boolean": False,
    }
    data_type = COLUMN_TYPES[column_name].simpleString()
    return lit(defaults[data_type]).cast(data_type)


def restore_nulls(curated: DataFrame) -> DataFrame:
    """Convert defaults back to nulls, except in `company_number` (which is never filled) and `ceased`."""
    filled_columns = [
        name for name in CURATED_COLUMNS if name not in ("company_number", "ceased")
    ]
    return curated.withColumns(
        {name: nullif(col(name), default_value(name)) for name in filled_columns}
    )
