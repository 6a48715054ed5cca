"""Schemas, column names and defaults for the register's source records and the ingested tables."""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

FieldPath = tuple[str, ...]


def walk_fields(
    schema: StructType, parent_path: FieldPath = ()
) -> Iterator[tuple[FieldPath, StructField]]:
    """Yield every field with its path, each struct before its children. Arrays are not traversed."""
    for field in schema:
        path = (*parent_path, field.name)
        yield path, field
        if isinstance(field.dataType, StructType):
            yield from walk_fields(field.dataType, path)


def leaf_fields(schema: StructType) -> list[tuple[FieldPath, StructField]]:
    """Return the non-struct fields from `walk_fields` with their paths."""
    return [
        (path, field)
        for path, field in walk_fields(schema)
        if not isinstance(field.dataType, StructType)
    ]


def map_leaves(
    data_type: DataType, transform: Callable[[DataType], DataType]
) -> DataType:
    """Apply `transform` to every leaf type, including inside arrays, and make all fields nullable."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, map_leaves(field.dataType, transform))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(map_leaves(data_type.elementType, transform))
    return transform(data_type)


def quoted(*path: str) -> str:
    """Quote a column or nested field path for Spark SQL, handling names with dots, spaces or backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def _struct(*string_fields: str, **typed_fields: DataType) -> StructType:
    types = dict.fromkeys(string_fields, StringType()) | typed_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_STRING_ARRAY = ArrayType(StringType())
_ADDRESS = (
    "premises",
    "address_line_1",
    "address_line_2",
    "locality",
    "postal_code",
    "country",
)
_IDENTIFICATION = (
    "registration_number",
    "country_registered",
    "legal_authority",
    "legal_form",
    "place_registered",
)

# Schema validated by the strict reader. Non-nullable fields are required.
STRICT_RECORD = StructType(
    [
        StructField("company_number", StringType(), nullable=False),
        StructField(
            "data",
            _struct(
                "name",
                "kind",
                "etag",
                "country_of_residence",
                "nationality",
                ceased=BooleanType(),
                ceased_on=DateType(),
                notified_on=DateType(),
                natures_of_control=_STRING_ARRAY,
                name_elements=_struct("title", "forename", "surname"),
                date_of_birth=_struct(month=IntegerType(), year=IntegerType()),
                address=_struct(*_ADDRESS),
                identification=_struct(*_IDENTIFICATION),
                verification_details=_struct(
                    appointment_verification_statement_date=DateType(),
                    appointment_verification_statement_due_on=DateType(),
                    anti_money_laundering_supervisory_bodies=_STRING_ARRAY,
                ),
                links=_struct("self"),
            ),
            nullable=False,
        ),
    ]
)

# Date fields, which are parsed leniently in the exploded table.
VERIFICATION_DATES = (
    "identity_verified_on",
    "appointment_verification_start_on",
    "appointment_verification_end_on",
    "appointment_verification_statement_date",
    "appointment_verification_statement_due_on",
)
DATE_FIELDS = ("notified_on", "ceased_on", *VERIFICATION_DATES)

# Integer fields of the exploded table. A birth year would overflow a tinyint.
INTEGER_FIELDS = {
    "birth_day": "tinyint",
    "birth_month": "tinyint",
    "birth_year": "smallint",
    "record_count": "bigint",
}

# Lenient reader schema covering all known source fields. Dates and numbers are read as strings.
PUBLISHED_RECORD = _struct(
    "company_number",
    data=_struct(
        "name",
        "kind",
        "etag",
        "ceased_on",
        "notified_on",
        "country_of_residence",
        "nationality",
        "statement",
        "filed_by",
        "record_count",
        ceased=BooleanType(),
        natures_of_control=_STRING_ARRAY,
        exemptions=ArrayType(_struct("exempt_from", "exempt_to")),
        name_elements=_struct("title", "forename", "middle_name", "surname"),
        date_of_birth=_struct("month", "year"),
        address=_struct(*_ADDRESS, "region", "care_of"),
        identification=_struct(*_IDENTIFICATION),
        verification_details=_struct(
            *VERIFICATION_DATES, anti_money_laundering_supervisory_bodies=_STRING_ARRAY
        ),
        links=_struct("self"),
    ),
)

# Aliases for leaf names that are ambiguous once flattened. The birth fields would also collide with partition columns.
BIRTH_NAMES = {"day": "birth_day", "month": "birth_month", "year": "birth_year"}
COLUMN_NAMES = BIRTH_NAMES | {"self": "link"}

# The columns of the curated table, in the order of its CSV header.
CURATED_COLUMNS = (
    "company_number",
    "name",
    "kind",
    "ceased",
    "ceased_on",
    "notified_on",
    "title",
    "forename",
    "surname",
    "birth_month",
    "birth_year",
    "country_of_residence",
    "address_line_1",
    "address_line_2",
    "country",
    "locality",
    "postal_code",
    "premises",
    "registration_number",
    "country_registered",
    "legal_authority",
    "legal_form",
    "place_registered",
    "appointment_verification_statement_date",
    "appointment_verification_statement_due_on",
    "etag",
    "link",
)

# Fields that are validated but excluded from the curated table.
LIST_COLUMNS = ("natures_of_control", "anti_money_laundering_supervisory_bodies")
UNCURATED_COLUMNS = ("nationality", *LIST_COLUMNS)

# Defaults for missing strings and dates in the curated table. Numbers default to 0 and booleans to false.
MISSING_TEXT = "No data provided"
MISSING_DATE = date(1970, 1, 1)

COLUMN_TYPES = {
    COLUMN_NAMES.get(field.name, field.name): field.dataType
    for _, field in leaf_fields(STRICT_RECORD)
}

# The publisher's archive name format (date, shard, shard count) and the number of shards per snapshot.
ARCHIVE_NAME_FORMAT = "psc-snapshot-%s_%dof%d.zip"
SHARDS_PER_SNAPSHOT = 31

# The storage zones for source archives and for the exploded table.
RAW_ZONE = "raw"
PROCESSED_ZONE = "processed"

# Record kinds that identify a controller. The others are statements about the company itself.
CONTROLLER_KINDS = ("individual", "corporate", "legal", "protected")
