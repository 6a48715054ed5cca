"""Standardize each address to one canonical form.

Rules normalize case, whitespace, punctuation and abbreviations. Missing parts are then imputed from other filings of
the same location. Conflicting locality, region or country values and single-letter street typos are resolved to the
most frequently filed value. The second address line identifies a floor or unit, so it is never imputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    struct,
    to_json,
    when,
)

from shardmill.functions.addresses import (
    is_misspelling,
    expand_street_abbreviations,
    standardize_address_part,
    standardize_postal_code,
    standardize_units,
)
from shardmill.functions.text import fingerprint
from shardmill.operators.joins import skew_aware_join
from shardmill.operators.snapshots import flatten_records
from shardmill.scratch import stage
from shardmill.sources.tables import read_records

ADDRESS_PARTS = (
    "premises",
    "address_line_1",
    "address_line_2",
    "locality",
    "region",
    "postal_code",
    "country",
)

_BUILDING_KEY = ("premises", "address_line_1", "postal_code")
_AREA_COLUMNS = ("locality", "region", "country")


def _digest(parts: Sequence[str]) -> Column:
    return fingerprint(to_json(struct(*parts)))


def _apply_rules(spellings: DataFrame) -> DataFrame:
    cleanup_exprs = {part: standardize_address_part(part) for part in ADDRESS_PARTS} | {
        "postal_code": standardize_postal_code("postal_code")
    }
    street_exprs = {
        part: expand_street_abbreviations(part)
        for part in ("address_line_1", "address_line_2")
    }
    unit_exprs = {part: standardize_units(part) for part in ("premises", *street_exprs)}
    return (
        spellings.withColumns(cleanup_exprs)
        .withColumns(unit_exprs)
        .withColumns(street_exprs)
    )


def _correct_streets(spellings: DataFrame) -> DataFrame:
    """Replace a misspelled street with the most frequent spelling for its premises and postal code."""
    join_keys = ["premises", "postal_code"]
    street_counts = (
        spellings.dropna(subset=list(_BUILDING_KEY))
        .groupBy(*_BUILDING_KEY)
        .agg(F.sum("filings").alias("votes"))
    )
    most_frequent_street = F.min(struct(-col("votes"), "address_line_1"))[
        "address_line_1"
    ]
    street = col("address_line_1")
    canonical_street = col("usual")
    joined = skew_aware_join(
        spellings,
        street_counts.groupBy(*join_keys).agg(most_frequent_street.alias("usual")),
        join_keys,
    )
    corrected = when(
        (street != canonical_street) & is_misspelling(street, canonical_street),
        canonical_street,
    ).otherwise(street)
    return joined.withColumn("address_line_1", corrected).drop("usual")


def _fill_postal_codes(spellings: DataFrame) -> DataFrame:
    """Fill a missing postal code when exactly one is known for the same premises, street and locality."""
    join_keys = ["premises", "address_line_1", "locality"]
    postal_codes = spellings.groupBy(*join_keys).agg(
        F.min("postal_code").alias("known"), F.max("postal_code").alias("other")
    )
    unambiguous = postal_codes.filter(col("known") == col("other")).drop("other")
    joined = skew_aware_join(spellings, unambiguous, join_keys)
    return joined.withColumn("postal_code", coalesce("postal_code", "known")).drop(
        "known"
    )


def _standardize_areas(spellings: DataFrame) -> DataFrame:
    """Set locality, region and country to the most frequently filed values for each building."""
    value_counts = (
        spellings.unpivot(
            [*_BUILDING_KEY, "filings"], list(_AREA_COLUMNS), "part", "value"
        )
        .dropna()
        .groupBy(*_BUILDING_KEY, "part", "value")
        .agg(F.sum("filings").alias("votes"))
    )
    sort_key = struct(-col("votes"), "value")
    canonical_areas = value_counts.groupBy(*_BUILDING_KEY).agg(
        struct(
            *(
                F.min(when(col("part") == part, sort_key))["value"].alias(part)
                for part in _AREA_COLUMNS
            )
        ).alias("agreed")
    )
    area_exprs = {part: coalesce(f"agreed.{part}", part) for part in _AREA_COLUMNS}
    return (
        skew_aware_join(spellings, canonical_areas, _BUILDING_KEY)
        .withColumns(area_exprs)
        .drop("agreed")
    )


def standardize(records: DataFrame) -> DataFrame:
    """Return each record with its standardized address parts, a single-line `address` and an `address_id`.

    All of these are null for a record without a usable address. Each distinct raw spelling is processed only once.
    """
    raw_addresses = flatten_records(records).select(
        "record_id", "snapshot_date", "company_number", *ADDRESS_PARTS
    )
    spellings = (
        raw_addresses.groupBy(*ADDRESS_PARTS)
        .agg(count("*").alias("filings"))
        .withColumn("spelling", _digest(ADDRESS_PARTS))
    )
    for step in (_apply_rules, _correct_streets, _fill_postal_codes):
        spellings = stage(step(spellings))
    standardized = _standardize_areas(spellings)

    street = nullif(concat_ws(" ", "premises", "address_line_1"), lit(""))
    address = nullif(concat_ws(", ", street, *ADDRESS_PARTS[2:]), lit(""))
    address_lookup = standardized.select(
        "spelling",
        md5(address).alias("address_id"),
        address.alias("address"),
        *ADDRESS_PARTS,
    )
    return skew_aware_join(
        raw_addresses.withColumn("spelling", _digest(ADDRESS_PARTS)).drop(
            *ADDRESS_PARTS
        ),
        address_lookup,
        "spelling",
    ).drop("spelling")


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize controllers' free-text addresses so that each physical address has one canonical form."""
    return standardize(read_records(spark, data_dir))
