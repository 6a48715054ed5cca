"""Column expressions for standardizing address components."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    concat_ws,
    expr,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from shardmill.functions.text import code_points
from shardmill.schema import MISSING_TEXT

# Uppercased placeholders that users and export tools write for missing values.
NULL_PLACEHOLDERS = (
    "",
    "-",
    "N/A",
    "NA",
    "NONE",
    "NULL",
    "UNKNOWN",
    "\\N",
    MISSING_TEXT.upper(),
)

# Street suffix abbreviations. The suffix ends the street name or precedes a trailing direction.
STREET_TYPES = {
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CL": "CLOSE",
    "CRES": "CRESCENT",
    "CT": "COURT",
    "DR": "DRIVE",
    "GDNS": "GARDENS",
    "LN": "LANE",
    "PK": "PARK",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
    "WY": "WAY",
}

DIRECTIONS = {"N": "NORTH", "E": "EAST", "S": "SOUTH", "W": "WEST"}

# Unit designator aliases, and floor names indexed by floor number.
UNIT_TYPES = {
    "APARTMENT": "FLAT",
    "APT": "FLAT",
    "FL": "FLOOR",
    "FLR": "FLOOR",
    "RM": "ROOM",
    "STE": "SUITE",
}
FLOOR_NAMES = (
    "GROUND FIRST SECOND THIRD FOURTH FIFTH SIXTH SEVENTH EIGHTH NINTH TENTH".split()
)

_MIN_CORRECTION_LENGTH = 8
_POSTCODE_PATTERN = r"\A([A-Z]{1,2}[0-9][A-Z0-9]?)([0-9][A-Z]{2})\z"


def standardize_address_part(text: Column | str) -> Column:
    """Uppercase the text, strip symbols and extra punctuation, and collapse spaces. Placeholders become null."""
    upper = F.upper(trim(text))
    translated = translate(
        upper, "\\\N{EN DASH}\N{EM DASH}'\N{RIGHT SINGLE QUOTATION MARK}", "/--"
    )
    cleaned = trim(regexp_replace(translated, r"[^\p{L}\p{M}\p{N}/&-]+", " "))
    return when(
        ~upper.isin(*NULL_PLACEHOLDERS),
        nullif(regexp_replace(cleaned, " ?([/-]) ?", "$1"), lit("")),
    )


def _map_word(word: Column, mapping: Mapping[str, str]) -> Column:
    pairs = ", ".join(
        f"'{alias}', '{canonical}'" for alias, canonical in mapping.items()
    )
    return coalesce(try_element_at(expr(f"map({pairs})"), word), word)


def expand_street_abbreviations(street: Column | str) -> Column:
    """Expand the suffix and trailing direction of a standardized street name. A leading `ST` (Saint) is unchanged."""
    types, directions = (
        "|".join([*mapping, *mapping.values()])
        for mapping in (STREET_TYPES, DIRECTIONS)
    )
    parts = (
        regexp_extract(street, rf"\A(.+) ({types})(?: ({directions}))?\z", group)
        for group in (1, 2, 3)
    )
    name, street_type, direction = (nullif(part, lit("")) for part in parts)
    expanded = concat_ws(
        " ",
        name,
        _map_word(street_type, STREET_TYPES),
        _map_word(direction, DIRECTIONS),
    )
    return coalesce(nullif(expanded, lit("")), street)


def standardize_units(text: Column | str) -> Column:
    """Normalize floors and units in a standardized address part, e.g. `2ND FLR` to `FLOOR 2`, `APT NO 3` to `FLAT 3`."""
    normalized = array_join(
        transform(split(text, " "), lambda word: _map_word(word, UNIT_TYPES)), " "
    )
    for number, name in enumerate(FLOOR_NAMES):
        normalized = regexp_replace(
            normalized, rf"(?<!LOWER |UPPER |TY |\S){name} FLOOR\b", f"FLOOR {number}"
        )
    numbered = regexp_replace(
        normalized, r"(?<!\S)([0-9]+)(?:ST|ND|RD|TH) FLOOR\b", "FLOOR $1"
    )
    return regexp_replace(
        numbered, r"\b(FLAT|FLOOR|ROOM|SUITE|UNIT) ?(?:NO |NUMBER )?(?=[0-9])", "$1 "
    )


def is_misspelling(street: Column, canonical: Column) -> Column:
    """Check for one substituted, deleted, inserted or transposed letter. Numbers and standalone letters must match."""
    labels = [
        regexp_extract_all(text, lit(r"[0-9]+\p{L}?|(?<!\S)\p{L}(?!\S)"), 0)
        for text in (street, canonical)
    ]
    has_same_letters = array_sort(code_points(street)) == array_sort(
        code_points(canonical)
    )
    within_edit_distance = levenshtein(street, canonical, 2).between(
        1, 1 + has_same_letters.cast("int")
    )
    return (
        (length(canonical) >= _MIN_CORRECTION_LENGTH)
        & (labels[0] == labels[1])
        & within_edit_distance
    )


def standardize_postal_code(text: Column | str) -> Column:
    """Remove separators from a postal code, then insert one space before the inward code of a UK-style postcode."""
    return regexp_replace(
        nullif(translate(standardize_address_part(text), " -", ""), lit("")),
        _POSTCODE_PATTERN,
        "$1 $2",
    )
