"""Schema-independent validation and rewriting of JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from shardmill.functions.json_limits import MAX_PARSER_LIMITS, hash_long_keys
from shardmill.functions.text import as_column

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **MAX_PARSER_LIMITS,
}


def _build_int_range_pattern(limit: int) -> str:
    """Build a regex that matches the integers from 0 to `limit`, inclusive."""
    digits = str(limit)
    below_limit = [
        f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, d in enumerate(digits)
        if d != "0"
    ]
    return "|".join([f"[0-9]{{1,{len(digits) - 1}}}+", *below_limit, digits])


_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_BIGINT_PATTERN = (
    rf"(?:-?(?:{_build_int_range_pattern(2**63 - 1)})|-{2**63})(?![0-9.eE])"
)
_DOUBLE_PATTERN = rf"(?!{_BIGINT_PATTERN}){_NUMBER_PATTERN}"
# Captures any prefix, then matches a string or 64-bit integer plus any consecutive array elements of the same type.
_COMMON_VALUES_PATTERN = rf"""(?x) \G ( (?: [^"0-9-]++ | "{_STRING_BODY_PATTERN}"\s*+: | {_DOUBLE_PATTERN} )*+ ) (?:
    ("){_STRING_BODY_PATTERN}(") (?: \s*+,\s*+ "{_STRING_BODY_PATTERN}"(?!\s*+:) )*+
  | {_BIGINT_PATTERN} (?: \s*+,\s*+ {_BIGINT_PATTERN} )*+
)"""
# Patterns for uncommon value types, mapped to their placeholders.
_RARE_VALUE_REPLACEMENTS = {
    r"-?[0-9]++[.eE][0-9eE+-]*+": "0.5",
    rf"(?!{_BIGINT_PATTERN})-?[0-9]++(?![.eE])": "9" * 20,
    r"(?:true|false)": "true",
}
_POSSIBLE_DOUBLE_PATTERN = r"[0-9](?:\.|[0-9]{18}|[eE][+-]?[0-9]++[\s,\]}])"


def is_json_object(column: str) -> Column:
    """Check whether the column contains exactly one strict JSON object. Duplicate keys are allowed.

    Spark's parsers ignore content after the first value. To detect it, the text is wrapped in an array with a sentinel
    holding the text's own hash. The sentinel parses as the second element only if there is no trailing content.
    """
    sentinel = xxhash64(column).cast("string")
    wrapped = concat(
        lit("["), hash_long_keys(column), lit(',{"__seal":"'), sentinel, lit('"}]')
    )
    elements = from_json(wrapped, "array<struct<__seal:string>>", STRICT_JSON_OPTIONS)
    return col(column).startswith("{") & get(elements, 1).getField("__seal").eqNullSafe(
        sentinel
    )


def extract_json_shape(text: Column | str) -> Column:
    """Replace the scalar values in a JSON document with placeholders, preserving its fields and types.

    Millions of records share a few thousand shapes, so anything that depends only on structure is computed per shape.
    """
    text = masked = as_column(text)
    for pattern, placeholder in _RARE_VALUE_REPLACEMENTS.items():
        masked = _replace_values(
            masked, rf"{pattern}(?:\s*+,\s*+{pattern})*+", placeholder
        )
    may_have_rare_values = (
        text.rlike(_POSSIBLE_DOUBLE_PATTERN)
        | text.contains("true]")
        | text.contains("false]")
    )
    return regexp_replace(
        when(may_have_rare_values, masked).otherwise(text),
        _COMMON_VALUES_PATTERN,
        r"$1$2\1$3",
    )


def quote_doubles(text: Column | str) -> Column:
    """Quote every JSON number that is not a 64-bit integer, so parsing preserves its exact digits."""
    text = as_column(text)
    return when(
        text.rlike(_POSSIBLE_DOUBLE_PATTERN),
        _replace_values(text, _DOUBLE_PATTERN, '"$2"'),
    ).otherwise(text)


def _replace_values(text: Column, pattern: str, replacement: str) -> Column:
    """Replace numbers or booleans that match `pattern` in valid JSON, skipping string literals."""
    skip_pattern = rf'"{_STRING_BODY_PATTERN}"|(?!{pattern})(?:{_NUMBER_PATTERN}|[^"])'
    return regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({pattern})", f"$1\\{replacement}"
    )
