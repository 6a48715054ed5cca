"""Workarounds for the size limits of Spark's JSON parsers.

The parsers reject numbers over 1,000 digits, keys over 50,000 characters and nesting over 1,000 levels, even in
unselected fields. The rare lines that approach a limit are tokenized and rewritten in linear time, entirely in the
JVM. A rewritten line is valid if and only if the original is.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Limits that can be raised through `from_json` options. The variant parser takes no options.
MAX_PARSER_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

_DIGITS = 300
_KEY_LENGTH = 10_000
_LAYER_DEPTH = 500
# Matches a string (with its colon if it is a key), a digit run, a run without digits, quotes or brackets, or a bracket.
_TOKEN_PATTERN = (
    r'(?s)"(?:[^"\\]++|\\.)*+(?:"(?:[\x20\t\r\n]*+:)?)?|[0-9]++|[^"0-9\[\]{}]++|.'
)


def hash_long_keys(column: str) -> Column:
    """Replace each oversized JSON key with its SHA-256 digest."""
    return expr(
        f"if(octet_length({column}) <= {_KEY_LENGTH}, {column}, array_join({_tokens(column)}, ''))"
    )


def stringify_deep_values(column: str) -> Column:
    """Rewrite valid JSON, hashing oversized keys and encoding deeply nested values as JSON strings."""
    escaped = r"""translate(replace(replace(part.text, '\\', '\\\\'), '"', '\\"'), '\t\r\n', '   ')"""
    quoted = f"""if(part.layer = 0, part.text, {escaped}) || if(part.layer + part.next_layer = 1, '"', '')"""
    rewritten = f"array_join(transform({_split_by_depth_sql(_tokens(column))}, part -> {quoted}), '')"
    return expr(f"if({_near_parser_limit_sql(column)}, {rewritten}, {column})")


def to_parser_safe_array(column: str, second_sql: str) -> Column:
    """Build a JSON array of the column's value and the expression `second_sql`, shortening oversized keys and numbers.

    Deeply nested values are moved to the end of the array, where the parser still validates them.
    """
    tokens = _tokens(column, f"WHEN token RLIKE '^[0-9]' THEN left(token, {_DIGITS})")
    separator = f"if(part.next_layer IS NULL, ',' || {second_sql} || ',', if(part.next_layer > part.layer, '[]', ','))"
    flattened = f"'[' || array_join(transform(sort_array({_split_by_depth_sql(tokens)}), part -> part.text || {separator}), '') || '0]'"
    return expr(
        f"if({_near_parser_limit_sql(column)}, {flattened}, '[' || {column} || ',' || {second_sql} || ']')"
    )


def _near_parser_limit_sql(column: str) -> str:
    return rf"""octet_length({column}) > {2 * _LAYER_DEPTH} AND (
        octet_length({column}) > {_KEY_LENGTH}
        OR {column} RLIKE '[0-9]{{{_DIGITS}}}'
        OR regexp_count({column}, r'[\[{{]') >= {_LAYER_DEPTH})"""


def _tokens(column: str, extra_cases: str = "") -> str:
    parsed_key = (
        "from_json('[' || left(token, length(token) - 1) || ']', 'array<string>')"
    )
    digests = f"""transform({parsed_key}, key -> if(length(key) > {_KEY_LENGTH}, '"' || sha2(key, 256) || '":', NULL))"""
    return f"""transform(regexp_extract_all({column}, r'{_TOKEN_PATTERN}', 0), token -> CASE
        WHEN octet_length(token) <= {_DIGITS} THEN token
        WHEN startswith(token, '"') AND endswith(token, ':') THEN coalesce(get({digests}, 0), token)
        {extra_cases}
        ELSE token END)"""


def _split_by_depth_sql(tokens: str) -> str:
    """Build SQL that splits tokenized JSON into segments wherever nesting crosses a multiple of `_LAYER_DEPTH`."""
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    boundaries = f"""aggregate(
        tokens,
        named_struct('at', 1, 'depth', 0, 'cuts', array(named_struct('at', 1, 'layer', 0L))),
        (seen, token) -> named_struct(
            'at', seen.at + 1,
            'depth', seen.depth + int({is_opening}) - int({is_closing}),
            'cuts', CASE
                WHEN {is_opening} AND seen.depth % {_LAYER_DEPTH} = {_LAYER_DEPTH - 1}
                THEN seen.cuts || array(named_struct('at', seen.at, 'layer', seen.depth DIV {_LAYER_DEPTH} + 1))
                WHEN {is_closing} AND seen.depth > 0 AND seen.depth % {_LAYER_DEPTH} = 0
                THEN seen.cuts || array(named_struct('at', seen.at + 1, 'layer', seen.depth DIV {_LAYER_DEPTH} - 1))
                ELSE seen.cuts END),
        seen -> seen.cuts)"""
    segment = """named_struct(
        'layer', cut.layer,
        'at', cut.at,
        'next_layer', get(cuts, n + 1).layer,
        'text', array_join(slice(tokens, cut.at, coalesce(get(cuts, n + 1).at, size(tokens) + 1) - cut.at), ''))"""
    # Transforming a single-element array binds the expression to a lambda variable, so it is evaluated only once.
    segments = f"transform(array({boundaries}), cuts -> transform(cuts, (cut, n) -> {segment}))[0]"
    return f"transform(array({tokens}), tokens -> {segments})[0]"
