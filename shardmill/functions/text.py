"""Column expressions for trimming, normalizing and fingerprinting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    sha2,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def trim_line(line: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, with a fast path for lines that start and end with braces."""
    line = as_column(line)
    return when(line.startswith("{") & line.endswith("}"), line).otherwise(
        btrim(line, lit(WHITE_SPACE))
    )


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase the text; null if the result is empty."""
    return lower(nullif(trim(text), lit("")))


def compact_text(text: Column | str) -> Column:
    """Remove all spaces and uppercase the text; null if the result is empty."""
    return upper(nullif(replace(text, lit(" ")), lit("")))


def fingerprint(text: Column | str) -> Column:
    """Compute the 32-byte SHA-256 digest, used in place of long text in equality comparisons."""
    return unhex(sha2(text, 256))


def validate_integer_text(text: Column | str) -> Column:
    """Return the text if it is exactly a decimal integer, else null. A plain cast would accept surrounding whitespace."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text)


def code_points(text: Column | str) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams of the text's code points."""
    # Split once to keep this linear; `substring` would rescan the text from the start for every trigram.
    wrapped_chars = array(code_points(text))

    def build_trigrams(chars: Column) -> Column:
        return transform(
            chars, lambda char, i: concat(char, get(chars, i + 1), get(chars, i + 2))
        )

    return array_distinct(
        array_compact(flatten(transform(wrapped_chars, build_trigrams)))
    )
