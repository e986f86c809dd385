"""String cleaning and casting helpers built from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate numbers with regexes because Spark's casts also accept tabs, "NaN", "1d" and hexadecimal.
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_DECIMAL_PATTERN = r"\A *+[+-]?+[0-9]{1,20}+\.?+[0-9]{0,20}+ *+\z"
_ANY_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def clean(text: Column) -> Column:
    """Trim spaces (U+0020 only) and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def to_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_finite_double(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent; return null on invalid input or overflow."""
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same representation.
    number = text.try_cast("double") + 0.0
    # Fast path: most values are short plain decimals, which cannot overflow and are parsed once.
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(_ANY_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def slug(text: Column) -> Column:
    """Lowercase ``text`` and join its alphanumeric tokens (a-z, 0-9) with single underscores."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), F.lit("_"))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def content_hash(content: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of a binary or UTF-8 string column."""
    return F.sha2(content, 256)


def join_sorted(names: Column) -> Column:
    """Join an array of names with commas, in code point order."""
    return F.array_join(F.sort_array(names), ",")


def find_duplicate_values(values: Column) -> Column:
    """Return an array's distinct duplicated values by sorting and comparing adjacent elements."""
    sorted_values = F.sort_array(values)
    next_values = F.slice(sorted_values, 2, F.size(values))
    duplicates = F.zip_with(sorted_values, next_values, lambda a, b: F.when(a == b, a))
    return F.array_distinct(F.array_compact(duplicates))


def quoted_name(name: str) -> str:
    """Quote a name or path as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
