"""Cleaning of codes, identifiers and names. Trimming removes spaces (U+0020) only, never tabs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"


def _map_values(value: Column, labels: Mapping[str, str], otherwise: Column) -> Column:
    for code, label in labels.items():
        otherwise = F.when(value == code, label).otherwise(otherwise)
    return otherwise


def decode(
    code: Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a trimmed, upper-cased code to its label. Unknown and null codes map to ``default``."""
    return _map_values(F.upper(F.trim(code)), labels, F.lit(default))


def standardize(
    text: Column, aliases: Mapping[str, str], missing: str = MISSING
) -> Column:
    """Trim text and replace known aliases, case-sensitively. Blank and null values map to ``missing``."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return _map_values(trimmed, {**aliases, "": missing}, trimmed)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def remove_separator(text: Column, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(text, F.lit(separator), F.lit(""))


def prefer_source(primary: Column, fallback: Column, missing: str = MISSING) -> Column:
    """Return the primary source's value unless it is null or ``missing``; otherwise use the fallback unchanged."""
    return F.coalesce(F.when(primary != missing, primary), fallback, F.lit(missing))


def full_name(first: Column, last: Column) -> Column:
    """Concatenate two names with a space. A null name is treated as empty, and the space is kept."""
    return F.concat_ws("", first, F.lit(" "), last)


def has_surrounding_spaces(text: Column) -> Column:
    """Check whether text has leading or trailing spaces."""
    return text != F.trim(text)
