"""Cleaning and casting expressions: text in, typed column out.

Every function maps a Column to a Column using built-in Spark expressions, so the
work stays in generated JVM code. Casts never throw: a text that cannot be read
gives NULL, and :func:`failed` tells a failed cast apart from a missing value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text accepted by the load: a date, a space or T, a time with optional
# seconds and fraction, then an optional trailing zone that is ignored: an offset, an
# abbreviation of three letters or more (so not AM or PM), or a region such as Europe/Madrid.
TIMESTAMP_TEXT = (
    r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
    r"\s*(?:Z|[+-]\d{2}(?::?\d{2})?|[A-Z]{3,5}|[A-Z][A-Za-z]+(?:/[A-Za-z_]+)+)?\s*$"
)

# Boolean words, matched after trimming and lower-casing: the full words, their
# unambiguous prefixes ("tr", "ye", "fal", "of", ...), and the digits 1 and 0.
TRUE_WORDS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_WORDS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_trim(c: Column | str) -> Column:
    """Strip outer spaces; tabs and other whitespace stay."""
    return F.trim(_col(c))


def clean_lower(c: Column | str) -> Column:
    """Trim and lower-case a code value."""
    return F.lower(F.trim(_col(c)))


def clean_upper(c: Column | str) -> Column:
    """Trim and upper-case a code value (currencies, audit values)."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Trim; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_email(c: Column | str) -> Column:
    """E-mail addresses compare trimmed and without case."""
    return clean_lower(c)


def cast_int(c: Column | str) -> Column:
    """Integer text (outer whitespace allowed) to a 32-bit integer, NULL if unreadable."""
    return _col(c).try_cast("int")


def cast_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text to decimal(precision, scale), rounding half away from zero.

    Overflow and unreadable text give NULL.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def cast_timestamp(c: Column | str) -> Column:
    """Wall-clock timestamp text to timestamp_ntz; a trailing zone is ignored.

    The text must hold a full date and a time; anything else gives NULL.
    """
    wall = F.regexp_extract(_col(c), TIMESTAMP_TEXT, 1)
    return F.nullif(wall, F.lit("")).try_cast("timestamp_ntz")


def cast_instant(c: Column | str, zone: str = "UTC", session_zone: str = "UTC") -> Column:
    """Timestamp text read as a wall time in ``zone``, returned as an instant."""
    wall = cast_timestamp(c)
    local = F.convert_timezone(F.lit(zone), F.lit(session_zone), wall)
    return local.cast("timestamp")


def cast_bool(c: Column | str) -> Column:
    """Boolean words (true/yes/on/1, false/no/off/0 and unique prefixes) to boolean."""
    word = F.lower(F.trim(_col(c)))
    return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
             .when(word.isin(*FALSE_WORDS), F.lit(False)))


def cast_int_bool(c: Column | str) -> Column:
    """Integer text to boolean: any non-zero number is true; other text is NULL."""
    return cast_int(c) != F.lit(0)


def cast_deletion(c: Column | str) -> Column:
    """A deletion time: blank text is NULL, anything else must be a timestamp."""
    return cast_timestamp(blank_to_null(c))


def failed(raw: Column | str, typed: Column | str) -> Column:
    """True where a value was present but its cast gave NULL."""
    return _col(raw).isNotNull() & _col(typed).isNull()


def apply_defaults(df, defaults: dict[str, Column]):
    """Add the columns a table declares defaults for, only where they are absent.

    An explicit NULL in a present column is kept; defaults never overwrite.
    """
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def decimal_lit(value) -> Column:
    """An exact decimal literal; never goes through a double."""
    return F.lit(Decimal(str(value)))
