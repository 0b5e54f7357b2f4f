"""Column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, ltrim, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def has_word(text: Column) -> Column:
    """Check whether `text` contains any character other than ASCII whitespace."""
    return ltrim(text, lit(whitespace)) != ""


def bit(position: Column) -> Column:
    """Return a long with only the bit at `position` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
