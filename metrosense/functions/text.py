"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters, digits and apostrophes.
WORD_PATTERN = r"[\p{L}\p{Nd}']+"


def dash_to_null(text: Column) -> Column:
    """The feeds write ``-`` (or nothing) for a missing value."""
    return F.when(~text.isin("-", ""), text)


def whole_number(text: Column) -> Column:
    """An int in any notation (``50``, ``50.0``, ``5e1``); null for other text and broken numbers."""
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("int"), F.when(number == F.floor(number), number.try_cast("int")))


def words(text: Column) -> Column:
    """Lower-cased words of a name, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def first_key_word(key: str) -> str:
    """The probe of a freeway key: its part before the first underscore."""
    return key.split("_", 1)[0]


def key_of_name(name: Column) -> Column:
    """Freeway key: the name with every space replaced by an underscore."""
    return F.translate(name, " ", "_")


def two_decimals(value: Column) -> Column:
    """Fixed point with two decimals, correctly rounded from the double
    (half-even on its exact binary value, as C and Python print it);
    ``nan`` for null."""
    return F.coalesce(F.regexp_replace(F.format_number(value, 2), ",", ""), F.lit("nan"))
