"""Column expressions for the movie catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    nullif,
    split,
    substring,
    transform,
    trim,
    when,
)


def extract_release_year(title: Column | str = "title") -> Column:
    """Parse the year from the four characters before the title's last; null unless all are digits.

    Extraction is positional: the title is not trimmed and the parentheses are not validated.
    """
    digits = substring(title, -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))


def parse_genres(genres: Column | str = "genres") -> Column:
    """Split a '|'-delimited string into distinct, trimmed, non-empty genres. Null stays null."""
    names = transform(split(genres, r"\|"), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))


def serialize_genres(genres: Column | str = "genres") -> Column:
    """Join the `parse_genres` result into a string to reduce shuffle size; null if it is empty."""
    return nullif(array_join(parse_genres(genres), "|"), lit(""))


def deserialize_genres(serialized: Column | str = "genres") -> Column:
    """Split the output of `serialize_genres` back into an array."""
    return split(serialized, r"\|")
