"""Parsing for postcodes and the location field, which holds a postcode, a line feed and ``(lat, lon)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import parse_number
from tallyhouse.functions.text import null_if_empty, remove_chars

_DOMESTIC_POSTCODE = r"^\d{5}(?:-\d{4})?\z"


def zip5(postcode: Column) -> Column:
    """Return the first five characters if all are digits, otherwise null."""
    return F.when(postcode.rlike(r"^\d{5}"), F.substring(postcode, 1, 5))


def is_foreign_zip(postcode: Column) -> Column:
    """Return whether a postcode is non-null and matches neither the five-digit ZIP nor the ZIP+4 format."""
    return F.coalesce(~postcode.rlike(_DOMESTIC_POSTCODE), F.lit(False))


def location_zip(location: Column) -> Column:
    """Extract the postcode from a location, or null if it is missing."""
    return null_if_empty(F.trim(F.substring_index(location, "\n", 1)))


def parse_coordinates(location: Column) -> tuple[Column, Column]:
    """Parse the latitude and longitude from a location. Each is null if missing or malformed."""
    coordinates = F.split(remove_chars(F.get(F.split(location, "\n"), 1), "()"), ",")
    return parse_number(F.get(coordinates, 0)), parse_number(F.get(coordinates, 1))
