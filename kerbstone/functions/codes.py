"""County aliases and sentinel values for unknown plates and officers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw codes used for each county on tickets.
COUNTY_ALIASES = {
    "MANHATTAN": ("NY", "NYC", "MANHATTAN"),
    "BROOKLYN": ("K", "KINGS"),
    "QUEENS": ("Q", "QUEEN", "QUEENS"),
    "BRONX": ("BX", "BRONX"),
    "RICHMOND": ("R", "RICH", "RC"),
}
COUNTIES = tuple(COUNTY_ALIASES)
OTHER_COUNTY = "OTHER"

# Sentinel values that officers enter for a missing plate or badge number.
BLANK_PLATE = "BLANKPLATE"
UNKNOWN_ISSUER = "0"


def normalize_county(code: Column) -> Column:
    """Map a raw county code to its county name. Unknown and null codes map to OTHER."""
    return county_from_alias_index(county_alias_index(code))


def county_alias_index(code: Column) -> Column:
    """Return the code's 1-based index in the flattened COUNTY_ALIASES, or 0 if no exact match."""
    all_aliases = [alias for aliases in COUNTY_ALIASES.values() for alias in aliases]
    return F.coalesce(F.array_position(F.lit(all_aliases), code).cast("int"), F.lit(0))


def county_from_alias_index(index: Column) -> Column:
    """Return the county name for a `county_alias_index` value."""
    counties = [county for county, aliases in COUNTY_ALIASES.items() for _ in aliases]
    return F.get(F.lit([OTHER_COUNTY, *counties]), index)


def is_usable_plate(plate: Column) -> Column:
    """Return whether the plate can identify an offender. Never null."""
    return plate.isNotNull() & (plate != BLANK_PLATE)


def is_known_issuer(issuer: Column) -> Column:
    """Return whether the badge number can identify an officer. Never null."""
    return issuer.isNotNull() & (issuer != UNKNOWN_ISSUER)
