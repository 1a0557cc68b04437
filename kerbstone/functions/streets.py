"""Column expressions for normalizing free-text street addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard abbreviations, applied to whole words only.
ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "PLACE": "PL",
    "BOULEVARD": "BLVD",
    "EAST": "E",
    "WEST": "W",
}

# Location prefixes that officers add to a street name, e.g. corner of, 20 feet north of, opposite.
_LOCATOR_PATTERN = r"(?:[0-9]+ ?FT )?(?:[A-Z](?:/[A-Z])*/(?:OF|O|C|S)|OPP|OPPOSITE|(?:REAR|FRONT|CORNER) OF)"
# Street type suffixes, and the qualifiers that may follow them as part of the name.
_STREET_TYPE_PATTERN = (
    "ST|AVE|RD|PL|BLVD|DR|DRIVE|LN|LANE|CT|COURT|TER|TERRACE|PKWY|PARKWAY|HWY|EXPY"
)
_QUALIFIER_PATTERN = "N|S|E|W|NORTH|SOUTH|EXT"
# Street types long enough that a match at edit distance 1 is unambiguous.
_FUZZY_MATCH_TYPES = ("STREET", "AVENUE", "BOULEVARD")


def canonical_street(name: Column) -> Column:
    """Uppercase the name, remove periods, collapse spaces and abbreviate; null if left empty."""
    # Under the UNICODE collation the result does not depend on the JVM's locale.
    upper = F.upper(F.collate(name, "UNICODE")).cast("string")
    words = F.array_remove(F.split(F.replace(upper, F.lit(".")), " "), "")
    abbrev_map = F.map_from_arrays(
        F.lit([*ABBREVIATIONS]), F.lit([*ABBREVIATIONS.values()])
    )
    abbreviated = F.transform(words, lambda word: F.coalesce(abbrev_map[word], word))
    return F.nullif(F.array_join(abbreviated, " "), F.lit(""))


def without_remarks(canonical: Column) -> Column:
    """Strip the location prefix and trailing remarks from a `canonical_street` value.

    The name ends at a comma, or at the first street type after a word other than a leading
    qualifier: 'C/O E ST MARKS PL LOT 2' becomes 'E ST MARKS PL', and 'PARK AVE S' is unchanged.
    """
    stripped = F.regexp_replace(
        canonical, rf"(?s)\A{_LOCATOR_PATTERN} (?=[^,])|(?<=[^ ,]) ?,.*", ""
    )
    # Normalize again: the word before a comma can only be abbreviated once the comma is removed.
    stripped = canonical_street(stripped)
    name_pattern = (
        rf"(?:(?:{_QUALIFIER_PATTERN}) )?+.+? (?:{_STREET_TYPE_PATTERN})(?![^ ])"
    )
    suffix_pattern = rf"(?: (?:{_STREET_TYPE_PATTERN}|{_QUALIFIER_PATTERN})(?![^ ]))*+"
    return F.regexp_replace(
        stripped, rf"(?s)\A({name_pattern}{suffix_pattern}).*", "$1"
    )


def fix_misspelled_street_type(canonical: Column) -> Column:
    """Abbreviate the last word of a `canonical_street` if it is a misspelled long street type."""
    last_word = F.substring_index(canonical, " ", -1)
    prefix = F.left(canonical, F.length(canonical) - F.length(last_word))
    corrections = [
        F.when(
            F.levenshtein(last_word, F.lit(street_type), 1) == 1,
            ABBREVIATIONS[street_type],
        )
        for street_type in _FUZZY_MATCH_TYPES
    ]
    return F.concat(prefix, F.coalesce(*corrections, last_word))


def precinct_number(location: Column) -> Column:
    """Trim a precinct number and strip leading zeros; null if the result is empty."""
    return F.nullif(F.ltrim(F.trim(location), F.lit("0")), F.lit(""))


def hundred_block(house_number: Column) -> Column:
    """Return the hundred block, e.g. 1000 for 1043 or 1043-45; null if there are no leading digits.

    The result is a string, so that numbers of any length are handled without overflow.
    """
    digits = F.regexp_substr(house_number, F.lit(r"\A[0-9]+"))
    hundreds = F.ltrim(F.left(digits, F.length(digits) - 2), F.lit("0"))
    return F.when(hundreds == "", "0").otherwise(F.concat(hundreds, F.lit("00")))
