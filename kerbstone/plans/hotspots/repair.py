"""Hotspot counts after normalizing street names and imputing missing counties."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import streets
from kerbstone.functions.codes import OTHER_COUNTY
from kerbstone.operators.counting import aggregate_by_each, most_frequent
from kerbstone.operators.neighbours import find_one_edit_pairs
from kerbstone.operators.skew import with_group_totals
from kerbstone.plans.tickets import count_by, filter_not_null
from kerbstone.scratch import materialize

# Columns that locate a street, from most to least specific.
_LOCATION_COLUMNS = ("precinct", "county")
# A street is assigned to every location with at least this share of its tickets of known location.
_MIN_LOCATION_SHARE = 0.1
# Names at least this long are unlikely to be one edit apart by chance.
_DISTINCTIVE_LENGTH = 18


def impute_county(tickets: DataFrame) -> DataFrame:
    """Count tickets per county before and after imputing unknown counties from the street name.

    The imputed county is the one with more than half of the street's tickets of known county.
    """
    counts = count_by(tickets, "street_name", "county_normalized")
    county = F.col("county_normalized")
    count = F.col("ticket_count")
    # Each window partition has at most one row per county.
    street_window = Window.partitionBy("street_name")
    known_count = F.when(
        (county != OTHER_COUNTY) & F.col("street_name").isNotNull(), count
    )
    has_majority = F.max(known_count).over(street_window) * 2 > F.sum(known_count).over(
        street_window
    )
    top_county = F.max_by(county, known_count).over(street_window)
    imputed = counts.withColumn(
        "filled",
        F.when((county == OTHER_COUNTY) & has_majority, top_county).otherwise(county),
    )
    stacked = imputed.selectExpr(
        "stack(2, county_normalized, ticket_count, 0L, filled, 0L, ticket_count)"
        " AS (county_normalized, before, after)"
    )
    return stacked.groupBy(county).agg(
        F.sum("before").alias("count_before"), F.sum("after").alias("count_after")
    )


def merge_spellings(tickets: DataFrame) -> DataFrame:
    """Count tickets per street, merging names that differ in case, spacing, periods or abbreviation."""
    # Aggregate first to normalize each spelling once rather than once per ticket.
    canonical = streets.canonical_street(F.col("street_name")).alias("canonical_street")
    return (
        count_by(tickets, "street_name")
        .groupBy(canonical)
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            F.count("street_name").alias("spellings"),
        )
    )


def resolve_streets(tickets: DataFrame, typo_rate: float = 0.02) -> DataFrame:
    """Map each raw street name to its `resolved_street` and that street's total ticket count.

    Names are normalized, stripped of location qualifiers and notes, and then checked for typos.
    `method` is the last step that changed the name ('respelled', 'trimmed' or 'typo'), or 'exact'
    if none did. Values without a street name get the method 'blank' and are grouped under null.
    """
    precinct = streets.precinct_number(F.col("violation_location")).alias("precinct")
    county = F.nullif("county_normalized", F.lit(OTHER_COUNTY)).alias("county")
    name_counts = aggregate_by_each(
        tickets.select("street_name", precinct, county, "intersecting_street"),
        {
            "street": ["street_name", *_LOCATION_COLUMNS],
            "crossing": ["intersecting_street"],
        },
        "role",
        F.count("*").alias("ticket_count"),
    )
    raw_name = F.coalesce("street_name", "intersecting_street")
    name_counts = materialize(
        name_counts.withColumn("canonical", streets.canonical_street(raw_name))
        .withColumn("bare", streets.without_remarks(F.col("canonical")))
        .withColumn("name", streets.fix_misspelled_street_type(F.col("bare"))),
        "street-mentions",
    )
    street_counts = name_counts.filter("role = 'street'")
    cross_streets = name_counts.filter("role = 'crossing'").select("name")
    spelling_counts = street_counts.groupBy(
        "street_name", "canonical", "bare", "name"
    ).agg(F.sum("ticket_count").alias("ticket_count"))
    method = (
        F.when(F.col("name").isNull(), "blank")
        .when(F.col("meant").isNotNull() | (F.col("name") != F.col("bare")), "typo")
        .when(F.col("name") != F.col("canonical"), "trimmed")
        .when(F.col("name") != F.col("street_name"), "respelled")
        .otherwise("exact")
    )
    resolved = spelling_counts.join(
        _find_typos(street_counts, cross_streets, typo_rate), "name", "left"
    ).select(
        "street_name",
        F.coalesce("meant", "name", F.lit("")).alias("street"),
        method.alias("method"),
        "ticket_count",
    )
    return with_group_totals(
        materialize(resolved, "resolved-streets"),
        ["street"],
        "street_entries",
        F.sum("ticket_count").alias("street_tickets"),
        spread_by=["street_name"],
    ).select(
        "street_name",
        F.nullif("street", F.lit("")).alias("resolved_street"),
        "method",
        "ticket_count",
        "street_entries",
        "street_tickets",
    )


def _find_typos(
    street_counts: DataFrame, cross_streets: DataFrame, typo_rate: float
) -> DataFrame:
    """Return misspelled street names with their corrections in the `meant` column.

    Real streets are often one edit apart, so edit distance is not enough. A typo must also be rare
    relative to the correct name (at most one ticket plus `typo_rate` of its count) and share a
    precinct with it. If the precinct is unknown or the name is distinctively long, a shared county
    suffices, since precincts get mistyped too. Names also used as cross streets are considered valid.
    """
    location_counts = aggregate_by_each(
        filter_not_null(street_counts, "name"),
        {column: ["name", column] for column in _LOCATION_COLUMNS},
        "place",
        F.sum("ticket_count").alias("tickets"),
    )
    ticket_count = F.col("tickets")
    # Each window partition has one row per precinct or county.
    known_count = F.when(F.coalesce(*_LOCATION_COLUMNS).isNotNull(), ticket_count)
    share = known_count / F.sum(known_count).over(Window.partitionBy("name", "place"))

    def collect_main_locations(column: str) -> Column:
        locations = F.collect_list(
            F.when(F.col("share") >= _MIN_LOCATION_SHARE, F.col(column))
        )
        return F.when(F.size(locations) > 0, locations).alias(column)

    names = (
        location_counts.withColumn("share", share)
        .groupBy("name")
        .agg(
            F.sum(F.when(F.col("place") == _LOCATION_COLUMNS[0], ticket_count)).alias(
                "tickets"
            ),
            *map(collect_main_locations, _LOCATION_COLUMNS),
        )
    )
    # Use the digits as a blocking key: 41 ST is never treated as a typo of 42 ST.
    names = names.withColumn("digits", F.regexp_replace("name", "[^0-9]", ""))
    pairs = find_one_edit_pairs(names, "name", ["digits"])

    typo, street = F.col("slip"), F.col("street")
    is_rare = typo["tickets"] <= 1 + street["tickets"] * typo_rate
    in_precinct, in_county = (
        F.arrays_overlap(typo[column], street[column]) for column in _LOCATION_COLUMNS
    )
    is_short_name = F.length(street["name"]) < _DISTINCTIVE_LENGTH
    is_nearby = F.coalesce(
        F.when(is_short_name | in_precinct, in_precinct), in_county, F.lit(True)
    )
    candidates = materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (slip, street)")
        .filter((typo["tickets"] < street["tickets"]) & is_rare & is_nearby)
        .select("slip.name", street["name"].alias("meant"), "street.tickets")
        .join(cross_streets, "name", "left_anti"),
        "street-typos",
    )
    # Exclude corrections whose target is itself a typo.
    matches = candidates.join(
        candidates.select(F.col("name").alias("meant")), "meant", "left_anti"
    )
    return matches.groupBy("name").agg(
        most_frequent(F.col("meant"), F.col("tickets")).alias("meant")
    )
