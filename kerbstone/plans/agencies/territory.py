"""Geographic coverage of each agency by county and street."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.codes import COUNTIES, OTHER_COUNTY
from kerbstone.operators.cooccurrence import count_cooccurrences
from kerbstone.plans.agencies.strength import (
    AGENCY,
    filter_with_agency_and_day,
    with_agency_name,
)
from kerbstone.plans.tickets import filter_not_null
from kerbstone.scratch import materialize


def count_by_agency_and_county(tickets_df: DataFrame) -> DataFrame:
    """Return the ticket `count` per agency and county."""
    return (
        filter_with_agency_and_day(tickets_df)
        .groupBy(AGENCY, "county_normalized")
        .count()
    )


def build_county_share_matrix(
    tickets_df: DataFrame, agencies_df: DataFrame
) -> DataFrame:
    """Pivot to one row per agency with its share of each county's tickets (null if it is empty)."""
    counts_df = count_by_agency_and_county(tickets_df)
    county_names = [county.lower() for county in (*COUNTIES, OTHER_COUNTY)]
    county_sums = [
        F.sum(F.when(F.col("county_normalized") == name.upper(), F.col("count"))).alias(
            name
        )
        for name in county_names
    ]
    pivoted_df = (
        counts_df.groupBy(AGENCY)
        .agg(F.sum("count").alias("ticket_count"), *county_sums)
        .withColumn("total", counts_df.select(F.struct(*county_sums)).scalar())
    )
    shares = [
        (F.zeroifnull(name) / F.col("total")[name]).alias(f"{name}_share")
        for name in county_names
    ]
    return with_agency_name(pivoted_df, agencies_df).select(
        AGENCY, "agency_name", "ticket_count", *shares
    )


def compute_street_overlap(tickets_df: DataFrame) -> DataFrame:
    """Compute the shared street-day count and Jaccard similarity for each pair of agencies."""
    valid_df = filter_not_null(filter_with_agency_and_day(tickets_df), "street_name")
    street_days_df = materialize(
        valid_df.select("street_name", "issue_day", AGENCY).distinct(), "visits"
    )
    shared = F.col("shared")
    return count_cooccurrences(
        street_days_df, ["street_name", "issue_day"], AGENCY
    ).select(
        F.col("item_a").alias("agency_a"),
        F.col("item_b").alias("agency_b"),
        shared.alias("shared_street_days"),
        (shared / (F.col("groups_a") + F.col("groups_b") - shared)).alias("overlap"),
    )
