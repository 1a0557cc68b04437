"""Ticket counts at precinct and block level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import streets
from kerbstone.operators.counting import most_frequent
from kerbstone.operators.skew import with_group_totals
from kerbstone.plans.tickets import count_by, filter_not_null
from kerbstone.scratch import materialize


def summarize_precincts(tickets_df: DataFrame) -> DataFrame:
    """Return the ticket count, street count and top street per precinct, including a null group."""
    precinct = streets.precinct_number(F.col("violation_location")).alias("precinct")
    street = F.col("street_name")
    count = F.col("ticket_count")
    return (
        count_by(tickets_df, precinct, street)
        .groupBy("precinct")
        .agg(
            F.sum(count).alias("ticket_count"),
            F.count(street).alias("street_count"),
            most_frequent(street, count).alias("top_street"),
        )
    )


def count_by_block(tickets_df: DataFrame) -> DataFrame:
    """Count tickets per hundred block, with its share of the street's tickets that have a block."""
    block = streets.hundred_block(F.col("house_number")).alias("block_start")
    counts_df = count_by(
        filter_not_null(tickets_df, "street_name"), "street_name", block
    )
    counts_df = materialize(filter_not_null(counts_df, "block_start"), "blocks")
    street_total = F.sum("ticket_count").alias("on_street")
    totals_df = with_group_totals(
        counts_df, ["street_name"], "blocks", street_total, spread_by=["block_start"]
    )
    share = F.col("ticket_count") / F.col("on_street")
    return totals_df.select(*counts_df.columns, share.alias("street_share"))
