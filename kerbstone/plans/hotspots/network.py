"""Graph analysis of streets, linked by intersections and by offenders' transitions between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.components import connected_components
from kerbstone.operators.pagerank import page_rank
from kerbstone.operators.skew import with_group_totals
from kerbstone.plans.offenders.history import with_previous_ticket
from kerbstone.plans.tickets import count_by, filter_not_null
from kerbstone.scratch import materialize


def find_enforcement_zones(tickets_df: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Find connected components of streets linked by intersections with at least `min_tickets`.

    Each component is an enforcement zone, named after its lexicographically first street.
    """
    street = F.col("street_name")
    cross_street = F.col("intersecting_street")
    intersections_df = count_by(
        tickets_df.filter(street != cross_street),
        F.least(street, cross_street).alias("first"),
        F.greatest(street, cross_street).alias("second"),
    )
    edges_df = materialize(
        intersections_df.filter(F.col("ticket_count") >= min_tickets), "corners"
    )

    # Attribute each intersection's tickets to its first street to avoid double counting in a zone.
    node_counts_df = edges_df.groupBy(F.col("first").alias("node")).agg(
        F.sum("ticket_count").alias("booked")
    )
    members_df = connected_components(edges_df.select("first", "second")).join(
        node_counts_df, "node", "left"
    )
    return with_group_totals(
        materialize(members_df, "zone-members"),
        ["component"],
        "zone_streets",
        F.min("node").alias("zone_name"),
        F.sum("booked").alias("zone_tickets"),
        spread_by=["node"],
    ).select(
        F.col("node").alias("street_name"), "zone_name", "zone_streets", "zone_tickets"
    )


def count_street_transitions(tickets_df: DataFrame) -> DataFrame:
    """Count how often a plate's consecutive tickets move from `from_street` to `to_street`."""
    prev_street = F.col("previous.street_name")
    street = F.col("street_name")
    return (
        with_previous_ticket(filter_not_null(tickets_df, "street_name"))
        .filter(prev_street != street)
        .groupBy(prev_street.alias("from_street"), street.alias("to_street"))
        .agg(F.count("*").alias("moves"))
    )


def compute_street_page_rank(tickets_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Score streets with PageRank, using `count_street_transitions` as the weighted edges."""
    scores_df = page_rank(
        count_street_transitions(tickets_df).toDF("source", "target", "weight"),
        iterations,
    )
    return scores_df.toDF("street_name", "moves_in", "moves_out", "score")
