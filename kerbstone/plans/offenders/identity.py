"""Entity resolution for mistyped plates, which split one offender across several plate IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.components import connected_components
from kerbstone.operators.neighbours import find_one_edit_pairs
from kerbstone.operators.skew import with_group_totals
from kerbstone.plans.offenders.repeat import REPEAT_THRESHOLD
from kerbstone.plans.tickets import count_by, filter_not_null, filter_usable_plates
from kerbstone.scratch import materialize

# Shorter plates are one edit apart too often by chance.
MIN_PLATE_LENGTH = 5

_BLOCKING_KEYS = ("registration_state", "vehicle_make")


def get_matchable_vehicles(tickets: DataFrame) -> DataFrame:
    """Count tickets for each combination of state, make and plate that is eligible for matching."""
    with_blocking_keys = filter_not_null(filter_usable_plates(tickets), *_BLOCKING_KEYS)
    eligible = with_blocking_keys.filter(F.length("plate_id") >= MIN_PLATE_LENGTH)
    return count_by(eligible, *_BLOCKING_KEYS, "plate_id")


def find_typo_candidates(tickets: DataFrame) -> DataFrame:
    """Find pairs of vehicles with the same state and make whose plates are one edit apart."""
    return find_one_edit_pairs(
        get_matchable_vehicles(tickets), "plate_id", _BLOCKING_KEYS
    ).select(
        "a.registration_state",
        "a.vehicle_make",
        F.col("a.plate_id").alias("plate_a"),
        F.col("b.plate_id").alias("plate_b"),
        F.col("a.ticket_count").alias("tickets_a"),
        F.col("b.ticket_count").alias("tickets_b"),
    )


def build_identity_groups(
    tickets: DataFrame, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Return each vehicle with the totals of its connected component of likely plate typos.

    `hidden_repeat` flags groups that reach `threshold` tickets although no single member does.
    """
    with_node_ids = get_matchable_vehicles(tickets).withColumn(
        "node", F.monotonically_increasing_id()
    )
    vehicles = materialize(with_node_ids, "vehicles")
    edges = find_one_edit_pairs(
        vehicles.drop("ticket_count"), "plate_id", _BLOCKING_KEYS, spanning=True
    )
    components = connected_components(edges.select("a.node", "b.node"))

    # Most vehicles are singleton groups, so only aggregate the linked ones.
    group_totals = with_group_totals(
        materialize(vehicles.join(components, "node"), "linked-vehicles"),
        ["component"],
        "group_size",
        F.min("plate_id").alias("group_plate"),
        F.sum("ticket_count").alias("group_tickets"),
        F.max("ticket_count").alias("most_tickets"),
        spread_by=["node"],
    ).select("node", "group_plate", "group_size", "group_tickets", "most_tickets")
    is_hidden_repeat = (F.col("group_tickets") >= threshold) & (
        F.col("most_tickets") < threshold
    )
    return vehicles.join(group_totals, "node", "left").select(
        *_BLOCKING_KEYS,
        "plate_id",
        F.coalesce("group_plate", "plate_id").alias("group_plate"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_tickets", "ticket_count").alias("group_tickets"),
        F.coalesce(is_hidden_repeat, F.lit(False)).alias("hidden_repeat"),
    )
