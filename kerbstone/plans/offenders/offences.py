"""Co-occurrence analysis of violation codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.cooccurrence import count_cooccurrences
from kerbstone.plans.tickets import filter_not_null, filter_usable_plates
from kerbstone.scratch import materialize


def find_cooccurring_codes(raw_tickets: DataFrame, min_plates: int = 5) -> DataFrame:
    """Find pairs of violation codes that co-occur on at least `min_plates` plates.

    `lift` is the observed plate count divided by the count expected under independence. Only each
    plate's distinct codes matter, so the input does not need to be deduplicated.
    """
    valid_tickets = filter_not_null(filter_usable_plates(raw_tickets), "violation_code")
    plate_codes = materialize(
        valid_tickets.select("plate_id", "violation_code").distinct(), "plate-codes"
    )
    total_plates = plate_codes.select(F.count_distinct("plate_id")).scalar()
    lift = F.col("shared") / F.col("groups_a") * total_plates / F.col("groups_b")
    return count_cooccurrences(
        plate_codes, ["plate_id"], "violation_code", min_plates
    ).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("shared").alias("both_plates"),
        F.col("groups_a").alias("plates_a"),
        F.col("groups_b").alias("plates_b"),
        lift.alias("lift"),
    )
