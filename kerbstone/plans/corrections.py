"""Amendments and voids: which one stands, and what it does to the distinct tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.ranking import top_n_per_group
from kerbstone.plans.tickets import TICKET_KEY, with_timestamp
from kerbstone.scratch import materialize

# Of a ticket's corrections, the one that is greatest in these columns stands.
PRECEDENCE = ("corrected_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """The one correction per summons number that supersedes all others."""
    newest_first = [F.desc(column) for column in PRECEDENCE]
    return top_n_per_group(corrections, ["summons_number"], newest_first, 1).drop(
        "place"
    )


def compute_row_changes(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each ticket key that a correction touches, with the rows that it loses and gains.

    `withdrawn` counts its raw rows that were voided or replaced, and `amended` the standing
    amendments that give it. Keys of superseded amendments are listed too, as an earlier run may
    have applied them.
    """
    keyed = with_timestamp(corrections).select(
        "summons_number", *PRECEDENCE, "voided", *TICKET_KEY
    )
    # Stored, so that the join is broadcast if they are few and split on a hot number if not.
    latest = materialize(get_latest_corrections(keyed), "standing-corrections")

    def counted(rows: DataFrame, withdrawn: int = 0, amended: int = 0) -> DataFrame:
        return rows.selectExpr(
            *TICKET_KEY, f"{withdrawn} AS withdrawn", f"{amended} AS amended"
        )

    return (
        counted(
            with_timestamp(raw.join(latest, "summons_number", "left_semi")), withdrawn=1
        )
        .unionByName(counted(latest.filter("NOT voided"), amended=1))
        .unionByName(counted(keyed.filter("NOT voided")))
        .groupBy(*TICKET_KEY)
        .agg(F.sum("withdrawn").alias("withdrawn"), F.sum("amended").alias("amended"))
    )
