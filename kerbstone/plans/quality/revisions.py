"""What corrections and the feed say about the tickets of the yearly file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import codes
from kerbstone.operators.sequences import with_position_and_lag
from kerbstone.operators.skew import with_group_totals
from kerbstone.plans.corrections import PRECEDENCE, get_latest_corrections
from kerbstone.plans.tickets import filter_not_null
from kerbstone.scratch import materialize
from kerbstone.sources.tables import TICKET_COLUMNS, TICKET_TEXT_COLUMNS


def build_audit_trail(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each correction's `effect` on its ticket as that stood just before.

    It is 'voided', 'added' (to no ticket, or to a voided one), 'amended' with the `changed_fields`,
    or 'none'.
    """
    issued = _semi_join_on_summons(raw, corrections).withColumn("voided", F.lit(False))
    versions = corrections.unionByName(issued, allowMissingColumns=True).distinct()
    ordered = with_position_and_lag(
        materialize(versions, "ticket-versions"),
        key="summons_number",
        order=PRECEDENCE,
        carried=["voided", *TICKET_TEXT_COLUMNS],
    )
    differing = [
        F.expr(f"if({name} <=> previous.{name}, NULL, '{name}')")
        for name in TICKET_TEXT_COLUMNS
    ]
    stood = F.col("previous.voided").eqNullSafe(False)
    stands = ~F.col("voided")
    changed = F.when(stood & stands, F.nullif(F.concat_ws(",", *differing), F.lit("")))
    effect = (
        F.when(stood & ~stands, "voided")
        .when(stands & ~stood, "added")
        .when(F.col("changed_fields").isNotNull(), "amended")
        .otherwise("none")
    )
    return (
        filter_not_null(ordered, "correction_id")
        .withColumn("changed_fields", changed)
        .select(*PRECEDENCE, "summons_number", effect.alias("effect"), "changed_fields")
    )


def compute_void_rates(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """How many of each officer's summonses ended up voided or amended.

    `void_z_score` says by how many standard deviations the voids exceed what the rate of the
    officer's agency would give; it is null where the agency has only voids or none.
    """
    officer = ["issuing_agency", "issuer_code"]
    signed = filter_not_null(raw, "issuing_agency").filter(
        codes.is_known_issuer(F.col("issuer_code"))
    )
    outcomes = get_latest_corrections(corrections).select("summons_number", "voided")
    officers = (
        signed.select("summons_number", *officer)
        .distinct()
        .join(outcomes, "summons_number", "left")
        .groupBy(*officer)
        .agg(
            F.count("*").alias("summonses"),
            F.count_if("voided").alias("voided"),
            F.count_if(~F.col("voided")).alias("amended"),
        )
    )
    rated = with_group_totals(
        materialize(officers, "officers"),
        ["issuing_agency"],
        "officers",
        (F.sum("voided") / F.sum("summonses")).alias("agency_void_rate"),
        spread_by=["issuer_code"],
    )
    rate = F.col("agency_void_rate")
    expected = F.col("summonses") * rate
    z_score = F.try_divide(F.col("voided") - expected, F.sqrt(expected * (1 - rate)))
    return rated.drop("officers").withColumn("void_z_score", z_score)


def reconcile_feed(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Each summons number in the feed with its `deliveries` and their different `versions`.

    `status` is 'new' if the yearly file lacks it, 'confirmed' if every delivery equals the row
    there, and otherwise 'differs'.
    """
    versions = (
        feed.unionByName(_semi_join_on_summons(raw, feed), allowMissingColumns=True)
        .groupBy(*TICKET_COLUMNS)
        .agg(
            F.count_distinct("feed_id").alias("deliveries"),
            F.bool_or(F.col("feed_id").isNull()).alias("filed"),
        )
    )
    agreement = F.when(F.count("*") == 1, "confirmed").otherwise("differs")
    return versions.groupBy("summons_number").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_if(F.col("deliveries") > 0).alias("versions"),
        F.when(F.bool_or("filed"), agreement).otherwise("new").alias("status"),
    )


def _semi_join_on_summons(raw: DataFrame, later: DataFrame) -> DataFrame:
    # Stored, so that the join is broadcast if they are few and split on a hot number if not.
    numbers = materialize(later.select("summons_number").distinct(), "summons-numbers")
    return raw.join(numbers, "summons_number", "left_semi")
