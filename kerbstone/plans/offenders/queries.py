"""Entry points that build the offender reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.offenders import history, identity, offences, repeat
from kerbstone.plans.tickets import read_clean
from kerbstone.scratch import materialize
from kerbstone.sources.tables import read_tickets


def offenders_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deduplicated tickets with a usable plate."""
    return repeat.build_baseline(read_clean(spark, data_dir))


def offenders_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets for plates with at least five tickets, with each plate's count."""
    return repeat.filter_repeat_offenders(
        materialize(offenders_total(spark, data_dir), "offenders")
    )


def repeat_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat offenders with all offenders by plate type, make, violation code and street."""
    return repeat.compare_with_baseline(
        materialize(offenders_total(spark, data_dir), "offenders")
    )


def offender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated tickets per usable plate."""
    return repeat.count_by_plate(read_clean(spark, data_dir))


def offender_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of tickets per plate, with cumulative totals at each threshold."""
    return repeat.compute_count_distribution(read_clean(spark, data_dir))


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 plates with the most tickets."""
    return repeat.leaders(read_clean(spark, data_dir))


def offender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per repeat offender."""
    return repeat.build_offender_profiles(read_clean(spark, data_dir))


def reoffence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each plate's tickets chronologically and compute the time since the previous one."""
    return history.compute_reoffence_gaps(read_clean(spark, data_dir))


def rolling_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates with at least five tickets in any rolling 30-day window."""
    return history.find_bursts(read_clean(spark, data_dir))


def offender_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plates that reoffend in each month after their first ticket, by cohort."""
    return history.compute_cohort_retention(read_clean(spark, data_dir))


def violation_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of violation codes that co-occur on the same plates."""
    return offences.find_cooccurring_codes(read_tickets(spark, data_dir))


def plate_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of plates that are likely typos of each other."""
    return identity.find_typo_candidates(read_clean(spark, data_dir))


def plate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates transitively linked by likely typos and count tickets per group."""
    return identity.build_identity_groups(read_clean(spark, data_dir))
