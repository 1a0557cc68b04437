"""Ticket counts by street, county, month and hour."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import codes, dates
from kerbstone.operators.counting import aggregate_by_each
from kerbstone.operators.ranking import top_n_per_group
from kerbstone.plans.tickets import count_by

_ALL_COUNTIES = [*codes.COUNTIES, codes.OTHER_COUNTY]
# Bit offsets of county, month and hour in a cell ID. 20 bits fit any month of a four-digit year.
_FIELD_SHIFTS = (40, 20, 0)
_FIELD_MASK = 2**20 - 1


@dataclass(frozen=True)
class Breakdown:
    """Definition of a ticket count report: its name, grouping keys and sort order."""

    name: str
    keys: tuple[str, ...]
    busiest_first: bool

    def order(self) -> list[Column | str]:
        """Return a total ordering: descending count if `busiest_first`, then the grouping keys."""
        return [F.desc("count"), *self.keys] if self.busiest_first else [*self.keys]


BY_STREET = Breakdown("hotspots_street", ("street_name",), busiest_first=True)
BY_COUNTY = Breakdown("hotspots_county", ("county_normalized",), busiest_first=True)
BY_MONTH = Breakdown("hotspots_monthly", ("year", "month"), busiest_first=False)
BY_HOUR = Breakdown("hotspots_hourly", ("hour_24",), busiest_first=False)
BY_AGENCY_AND_COUNTY = Breakdown(
    "violations_agency_county",
    ("issuing_agency", "county_normalized"),
    busiest_first=True,
)
HOTSPOTS = (BY_STREET, BY_COUNTY, BY_MONTH, BY_HOUR)
BREAKDOWNS = {
    breakdown.name: breakdown for breakdown in (*HOTSPOTS, BY_AGENCY_AND_COUNTY)
}


def build_hotspot_report(
    tickets_df: DataFrame, breakdown: Breakdown, threshold: int = 0
) -> DataFrame:
    """Build one sorted report of counts above `threshold`. Null keys form their own group."""
    counts_df = _with_year_and_month(tickets_df).groupBy(*breakdown.keys).count()
    return counts_df.filter(F.col("count") > threshold).orderBy(*breakdown.order())


def build_combined_reports(
    tickets_df: DataFrame, breakdowns: Sequence[Breakdown], *extra_aggs: Column
) -> DataFrame:
    """Compute counts and any `extra_aggs` for several reports in one pass, labelled by `report`."""
    groupings = {breakdown.name: breakdown.keys for breakdown in breakdowns}
    count = F.count("*").alias("count")
    return aggregate_by_each(
        _with_year_and_month(tickets_df), groupings, "report", count, *extra_aggs
    )


def get_counts_over_threshold(tickets_df: DataFrame, threshold: int = 100) -> DataFrame:
    """Return street, county and month counts above `threshold`, to keep noise out of charts."""
    month = dates.format_month(F.make_date("year", "month", F.lit(1)))
    bucket = F.coalesce("street_name", "county_normalized", month).alias("bucket")
    counts_df = build_combined_reports(tickets_df, [BY_STREET, BY_COUNTY, BY_MONTH])
    return counts_df.filter(F.col("count") > threshold).select(
        "report", bucket, "count"
    )


def build_report_previews(
    tickets_df: DataFrame, hotspot_limit: int = 10, agency_limit: int = 20
) -> DataFrame:
    """Return the first rows of the four hotspot reports and the agency-by-county report."""
    breakdowns = [*BREAKDOWNS.values()]
    is_agency_report = F.col("report") == BY_AGENCY_AND_COUNTY.name
    agency = F.col("issuing_agency")
    # Undated tickets are included in the hotspot reports but excluded from the agency report.
    agency_if_dated = F.when(F.col("issue_day").isNotNull(), agency)
    counts_df = build_combined_reports(
        tickets_df.withColumn("issuing_agency", agency_if_dated), breakdowns
    )
    counts_df = counts_df.filter(~is_agency_report | agency.isNotNull())

    # Keys a report does not group by are null in all its rows, so one ordering works for all five.
    count_sorted_reports = [
        breakdown.name for breakdown in breakdowns if breakdown.busiest_first
    ]
    label_cols = [
        "street_name",
        "issuing_agency",
        "county_normalized",
        "year",
        "hour_24",
    ]
    order = [
        F.when(F.col("report").isin(count_sorted_reports), F.col("count")).desc(),
        *label_cols,
        "month",
    ]
    top_df = top_n_per_group(
        counts_df, ["report"], order, max(hotspot_limit, agency_limit)
    )
    row_limit = F.when(is_agency_report, agency_limit).otherwise(hotspot_limit)
    county = F.when(is_agency_report, F.col("county_normalized"))
    return top_df.filter(F.col("place") <= row_limit).select(
        "report",
        "place",
        F.coalesce(*(F.col(label).cast("string") for label in label_cols)).alias(
            "label"
        ),
        F.coalesce(county, F.col("month").cast("string")).alias("sublabel"),
        "count",
    )


def compute_subtotals(tickets_df: DataFrame) -> DataFrame:
    """Count tickets and distinct plates over a cube of county, month and hour; null means all.

    Each plate is aggregated to its set of cube cells, whose size is bounded by the calendar even
    for fleet plates. The sets are rolled up one at a time, so a task holds one counter per output
    row regardless of plate cardinality, and the eight grouping sets are partially aggregated
    before the shuffle.
    """
    plate, cell = F.col("plate_id"), F.col("cell")
    encoded_df = tickets_df.select(
        F.when(codes.is_usable_plate(plate), plate).alias("offender"),
        _encode_cell().alias("cell"),
    )
    cube_cells = F.array_distinct(
        F.flatten(F.transform(F.collect_set(cell), _expand_to_cube_cells))
    )
    plates_df = encoded_df.groupBy("offender").agg(cube_cells.alias("cells"))
    counts_df = count_by(encoded_df, cell).select(
        _expand_to_cube_cells(cell).alias("cells"), "ticket_count"
    )
    return (
        plates_df.unionByName(counts_df, allowMissingColumns=True)
        .withColumn("cell", F.explode("cells"))
        .groupBy(cell)
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            F.count("offender").alias("plates"),
        )
        .select(*_decode_cell(cell), "ticket_count", "plates")
    )


def _encode_cell() -> Column:
    """Bit-pack a clean ticket's county, month and hour. Fields are 1-based, as 0 means all."""
    county = F.array_position(F.lit(_ALL_COUNTIES), F.col("county_normalized"))
    month = F.zeroifnull(dates.month_index(F.col("issue_day"))) + 1
    hour = F.col("hour_24") + 2
    fields = zip((county, month, hour), _FIELD_SHIFTS, strict=True)
    return sum(F.shiftleft(field.cast("bigint"), shift) for field, shift in fields)


def _expand_to_cube_cells(cell: Column) -> Column:
    """Return an array of the cell ID and the IDs of the seven subtotals it rolls up to."""
    mask_combinations = product(*((0, _FIELD_MASK << shift) for shift in _FIELD_SHIFTS))
    return F.array(*(cell.bitwiseAND(sum(masks)) for masks in mask_combinations))


def _decode_cell(cell: Column) -> list[Column]:
    """Unpack a cell ID into county, month and hour, with null for rolled-up dimensions."""
    county, month, hour = (
        F.nullifzero(F.shiftright(cell, shift).bitwiseAND(_FIELD_MASK).cast("int"))
        for shift in _FIELD_SHIFTS
    )
    month_start = F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month - 2)
    month_label = F.when(month == 1, dates.UNKNOWN_MONTH).otherwise(
        dates.format_month(month_start)
    )
    return [
        F.get(F.lit(_ALL_COUNTIES), county - 1).alias("county_normalized"),
        month_label.alias("issue_month"),
        (hour - 2).alias("hour_24"),
    ]


def _with_year_and_month(tickets_df: DataFrame) -> DataFrame:
    return tickets_df.withColumns(
        {"year": F.year("issue_day"), "month": F.month("issue_day")}
    )
