"""Entry points that run the hotspot reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.hotspots import counts, network, places, repair, streets
from kerbstone.plans.tickets import read_clean


def hotspots_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per street, sorted by descending count."""
    return counts.build_hotspot_report(read_clean(spark, data_dir), counts.BY_STREET)


def hotspots_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per normalized county, sorted by descending count."""
    return counts.build_hotspot_report(read_clean(spark, data_dir), counts.BY_COUNTY)


def hotspots_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per calendar month."""
    return counts.build_hotspot_report(read_clean(spark, data_dir), counts.BY_MONTH)


def hotspots_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per hour of the day, with invalid times as hour -1."""
    return counts.build_hotspot_report(read_clean(spark, data_dir), counts.BY_HOUR)


def hotspots_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets, counties and months with more than 100 tickets."""
    return counts.get_counts_over_threshold(read_clean(spark, data_dir))


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of each sorted report."""
    return counts.build_report_previews(read_clean(spark, data_dir))


def hotspot_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and distinct plates by county, month and hour, with all subtotals."""
    return counts.compute_subtotals(read_clean(spark, data_dir))


def precinct_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's ticket count, street count and most ticketed street."""
    return places.summarize_precincts(read_clean(spark, data_dir))


def block_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per street and block of 100 house numbers."""
    return places.count_by_block(read_clean(spark, data_dir))


def top_streets_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's ten most ticketed streets with their most frequent violation."""
    return streets.top_per_county(read_clean(spark, data_dir))


def street_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated tickets are among the top streets."""
    return streets.compute_concentration(read_clean(spark, data_dir))


def street_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour window with the most tickets for each street."""
    return streets.find_peak_hours(read_clean(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and for how long streets rank in the monthly top ten."""
    return streets.compute_rank_persistence(read_clean(spark, data_dir))


def street_day_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a street's ticket count spiked relative to the preceding four weeks."""
    return streets.find_daily_spikes(read_clean(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets into zones connected by heavily ticketed intersections."""
    return network.find_enforcement_zones(read_clean(spark, data_dir))


def street_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street-to-street transitions between offenders' consecutive tickets."""
    return network.count_street_transitions(read_clean(spark, data_dir))


def street_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streets by PageRank over offenders' street-to-street transitions."""
    return network.compute_street_page_rank(read_clean(spark, data_dir))


def county_fill_from_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per county after imputing unknown counties from the street."""
    return repair.impute_county(read_clean(spark, data_dir))


def street_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per street after normalizing case, whitespace and abbreviations."""
    return repair.merge_spellings(read_clean(spark, data_dir))


def street_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve street entries with typos, prefixes and notes to canonical street names."""
    return repair.resolve_streets(read_clean(spark, data_dir))
