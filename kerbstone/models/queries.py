"""Queries that train and apply each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models import county, forecast, reoffending, street_kinds
from kerbstone.plans.agencies.strength import count_daily_tickets
from kerbstone.plans.tickets import read_clean


def county_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the county for tickets whose county code is missing or unmapped."""
    return county.predict_county(read_clean(spark, data_dir))


def repeat_offender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each plate's probability of becoming a repeat offender from its first ticket."""
    return reoffending.score_plates(read_clean(spark, data_dir))


def street_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets into four clusters by their hourly ticket distribution."""
    return street_kinds.cluster_streets(read_clean(spark, data_dir))


def agency_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 7, 1),
    cutoff: date = date(2024, 6, 2),
) -> DataFrame:
    """Return a four-week forecast of each agency's daily ticket count, alongside the actuals."""
    return forecast.forecast_daily(
        count_daily_tickets(read_clean(spark, data_dir)), start, cutoff
    )
