"""Tests for the physical plan properties that reports need at scale: scans, shuffles and broadcasts."""

import re

import pytest

from kerbstone.catalog import QUERIES
from tests.support.compare import physical_plan

KEY_FIELDS = {
    "plate_id",
    "street_name",
    "violation_code",
    "issue_date",
    "violation_time",
}

# Maps each published report to the raw columns it needs in addition to the deduplication key.
EXTRA_FIELDS = {
    "time_total": set(),
    "hotspots_street": set(),
    "hotspots_county": {"summons_number", "violation_county"},
    "hotspots_monthly": {"summons_number"},
    "hotspots_hourly": {"summons_number"},
    "offenders_total": {"summons_number", "plate_type", "vehicle_make"},
    "agency_daily_stats": {"summons_number", "issuing_agency"},
    "violations_agency_county": {
        "summons_number",
        "issuing_agency",
        "violation_county",
    },
}


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", EXTRA_FIELDS)
def test_report_scans_required_columns_once_and_stays_in_jvm(plan_of, name):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*plate_id.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == KEY_FIELDS | EXTRA_FIELDS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_plate_filter_is_pushed_down(plan_of):
    assert "Not(EqualTo(plate_id,BLANKPLATE))" in plan_of("offenders_total")


def test_deduplication_uses_partial_aggregation_and_single_shuffle(plan_of):
    operators = re.findall(r"(\w*Aggregate|Exchange) \(\d+\)", plan_of("time_total"))
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    "name", [name for name in EXTRA_FIELDS if name.startswith("hotspots")]
)
def test_hotspots_are_deduplicated_without_sorting(plan_of, name):
    assert "SortAggregate" not in plan_of(name)


def test_agency_names_are_broadcast(plan_of):
    assert "BroadcastHashJoin LeftOuter" in plan_of("agency_daily_stats")


@pytest.mark.parametrize("name", ["top_streets_per_county", "audit_sample_by_agency"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "agency_county_matrix",
        "audit_sample_by_agency",
        "persistent_hotspots",
        "top_offenders",
        "violation_code_monthly_change",
    ],
)
def test_report_with_totals_reuses_deduplication_exchange(spark, awkward_dir, name):
    report_df = QUERIES[name](spark, awkward_dir)
    report_df.collect()
    assert "ReusedExchange" in physical_plan(report_df)


def test_baseline_comparison_scans_counts_once(plan_of):
    plan = plan_of("repeat_vs_baseline")
    assert plan.count("ReadSchema") == 1
    assert not re.search("Subquery|Expand", plan)


def test_subtotals_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("hotspot_subtotals")
    operators = re.findall(r"(\w*Aggregate|Exchange|Generate|Expand) \(\d+\)", plan)
    two_phase_aggregation = ["HashAggregate", "Exchange", "HashAggregate"]
    assert operators[:6] == [
        *two_phase_aggregation,
        "Generate",
        "ObjectHashAggregate",
        "Exchange",
    ]
