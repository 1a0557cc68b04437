"""Subtotals are exact, and tasks keep no per-plate counters. All tickets are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import product

from kerbstone.plans.hotspots import queries
from tests.support.compare import physical_plan, row_multiset
from tests.support.tables import make_ticket, write_data_folder


def test_no_aggregate_groups_by_both_plate_and_subtotal_keys(spark, awkward_dir):
    subtotals_df = queries.hotspot_subtotals(spark, awkward_dir)
    subtotals_df.collect()
    plan = physical_plan(subtotals_df)
    grouping_keys = {
        tuple(re.findall(r"(\w+)#", line))
        for line in re.findall(r"Keys \[\d+\]: (.*)", plan)
    }
    assert {key for key in grouping_keys if "offender" in key} == {("offender",)}
    assert "ReusedExchange" in plan


def test_subtotals_are_exact_for_boundary_dates_and_times(spark, tmp_path):
    counties = {"NY": "MANHATTAN", "R": "RICHMOND", None: "OTHER"}
    months = {"01/01/0001": "0001-01", "12/31/9999": "9999-12", "no day": "unknown"}
    hours = {"1200A": 0, "1159P": 23, "noon": -1}
    plates = ["A", "A", "a", "", "BLANKPLATE", None]
    tickets, plates_by_group = [], defaultdict(list)
    for n, (county, raw_date, raw_time, plate) in enumerate(
        product(counties, months, hours, plates)
    ):
        if n % 7 < 3:
            fields = {
                "violation_county": county,
                "issue_date": raw_date,
                "violation_time": raw_time,
            }
            tickets.append(
                make_ticket(n, plate_id=plate, violation_code=str(n), **fields)
            )
            dimension_values = counties[county], months[raw_date], hours[raw_time]
            for group_key in product(*((value, None) for value in dimension_values)):
                plates_by_group[group_key].append(plate)
    subtotals_df = queries.hotspot_subtotals(
        spark, write_data_folder(tmp_path, tickets=tickets)
    )
    assert row_multiset(subtotals_df) == Counter(
        (*group_key, len(group_plates), len(set(group_plates) - {"BLANKPLATE", None}))
        for group_key, group_plates in plates_by_group.items()
    )
