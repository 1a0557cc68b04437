"""Tests that estimates and samples are within their error bounds of exact DuckDB results."""

from collections import Counter, defaultdict

import pytest

from kerbstone import statements
from kerbstone.plans import tickets
from kerbstone.plans.estimates import queries, sampling
from kerbstone.sources.tables import read_tickets
from tests.support.compare import row_multiset, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, statements.expand(sql)).to_pylist()
    ]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_plates_per_street(spark, data_dir):
    actual = {
        row[0]: row
        for row in queries.approx_plates_per_street(spark, data_dir).collect()
    }
    expected = query_exact_rows(
        data_dir,
        """SELECT street_name, count(*), count(DISTINCT plate_id)
        FROM {{ticket_rows}} WHERE usable_plate GROUP BY ALL""",
    )
    assert len(actual) == len(expected)
    for street, row_count, plate_count in expected:
        assert actual[street].row_count == row_count
        assert actual[street].approx_plates >= 1
        assert is_close(actual[street].approx_plates, plate_count)


def test_plate_reach_uses_compact_persisted_sketches(spark, data_dir, tmp_path):
    actual = queries.approx_plate_reach(spark, data_dir, str(tmp_path)).collect()
    expected = query_exact_rows(
        data_dir,
        """SELECT county_normalized, coalesce(strftime(issue_day, '%Y-%m'), 'unknown') AS month,
            count(DISTINCT plate_id)
        FROM {{ticket_rows}} WHERE usable_plate GROUP BY CUBE (county_normalized, month)""",
    )
    estimates = {row[:2]: row.approx_plates for row in actual}
    assert len(actual) == len(expected)
    assert all(
        is_close(estimates[county, month], plate_count)
        for county, month, plate_count in expected
    )
    sketch_rows = spark.read.parquet(str(tmp_path / "plate_sketches")).collect()
    assert {row[:2] for row in sketch_rows} == {
        key for key in estimates if None not in key
    }
    assert all(len(row.sketch) < 17_000 for row in sketch_rows)


def test_frequent_plates_and_streets(spark, data_dir):
    actual = queries.approx_frequent_plates_streets(spark, data_dir).collect()
    for column in ("plate_id", "street_name"):
        sql = f"SELECT {column}, count(*) FROM tickets WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(query_exact_rows(data_dir, sql))
        total = sum(exact_counts.values())
        estimates = {value: n for attribute, value, n in actual if attribute == column}
        assert {
            value for value, n in exact_counts.items() if n >= 0.002 * total
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.001 * total
            assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_time_of_day_quantiles(spark, data_dir):
    actual = queries.approx_offence_time_quantiles(spark, data_dir).collect()
    sql = """SELECT violation_code, list(minute_of_day) FROM {{surviving_tickets}}
        WHERE clock_readable AND issued_at IS NOT NULL GROUP BY ALL"""
    minutes_by_code = dict(query_exact_rows(data_dir, sql))
    assert len(actual) == len(minutes_by_code)
    for code, ticket_count, *quantiles in actual:
        minutes = minutes_by_code[code]
        assert ticket_count == len(minutes)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert quantile in minutes
            assert (
                sum(minute < quantile for minute in minutes)
                <= (probability + 0.01) * ticket_count
            )
            assert (
                sum(minute <= quantile for minute in minutes)
                >= (probability - 0.01) * ticket_count
            )


def test_audit_sample_is_uniform_and_weighted_per_agency(spark, data_dir):
    samples_by_agency = defaultdict(list)
    for row in queries.audit_sample_by_agency(spark, data_dir).collect():
        samples_by_agency[row.issuing_agency].append(row)
    sql = "SELECT issuing_agency, list(summons_number) FROM {{surviving_tickets}} GROUP BY ALL"
    population_by_agency = dict(query_exact_rows(data_dir, sql))
    assert samples_by_agency.keys() == population_by_agency.keys()
    for agency, population in population_by_agency.items():
        sample_size = min(100, len(population))
        sample = {row.summons_number for row in samples_by_agency[agency]}
        assert len(sample & set(population)) == sample_size
        assert sorted(row.draw_number for row in samples_by_agency[agency]) == list(
            range(1, sample_size + 1)
        )
        assert Counter(row.weight for row in samples_by_agency[agency]) == {
            len(population) / sample_size: sample_size
        }
        if len(population) >= 1000:
            assert (
                25
                <= len(sample & set(sorted(population)[: len(population) // 2]))
                <= 75
            )


def test_audit_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    raw_df = read_tickets(spark, awkward_dir)
    sample = row_multiset(sampling.draw_audit_sample(tickets.clean(raw_df)))
    assert (
        row_multiset(sampling.draw_audit_sample(tickets.clean(raw_df.repartition(5))))
        == sample
    )
    assert (
        row_multiset(sampling.draw_audit_sample(tickets.clean(raw_df), seed=1))
        != sample
    )
