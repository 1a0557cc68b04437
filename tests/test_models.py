"""Tests for model accuracy on held-out data, data leakage and insufficient training data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone import statements
from kerbstone.catalog import SUBJECTS
from kerbstone.functions.codes import COUNTIES
from kerbstone.models import county, forecast, queries, reoffending
from kerbstone.plans.tickets import clean, read_clean
from tests.support.compare import row_multiset, run_sql
from tests.support.tables import make_df, make_ticket, write_data_folder


def query_exact_df(data_dir, sql):
    return run_sql(data_dir, statements.expand(sql)).to_pandas()


def test_county_model_held_out_accuracy_is_at_least_90_percent(spark, sample_dir):
    predictions = queries.county_model(spark, sample_dir).toPandas()
    sql = """SELECT summons_number FROM {{surviving_tickets}}
        WHERE county_normalized = 'OTHER' OR summons_number % 5 = 0"""
    assert sorted(predictions.summons_number) == sorted(
        query_exact_df(sample_dir, sql).summons_number
    )
    assert (
        (predictions.ticket_role == "unknown")
        == (predictions.county_normalized == "OTHER")
    ).all()
    held_out = predictions[predictions.ticket_role == "held_out"]
    assert len(held_out) >= 1000
    assert (held_out.predicted_county == held_out.county_normalized).mean() >= 0.9


def test_held_out_labels_do_not_leak_into_county_predictions(spark, awkward_dir):
    tickets_df = read_clean(spark, awkward_dir)
    label_col = F.col("county_normalized")
    is_held_out = (F.col("summons_number") % 5 == 0) & (label_col != "OTHER")
    altered_label_col = F.when(is_held_out, "RICHMOND").otherwise(label_col)
    relabelled_df = tickets_df.withColumn("county_normalized", altered_label_col)
    predictions = row_multiset(
        county.predict_county(tickets_df), "summons_number", "predicted_county"
    )
    assert {predicted for _, predicted in predictions} <= set(COUNTIES)
    assert (
        row_multiset(
            county.predict_county(relabelled_df), "summons_number", "predicted_county"
        )
        == predictions
    )


def test_repeat_offender_model_meets_held_out_auc_threshold(spark, large_dir):
    predictions = queries.repeat_offender_model(spark, large_dir).toPandas()
    counts = query_exact_df(large_dir, "SELECT * FROM {{offender_counts}}").set_index(
        "plate_id"
    )
    labels = predictions.set_index("plate_id").is_repeat
    assert len(predictions) == len(counts)
    assert labels.to_dict() == (counts.violation_count >= 5).to_dict()
    assert predictions.score.between(0, 1).all()

    held_out = predictions[predictions.held_out]
    num_positives = held_out.is_repeat.sum()
    num_negatives = (~held_out.is_repeat).sum()
    rank_sum = held_out.score.rank()[held_out.is_repeat].sum()
    auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert auc >= 0.7


def test_held_out_labels_do_not_leak_into_plate_scores(spark):
    def compute_scores(num_later_if_held_out):
        tickets = []
        for number in range(60):
            plate = {
                "plate_id": f"P{number}",
                "plate_type": ["COM", "PAS", None][number % 3],
            }
            num_later_tickets = (
                num_later_if_held_out if number % 5 == 0 else 5 * (number % 3 == 0)
            )
            tickets.append(make_ticket(number, **plate))
            # These have lower summons numbers, but tickets with a null timestamp sort last.
            tickets += [
                make_ticket(
                    -10 * number - n - 1,
                    issue_date=None,
                    violation_code=str(n),
                    **plate,
                )
                for n in range(num_later_tickets)
            ]
        predictions = reoffending.score_plates(
            clean(make_df(spark, "tickets", tickets))
        ).collect()
        assert all(
            row.held_out == (int(row.plate_id[1:]) % 5 == 0) for row in predictions
        )
        return {row.plate_id: row.score for row in predictions}

    baseline = compute_scores(num_later_if_held_out=0)
    assert baseline["P15"] > 0.5 > baseline["P10"]
    assert compute_scores(num_later_if_held_out=6) == pytest.approx(baseline)


def street_profiles(data_dir):
    sql = """SELECT street_name, hour_24, count(*) AS n FROM {{surviving_tickets}}
        WHERE street_name IS NOT NULL AND hour_24 >= 0 GROUP BY ALL"""
    counts = query_exact_df(data_dir, sql).pivot(
        index="street_name", columns="hour_24", values="n"
    )
    counts = counts[counts.sum(axis=1) >= 20].fillna(0)
    return counts.div(counts.sum(axis=1), axis=0)


def test_street_clusters_are_compact_and_converged(spark, large_dir):
    profiles = street_profiles(large_dir)
    clusters = (
        queries.street_hour_clusters(spark, large_dir)
        .toPandas()
        .set_index("street_name")
    )
    assert sorted(clusters.index) == sorted(profiles.index)
    clusters = clusters.loc[profiles.index]
    assert set(clusters.cluster_id) == {0, 1, 2, 3}

    centroids = profiles.groupby(clusters.cluster_id).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(clusters)), clusters.cluster_id]
    assert clusters.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_outperforms_agency_mean_baseline(spark, large_dir):
    forecasts = queries.agency_daily_forecast(spark, large_dir).collect()
    daily_rows = run_sql(large_dir, statements.load("agency_daily_counts")).to_pylist()
    counts = {
        (row["issuing_agency"], row["issue_day"]): row["ticket_count"]
        for row in daily_rows
    }
    start, cutoff = date(2023, 7, 1), date(2024, 6, 2)
    means = Counter()
    for (agency, day), count in counts.items():
        if day <= cutoff:
            means[agency] += count * (day >= start) / 338

    expected_keys = [
        (agency, cutoff + timedelta(horizon))
        for agency in means
        for horizon in range(1, 29)
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(
        (*key, counts.get(key, 0)) for key in expected_keys
    )
    assert all(row.forecast >= 0 for row in forecasts)
    squared_error = sum((row.forecast - row.actual_count) ** 2 for row in forecasts)
    assert squared_error <= 0.8 * sum(
        (means[row.issuing_agency] - row.actual_count) ** 2 for row in forecasts
    )


def test_data_after_cutoff_does_not_leak_into_forecast(spark):
    start = date(2024, 1, 1)
    cutoff = date(2024, 2, 25)
    monday_rows = [("T", start + timedelta(weeks=week), 700) for week in range(8)]

    def compute_forecasts(*post_cutoff_rows):
        schema = "issuing_agency string, issue_day date, ticket_count long"
        daily_df = spark.createDataFrame([*monday_rows, *post_cutoff_rows], schema)
        forecast_df = forecast.forecast_daily(daily_df, start, cutoff)
        return {row[:2]: row.forecast for row in forecast_df.collect()}

    baseline = compute_forecasts()
    monday = cutoff + timedelta(1)
    assert baseline["T", monday] == pytest.approx(700, rel=0.05)
    assert baseline["T", monday + timedelta(1)] < 5
    assert compute_forecasts(("T", monday, 10**6), ("NEW", monday, 1)) == baseline


@pytest.mark.parametrize(
    ("name", "rows_for_one_street"),
    [
        ("county_model", 4),
        ("repeat_offender_model", 1),
        ("street_hour_clusters", 1),
        ("agency_daily_forecast", 28),
    ],
)
def test_models_handle_degenerate_and_empty_input(
    spark, empty_dir, tmp_path, name, rows_for_one_street
):
    uniform_tickets = [
        make_ticket(number, violation_code=str(number)) for number in range(20)
    ]
    rows = SUBJECTS["models"][name](
        spark, write_data_folder(tmp_path, tickets=uniform_tickets)
    ).collect()
    assert len(rows) == rows_for_one_street
    assert all(None not in tuple(row) for row in rows)
    assert SUBJECTS["models"][name](spark, empty_dir).isEmpty()
