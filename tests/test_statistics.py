"""Test trend curves, binning, approximations and distances against brute-force references."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.functions.bins import Bins
from slotcast.operators.binning import find_bins
from slotcast.operators.evidence import count_in_bins, build_woe_table
from slotcast.operators.smoothing import smooth_trend
from slotcast.plans import (
    evaluation,
    features,
    forecasting,
    noshows,
    patients,
    screening,
    unfilled,
    utilisation,
)
from slotcast.sources.small import create_small_dataframe
from slotcast.sources.tables import load
from tests import brute_force
from tests.support import (
    assert_same_records,
    run_sql_definition,
    query_duckdb,
    collect_records,
    values,
)

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def to_epoch_day(day):
    return (day - date(1970, 1, 1)).days


def compute_rate_points(rows, x_col, label_col):
    """Return an (x, mean label) point for each distinct value of x_col."""
    groups = group_rows(rows, x_col).items()
    return [
        (value, np.mean([row[label_col] for row in group]))
        for (value,), group in groups
    ]


def compute_daily_curves(rows, y_col, *keys):
    non_null_rows = [row for row in rows if row[y_col] is not None]
    return [
        point
        for key, group in group_rows(non_null_rows, *keys).items()
        for point in brute_force.fit_local_quadratic(
            [(to_epoch_day(row["appointmentdate"]), row[y_col]) for row in group],
            **dict(zip(keys, key)),
        )
    ]


def assert_same_curves(actual_df, expected):
    assert_same_records(collect_records(actual_df), expected, tolerance=1e-6)


@few_examples
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 12), st.floats(0, 1)), min_size=1),
        min_size=12,
    )
)
def test_smoothing_matches_per_group_fits_with_sparse_or_duplicate_points(
    spark, series
):
    rows = [
        (curve_id, *point) for curve_id, points in enumerate(series) for point in points
    ]
    rows_with_nulls = [(0, None, 1.0), (0, 99, None)]
    points_df = create_small_dataframe(
        spark, rows + rows_with_nulls, "curve int, x int, y double"
    )
    expected = [
        point
        for curve_id, points in enumerate(series)
        for point in brute_force.fit_local_quadratic(points, curve=curve_id)
    ]
    assert_same_curves(smooth_trend(points_df, "x", "y", ["curve"]), expected)


def test_unfilled_curves(spark, sample):
    daily_points, monthly_points = [], []
    for row in run_sql_definition(sample, "unfilled_rate_over_time"):
        if row["grain"] == "day":
            daily_points.append(
                (
                    to_epoch_day(date.fromisoformat(row["period"])),
                    row["open_percentage"],
                )
            )
        elif row["grain"] == "month":
            monthly_points.append((int(row["period"][-2:]), row["open_percentage"]))
    trend_df = unfilled.unfilled_trend_curve(spark, sample)
    assert_same_curves(trend_df, brute_force.fit_local_quadratic(daily_points))
    seasonal_df = unfilled.unfilled_seasonal_curve(spark, sample)
    assert_same_curves(seasonal_df, brute_force.fit_local_quadratic(monthly_points))


def test_noshow_curves(spark, sample):
    bookings = [
        row
        for row in run_sql_definition(sample, "bookings")
        if row["lead_days"] in range(365)
    ]
    lead_time_curve = brute_force.fit_local_quadratic(
        compute_rate_points(bookings, "lead_days", "noshow")
    )
    assert_same_curves(noshows.noshow_lead_time_curve(spark, sample), lead_time_curve)
    cohort = [
        row for row in run_sql_definition(sample, "past_slots") if row["in_cohort"]
    ]
    hourly_points = compute_rate_points(
        cohort, "appointmentstarttime_hour", "slot_noshow"
    )
    assert_same_curves(
        noshows.noshow_hour_curve(spark, sample),
        brute_force.fit_local_quadratic(hourly_points),
    )


def test_curves_per_group(at_scale, messy):
    shares = [
        {**row, "variable": name, "value": row[name]}
        for row in run_sql_definition(messy, "day_of_fill_report")
        for name in utilisation.FILL_SHARES
    ]
    expected = compute_daily_curves(shares, "value", "specialty", "variable")
    assert_same_curves(utilisation.fill_share_trend_curves(at_scale, messy), expected)
    expected = compute_daily_curves(
        run_sql_definition(messy, "daily_accuracy"), "correct_perc", "modelname"
    )
    assert_same_curves(
        forecasting.daily_accuracy_trend_curves(at_scale, messy), expected
    )


def compute_expected_bins(rows, variables, label_col):
    return sorted(
        (name, bin_number, *bin_stats)
        for name in variables
        for pairs in [
            [(row[name], row[label_col]) for row in rows if row[name] is not None]
        ]
        for bin_number, bin_stats in enumerate(
            brute_force.find_best_bins(pairs, len(pairs) / 20), 1
        )
    )


def test_binning_handles_continuous_tied_constant_and_null_values(at_scale):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        label = int(rng.random() < i / 400)
        nullable_value = None if i % 7 == 0 else float(i // 100)
        rows.append((i + rng.normal(0, 20), 1e9 + i // 20, 1.0, nullable_value, label))
    schema = "smooth double, far double, flat double, gappy double, y int"
    df = create_small_dataframe(at_scale, rows, schema)
    variables = df.columns[:-1]
    actual = find_bins(df, variables, "y").collect()
    assert sorted(map(tuple, actual)) == compute_expected_bins(
        collect_records(df), variables, "y"
    )


def test_binning_breaks_ties_by_lowest_split_point(spark):
    rows = [(1, 0)] * 20 + [(2, 0), (2, 1)] + [(3, 1)] * 20
    bins_df = find_bins(
        create_small_dataframe(spark, rows, "x int, y int"), ["x"], "y"
    ).orderBy("bin")
    assert values(bins_df, "max_value") == [1, 3]


def test_supervised_bins_and_weight_of_evidence(spark, sample):
    cohort = [
        row
        for row in run_sql_definition(sample, "past_slots")
        if row["in_cohort"]
        and row["year"] == 2021
        and None not in (row["age"], row["date_diff"])
    ]
    expected = compute_expected_bins(cohort, screening.NUMERIC_VARIABLES, "slot_noshow")
    assert (
        sorted(map(tuple, screening.supervised_bins(spark, sample).collect()))
        == expected
    )

    woe_by_bin = group_rows(
        collect_records(screening.supervised_bin_evidence(spark, sample)),
        "variable",
        "bin",
    )
    total_noshows = sum(row["slot_noshow"] for row in cohort)
    overall_odds = total_noshows / (len(cohort) - total_noshows)
    for variable, _, low, high, slot_count, noshow_count in expected:
        woe = (
            math.log(noshow_count / (slot_count - noshow_count) / overall_odds)
            if noshow_count
            else None
        )
        assert woe_by_bin[variable, f"{low} to {high}"][0]["woe"] == pytest.approx(woe)
        assert woe_by_bin[variable, "Total"][0]["slots"] == len(cohort)


def test_weight_of_evidence_matches_manual_calculation(spark):
    rows = [(0, 1)] * 10 + [(0, 0)] * 90 + [(1, 1)] * 30 + [(1, 0)] * 70
    cases_df = create_small_dataframe(spark, rows, "x int, y int")
    counts_df = count_in_bins(cases_df, F.col("x"), "y", Bins((0,), ("low", "high")))
    woe_df = build_woe_table(counts_df).orderBy("position")
    assert values(woe_df, "woe") == pytest.approx(
        [-0.810930, 0.538997, None, 0], abs=1e-6
    )
    assert values(woe_df, "iv")[-1] == pytest.approx(0.421852, abs=1e-6)


def test_approx_distinct_patients_is_within_tolerance(spark, sample):
    bookings_by_group = defaultdict(list)
    for row in run_sql_definition(sample, "bookings"):
        if None not in (row["patientid"], row["departmentid"], row["month_start"]):
            for department in (row["departmentid"], None):
                for month in (row["month_start"], None):
                    bookings_by_group[department, month].append(
                        (row["patientid"], row["noshow"])
                    )
    actual = patients.approx_distinct_patients(spark, sample).collect()
    assert len(actual) == len(bookings_by_group)
    for row in actual:
        bookings = bookings_by_group[row.departmentid, row.month_start]
        assert row.bookings == len(bookings)
        assert row.patients == pytest.approx(
            len({patient_id for patient_id, _ in bookings}), rel=0.05
        )
        noshow_patient_ids = {
            patient_id for patient_id, is_noshow in bookings if is_noshow
        }
        assert row.noshow_patients == pytest.approx(len(noshow_patient_ids), rel=0.05)


def test_lead_time_percentiles_are_within_rank_tolerance(spark, sample):
    specialty_by_provider = {
        r["providerid"]: r["specialty"] for r in query_duckdb(sample, "FROM provider")
    }
    lead_days_by_group = defaultdict(list)
    for row in run_sql_definition(sample, "bookings"):
        if row["lead_days"] is not None:
            group_key = (
                specialty_by_provider.get(row["schedulingproviderid"]),
                row["noshow"],
            )
            lead_days_by_group[group_key].append(row["lead_days"])
    actual = noshows.approx_lead_time_quantiles(spark, sample).collect()
    assert len(actual) == len(lead_days_by_group)
    for row in actual:
        lead_days = np.array(lead_days_by_group[row.specialty, row.slot_noshow])
        assert row.bookings == len(lead_days)
        for percentile in noshows.LEAD_TIME_PERCENTILES:
            estimate = row[f"p{percentile}"]
            assert estimate in lead_days
            assert (lead_days < estimate).mean() <= (percentile + 1) / 100
            assert (lead_days <= estimate).mean() >= (percentile - 1) / 100


def test_monthly_roc_auc_is_within_tolerance_for_clustered_scores(at_scale, messy):
    dated_cases = [
        row for row in run_sql_definition(messy, "logged_cases") if row["month_start"]
    ]
    cases_by_model_month = group_rows(dated_cases, "modelname", "month_start")
    actual = evaluation.approx_monthly_roc_area(at_scale, messy).collect()
    assert len(actual) == len(cases_by_model_month)
    for row in actual:
        cases = cases_by_model_month[row.modelname, row.month_start]
        scores, labels = (
            [case[name] for case in cases] for name in ("probability", "actual")
        )
        assert (row.cases, row.noshows) == (len(labels), sum(labels))
        assert row.roc_auc == pytest.approx(
            brute_force.pairwise_roc_auc(scores, labels), abs=0.005
        )


def great_circle_miles(*degrees):
    if None in degrees or not all(
        abs(d) <= limit for d, limit in zip(degrees, (180, 90) * 2)
    ):
        return None
    lon1, lat1, lon2, lat2 = map(math.radians, degrees)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_009
        / 1609
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def test_travel_distances_are_stored_imputed_and_binned(at_scale, messy, tmp_path):
    zip_centroids = {
        r["zipcode"]: (r["lng"], r["lat"])
        for r in query_duckdb(messy, "FROM zip_centroid")
    }
    slots_by_id = {
        row["appointmentid"]: row for row in run_sql_definition(messy, "past_slots")
    }
    actual = features.slot_distance_snapshot(at_scale, messy, output=tmp_path).collect()
    assert sorted(row.appointmentid for row in actual) == sorted(slots_by_id)
    stored_columns = load(at_scale, tmp_path / "slot_distances").columns
    assert set(features.SLOT_FEATURE_COLUMNS) - set(stored_columns) == {"patient_zip"}

    mean_miles = np.mean(
        [row.distance_miles for row in actual if not row.distance_imputed]
    )
    band_edges = {
        0: None,
        1: "(0,1]",
        5: "(1,5]",
        20: "(5,20]",
        50: "(20,50]",
        100: "(50,100]",
    }
    labels_by_band = defaultdict(list)
    for row in actual:
        slot = slots_by_id[row.appointmentid]
        centroid = zip_centroids.get(
            (slot["patient_zip"] or "").split("-")[0], (None, None)
        )
        miles = great_circle_miles(
            *centroid, slot["department_longitude"], slot["department_latitude"]
        )
        assert (row.patient_longitude, row.patient_latitude) == centroid
        assert row.distance_imputed == (miles is None)
        expected = (
            pytest.approx(mean_miles)
            if miles is None
            else pytest.approx(miles, rel=0.005)
        )
        assert row.distance_miles == expected
        if slot["in_cohort"] and slot["year"] == 2021 and row.distance_miles <= 100:
            band = next(
                name for edge, name in band_edges.items() if row.distance_miles <= edge
            )
            labels_by_band[band].append(slot["slot_noshow"])

    rates = noshows.noshow_rate_by_distance_band(at_scale, messy).collect()
    assert {row[:3] for row in rates} == {
        (b, len(labels), sum(labels)) for b, labels in labels_by_band.items()
    }
    assert set(labels_by_band) == set(band_edges.values())
