"""Tests for running jobs with non-default options through the Python API and the CLI."""

from datetime import date

import pytest

from slotcast import FeatureRules, StoredModel
from slotcast.catalog import jobs
from slotcast.cli import main
from slotcast.plans import (
    features,
    forecasting,
    outcomes,
    scoring,
    unfilled,
    utilisation,
)
from tests.support import (
    assert_same_records,
    run_sql_definition,
    collect_records,
    values,
)


def assert_matches_filtered_definition(df, data_dir, definition, predicate):
    """Assert that df matches the SQL definition's filtered result, comparing only df's columns."""
    filtered_rows = [
        row for row in run_sql_definition(data_dir, definition) if predicate(row)
    ]
    assert filtered_rows
    expected = [{name: row[name] for name in df.columns} for row in filtered_rows]
    assert_same_records(collect_records(df), expected)


def test_completed_visits_filter_by_provider_and_date_range(spark, messy):
    df = outcomes.completed_visits_for_month(
        spark, messy, start="2021-01-01", end="2021-12-31", provider="Shared"
    )

    def matches_filter(row):
        in_range = row["appointmentdate"].year == 2021
        return in_range and row["schedulingname"] == "Shared" and row["keep"]

    assert_matches_filtered_definition(df, messy, "slot_outcome_report", matches_filter)


def test_non_completed_statuses_are_deduplicated_per_slot(spark, messy):
    df = outcomes.completed_visits_for_month(
        spark,
        messy,
        start="2021-04-14",
        end="2021-04-14",
        status_prefix="x",
        provider="Walkin",
    )
    assert (
        len(
            set(values(df.filter("appointmentstarttime = '09:15 AM'"), "appointmentid"))
        )
        == 1
    )


def test_fill_report_filters_by_provider_pattern_and_start_date(spark, messy):
    df = utilisation.before_after_fill_report(
        spark, messy, provider_pattern="%ar%", start="2022-01-01"
    )

    def matches_filter(row):
        return (
            row["schedulingname"] in ("Shared", "Cedar")
            and row["appointmentdate"].year == 2022
        )

    assert_matches_filtered_definition(
        df.dropna(subset="schedulingname"),
        messy,
        "before_after_fill_report",
        matches_filter,
    )


def test_long_form_fill_report_filters_by_department_and_specialty(spark, messy):
    df = utilisation.day_of_fill_report(
        spark, messy, department="North", specialty="Cardiology", long_form=True
    )
    expected = [
        {**dict(list(row.items())[:4]), "variable": name, "value": row[name]}
        for row in run_sql_definition(messy, "day_of_fill_report")
        if (row["departmentname"], row["specialty"]) == ("North", "Cardiology")
        for name in utilisation.FILL_SHARES
    ]
    assert_same_records(collect_records(df), expected)


def test_min_slots_excludes_low_volume_periods(spark, messy):
    df = unfilled.unfilled_rate_over_time(spark, messy, min_slots=40)
    assert_matches_filtered_definition(
        df, messy, "unfilled_rate_over_time", lambda row: row["total_slots"] >= 40
    )


def test_noshow_dataset_filters_by_specialty_and_status(spark, messy):
    df = features.noshow_dataset(
        spark, messy, specialty="Cardiology", statuses=["f - Filled"]
    )

    def matches_filter(row):
        return (row["specialty"], row["appointmentstatus"]) == (
            "Cardiology",
            "f - Filled",
        )

    assert_matches_filtered_definition(df, messy, "past_slots", matches_filter)


def test_run_date_shifts_lookback_window(spark, messy):
    dates = values(
        features.slot_features(spark, messy, run_date="2021-06-30"), "appointmentdate"
    )
    assert (min(dates), max(dates)) == (date(2018, 12, 31), date(2021, 4, 14))


def test_extract_prior_history_includes_visits_before_date_range(spark, messy):
    rules = FeatureRules(history="prior")
    df = features.noshow_extract_for_dates(
        spark, messy, "2022-03-01", "2022-03-31", rules=rules
    )

    def matches_filter(row):
        return row["appointmentdate"] == date(2022, 3, 31)

    assert_matches_filtered_definition(
        df.dropna(), messy, "prior_history_rows", matches_filter
    )


def test_extract_rejects_invalid_dates(spark, messy):
    with pytest.raises(ValueError, match="not a date"):
        features.noshow_extract_for_dates(spark, messy, "2022-06-01", "June")


def test_scoring_accepts_custom_input_and_threshold(spark, messy):
    input_df = features.noshow_extract_for_dates(spark, messy).drop("slot_noshow")
    model = StoredModel("weighted", threshold=0.05)
    scored = collect_records(
        scoring.score_noshow_slots(spark, messy, rows=input_df, model=model)
    )
    expected = {
        row["appointmentid"]: row["probability"]
        for row in run_sql_definition(messy, "stored_model_scores")
        if (row["input"], row["modelname"]) == ("extract", "weighted")
    }
    assert {
        row["appointmentid"]: row["probability"] for row in scored
    } == pytest.approx(expected)
    assert all(row["prediction"] == (row["probability"] >= 0.05) for row in scored)


def test_complete_days_fills_missing_dates_with_zeros(spark, sample):
    daily_rows = collect_records(
        forecasting.daily_actual_vs_predicted(spark, sample, complete_days=True)
    )
    assert len(daily_rows) == len(run_sql_definition(sample, "daily_accuracy"))
    assert min(row["total_noshows"] for row in daily_rows) == 0
    assert min(row["number_predicted"] for row in daily_rows) == 0


def test_cli_parses_scalar_and_json_options(spark, messy, tmp_path):
    clinic_json = '{"virtual_sites": ["North"], "site_aliases": [["%COVID%", "Tent"]]}'
    options = [
        "--small-department",
        "0",
        "--run-date",
        "2022-01-01",
        "--clinic",
        clinic_json,
    ]
    output_args = ["--result", f"{tmp_path}/ranking", "--format", "csv"]
    main(["unfilled_rate_by_segment", messy, *options, *output_args])
    segments = values(spark.read.csv(f"{tmp_path}/ranking", header=True), "segment")
    assert {"Tent", "Remote"} <= set(segments) and "North" not in segments


def test_cli_reports_unknown_setting(messy, capsys):
    with pytest.raises(SystemExit):
        main(["slot_features", messy, "--rules", '{"histry": "prior"}'])
    assert "histry" in capsys.readouterr().err


def test_cli_requires_run_date(messy, capsys):
    with pytest.raises(SystemExit):
        main(["slot_features", messy])
    assert "required: --run-date" in capsys.readouterr().err


def test_unknown_model_name_raises_lookup_error(spark, messy):
    with pytest.raises(LookupError, match="'weigted'.*'weighted'"):
        scoring.score_noshow_slots(spark, messy, model=StoredModel("weigted"))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in jobs())
