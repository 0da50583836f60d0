"""Test the output, failure recovery and idempotency of jobs that write tables."""

from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from slotcast import ClinicRules, StoredTable, Warehouse
from slotcast.catalog import jobs
from slotcast.definitions import build_sql_definition
from slotcast.plans import features, loading, quality, scoring, slots, updates
from slotcast.sources.folders import StoragePath
from slotcast.sources.schemas import WAREHOUSE_TABLES, SchemaError
from slotcast.sources.tables import load
from tests.support import (
    assert_same_records,
    run_sql_definition,
    query_duckdb,
    collect_records,
    values,
)


@pytest.fixture
def tables(spark, messy):
    warehouse = Warehouse(spark, messy)
    return {name: warehouse[name] for name in (*WAREHOUSE_TABLES, "appointment_feed")}


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a single failure just before a commit whose path contains the given substring."""
    original_publish = StoragePath.publish_text
    failure_patterns = []

    def publish_or_fail(location, text):
        if failure_patterns and failure_patterns[0] in location.path:
            raise InterruptedError(failure_patterns.pop())
        original_publish(location, text)

    monkeypatch.setattr(StoragePath, "publish_text", publish_or_fail)
    return failure_patterns.append


def test_interrupted_load_resumes_and_writes_exact_copies(
    spark, messy, tmp_path, stop_before
):
    stop_before("/patient/")
    with pytest.raises(InterruptedError):
        loading.load_warehouse_tables(spark, messy, output=tmp_path, load_id="monday")
    committed_files = sorted(load(spark, tmp_path / "appointment").inputFiles())

    counts_df = loading.load_warehouse_tables(
        spark, messy, output=tmp_path, load_id="monday"
    )
    assert_same_records(
        collect_records(counts_df), run_sql_definition(messy, "load_warehouse_tables")
    )
    assert sorted(load(spark, tmp_path / "appointment").inputFiles()) == committed_files
    for name in WAREHOUSE_TABLES:
        loaded_df = Warehouse(spark, tmp_path)[name]
        assert_same_records(
            collect_records(loaded_df), query_duckdb(messy, f"FROM {name}"), tolerance=0
        )


def test_monthly_load_overwrites_only_target_month(spark, tables, tmp_path):
    counts_before = collect_records(
        loading.load_warehouse_tables(spark, tables, output=tmp_path)
    )
    subset_df = tables["appointment"].filter("appointmentid % 2 = 0")
    counts_after_df = loading.load_warehouse_tables(
        spark, {"appointment": subset_df}, output=tmp_path, month="2021-04-20"
    )
    (changed_row,) = [
        row for row in collect_records(counts_after_df) if row not in counts_before
    ]
    assert counts_after_df.count() == len(counts_before)
    assert changed_row["load_month"] == date(2021, 4, 1)
    assert (
        changed_row["row_count"]
        == subset_df.filter("appointmentdate = '2021-04-14'").count()
    )


def test_schema_error_in_one_table_aborts_entire_load(spark, tables, tmp_path):
    invalid_source = {
        **tables,
        "procedurecode": tables["procedurecode"].drop("procedurecodegroup"),
    }
    with pytest.raises(SchemaError, match="procedurecodegroup"):
        loading.load_warehouse_tables(spark, invalid_source, output=tmp_path)
    assert not StoredTable(spark, tmp_path / "appointment").exists()


def test_validation_stores_each_row_in_exactly_one_table(spark, messy, tmp_path):
    violations_df = quality.validate_appointments(spark, messy, output=tmp_path)
    quarantine_df, accepted_df = (
        load(spark, tmp_path / name) for name in ("quarantine", "accepted")
    )
    assert set(values(quarantine_df, "appointmentid")) == set(
        values(violations_df, "appointmentid")
    )
    combined_df = accepted_df.unionByName(quarantine_df.drop("broken_rules"))
    assert_same_records(
        collect_records(combined_df), query_duckdb(messy, "FROM appointment")
    )


def filter_appointment_feed(tables, predicate):
    return {**tables, "appointment_feed": tables["appointment_feed"].filter(predicate)}


@pytest.mark.parametrize("table", ["appointment", "appointment_index"])
def test_feed_upsert_handles_out_of_order_interrupted_and_replayed_batches(
    spark, messy, tables, tmp_path, stop_before, table
):
    def upsert(predicate):
        source = filter_appointment_feed(tables, predicate)
        return collect_records(
            updates.upsert_appointment_feed(spark, source, output=tmp_path)
        )

    initial_rows = upsert("changeddatetime >= '2022-07-03'")
    expected = run_sql_definition(messy, "upsert_appointment_feed")
    stop_before(f"/{table}/")
    with pytest.raises(InterruptedError):
        upsert("changeddatetime < '2022-07-03'")
    expected_after_failure = initial_rows if table == "appointment" else expected
    assert_same_records(
        collect_records(load(spark, tmp_path / "appointment")), expected_after_failure
    )
    assert_same_records(upsert("changeid % 2 = 0"), expected)


def test_load_upsert_and_report_end_to_end(spark, messy, tables, tmp_path):
    loading.load_warehouse_tables(spark, tables, output=tmp_path)
    feed_source = {"appointment_feed": tables["appointment_feed"]}
    merged_df = updates.upsert_appointment_feed(spark, feed_source, output=tmp_path)
    assert_same_records(
        collect_records(merged_df), run_sql_definition(messy, "upsert_appointment_feed")
    )
    expected_df = slots.resolved_slots(spark, {**tables, "appointment": merged_df})
    assert_same_records(
        collect_records(slots.resolved_slots(spark, tmp_path)),
        collect_records(expected_df),
    )


def test_nightly_forecast_matches_forecast_from_merged_tables(spark, sample, tmp_path):
    feed_df = Warehouse(spark, sample)["appointment_feed"]
    for predicate in ("changeid % 2 = 0", "changeid % 2 = 1"):
        source = [{"appointment_feed": feed_df.filter(predicate)}, sample]
        forecast = collect_records(
            updates.nightly_noshow_forecast(spark, source, output=tmp_path)
        )
    merged_source = [
        {"appointment": updates.upsert_appointment_feed(spark, sample)},
        sample,
    ]
    upcoming_df = scoring.score_upcoming_bookings(
        spark, merged_source, run_date="2022-08-16"
    )
    stored_df = load(spark, tmp_path / "scored_bookings").drop("departmentname")
    assert_same_records(
        collect_records(stored_df),
        collect_records(upcoming_df.select(stored_df.columns)),
    )

    history_df = scoring.score_noshow_slots(spark, merged_source, run_date="2022-08-16")
    calibration_df = history_df.filter(
        "appointmentdate BETWEEN '2022-04-03' AND '2022-08-02'"
    )
    daily_totals = (
        calibration_df.groupBy("appointmentdate")
        .sum("prediction", "slot_noshow")
        .collect()
    )
    expected_factor = fmean(
        predicted / observed for _, predicted, observed in daily_totals if observed
    )
    assert sum(day["bookings"] for day in forecast) == stored_df.count() > 0
    for day in forecast:
        assert day["calibration_factor"] == pytest.approx(expected_factor)
        assert day["suggested"] == pytest.approx(
            day["number_predicted"] / expected_factor
        )


def test_incremental_slot_refresh_from_disjoint_batches_matches_full_rebuild(
    spark, messy, tables, tmp_path, stop_before
):
    updates.refresh_resolved_slots(
        spark, filter_appointment_feed(tables, "changeid < 300"), output=tmp_path
    )
    second_batch = filter_appointment_feed(tables, "changeid >= 300")
    stop_before("/resolved_slots/")
    with pytest.raises(InterruptedError):
        updates.refresh_resolved_slots(spark, second_batch, output=tmp_path)
    changed_df = updates.refresh_resolved_slots(spark, second_batch, output=tmp_path)
    assert_same_records(
        collect_records(changed_df), run_sql_definition(messy, "refresh_resolved_slots")
    )

    stored_df = load(spark, tmp_path / "resolved_slots")
    merged_source = {
        **tables,
        "appointment": updates.upsert_appointment_feed(spark, tables),
    }
    rebuilt_df = slots.resolved_slots(spark, merged_source).select(stored_df.columns)
    assert_same_records(collect_records(stored_df), collect_records(rebuilt_df))


def test_rows_with_unknown_levels_are_quarantined_and_logged(
    spark, messy, tmp_path, caplog
):
    scoring.score_noshow_slots(spark, messy, output=tmp_path)
    expected = {
        row["appointmentid"]: [f"sex_{row['sex']}"]
        for row in run_sql_definition(messy, "noshow_dataset")
        if None not in row.values() and row["sex"] not in ("F", "M")
    }
    quarantine_df = load(spark, tmp_path / "set_aside").select(
        "appointmentid", "unknown_levels"
    )
    assert dict(quarantine_df.collect()) == expected
    assert f"{len(expected)} rows have a level that the model lacks" in caplog.text


def test_holdout_comparison_lists_every_coefficient(spark, messy, tmp_path):
    scoring.stored_model_holdout_metrics(spark, messy, output=tmp_path)
    coefficients_df = load(spark, tmp_path / "coefficients").drop("term")
    assert_same_records(
        collect_records(coefficients_df), query_duckdb(messy, "FROM model_weight")
    )


def test_volume_backtest_reports_mean_absolute_error(spark, messy, tmp_path):
    daily_df = scoring.stored_model_volume_backtest(
        spark, messy, cutoff="2022-06-01", output=tmp_path
    )
    assert (
        daily_df.filter("suggested IS NOT NULL")
        .agg(F.min("appointmentdate"))
        .first()[0]
        .month
        == 6
    )
    (expected,) = values(
        daily_df, F.avg(F.abs(F.col("suggested") - F.col("total_noshows")))
    )
    report = load(spark, tmp_path / "forecast_error").first()
    assert report.mean_abs_error == pytest.approx(expected)


def test_parameterised_query_result_is_usable_as_job_input(
    spark, messy, tables, tmp_path
):
    sql = "SELECT * FROM appointment WHERE appointmentdate = :day"
    loading.run_parameterised_query(
        spark, messy, sql, dates={"day": "2022-06-30"}, output=tmp_path
    )
    actual_df = slots.resolved_slots(
        spark, {**tables, "appointment": tmp_path / "result"}
    )
    expected_sql = f"{build_sql_definition('resolved_slots')} WHERE appointmentdate = DATE '2022-06-30'"
    assert_same_records(collect_records(actual_df), query_duckdb(messy, expected_sql))


@pytest.fixture(scope="module")
def stored_slots(spark, messy, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("slots")
    features.store_working_slots(spark, messy, output=output_dir)
    return output_dir


@pytest.mark.parametrize(
    "job", ["slot_features", "unfilled_rate_by_segment", "score_upcoming_bookings"]
)
def test_jobs_use_stored_working_slots_without_appointment_table(
    spark, messy, stored_slots, job
):
    without_appointments = {
        name: f"{messy}/{name}" for name in ("patient", "model_weight")
    }
    actual_df = jobs()[job](spark, [stored_slots, without_appointments])
    assert_same_records(collect_records(actual_df), run_sql_definition(messy, job))


@pytest.mark.parametrize(
    "options", [{"run_date": "2021-07-01"}, {"clinic": ClinicRules(virtual_sites=())}]
)
def test_stored_working_slots_are_ignored_for_incompatible_options(
    spark, messy, stored_slots, options
):
    actual_df = features.slot_features(spark, [stored_slots, messy], **options)
    assert_same_records(
        collect_records(actual_df),
        collect_records(features.slot_features(spark, messy, **options)),
    )


def test_stored_working_slots_are_ignored_when_appointment_source_differs(
    spark, empty, stored_slots
):
    assert features.slot_features(spark, [stored_slots, empty]).count() == 0
