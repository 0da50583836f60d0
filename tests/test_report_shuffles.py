"""Tests that slot reports minimise shuffled rows and columns without data loss. All data is synthetic."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from slotcast.functions.outcomes import CHARGED, OPEN
from slotcast.operators.eligibility import get_bookable_appointments
from slotcast.operators.fill import FillRule, tied_slot_fill
from slotcast.operators.slots import CREATED_COLUMN, get_slot_snapshots
from slotcast.plans.outcomes import slot_outcome_report
from slotcast.plans.utilisation import slot_availability_report
from slotcast.settings import CLINIC
from slotcast.sources.folders import materialize
from slotcast.sources.warehouse import Warehouse
from tests.support import create_dataframe, get_physical_plan, values, write_tables

DAY = date(2022, 6, 28)
EARLIER = datetime(2022, 6, 1)
EVE = datetime(2022, 6, 27)
MORNING = datetime(2022, 6, 28, 8)
PROVIDER = {"providerid": 1, "schedulingname": "Ash", "entitytype": "Person"}


def row(appointment_id, **overrides):
    defaults = {
        "appointmentid": appointment_id,
        "appointmentstatus": OPEN,
        "appointmentdate": DAY,
        "appointmentstarttime": str(appointment_id),
        CREATED_COLUMN: EVE,
        "schedulingproviderid": 1,
        "departmentid": 1,
        "appointmenttypeid": 1,
    }
    return defaults | overrides


def write_clinic_tables(data_dir, **overrides):
    defaults = {
        "appointment": [row(1)],
        "provider": [PROVIDER],
        "department": [{"departmentid": 1, "departmentname": "Acme Care - North"}],
        "appointmenttype": [{"appointmenttypeid": 1, "duration": 20}],
    }
    return write_tables(data_dir, defaults | overrides)


def create_single_calendar_appointments(spark, rows):
    return materialize(
        create_dataframe(spark, "appointment", rows).withColumn(
            "schedulingname", F.lit("Ash")
        )
    )


def count_slot_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning(appointmentdate")


@pytest.fixture(scope="module")
def small_broadcasts(spark):
    """Return a session whose auto-broadcast threshold fits a few rows but not thousands."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


def test_snapshots_shuffle_unskewed_slots_once(at_scale):
    snapshots_df = get_slot_snapshots(
        create_single_calendar_appointments(at_scale, [row(i) for i in range(4000)])
    )
    assert count_slot_shuffles(snapshots_df) == 1
    assert snapshots_df.count() == 8000


def test_snapshots_distribute_skewed_slot_and_preserve_other_slots(at_scale):
    walk_ins = [row(i, appointmentstarttime="walk-in") for i in range(3000)]
    unskewed_rows = [row(i, **{CREATED_COLUMN: MORNING}) for i in range(3000, 4000)]
    snapshots_df = get_slot_snapshots(
        create_single_calendar_appointments(at_scale, walk_ins + unskewed_rows)
    )
    assert sorted(snapshots_df.groupBy("snapshot", "tied_rows").count().collect()) == [
        ("before_day", 3000, 3000),
        ("final", 1, 1000),
        ("final", 3000, 3000),
    ]
    partition_sizes = values(
        snapshots_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_keep_ties_adds_no_shuffles(at_scale, tmp_path):
    tables = write_clinic_tables(tmp_path)
    with_ties_df = slot_availability_report(at_scale, tables, keep_ties=True)
    assert (
        count_slot_shuffles(with_ties_df)
        == count_slot_shuffles(slot_availability_report(at_scale, tables))
        == 2
    )


def test_tied_slot_fill_returns_all_outcomes_for_histories_up_to_three_rows(spark):
    row_variants = list(product([None, EARLIER, EVE, MORNING], [0, 1], [0, 1]))
    histories = [
        history for size in (1, 2, 3) for history in product(row_variants, repeat=size)
    ]
    rows, expected = [], []
    for slot, history in enumerate(histories):
        department_ids = [1, None, 1][: len(history)]
        for (created, booked, used), department_id in zip(history, department_ids):
            overrides = {
                CREATED_COLUMN: created,
                "appointmentscheduleddatetime": EARLIER if booked else None,
                "appointmentstatus": CHARGED if used else OPEN,
            }
            rows.append(
                row(
                    len(rows),
                    appointmentstarttime=str(slot),
                    departmentid=department_id,
                )
                | overrides
            )
        timestamps = {created for created, _, _ in history} - {None}
        latest, latest_before_day = max(timestamps, default=0), max(
            timestamps - {MORNING}, default=0
        )
        before_flags = {
            booked for created, booked, _ in history if created == latest_before_day
        } or {None}
        final_states = {
            (entry[2], department_id)
            for entry, department_id in zip(history, department_ids)
            if entry[0] == latest
        }
        final_states = final_states or {(history[-1][2], department_ids[-1])}
        expected += [
            (str(slot), before, *final)
            for before in before_flags
            for final in final_states
        ]

    slots_df = tied_slot_fill(
        create_single_calendar_appointments(spark, rows),
        FillRule.by_scheduling(),
        ["departmentid"],
    )
    actual_df = slots_df.select(
        "appointmentstarttime", "filled_before", "filled_after", "departmentid"
    )
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)


def test_outcome_report_excludes_dimension_text_from_appointment_shuffles(
    small_broadcasts, tmp_path, capsys
):
    claim_lines = [{"claimid": i, "procedurecode": "1"} for i in range(20_000)]
    tables = write_clinic_tables(tmp_path, claim_transaction=claim_lines)
    slot_outcome_report(small_broadcasts, tables).explain("formatted")
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    appointment_inputs = [
        columns for columns in shuffle_inputs if "appointmentid" in columns
    ]
    assert appointment_inputs
    assert not re.search(
        "physician_name|departmentname|appointmenttypename", str(appointment_inputs)
    )


def test_duplicate_provider_id_yields_one_visit_row_per_match(spark, tmp_path):
    tables = write_clinic_tables(
        tmp_path,
        provider=[PROVIDER | {"specialty": name} for name in ("Ears", "Ears", "Eyes")],
        appointment=[row(1, appointmentstatus=CHARGED, appointmenttypeid=99)],
    )
    actual_df = slot_outcome_report(spark, tables).select(
        "specialty", "departmentname", "duration"
    )
    assert sorted(actual_df.collect()) == [
        (name, "North", None) for name in ("Ears", "Ears", "Eyes")
    ]


def test_excluding_few_invalid_patients_does_not_shuffle_appointments(
    small_broadcasts, tmp_path
):
    tables = write_clinic_tables(
        tmp_path,
        patient=[
            {"patientid": i, "testpatientyn": "Y" if i < 3 else "N"}
            for i in range(50_000)
        ],
        appointment=[row(i, patientid=i) for i in range(5)],
    )
    bookable_df = get_bookable_appointments(
        Warehouse(small_broadcasts, tables), CLINIC, F.lit(True)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(bookable_df)
    assert sorted(values(bookable_df, "appointmentid")) == [3, 4]
