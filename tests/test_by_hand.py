"""Test job filtering and null handling on synthetic rows with hand-computed results."""

from datetime import date, datetime

import pytest

from slotcast.catalog import jobs
from slotcast.functions.outcomes import CANCELLED, CHARGED, CHECKED_IN, FILLED, OPEN
from tests.support import INPUT_TABLES, create_dataframe

DAY, NINE = date(2022, 6, 28), "09:00 AM"
EVE = datetime(2022, 6, 27, 12)
MORNING = datetime(2022, 6, 28, 8)
PERSON_FIELDS = {
    "entitytype": "Person",
    "providerfirstname": "A",
    "providerlastname": "B",
}
CLINIC_TABLES = {
    "provider": [
        {"providerid": 1, "schedulingname": "Ash", **PERSON_FIELDS},
        {"providerid": 2, "schedulingname": None, **PERSON_FIELDS},
    ],
    "department": [{"departmentid": 1, "departmentname": "Acme Care - North"}],
    "appointmenttype": [{"appointmenttypeid": 1}],
}


def row(appointment_id, status, **overrides):
    defaults = {
        "appointmentid": appointment_id,
        "appointmentstatus": status,
        "appointmentdate": DAY,
        "appointmentstarttime": NINE,
        "appointmentcreateddatetime": EVE,
        "schedulingproviderid": 1,
        "departmentid": 1,
        "appointmenttypeid": 1,
    }
    return defaults | overrides


APPOINTMENTS_WITHOUT_SLOT = [
    row(91, CHARGED, appointmentdate=None),
    row(92, CHARGED, appointmentstarttime=None),
    row(93, CHARGED, schedulingproviderid=2),
    row(94, CHARGED, schedulingproviderid=99),
]


@pytest.fixture
def run(spark):
    def run_job(job, options=None, **tables):
        input_tables = CLINIC_TABLES | tables
        source = {
            name: create_dataframe(spark, name, input_tables.get(name, []))
            for name in INPUT_TABLES
        }
        return sorted(jobs()[job](spark, source, **options or {}).collect(), key=str)

    return run_job


def test_undercount_excludes_null_dates_and_keeps_null_department(run):
    no_show_fields = {
        "appointmentcancelleddatetime": MORNING,
        "appointmentcancelreason": "Patient No Show",
    }
    rows = [
        row(1, CHARGED),
        row(2, CANCELLED, **no_show_fields),
        row(3, CANCELLED, appointmentdate=None, **no_show_fields),
        row(4, OPEN),
        row(5, CHARGED, departmentid=None),
    ]
    assert run("same_day_noshow_undercount", appointment=rows) == [
        (1, date(2022, 6, 1), 2, 0, 1, 0.0, 0.5),
        (None, date(2022, 6, 1), 1, 0, 0, 0.0, 0.0),
    ]


def test_resolved_slots_skip_null_keys_and_treat_null_creation_time_as_oldest(run):
    rows = [
        row(1, CANCELLED),
        row(2, OPEN),
        row(3, CHARGED, appointmentcreateddatetime=None),
    ]
    assert run("resolved_slots", appointment=rows + APPOINTMENTS_WITHOUT_SLOT) == [
        (DAY, "Ash", NINE, 1, CANCELLED, None, 2, 3)
    ]


def test_refresh_updates_both_slots_on_reschedule_and_skips_null_keys(run):
    changes = [
        row(1, FILLED, appointmentstarttime="10:00 AM"),
        *APPOINTMENTS_WITHOUT_SLOT,
    ]
    feed = [
        {**change, "changeid": n, "changeddatetime": MORNING}
        for n, change in enumerate(changes)
    ]
    assert run(
        "refresh_resolved_slots", appointment=[row(1, FILLED)], appointment_feed=feed
    ) == [
        (DAY, "Ash", NINE, "removed", 1, FILLED, None, None),
        (DAY, "Ash", "10:00 AM", "added", None, None, 1, FILLED),
    ]


def test_start_of_day_snapshot_excludes_changes_at_midnight(run):
    day = date(2022, 7, 5)
    midnight = datetime(2022, 7, 5)

    def make_booking(appointment_id, status=FILLED, **overrides):
        return (
            row(
                appointment_id,
                status,
                appointmentdate=day,
                appointmentstarttime=str(appointment_id),
            )
            | overrides
        )

    changes = [
        (midnight, make_booking(1, CHARGED)),
        (datetime(2022, 7, 4, 23, 59), make_booking(2, OPEN)),
        (midnight, {"appointmentid": 3, "deletedyn": "Y"}),
        (midnight, make_booking(4, appointmentdate=None)),
        (midnight, make_booking(7)),
    ]
    feed = [
        {**change, "changeid": n, "changeddatetime": ts}
        for n, (ts, change) in enumerate(changes)
    ]
    rows = [*map(make_booking, range(1, 6)), make_booking(6, frozenyn="Y")]
    assert run(
        "point_in_time_fill_report", appointment=rows, appointment_feed=feed * 2
    ) == [("Ash", day, 5, 1, 4, 1, 1, 1, 0, 0, 1)]


def test_corrections_are_audited_separately_and_null_start_times_are_not_flagged(run):
    no_show_fields = {
        "appointmentcancelleddatetime": MORNING,
        "appointmentcancelreason": "no show no call",
    }
    rows = [
        row(1, CHARGED, appointmentscheduleddatetime=EVE),
        row(2, CHECKED_IN),
        row(3, CANCELLED, appointmentstarttime="10:00 AM", **no_show_fields),
        row(4, CHECKED_IN, appointmentstarttime=None),
    ]
    assert run("report_correction_audit", appointment=rows) == [
        ("checked_in", 2, DAY, "Ash", NINE, "0", "1"),
        (
            "reason_first",
            3,
            DAY,
            "Ash",
            "10:00 AM",
            "Same Day Cancellation",
            "No Call, No Show",
        ),
        ("tied_after", 1, DAY, "Ash", NINE, "0", "1"),
        ("tied_before", 1, DAY, "Ash", NINE, "0", "1"),
    ]
    tied_slots = run(
        "slot_availability_report", {"keep_ties": True}, appointment=rows[:2]
    )
    flags = [(slot.filled_before, slot.filled_after) for slot in tied_slots]
    assert flags == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_slot_history_reports_next_status_even_when_null(run):
    rows = [row(1, OPEN), row(2, None), row(3, FILLED, appointmentcreateddatetime=None)]
    slot_label = "2022-06-28Ash09:00 AM"
    assert run(
        "slot_history_versions", appointment=rows + APPOINTMENTS_WITHOUT_SLOT
    ) == [
        (1, slot_label, 2, OPEN, None),
        (2, slot_label, 1, None, None),
        (3, slot_label, 3, FILLED, OPEN),
    ]


def test_snapshots_keep_ties_and_same_day_slots_have_only_final_snapshot(run):
    rows = [
        row(1, OPEN),
        row(2, FILLED),
        row(3, CHARGED, appointmentcreateddatetime=MORNING),
        row(
            4, OPEN, appointmentstarttime="9:00 AM", appointmentcreateddatetime=MORNING
        ),
        row(5, OPEN, appointmentstarttime="10:00 AM", appointmentcreateddatetime=None),
    ]
    assert run("slot_snapshots", appointment=rows + APPOINTMENTS_WITHOUT_SLOT) == [
        ("before_day", 1, DAY, "Ash", NINE, OPEN, 2),
        ("before_day", 2, DAY, "Ash", NINE, FILLED, 2),
        ("final", 3, DAY, "Ash", NINE, CHARGED, 1),
        ("final", 4, DAY, "Ash", "9:00 AM", OPEN, 1),
    ]


def test_double_bookings_count_only_completed_rows_and_non_null_ids(run):
    rows = [
        row(1, CHARGED, patientid=7),
        row(2, CHARGED, patientid=7, departmentid=8),
        row(3, CHARGED, departmentid=None),
        row(4, CHECKED_IN, patientid=9, claimid=1),
        row(5, CHARGED, appointmentstarttime="10:00 AM"),
    ]
    assert run("double_booked_slots", appointment=rows + APPOINTMENTS_WITHOUT_SLOT) == [
        (DAY, "Ash", NINE, 3, 1, 0, 2)
    ]


def test_refill_rate_requires_newer_visit_and_excludes_slots_on_or_after_run_date(run):
    rows = [
        row(1, CANCELLED, appointmentcancelleddatetime=EVE),
        row(2, CANCELLED, departmentid=None),
        row(3, CHARGED, departmentid=8),
        row(4, CANCELLED, appointmentcancelleddatetime=EVE),
        row(5, CANCELLED, appointmentdate=date(2022, 7, 1)),
        *(
            record | {"appointmentstatus": CANCELLED}
            for record in APPOINTMENTS_WITHOUT_SLOT
        ),
    ]
    assert run("cancellation_refill_rate", appointment=rows) == [
        (1, "1", 2, 1, 0.5),
        (None, "unknown", 1, 1, 1.0),
    ]


def test_next_open_slots_exclude_past_frozen_filled_and_unparseable_slots(run):
    day = date(2022, 7, 3)

    def make_slot(appointment_id, start_time, status=OPEN, **overrides):
        return row(
            appointment_id,
            status,
            appointmentdate=day,
            appointmentstarttime=start_time,
            **overrides
        )

    rows = [
        row(1, OPEN),
        make_slot(2, "7:00 AM", frozenyn="Y"),
        make_slot(3, "8:00AM"),
        make_slot(4, NINE),
        make_slot(5, NINE, FILLED),
        make_slot(6, "01:00 PM"),
        make_slot(7, "11:00 am"),
        make_slot(8, "6:00 AM", schedulingproviderid=2),
    ]
    assert run("next_open_slots", appointment=rows) == [
        (None, 1, 1, 7, "Ash", day, "11:00:00", 2),
        (None, 1, 2, 6, "Ash", day, "13:00:00", 2),
    ]


def test_booking_curve_never_treats_null_timestamp_as_before_cutoff(run):
    booking_fields = {"appointmentscheduleddatetime": EVE}
    rows = [
        row(
            1,
            CANCELLED,
            appointmentcancelleddatetime=datetime(2022, 6, 28),
            **booking_fields
        ),
        row(2, FILLED, appointmentstarttime="2"),
        row(
            3,
            FILLED,
            appointmentstarttime="3",
            appointmentcreateddatetime=None,
            **booking_fields
        ),
        row(
            4,
            CANCELLED,
            appointmentstarttime="4",
            appointmentcancelleddatetime=EVE,
            **booking_fields
        ),
    ]
    assert sorted(
        run("booking_curve", appointment=rows + APPOINTMENTS_WITHOUT_SLOT)
    ) == [
        (date(2022, 6, 1), 0, 4, 3, 1, 0.25),
        *(
            (date(2022, 6, 1), lead_days, 4, 0, 0, 0.0)
            for lead_days in (1, 7, 14, 30, 90)
        ),
    ]


BILLING_TABLES = {
    "procedurecode": [
        {"procedurecode": "A", "procedurecodedescription": "Office/outpatient visit"},
        {"procedurecode": "B", "procedurecodedescription": " OFFICE/OUTPATIENT VISIT"},
    ],
    "claim_transaction": [
        {"claimid": claim_id, "procedurecode": code}
        for claim_id, code in [
            (1, "A"),
            (1, "A"),
            (None, "A"),
            (2, "a"),
            (2, "B"),
            (2, None),
        ]
    ],
}


def test_visit_codes_exclude_null_claims_and_null_or_unmatched_codes(run):
    assert run("claim_visit_codes", **BILLING_TABLES) == [
        (1, "A", "Office/outpatient visit", None)
    ]


def test_unbilled_visits_do_not_join_on_null_claims_and_exclude_recent_visits(run):
    cutoff_date = date(2022, 6, 17)
    visits = [
        (CHARGED, 1),
        (CHARGED, 2),
        (CHARGED, 3),
        (CHARGED, None),
        (CHECKED_IN, None),
    ]
    rows = [
        row(appointment_id, status, claimid=claim_id, appointmentdate=cutoff_date)
        for appointment_id, (status, claim_id) in enumerate(
            [*visits, (CANCELLED, None), (None, None)], 1
        )
    ]
    rows += [
        row(8, CHARGED, appointmentdate=date(2022, 6, 18)),
        *APPOINTMENTS_WITHOUT_SLOT,
    ]
    assert run("unbilled_completed_visits", appointment=rows, **BILLING_TABLES) == [
        (2, 1, cutoff_date, 2, 3, "no_visit_code", 14),
        (3, 1, cutoff_date, 3, 0, "no_lines", 14),
        (4, 1, cutoff_date, None, 0, "no_claim", 14),
        (5, 1, cutoff_date, None, 0, "not_charged", 14),
    ]


def make_no_show_row(appointment_id, **overrides):
    return row(
        appointment_id,
        CANCELLED,
        appointmentcancelreason="Patient No Show",
        **overrides
    )


def test_prior_no_show_counts_ignore_null_dates_and_null_patients(run):
    rows = [
        make_no_show_row(1, patientid=7),
        make_no_show_row(2, patientid=7),
        make_no_show_row(3, patientid=7, appointmentdate=None),
        row(4, CHARGED, patientid=7, appointmentdate=date(2022, 6, 29)),
        make_no_show_row(5),
    ]
    assert run("patient_noshow_history", appointment=rows) == [
        (1, 7, 3, 0, "0", "None"),
        (2, 7, 3, 0, "0", "None"),
        (3, 7, 3, 0, "0", "None"),
        (4, 7, 3, 2, "2", "Some"),
        (5, None, 0, 0, "0", "None"),
    ]


MONDAY = date(2022, 6, 6)
TUESDAY = date(2022, 6, 7)
VALID_SCORES = [(1, 0.1), (1, 0.1), (2, 0.1), (3, 0.5), (4, 1.0)]
INVALID_SCORES = [
    (5, 0.9),
    (6, None),
    (7, float("nan")),
    (8, 1.1),
    (9, -0.1),
    (99, 0.9),
]
PREDICTION_LOG_TABLES = {
    "appointment": [
        make_no_show_row(1, appointmentdate=MONDAY),
        row(2, CHARGED, appointmentdate=MONDAY),
        row(3, CHARGED, appointmentdate=TUESDAY),
        make_no_show_row(4, appointmentdate=None),
        row(5, FILLED, appointmentdate=MONDAY),
        *(
            make_no_show_row(appointment_id, appointmentdate=TUESDAY)
            for appointment_id in range(6, 10)
        ),
    ],
    "risk_score": [
        {"modelname": "m", "appointmentid": appointment_id, "probability": probability}
        for appointment_id, probability in VALID_SCORES + INVALID_SCORES
    ],
}
EXPECTED_PREDICTION_LOG_RESULTS = {
    "prediction_breakdown": [
        ("m", 1, MONDAY, 0.1, 0, 0, 1),
        ("m", 2, MONDAY, 0.1, 0, 0, 0),
        ("m", 3, TUESDAY, 0.5, 1, 0, 0),
        ("m", 4, None, 1.0, 1, 1, 1),
    ],
    "roc_curve": [
        ("m", 0.1, 2, 2, 1.0, 1.0),
        ("m", 0.5, 1, 1, 0.5, 0.5),
        ("m", 1.0, 1, 0, 0.5, 0.0),
    ],
    "daily_accuracy": [("m", MONDAY, 2, 1, 0.5), ("m", TUESDAY, 1, 0, 0.0)],
    "daily_actual_vs_predicted": [("m", MONDAY, 1, None)],
}


@pytest.mark.parametrize("job", EXPECTED_PREDICTION_LOG_RESULTS)
def test_prediction_jobs_drop_duplicates_invalid_scores_and_pending_appointments(
    run, job
):
    assert run(job, **PREDICTION_LOG_TABLES) == EXPECTED_PREDICTION_LOG_RESULTS[job]
