"""Tests for slot resolution, fill flags and no-show history using synthetic slots."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from slotcast.functions.outcomes import CANCELLED, CHARGED, CHECKED_OUT, FILLED, OPEN
from slotcast.operators.fill import FillRule, slot_fill, compute_fill_totals_with_ties
from slotcast.operators.history import with_noshow_history
from slotcast.operators.slots import resolve_keeping_completed, resolve_slots
from slotcast.sources.small import create_small_dataframe
from tests.support import create_dataframe, values

DAY = date(2022, 6, 18)


def days_before(days):
    return None if days is None else datetime(2022, 6, 18, 8) - timedelta(days)


def slot_rows(spark, rows):
    rows_with_defaults = [
        {
            "appointmentid": i,
            "appointmentdate": DAY,
            "appointmentstarttime": "09:00 AM",
            **row,
        }
        for i, row in enumerate(rows)
    ]
    return create_dataframe(spark, "appointment", rows_with_defaults).withColumn(
        "schedulingname", F.lit("Birch")
    )


def winner(history):
    """Return the index that slot resolution should select from (index, status) pairs, oldest first."""
    is_reopened = [status for _, status in history[-2:]] == [CANCELLED, OPEN]
    return history[-2 if is_reopened else -1][0]


@pytest.fixture(scope="module")
def histories():
    statuses = [OPEN, CANCELLED, CHARGED, FILLED, None]
    return [
        history for size in range(1, 6) for history in product(statuses, repeat=size)
    ]


@pytest.fixture(scope="module")
def every_history(spark, histories):
    rows = [
        {
            "appointmentid": -10 * slot - index,
            "appointmentstarttime": str(slot),
            "appointmentstatus": status,
            "appointmentcreateddatetime": days_before(9 - index) if index else None,
        }
        for slot, history in enumerate(histories)
        for index, status in enumerate(history)
    ]
    return slot_rows(spark, rows).repartition(5)


def test_all_histories_up_to_five_rows_resolve_to_one_row(every_history, histories):
    expected_ids = [
        -10 * slot - winner(list(enumerate(history)))
        for slot, history in enumerate(histories)
    ]
    assert sorted(values(resolve_slots(every_history), "appointmentid")) == sorted(
        expected_ids
    )


def test_keeps_completed_visits_and_deduplicates_other_rows(every_history, histories):
    expected_ids = []
    for slot, history in enumerate(histories):
        completed_indices = [
            index for index, status in enumerate(history) if status == CHARGED
        ]
        other_rows = [row for row in enumerate(history) if row[1] != CHARGED]
        expected_ids += [
            -10 * slot - index
            for index in completed_indices
            + ([winner(other_rows)] if other_rows else [])
        ]
    actual_ids = values(resolve_keeping_completed(every_history), "appointmentid")
    assert sorted(actual_ids) == sorted(expected_ids)


def test_creation_time_ties_are_broken_by_highest_id(spark):
    tied_rows = [
        {"appointmentstatus": FILLED, "appointmentcreateddatetime": days_before(3)}
    ] * 3
    assert values(resolve_slots(slot_rows(spark, tied_rows)), "appointmentid") == [2]


def compute_fill_flags(spark, history, rule):
    """Return one slot's fill flags from (status, created, scheduled, cancelled) tuples.

    Timestamps are given as the number of days before the appointment date.
    """
    rows = [
        {
            "appointmentstatus": status,
            "appointmentcreateddatetime": days_before(created),
            "appointmentscheduleddatetime": days_before(scheduled),
            "appointmentcancelleddatetime": days_before(cancelled),
        }
        for status, created, scheduled, cancelled in history
    ]
    flags = slot_fill(slot_rows(spark, rows), rule).first()
    return flags.filled_before, flags.filled_after, flags.filled_dayof


@pytest.mark.parametrize(
    ("history", "by_scheduling", "by_status"),
    [
        ([(OPEN, 9, None, None)], (0, 0, None), (0, 0, None)),
        ([(CHARGED, 9, 9, None)], (1, 1, None), (1, 1, None)),
        ([(CHARGED, 0, 0, None)], (None, 1, 1), (None, 1, 1)),
        ([(CHARGED, 9, 0, None)], (1, 1, 1), (1, 1, None)),
        ([(CANCELLED, 9, 9, 5)], (1, 0, None), (0, 0, None)),
        ([(CANCELLED, 9, 9, 0), (CHARGED, 0, 0, None)], (1, 1, 1), (1, 1, 1)),
    ],
)
def test_fill_rules(spark, history, by_scheduling, by_status):
    assert (
        compute_fill_flags(spark, history, FillRule.by_scheduling("2022-07-01"))
        == by_scheduling
    )
    assert compute_fill_flags(spark, history, FillRule.by_status()) == by_status


def test_checked_out_visit_counts_as_filled_during_billing_grace_period(spark):
    checked_out = [(CHECKED_OUT, 9, 9, None)]
    assert (
        compute_fill_flags(
            spark, checked_out, FillRule.by_scheduling(DAY + timedelta(13))
        )[1]
        == 1
    )
    assert (
        compute_fill_flags(
            spark, checked_out, FillRule.by_scheduling(DAY + timedelta(14))
        )[1]
        == 0
    )


def test_booked_statuses_are_configurable(spark):
    assert (
        compute_fill_flags(
            spark, [(FILLED, 9, 9, None)], FillRule.by_status([CHARGED, FILLED])
        )[0]
        == 1
    )


@pytest.mark.parametrize(
    ("same_day_once", "totals"), [(False, (18, 6, 18, 12)), (True, (9, 3, 9, 6))]
)
def test_unresolved_ties_fan_out_in_fill_totals(spark, same_day_once, totals):
    history = [
        (CHARGED, 9),
        (OPEN, 9),
        (OPEN, 9),
        (CHARGED, 0),
        (CHARGED, 0),
        (OPEN, 0),
    ]
    rows = [
        {
            "appointmentstatus": status,
            "appointmentcreateddatetime": days_before(created),
        }
        for status, created in history
    ]
    dimension_columns = {
        "specialty": F.lit("Cardiology"),
        "departmentname": F.lit("North"),
    }
    slots_df = slot_rows(spark, rows).withColumns(dimension_columns)
    assert (
        compute_fill_totals_with_ties(
            slots_df, FillRule.by_status(), same_day_once
        ).first()[4:]
        == totals
    )


def test_prior_history_counts_only_earlier_dates(spark):
    days_and_noshows = [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
        (4, True),
        (None, True),
    ]
    visits = [
        (i, 7, day and date(2022, 1, day), missed)
        for i, (day, missed) in enumerate(days_and_noshows)
    ]
    schema = "appointmentid long, patientid long, appointmentdate date, missed boolean"
    visits_df = create_small_dataframe(spark, [*visits, (9, None, DAY, True)], schema)
    actual_df = with_noshow_history(visits_df, visits_df, F.col("missed")).orderBy(
        "appointmentid"
    )
    assert values(actual_df, "all_noshows") == [4, 4, 4, 4, 4, 4, 0]
    assert values(actual_df, "prior_noshows") == [0, 0, 1, 1, 1, 0, 0]
