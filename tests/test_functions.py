"""Test row-level functions against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from slotcast import ClinicRules
from slotcast.functions import bins, clock, dates, names
from slotcast.functions.demographics import patient_codes
from slotcast.functions.geo import geodesic_metres
from slotcast.functions.numbers import deterministic_uniform
from slotcast.functions.outcomes import (
    CANCELLED,
    CHARGED,
    FILLED,
    noshow_label,
    classify_outcome,
)
from slotcast.functions.predicates import (
    in_business_hours,
    is_clinic_site,
    is_physical_site,
)
from slotcast.periods import Period, TemporalSplit, add_months, as_date
from slotcast.sources.small import create_small_dataframe
from tests.brute_force import geodesic_destination
from tests.support import create_dataframe, values


def apply(spark, column_fn, inputs, data_type="string"):
    return values(
        create_small_dataframe(spark, zip(inputs), f"x {data_type}"),
        column_fn(F.col("x")),
    )


def test_time_strings_are_parsed_strictly(spark):
    expected = {
        "12:00 AM": "00:00:00",
        "12:30 PM": "12:30:00",
        "9:15 am": "09:15:00",
        "03:45 Pm": "15:45:00",
        **dict.fromkeys(
            ["00:15 AM", "13:00 PM", "09:60 AM", "09:15AM", "09:15 AM\n", "", None]
        ),
    }
    assert apply(spark, clock.military_time, expected) == list(expected.values())


def test_business_hours_include_opening_and_exclude_closing_hour(spark):
    start_times = ["06:45 AM", "07:00 AM", "04:45 PM", "05:00 PM"]
    df = create_dataframe(
        spark, "appointment", [{"appointmentstarttime": start} for start in start_times]
    )
    assert values(df, in_business_hours()) == [False, True, True, False]


def test_morning_session_ends_at_2pm(spark):
    assert apply(spark, clock.half_day, [13, 14, None], "int") == ["AM", "PM", "PM"]


def test_ends_of_day_category_is_opt_in(spark):
    hours = [9, 10, 13, 14]
    ends = "Ends of Day"
    middle = "Middle of day"
    assert apply(spark, clock.time_category, hours, "int") == [middle] * 4
    categories = apply(
        spark, lambda hour: clock.time_category(hour, True), hours, "int"
    )
    assert categories == [ends, middle, middle, ends]


@pytest.mark.parametrize(
    ("status", "cancelled", "reason", "expected", "label", "label_by_reason"),
    [
        (
            CANCELLED,
            (9, 18),
            "PATIENT NO SHOW",
            "Cancelled Before Scheduled Appointment",
            0,
            1,
        ),
        (CANCELLED, (10, 10), "PATIENT NO SHOW", "Same Day Cancellation", 0, 1),
        (CANCELLED, (10, 10), None, "Open Slot", 0, 0),
        (CANCELLED, (11, 0), None, "No Call, No Show", 1, 1),
        (CANCELLED, None, "No Show No Call", "No Call, No Show", 1, 1),
        (CHARGED, (11, 0), None, "No Call, No Show", 0, 0),
        (CHARGED, None, None, "Attended", 0, 0),
        (FILLED, None, None, "Open Slot", 0, 0),
    ],
)
def test_outcome_classification(
    spark, status, cancelled, reason, expected, label, label_by_reason
):
    row = {
        "appointmentdate": date(2022, 3, 10),
        "appointmentstatus": status,
        "appointmentcancelleddatetime": cancelled and datetime(2022, 3, *cancelled),
        "appointmentcancelreason": reason,
    }
    actual_df = create_dataframe(spark, "appointment", [row]).select(
        classify_outcome(),
        noshow_label(classify_outcome()),
        noshow_label(classify_outcome(reason_first=True)),
    )
    assert tuple(actual_df.first()) == (expected, label, label_by_reason)


def test_age_counts_calendar_years(spark):
    date_pairs = [(date(2000, 12, 31), date(2022, 1, 1))]
    df = create_small_dataframe(spark, date_pairs, "dob date, appointmentdate date")
    assert values(df, dates.age_years()) == [22]


def test_iso_week_optionally_includes_iso_year(spark):
    df = create_small_dataframe(
        spark, [(date(2022, 1, 1),), (date(2022, 1, 3),)], "appointmentdate date"
    )
    assert values(df, dates.iso_week()) == ["52", "01"]
    assert values(df, dates.iso_week(with_year=True)) == ["2021-W52", "2022-W01"]


def test_bins_include_upper_edge(spark):
    lead_time_bins = apply(
        spark, bins.LEAD_TIME.label, [-1, 3, 4, 130, 131, 649, 650, None], "int"
    )
    assert lead_time_bins == [
        "0-3",
        "0-3",
        "4-130",
        "4-130",
        "131-649",
        "131-649",
        ">649",
        None,
    ]
    distance_bins = apply(
        spark, bins.DISTANCE_BANDS.label, [0, 1, 1.5, 100, 101], "double"
    )
    assert distance_bins == [None, "(0,1]", "(1,5]", "(50,100]", None]


def test_bins_require_strictly_increasing_edges():
    with pytest.raises(ValueError, match="must rise"):
        bins.Bins.between([0, 5, 5])


def test_age_spline_imputes_null_age_with_knot_value(spark):
    spline_terms = apply(
        spark,
        lambda age: F.array(*bins.age_spline(age).values()),
        [60, 80, None],
        "int",
    )
    assert spline_terms == [[0, 60], [5, 75], [0, 75]]


def test_missing_ethnicity_category_is_configurable(spark):
    patients_df = create_dataframe(spark, "patient", [{}])
    assert values(patients_df, patient_codes()["ethnicity"]) == [
        "Hispanic or Latin American"
    ]
    assert values(patients_df, patient_codes("Unknown")["ethnicity"]) == ["Unknown"]


def test_site_rules_are_configurable(spark):
    rules = ClinicRules("Vale", ("vale", "V%"), (("%Bus%", "Mobile"),), ())
    raw_names = ["Vale - Oak", "V% Bus 2", "VALE - Elm", "Acme Care - North"]
    assert apply(spark, lambda name: is_clinic_site(name, rules), raw_names) == [
        True,
        True,
        True,
        False,
    ]
    cleaned_names = apply(spark, lambda name: names.site_name(name, rules), raw_names)
    assert cleaned_names == ["Oak", "Mobile", None, None]
    assert apply(spark, lambda name: is_physical_site(name, rules), ["Oak", None]) == [
        True,
        False,
    ]


def test_deterministic_samples_are_uniform_and_uncorrelated_across_salts(spark):
    first = deterministic_uniform("id", 1, "first")
    second = deterministic_uniform("id", 1, "second")
    minimum, mean, maximum, correlation = (
        spark.range(100_000).agg(
            F.min(first), F.avg(first), F.max(first), F.corr(first, second)
        )
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert correlation == pytest.approx(0, abs=0.015)


def compute_distances(spark, point_pairs):
    df = create_small_dataframe(
        spark, point_pairs, "a double, b double, c double, d double"
    )
    return values(df, geodesic_metres(*map(F.col, "abcd")))


def test_known_distances(spark):
    half_meridian = 20_003_931.459
    expected = {
        (0, 0, 1, 0): 111_319.491,
        (0, 0, 0, 1): 110_574.389,
        (179.5, 0, -179.5, 0): 111_319.491,
        (0, 90, 0, -90): half_meridian,
        (0, 0, 180, 0): half_meridian,
        (-100, 40, 80, -40): half_meridian,
        # Nearly antipodal points from Karney (2013), "Algorithms for geodesics".
        (0, -30, 179.8, 29.9): 19_989_832.828,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), abs=0.02
    )


def test_distance_is_zero_for_identical_points_and_null_for_invalid_points(spark):
    invalid_pairs = [
        (181, 0, 0, 0),
        (0, 0, 0, -91),
        (float("nan"), 0, 0, 0),
        (0, None, 0, 0),
    ]
    identical_pairs = [(-99.123, 41.7, -99.123, 41.7), (180, 10, -180, 10)]
    assert compute_distances(spark, identical_pairs + invalid_pairs) == [
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_distance_matches_reference_geodesic_length(spark):
    geodesics = [
        (latitude, azimuth, metres)
        for latitude in (-35, 0, 40)
        for azimuth in (50, 90, 125)
        for metres in (3, 80_000, 9_000_000, 19_900_000)
    ]
    point_pairs = [
        (0, geodesic[0], *geodesic_destination(*geodesic)) for geodesic in geodesics
    ]
    assert compute_distances(spark, point_pairs) == pytest.approx(
        [geodesic[2] for geodesic in geodesics], abs=0.02
    )


def test_add_months_clamps_to_month_end():
    assert add_months("2022-06-30", -4) == date(2022, 2, 28)
    assert add_months(date(2019, 12, 31), 2) == date(2020, 2, 29)


@pytest.mark.parametrize(
    "text", ["2022-02-30", "last week", "2022-06-01' OR 1=1 --", None]
)
def test_unparseable_dates_are_rejected(text):
    with pytest.raises(ValueError, match="not a date"):
        as_date(text)


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after the end"):
        Period.of("2022-06-02", "2022-06-01")


def test_temporal_splits_have_no_gaps_or_overlaps():
    assert TemporalSplit.rolling("2022-07-01") == TemporalSplit.calendar_year(2021)
    folds = TemporalSplit.monthly_folds("2022-08-31")
    assert all((fold.test.start - fold.train.end).days == 1 for fold in folds)
    assert all((b.test.start - a.test.end).days == 1 for a, b in zip(folds, folds[1:]))
    assert folds[-1].test.end == date(2022, 8, 30)
