"""Test classification metrics and daily forecasts against hand-computed results."""

from datetime import date

import pytest

from slotcast.models import curves, metrics, volume
from slotcast.sources.small import create_small_dataframe
from tests.support import values

CONFUSION_COUNTS_SCHEMA = "tp long, fp long, tn long, fn long"
DAILY_COUNTS_SCHEMA = "appointmentdate date, total_noshows long, number_predicted long"


def cases(spark, scores_and_labels, weight=1):
    rows = [("m", score, label, weight) for score, label in scores_and_labels]
    return create_small_dataframe(
        spark, rows, "modelname string, probability double, actual int, cases long"
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((4766, 16971, 95124, 453), (0.851476, 0.219257, 0.913202, 0.353613, 0.880902)),
        ((5194, 19543, 92552, 25), (0.833200, 0.209969, 0.995210, 0.346775, 0.910433)),
        ((0, 0, 5, 0), (1, 0, 0, 0, None)),
    ],
)
def test_summary_metrics(spark, counts, expected):
    actual_df = create_small_dataframe(spark, [counts], CONFUSION_COUNTS_SCHEMA).select(
        *metrics.summary_metrics().values()
    )
    assert tuple(actual_df.first()) == pytest.approx(expected, abs=1e-6)


def test_kappa_handles_large_counts_and_is_null_when_undefined(spark):
    counts = [
        (20, 10, 15, 5),
        (20 * 10**11, 10 * 10**11, 15 * 10**11, 5 * 10**11),
        (0, 0, 9, 0),
    ]
    kappa = values(
        create_small_dataframe(spark, counts, CONFUSION_COUNTS_SCHEMA),
        metrics.report_metrics()["kappa"],
    )
    assert kappa == pytest.approx([0.4, 0.4, None])


@pytest.mark.parametrize("weight", [1, 10**12])
def test_auc_with_tied_scores(spark, weight):
    scored_df = cases(spark, [(0.9, 1), (0.9, 0), (0.4, 1), (0.1, 0)], weight)
    auc_row = curves.compute_exact_auc(scored_df, ["modelname"]).first()
    assert (auc_row.roc_auc, auc_row.pr_auc) == pytest.approx((0.625, 2 / 3))


def test_roc_auc_is_exact_when_scores_are_too_close_to_bin(spark):
    scored_df = cases(spark, [(0.5 + step / 1e9, int(step >= 5)) for step in range(10)])
    assert values(curves.estimate_roc_auc(scored_df, ["modelname"]), "roc_auc") == [1.0]


def test_threshold_sweep_is_inclusive_and_marks_lowest_optimal_threshold(spark):
    scored_df = cases(
        spark, [(0.35, 1), (0.15, 0), (0.14999999999999997, 0)], weight=10**12
    )
    sweep = (
        metrics.sweep_thresholds(scored_df, ["modelname"])
        .orderBy("grid_index")
        .collect()
    )
    assert [row.fp // 10**12 for row in sweep[2:5]] == [2, 1, 0]
    assert [row.tp // 10**12 for row in sweep[7:9]] == [1, 0]
    assert [row.threshold for row in sweep if row.best_f1 or row.best_auc] == [0.2]


def test_weekly_ratio_uses_ratio_of_sums_and_calibration_uses_mean_of_ratios(spark):
    daily_counts = [
        (date(2022, 5, 9), 1, 10),
        (date(2022, 5, 10), 4, 10),
        (date(2022, 5, 16), 8, 25),
    ]
    daily_df = create_small_dataframe(spark, daily_counts, DAILY_COUNTS_SCHEMA)
    assert values(volume.weekly_ratio(daily_df).orderBy("week_num"), "ratio") == [
        4.0,
        3.125,
    ]
    forecast = (
        volume.calibrate_at_cutoff(daily_df, "2022-05-15")
        .orderBy("appointmentdate")
        .collect()
    )
    assert [row[3:] for row in forecast] == [(6.25, None, None)] * 2 + [
        (6.25, 4.0, 50.0)
    ]


def test_trailing_window_start_clamps_to_month_end(spark):
    daily_counts = [
        (date(2022, 2, 27), 1, 9),
        (date(2022, 2, 28), 1, 0),
        (date(2022, 6, 30), 0, 4),
    ]
    daily_df = create_small_dataframe(spark, daily_counts, DAILY_COUNTS_SCHEMA)
    forecast = (
        volume.calibrate_trailing(daily_df, []).orderBy("appointmentdate").collect()
    )
    assert [row[3:] for row in forecast] == [(None, None), (9.0, 0.0), (0.0, None)]
