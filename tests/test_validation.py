"""Test model evaluation, cross-validation, backtests and confidence bands against references."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from slotcast import StoredModel
from slotcast.operators.smoothing import compute_trend_bands
from slotcast.plans import noshows, scoring, trends, validation
from slotcast.settings import MODEL_FEATURES
from slotcast.sources.small import create_small_dataframe
from slotcast.sources.tables import load
from tests import brute_force
from tests.support import (
    assert_same_records,
    run_sql_definition,
    collect_records,
    values,
)
from tests.test_training import (
    assert_matches_optimal_model,
    group_by_column,
    compute_roc_auc,
    build_training_problem,
)


def test_trained_model_evaluation_matches_reference_and_stored_model(
    spark, sample, tmp_path
):
    records = collect_records(
        validation.trained_model_evaluation(spark, sample, output=tmp_path)
    )
    rows_by_model = group_by_column(records, "modelname")
    assert rows_by_model.keys() == {"weighted", "resampled"}
    chosen_threshold = rows_by_model["weighted"][0]["chosen_threshold"]
    assert_matches_optimal_model(
        rows_by_model["weighted"],
        run_sql_definition(sample, "model_rows"),
        threshold=chosen_threshold,
    )
    for rows in rows_by_model.values():
        for split, split_rows in group_by_column(rows, "split").items():
            scores, labels = np.array(
                [(row["probability"], row["slot_noshow"]) for row in split_rows]
            ).T

            def compute_tpr_fpr(threshold):
                predictions = scores >= threshold
                return predictions[labels == 1].mean(), predictions[labels == 0].mean()

            for row in split_rows[::40]:
                assert (row["tpr"], row["fpr"]) == pytest.approx(
                    compute_tpr_fpr(row["probability"])
                )
                predictions = scores >= row["probability"]
                assert row["precision"] == pytest.approx(labels[predictions].mean())
            if split == "train":
                best_threshold = (
                    np.argmax(
                        [np.subtract(*compute_tpr_fpr(step / 20)) for step in range(20)]
                    )
                    / 20
                )
                assert {row["chosen_threshold"] for row in rows} == {best_threshold}
    assert load(spark, tmp_path / "threshold_sweep").count() == 80
    for report in ("test_curves", "test_metrics", "daily_accuracy", "weekly_ratio"):
        assert (
            set(values(load(spark, tmp_path / report), "modelname"))
            == rows_by_model.keys()
        )

    stored_model = StoredModel("resampled", tmp_path)
    stored_evaluation_df = validation.stored_model_evaluation(
        spark, sample, model=stored_model
    )
    assert_same_records(
        collect_records(stored_evaluation_df), rows_by_model["resampled"]
    )


def test_reloaded_specialty_model_scores_only_its_specialty(spark, messy, tmp_path):
    daily_rows = collect_records(
        validation.specialty_model_backtest(spark, messy, output=tmp_path)
    )
    scored_df = scoring.score_noshow_slots(
        spark, messy, model=StoredModel("Cardiology", tmp_path)
    )
    assert set(values(scored_df, "specialty")) == {"Cardiology"}

    coefficient_rows = (
        load(spark, tmp_path / "model_weight")
        .filter("modelname = 'Cardiology'")
        .collect()
    )
    coefficients = {
        (row.feature, row.featurelevel): row.coefficient for row in coefficient_rows
    }
    expected = {}
    for row in run_sql_definition(messy, "past_slots"):
        in_test_period = date(2022, 1, 1) <= row["appointmentdate"] <= date(2022, 6, 17)
        has_final_status = row["appointmentstatus"] in (
            "4 - Charge Entered",
            "x - Cancelled",
        )
        terms = [("intercept", "1"), *((name, row[name]) for name in MODEL_FEATURES)]
        has_all_features = None not in dict(terms).values()
        if (
            in_test_period
            and has_final_status
            and has_all_features
            and row["specialty"] == "Cardiology"
        ):
            predicted_noshow = (
                1 / (1 + math.exp(-sum(coefficients.get(term, 0) for term in terms)))
                >= 0.2
            )
            counts = np.array(
                [
                    1,
                    row["slot_noshow"],
                    predicted_noshow,
                    predicted_noshow * row["slot_noshow"],
                ]
            )
            expected[row["appointmentdate"]] = (
                expected.get(row["appointmentdate"], 0) + counts
            )
    specialty_rows = group_by_column(daily_rows, "specialty")["Cardiology"]
    count_columns = ("bookings", "total_noshows", "number_predicted", "tp")
    assert {
        day["appointmentdate"]: [day[name] for name in count_columns]
        for day in specialty_rows
    } == {day: counts.tolist() for day, counts in expected.items()}
    for specialty_rows in group_by_column(daily_rows, "specialty").values():
        ratios = [
            day["number_predicted"] / day["total_noshows"]
            for day in specialty_rows
            if day["total_noshows"]
            and "2022-01-15" <= str(day["appointmentdate"]) < "2022-05-15"
        ]
        assert specialty_rows[0]["calibration_factor"] == (
            pytest.approx(np.mean(ratios)) if ratios else None
        )


def test_cross_validation_uses_out_of_fold_predictions(spark, sample, tmp_path):
    search_df = validation.cross_validated_penalty_search(
        spark, sample, penalties=(10, 1000), folds=3, output=tmp_path
    )
    rows_by_penalty = group_by_column(collect_records(search_df), "penalty")
    train_rows = group_by_column(
        run_sql_definition(sample, "prior_history_rows"), "split"
    )["train"]
    fold_by_id = {row["appointmentid"]: row["fold"] for row in rows_by_penalty[10]}
    assert fold_by_id == {
        row["appointmentid"]: row["fold"] for row in rows_by_penalty[1000]
    }
    for class_rows in group_by_column(train_rows, "slot_noshow").values():
        fold_sizes = Counter(fold_by_id[row["appointmentid"]] for row in class_rows)
        assert (
            sorted(fold_sizes) == [1, 2, 3]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )

    rows_by_holdout = group_by_column(
        [{**row, "held": fold_by_id[row["appointmentid"]] == 2} for row in train_rows],
        "held",
    )
    terms, (x, labels, weights) = build_training_problem(
        rows_by_holdout[False], MODEL_FEATURES, "slot_noshow"
    )
    coefficients = brute_force.fit_l1_logistic(x, labels, weights / 10)
    expected_scores = 1 / (
        1
        + np.exp(
            -brute_force.indicator_matrix(rows_by_holdout[True], terms) @ coefficients
        )
    )
    scores = {row["appointmentid"]: row["probability"] for row in rows_by_penalty[10]}
    assert (
        abs(
            expected_scores
            - [scores[row["appointmentid"]] for row in rows_by_holdout[True]]
        ).mean()
        < 0.003
    )

    mean_aucs = {
        penalty: np.mean(
            [compute_roc_auc(fold) for fold in group_by_column(rows, "fold").values()]
        )
        for penalty, rows in rows_by_penalty.items()
    }
    for penalty, rows in rows_by_penalty.items():
        ((auc, is_best),) = {(row["roc_auc"], row["best"]) for row in rows}
        assert (auc, is_best) == (
            pytest.approx(mean_aucs[penalty]),
            penalty == max(mean_aucs, key=mean_aucs.get),
        )
    assert (
        StoredModel("weighted", tmp_path).load(spark, sample).spec.rules.history
        == "prior"
    )
    assert load(spark, tmp_path / "fold_areas").count() == 6


def test_confidence_bands_match_smoother_matrix_reference(spark):
    x = np.arange(80)
    y = np.sin(x / 20) + np.random.default_rng(0).normal(0, 0.1, 80)
    points = [("long", *pair) for pair in zip(x.tolist(), y.tolist())] + [
        (None, 1, 1.0)
    ]
    bands_df = compute_trend_bands(
        create_small_dataframe(spark, points, "name string, x int, y double"), ["name"]
    )
    rows_by_series = group_by_column(
        collect_records(bands_df.orderBy("grid_index")), "name"
    )
    assert {(row["fitted"], row["band_low"]) for row in rows_by_series[None]} == {
        (None, None)
    }

    # With 80 evenly spaced points, the evaluation grid coincides with the input x values.
    impulse_responses = (
        brute_force.fit_local_quadratic(list(zip(x, unit_vector)))
        for unit_vector in np.eye(80)
    )
    smoother = np.array(
        [[row["fitted"] for row in curve] for curve in impulse_responses]
    ).T
    residual_matrix = np.eye(80) - smoother
    residual_std = np.linalg.norm(residual_matrix @ y) / np.linalg.norm(residual_matrix)
    fitted, std_error, band_high = np.array(
        [
            (row["fitted"], row["std_error"], row["band_high"])
            for row in rows_by_series["long"]
        ]
    ).T
    assert fitted == pytest.approx(smoother @ y)
    assert std_error == pytest.approx(residual_std * np.linalg.norm(smoother, axis=1))
    # The 0.975 quantile of Student's t-distribution at about 75 degrees of freedom.
    assert (band_high - fitted) / std_error == pytest.approx(1.992, abs=0.001)


def test_confidence_bands_contain_trend_curves(spark, sample):
    rows_by_chart = group_by_column(
        collect_records(trends.trend_confidence_bands(spark, sample)), "chart"
    )
    assert sorted(map(len, rows_by_chart.values())) == [80, 80, 80, 160]
    curve_df = noshows.noshow_lead_time_curve(spark, sample)
    band_rows = rows_by_chart["noshow_lead_time_curve"]
    assert_same_records(
        [{c: row[c] for c in curve_df.columns} for row in band_rows],
        collect_records(curve_df),
    )
    assert all(row["band_low"] < row["fitted"] < row["band_high"] for row in band_rows)
