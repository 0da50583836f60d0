"""Test that models converge to the optimum, fit only on training rows, and persist correctly."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from slotcast import ConvergenceError, Experiment, FeatureRules, Solver, StoredModel
from slotcast.models import newton
from slotcast.models.fitting import fit_balanced
from slotcast.models.weights import ModelSpec, ModelWeights
from slotcast.plans import preparation, scoring, training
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

DESIGN_MATRIX_SCHEMA = (
    "model int, positions array<int>, values array<double>, actual int, weight double"
)


def build_training_problem(rows, features, label_col):
    terms = sorted({(name, str(row[name])) for row in rows for name in features})
    labels = np.array([row[label_col] for row in rows])
    x = brute_force.indicator_matrix(rows, terms)
    return terms, (x, labels, brute_force.balanced_weights(labels))


def assert_matches_optimal_model(
    actual, expected, features=MODEL_FEATURES, label_col="slot_noshow", threshold=0.2
):
    """Assert that rows are as expected and scores match the exact class-weighted model."""
    actual, expected = (
        sorted(rows, key=lambda row: row["appointmentid"])
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            actual_row[name] == expected_row[name]
            for name in actual_row.keys() & expected_row.keys()
        )
    train_rows = [row for row in expected if row["split"] == "train"]
    if len({row[label_col] for row in train_rows}) < 2:
        assert {(row["probability"], row["prediction"]) for row in actual} == {
            (None, None)
        }
        return
    terms, problem = build_training_problem(train_rows, features, label_col)
    log_odds = brute_force.indicator_matrix(
        expected, terms
    ) @ brute_force.fit_l1_logistic(*problem)
    errors = abs(
        np.array([row["probability"] for row in actual]) - 1 / (1 + np.exp(-log_odds))
    )
    assert errors[[row["split"] == "train" for row in expected]].mean() < 0.003
    assert all(row["prediction"] == (row["probability"] >= threshold) for row in actual)


def load_train_test_rows(source_dir, features):
    return [
        {**row, "split": "train" if row["year"] == 2021 else "test"}
        for row in run_sql_definition(source_dir, "past_slots")
        if row["year"] >= 2021 and all(row[name] is not None for name in features)
    ]


def group_by_column(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def assert_report_matches_test_rows(report, scored_rows):
    test_rows = [row for row in scored_rows if row["split"] == "test"]
    outcomes = [(row["prediction"], row["slot_noshow"]) for row in test_rows]
    confusion_counts = [
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 0), (0, 1))
    ]
    assert [report[name] for name in ("tp", "fp", "tn", "fn")] == confusion_counts
    assert report["roc_auc"] == pytest.approx(compute_roc_auc(test_rows))


def compute_roc_auc(rows):
    return brute_force.pairwise_roc_auc(
        *([row[c] for row in rows] for c in ("probability", "slot_noshow"))
    )


@pytest.fixture(scope="module")
def planted():
    """Generate synthetic data with continuous features; only the first two are informative."""
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random((300, 8)), np.ones(300)])
    labels = (rng.random(300) < 1 / (1 + np.exp(3 * x[:, 1] - 4 * x[:, 0]))).astype(int)
    return x, labels, rng.random(300)


def solve(spark, x, labels, weights, solver):
    num_features = x.shape[1] - 1
    rows = [
        (0, list(range(num_features)), row[:-1], label, weight)
        for row, label, weight in zip(x.tolist(), labels.tolist(), weights.tolist())
    ]
    return solver.minimise(
        create_small_dataframe(spark, rows, DESIGN_MATRIX_SCHEMA), [num_features]
    )[0]


def test_solver_matches_mllib(spark, planted):
    x, labels, weights = planted
    coefficients = solve(spark, *planted, Solver(c=0.5, tolerance=1e-10))
    rows = zip(x[:, :-1].tolist(), labels.tolist(), weights.tolist())
    train_df = create_small_dataframe(
        spark, rows, "x array<double>, label int, weight double"
    ).coalesce(1)
    mllib_model = LogisticRegression(
        weightCol="weight",
        elasticNetParam=1.0,
        regParam=1 / (0.5 * weights.sum()),
        standardization=False,
        tol=1e-10,
    ).fit(train_df.withColumn("features", array_to_vector(F.col("x"))))
    assert coefficients == pytest.approx(
        [*mllib_model.coefficients.toArray(), mllib_model.intercept], abs=1e-3
    )
    assert coefficients[0] > 1 and coefficients[1] < -1 and (coefficients == 0).any()


@pytest.mark.parametrize("scale", [1e3, 1e11])
def test_solver_handles_collinearity_separation_and_large_weights(spark, scale):
    x = np.column_stack([np.eye(3)[[0, 1, 1, 2, 2]], np.ones((5, 2))])
    labels = np.array([0, 0, 1, 0, 1])
    weights = scale * np.array([9.0, 3, 1, 1, 4])
    probabilities = 1 / (1 + np.exp(-x @ solve(spark, x, labels, weights, Solver())))
    assert probabilities == pytest.approx([0, 0.25, 0.25, 0.8, 0.8], abs=1e-3)


def test_fit_uses_per_model_levels_and_skips_single_class_groups(spark):
    pattern_counts = [
        ("a", "F", 1, 30),
        ("a", "M", 0, 90),
        ("b", "F", 0, 5),
        ("b", "", 1, 5),
    ]
    pattern_counts.append(("c", "F", 0, 9))
    patterns_df = create_small_dataframe(
        spark, pattern_counts, "modelname string, sex string, actual int, cases long"
    )
    fitted = ModelWeights(fit_balanced(patterns_df, ["sex"]), ModelSpec(("sex",)))
    levels = {(weight.modelname, weight.featurelevel) for weight in fitted.weights}
    assert levels == {
        ("a", "F"),
        ("a", "M"),
        ("a", "1"),
        ("b", "F"),
        ("b", ""),
        ("b", "1"),
    }
    input_df = create_small_dataframe(
        spark, [("a", "F"), ("a", "U"), ("c", "F")], "modelname string, sex string"
    )
    known_score, unseen_score, no_model_score = values(
        input_df, fitted.probability(ignore_unseen=True)
    )
    assert known_score > 0.9 and 0 < unseen_score < 1 and no_model_score is None


def test_unconverged_model_is_not_stored(spark, messy, tmp_path):
    single_pass_solver = Solver(max_passes=1)
    with pytest.raises(ConvergenceError):
        training.train_unfilled_slot_model(
            spark, messy, output=tmp_path, solver=single_pass_solver
        )
    assert not (tmp_path / "model_weight").exists()


def test_truncated_inner_solve_is_not_treated_as_convergence(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(newton, "_ADMM_STEPS", 0)
    with pytest.raises(ConvergenceError):
        solve(spark, *planted, Solver(max_passes=3))


def test_fit_scales_to_many_models_and_high_cardinality_features(spark):
    rng = np.random.default_rng(0)
    cardinalities = {"wide": 5000, **{f"m{n}": 2 for n in range(300)}}
    pattern_counts = [
        (name, f"{name}-{level}", sex, label, int(rng.integers(1, 60)))
        for name, num_levels in cardinalities.items()
        for level in range(num_levels)
        for sex in "FM"
        for label in (0, 1)
    ]
    schema = "modelname string, site string, sex string, actual int, cases long"
    patterns_df = create_small_dataframe(spark, pattern_counts, schema)
    fitted = fit_balanced(patterns_df, ["site", "sex"], Solver(tolerance=1e-9))
    coefficients = {weight[:3]: weight.coefficient for weight in fitted}
    assert len(coefficients) == sum(
        num_levels + 3 for num_levels in cardinalities.values()
    )

    class_counts = defaultdict(float)
    gradient = defaultdict(float)
    for name, _, _, label, count in pattern_counts:
        class_counts[name, label] += count
    for name, site, sex, label, count in pattern_counts:
        terms = [(name, "site", site), (name, "sex", sex), (name, "intercept", "1")]
        probability = 1 / (1 + np.exp(-sum(coefficients[term] for term in terms)))
        class_weight = (class_counts[name, 0] + class_counts[name, 1]) / (
            2 * class_counts[name, label]
        )
        for term in terms:
            gradient[term] += count * class_weight * (probability - label)
    for term, coefficient in coefficients.items():
        penalty = term[1] != "intercept"
        tolerance = 0.05 if coefficient else 0.05 + penalty
        assert gradient[term] == pytest.approx(
            -penalty * np.sign(coefficient), abs=tolerance
        )


def test_exceeding_configured_max_levels_raises(spark):
    session = spark.newSession()
    session.conf.set("spark.slotcast.maxLevels", 2)
    schema = "modelname string, sex string, actual int, cases long"
    with pytest.raises(ValueError, match="maxLevels"):
        fit_balanced(
            create_small_dataframe(
                session, [("a", "F", 1, 1), ("a", "M", 0, 1)], schema
            ),
            ["sex"],
        )


def assert_serving_matches_training(spark, source, model, scored_rows):
    served_df = scoring.score_noshow_slots(spark, source, model=model)
    served_scores = dict(served_df.select("appointmentid", "probability").collect())
    train_rows = group_by_column(scored_rows, "split")["train"]
    assert train_rows and all(
        served_scores[row["appointmentid"]] == row["probability"] for row in train_rows
    )


def test_weighted_model_and_reports(spark, sample, tmp_path):
    scored_rows = collect_records(
        training.train_weighted_model(spark, sample, output=tmp_path)
    )
    assert_matches_optimal_model(scored_rows, run_sql_definition(sample, "model_rows"))
    assert_report_matches_test_rows(
        load(spark, tmp_path / "test_metrics").first(), scored_rows
    )

    train_rows = [row for row in scored_rows if row["split"] == "train"]
    assert load(spark, tmp_path / "training_rows").count() == len(train_rows)
    balanced_accuracies = [
        compute_roc_auc(
            [
                {**row, "probability": int(row["probability"] >= step / 20)}
                for row in train_rows
            ]
        )
        for step in range(20)
    ]
    assert (
        load(spark, tmp_path / "best_threshold").first().threshold
        == np.argmax(balanced_accuracies) / 20
    )

    assert_serving_matches_training(
        spark, sample, StoredModel("weighted", tmp_path), scored_rows
    )


def fit_resampled_reference_model(spark, source_dir, train_rows, terms):
    """Fit the exact reference model on the output of the oversampling and undersampling jobs."""
    sampled_ids = set(
        values(preparation.majority_undersample(spark, source_dir), "appointmentid")
    )
    real_rows = [
        row
        for row in train_rows
        if row["slot_noshow"] or row["appointmentid"] in sampled_ids
    ]
    synthetic_rows = [
        [feature_map.get(f"{name}_{level}", 0) for name, level in terms] + [1]
        for feature_map in values(
            preparation.smote_oversample(spark, source_dir), "features"
        )
    ]
    x = np.vstack([brute_force.indicator_matrix(real_rows, terms), synthetic_rows])
    labels = np.array(
        [row["slot_noshow"] for row in real_rows] + [1] * len(synthetic_rows)
    )
    return brute_force.fit_l1_logistic(x, labels, np.ones(len(labels)))


def test_resampled_model_is_optimal_for_rebalanced_rows(spark, sample, tmp_path):
    scored_rows = collect_records(
        training.train_resampled_model(spark, sample, output=tmp_path)
    )
    rows = run_sql_definition(sample, "model_rows")
    train_rows = group_by_column(rows, "split")["train"]
    terms, (x, labels, weights) = build_training_problem(
        train_rows, MODEL_FEATURES, "slot_noshow"
    )
    reference_coefficients = fit_resampled_reference_model(
        spark, sample, train_rows, terms
    )
    expected_scores = 1 / (
        1 + np.exp(-brute_force.indicator_matrix(rows, terms) @ reference_coefficients)
    )
    scores = {row["appointmentid"]: row["probability"] for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert (
        abs(expected_scores - [scores[row["appointmentid"]] for row in rows]).mean()
        < 0.003
    )

    weighted_model_auc = brute_force.pairwise_roc_auc(
        x @ brute_force.fit_l1_logistic(x, labels, weights), labels
    )
    assert (
        compute_roc_auc(group_by_column(scored_rows, "split")["train"])
        > weighted_model_auc - 0.03
    )
    assert_report_matches_test_rows(
        load(spark, tmp_path / "test_metrics").first(), scored_rows
    )

    majority_count, noshow_count = np.bincount(labels).tolist()
    target_noshows = 3 * majority_count // 10
    class_counts = sorted(load(spark, tmp_path / "class_counts").collect())
    assert class_counts == [
        (0, majority_count, 10 * target_noshows // 9),
        (1, noshow_count, target_noshows),
    ]


def test_prior_history_model(at_scale, messy, tmp_path):
    scored_rows = collect_records(
        training.train_prior_history_model(at_scale, messy, output=tmp_path)
    )
    assert_matches_optimal_model(
        scored_rows, run_sql_definition(messy, "prior_history_rows")
    )
    assert_report_matches_test_rows(
        load(at_scale, tmp_path / "test_metrics").first(), scored_rows
    )
    assert_serving_matches_training(
        at_scale, messy, StoredModel("weighted", tmp_path), scored_rows
    )


def test_serving_uses_training_features_rules_and_threshold(spark, messy, tmp_path):
    rules = FeatureRules(
        "prior", reason_first=True, ends_of_day=True, unknown_ethnicity="None"
    )
    experiment = Experiment(
        ("previous_noshow", "time_category", "ethnicity"), rules=rules
    )
    scored_df = training.train_weighted_model(
        spark, messy, output=tmp_path, threshold=0.5, experiment=experiment
    ).drop("split")
    model = StoredModel("weighted", tmp_path)
    served_df = scoring.score_noshow_slots(spark, messy, model=model, output=tmp_path)
    actual_df = served_df.filter("appointmentdate >= '2021-01-01'").select(
        scored_df.columns
    )
    expected_df = scored_df.join(
        load(spark, tmp_path / "set_aside"), "appointmentid", "anti"
    )
    assert_same_records(collect_records(actual_df), collect_records(expected_df))
    assert set(values(actual_df, "prediction")) == {0, 1}


def test_unfilled_slot_model(at_scale, messy):
    scored_rows = collect_records(training.train_unfilled_slot_model(at_scale, messy))
    features = training.UNFILLED_MODEL.features
    assert_matches_optimal_model(
        scored_rows,
        load_train_test_rows(messy, features),
        features,
        "slot_open",
        threshold=0.5,
    )


def test_specialty_models(spark, sample, tmp_path):
    scored_rows = collect_records(
        training.train_specialty_models(spark, sample, output=tmp_path)
    )
    terminal_statuses = ("4 - Charge Entered", "x - Cancelled")
    slots = load_train_test_rows(sample, MODEL_FEATURES)
    rows = [row for row in slots if row["appointmentstatus"] in terminal_statuses]
    assert len(scored_rows) == len(rows)
    for specialty, expected_rows in group_by_column(rows, "specialty").items():
        assert_matches_optimal_model(
            group_by_column(scored_rows, "specialty")[specialty], expected_rows
        )
    stored_model_names = set(
        values(load(spark, tmp_path / "model_weight"), "modelname")
    )
    assert stored_model_names == {
        row["specialty"] for row in scored_rows if row["probability"] is not None
    }


def test_rolling_folds(at_scale, messy, tmp_path):
    scored_rows = collect_records(
        training.rolling_retrain_backtest(at_scale, messy, output=tmp_path)
    )
    rows = run_sql_definition(messy, "prior_history_rows")
    folds = group_by_column(scored_rows, "fold_month")
    reports = group_by_column(
        collect_records(load(at_scale, tmp_path / "test_metrics")), "modelname"
    )
    assert sorted(folds) == [date(2022, month, 1) for month in range(1, 7)]
    for cutoff, fold_rows in folds.items():
        expected_rows = [
            {**row, "split": "train" if row["appointmentdate"] < cutoff else "test"}
            for row in rows
            if cutoff.replace(2021)
            <= row["appointmentdate"]
            < cutoff.replace(month=cutoff.month + 1)
        ]
        assert_matches_optimal_model(fold_rows, expected_rows)
        assert_report_matches_test_rows(reports[cutoff.isoformat()][0], fold_rows)
    assert_serving_matches_training(
        at_scale, messy, StoredModel(cutoff.isoformat(), tmp_path), fold_rows
    )


@pytest.mark.parametrize(
    "features",
    [
        MODEL_FEATURES,
        ("month", "dayofweek", "date_diff_category", "smsoptin", "previous_noshow"),
    ],
)
def test_coefficients_with_and_without_protected_attributes(spark, sample, features):
    coefficients_df = training.model_coefficients(
        spark, sample, experiment=Experiment(features)
    )
    rows_by_term = {row.term: row for row in coefficients_df.collect()}
    train_rows = group_by_column(run_sql_definition(sample, "past_slots"), "year")[2021]
    train_rows = [
        row
        for row in train_rows
        if row["in_cohort"] and None not in map(row.get, features)
    ]
    terms, problem = build_training_problem(train_rows, features, "slot_noshow")
    ordered_rows = [rows_by_term.pop(f"{name}_{level}") for name, level in terms] + [
        rows_by_term.pop("intercept")
    ]
    assert not rows_by_term

    x, labels, _ = problem
    assert [row.train_rows for row in ordered_rows] == x.sum(axis=0).tolist()
    assert [row.train_noshows for row in ordered_rows] == (labels @ x).tolist()
    objective = brute_force.l1_objective(
        *problem, np.array([row.coefficient for row in ordered_rows])
    )
    assert objective < 1.0001 * brute_force.l1_objective(
        *problem, brute_force.fit_l1_logistic(*problem)
    )
