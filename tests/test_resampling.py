"""Tests for nearest-neighbour search, oversampling, undersampling and the no-skill baseline."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from slotcast.models import neighbours
from slotcast.models.encoding import Levels
from slotcast.models.fitting import ClassCounts
from slotcast.models.neighbours import PatternEncoder, with_neighbours
from slotcast.models.resampling import Rebalancing, oversample, sample_exactly
from slotcast.plans import preparation
from slotcast.settings import MODEL_FEATURES
from slotcast.sources.small import create_small_dataframe
from slotcast.sources.tables import load
from tests.support import (
    assert_same_records,
    run_sql_definition,
    collect_records,
    values,
)

FEATURE_COLUMNS = "abcdef"


def distance(left, right, features=MODEL_FEATURES):
    return sum(left[name] != right[name] for name in features)


def assert_nearest_neighbours(neighbours_by_id, rows, features, k=5):
    """Assert that each row's (id, distance) pairs are its k distinct nearest neighbours, excluding itself."""
    rows_by_id = {row["appointmentid"]: row for row in rows}
    assert neighbours_by_id.keys() == rows_by_id.keys()
    for row_id, actual in neighbours_by_id.items():
        distances = {
            i: distance(rows_by_id[row_id], row, features)
            for i, row in rows_by_id.items()
            if i != row_id
        }
        assert [dist for _, dist in actual] == sorted(distances.values())[:k]
        assert all(distances[neighbour_id] == dist for neighbour_id, dist in actual)
        assert len(dict(actual)) == len(actual)


def create_categorical_dataframe(spark, patterns):
    schema = ", ".join(
        ["appointmentid long", *(f"{name} string" for name in FEATURE_COLUMNS)]
    )
    return create_small_dataframe(
        spark, [(i, *pattern) for i, pattern in enumerate(patterns)], schema
    )


def generate_random_patterns(count):
    return (
        np.random.default_rng(0)
        .choice(["", "é", "x", "y"], (count, len(FEATURE_COLUMNS)))
        .tolist()
    )


def assert_search_is_exact(df):
    features = df.columns[1:]
    actual = with_neighbours(df, PatternEncoder(Levels.learn(df, features))).collect()
    neighbours_by_id = {
        row.appointmentid: [
            (neighbour.appointmentid, neighbour.distance)
            for neighbour in row.neighbours
        ]
        for row in actual
    }
    assert_nearest_neighbours(neighbours_by_id, collect_records(df), features)


@pytest.fixture(scope="module")
def training_rows(sample):
    rows_by_label = defaultdict(list)
    for row in run_sql_definition(sample, "model_rows"):
        if row["split"] == "train":
            rows_by_label[row["slot_noshow"]].append(row)
    return rows_by_label


@pytest.mark.parametrize(
    "patterns", [["aaaaaa"], ["aaaaaa"] * 3, ["aaaaaa", "bbbbbb", "aaabbc"]]
)
def test_search_handles_fewer_than_k_rows(spark, patterns):
    assert_search_is_exact(create_categorical_dataframe(spark, patterns))


def test_incremental_radius_search_handles_skew_and_outlier(at_scale, monkeypatch):
    monkeypatch.setattr(neighbours, "_SEARCHES_PER_PASS", 0)
    assert_search_is_exact(
        create_categorical_dataframe(
            at_scale, [*generate_random_patterns(200), *["xxxxxx"] * 100, "zzzzzz"]
        )
    )


def test_search_handles_encodings_over_100_bits_without_repeating_radii(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    feature_names = [f"f{i}" for i in range(30)]
    centres = rng.integers(20, size=(12, 30))
    data = np.where(rng.random((120, 30)) < 0.02, 20, np.repeat(centres, 10, axis=0))
    data = [(i, *map(str, row)) for i, row in enumerate([*data, [21] * 30])]
    schema = ", ".join(
        ["appointmentid long", *(f"{name} string" for name in feature_names)]
    )
    df = create_small_dataframe(spark, data, schema)
    searched_radii = []
    original_search = neighbours._search

    def search_spy(patterns, candidates, encoder, radii, *args):
        searched_radii.extend(radii)
        return original_search(patterns, candidates, encoder, radii, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    monkeypatch.setattr(neighbours, "_SEARCHES_PER_PASS", 0)
    assert_search_is_exact(df)
    assert searched_radii == [0, 1]


def test_minority_neighbours(spark, sample, training_rows):
    neighbours_by_id = defaultdict(list)
    for row in sorted(preparation.minority_neighbours(spark, sample).collect()):
        neighbours_by_id[row.appointmentid].append((row.neighbour_id, row.distance))
        assert row.neighbour_rank == len(neighbours_by_id[row.appointmentid])
    assert_nearest_neighbours(neighbours_by_id, training_rows[1], MODEL_FEATURES)


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ((30, 1000), (300, 333)),
        ((50, 100), (50, 55)),
        ((100, 100), (100, 100)),
        ((1, 90), (1, 30)),
    ],
)
def test_class_counts_after_rebalancing(before, after):
    assert Rebalancing().result(ClassCounts(*before)) == ClassCounts(*after)


def test_smote_interpolates_between_noshows_and_nearest_neighbours(
    spark, sample, training_rows
):
    noshows = {row["appointmentid"]: row for row in training_rows[1]}
    synthetic_rows = preparation.smote_oversample(spark, sample).collect()
    expected_count = 3 * len(training_rows[0]) // 10 - len(noshows)
    assert (
        len({row.sample_id for row in synthetic_rows})
        == len(synthetic_rows)
        == expected_count
    )
    assert np.mean([row.gap for row in synthetic_rows]) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(expected_count)
    )
    source_counts = Counter(row.source_id for row in synthetic_rows)
    assert (
        len(source_counts) > 0.9 * len(noshows)
        and max(source_counts.values()) <= 3 * expected_count / len(noshows) + 15
    )

    for row in synthetic_rows:
        source, neighbour = noshows[row.source_id], noshows[row.neighbour_id]
        kth_distance = sorted(distance(source, other) for other in noshows.values())[5]
        assert (
            row.source_id != row.neighbour_id
            and distance(source, neighbour) <= kth_distance
        )
        expected_features = Counter()
        for name in MODEL_FEATURES:
            expected_features[f"{name}_{source[name]}"] += 1 - row.gap
            expected_features[f"{name}_{neighbour[name]}"] += row.gap
        assert row.features == pytest.approx(dict(expected_features))


def test_oversampling_depends_on_seed_but_not_partitioning(spark):
    def generate_samples(num_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = create_categorical_dataframe(
            session, generate_random_patterns(20)
        ).repartition(num_partitions)
        levels = Levels.learn(df, list(FEATURE_COLUMNS))
        return collect_records(
            oversample(df, ClassCounts(20, 200), levels, Rebalancing(seed=seed))
        )

    baseline = generate_samples(1, seed=1)
    assert_same_records(generate_samples(5, seed=1), baseline)
    assert not {row["gap"] for row in baseline} & {
        row["gap"] for row in generate_samples(1, seed=2)
    }


@pytest.mark.parametrize("count", [0, 1, 777, 2999, 3000, 5000])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, count):
    input_dfs = [
        spark.range(3000, numPartitions=num_partitions) for num_partitions in (1, 7)
    ]
    sampled_ids = [
        values(sample_exactly(df, count, seed=1, key="id"), "id") for df in input_dfs
    ]
    assert len(set(sampled_ids[0])) == len(sampled_ids[0]) == min(count, 3000)
    assert sorted(sampled_ids[0]) == sorted(sampled_ids[1])


def test_undersampling_preserves_monthly_distribution(spark, sample, training_rows):
    majority_dates = {
        row["appointmentid"]: row["appointmentdate"] for row in training_rows[0]
    }
    sampled_rows = preparation.majority_undersample(spark, sample).collect()
    assert (
        len(set(sampled_rows))
        == len(sampled_rows)
        == 10 * (3 * len(majority_dates) // 10) // 9
    )
    assert all(
        majority_dates[row.appointmentid] == row.appointmentdate for row in sampled_rows
    )
    sampled_counts = Counter(row.appointmentdate.month for row in sampled_rows)
    for month, row_count in Counter(
        day.month for day in majority_dates.values()
    ).items():
        expected = len(sampled_rows) * row_count / len(majority_dates)
        assert abs(sampled_counts[month] - expected) <= 4 * math.sqrt(expected)


def test_stratified_baseline_predicts_noshows_at_training_rate(
    spark, sample, training_rows
):
    (metrics,) = preparation.stratified_baseline(spark, sample).collect()
    test_labels = [
        r["slot_noshow"]
        for r in run_sql_definition(sample, "model_rows")
        if r["split"] == "test"
    ]
    noshow_rate = len(training_rows[1]) / (
        len(training_rows[0]) + len(training_rows[1])
    )
    assert metrics[:3] == pytest.approx(
        (noshow_rate, len(test_labels), sum(test_labels))
    )
    for predicted_positives, class_size in (
        (metrics.tp, test_labels.count(1)),
        (metrics.fp, test_labels.count(0)),
    ):
        assert (
            abs(predicted_positives - noshow_rate * class_size)
            <= 4 * math.sqrt(noshow_rate * class_size) + 1
        )
    expected_auc = np.trapezoid(
        [1, metrics.precision, np.mean(test_labels)], [0, metrics.recall, 1]
    )
    assert metrics.pr_auc == pytest.approx(expected_auc)


def test_stored_levels_reproduce_one_hot_encoding(spark, messy, tmp_path):
    encoded_rows = preparation.one_hot_features(spark, messy, output=tmp_path).collect()
    level_pairs = Levels.from_table(
        load(spark, tmp_path / "levels"), MODEL_FEATURES
    ).pairs
    rows_by_id = {
        row["appointmentid"]: row for row in run_sql_definition(messy, "model_rows")
    }
    for row in encoded_rows:
        source_row = rows_by_id[row.appointmentid]
        assert row.active_positions == [
            index
            for index, pair in enumerate(level_pairs)
            if pair in source_row.items()
        ]
