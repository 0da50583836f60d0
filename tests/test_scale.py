"""Tests for correctness and partition balance under key skew, predicate pushdown and column pruning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotcast import StoredModel, Warehouse
from slotcast.operators.features import select_patient_feature_inputs
from slotcast.operators.joins import lookup_join
from slotcast.operators.ranking import (
    with_row_number_and_lag,
    with_random_row_number,
    with_cumulative_sums,
)
from slotcast.plans.noshows import noshow_rate_by_weekday
from slotcast.plans.scoring import score_upcoming_bookings
from slotcast.sources.folders import materialize
from slotcast.streaming.scores import score_changes
from tests.support import (
    assert_same_records,
    get_physical_plan,
    collect_records,
    values,
)

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def crowded(at_scale):
    """Return skewed rows: half share a hot key, a quarter have null keys, and the rest span many keys."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id % 1001)
    value = F.when(row_id % 11 > 0, F.pmod(F.hash(row_id), F.lit(50)))
    df = at_scale.range(ROW_COUNT).select(row_id, key, value, F.lit(1))
    return materialize(df.toDF("appointmentid", "key", "value", "one"))


@pytest.fixture(scope="module")
def table(at_scale):
    """Return a lookup table with two rows each for most keys in `crowded`, including null."""
    return at_scale.range(1800).select(
        F.nullifzero(F.col("id") % 900).alias("key"), "id"
    )


def get_largest_partition_fraction(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_standard_join(crowded, table, how, nulls_match):
    join_condition = (
        crowded.key.eqNullSafe(table.key) if nulls_match else crowded.key == table.key
    )
    expected_df = crowded.join(table, join_condition, how).drop(table.key)
    actual_df = lookup_join(crowded, table, ["key"], how, nulls_match=nulls_match)
    assert_same_records(
        collect_records(actual_df.select(expected_df.columns)),
        collect_records(expected_df),
    )


def test_lookup_join_distributes_hot_key_across_partitions(crowded, table):
    assert get_largest_partition_fraction(crowded.join(table, "key", "left")) > 0.5
    assert get_largest_partition_fraction(lookup_join(crowded, table, ["key"])) < 0.25


def test_score_changes_distributes_hot_appointment_across_partitions(at_scale, messy):
    warehouse = Warehouse(at_scale, messy)
    weights = StoredModel().load(at_scale, messy)
    booking_id_df = (
        score_upcoming_bookings(at_scale, messy).select("appointmentid").limit(1)
    )
    booking_df = warehouse["appointment"].join(booking_id_df, "appointmentid")
    changes_df = materialize(
        booking_df.withColumn(
            "changeid", F.explode(F.sequence(F.lit(1), F.lit(ROW_COUNT)))
        )
    )
    patients_df = select_patient_feature_inputs(warehouse["patient"]).withColumn(
        "noshow_count", F.lit(0)
    )
    assert (
        get_largest_partition_fraction(
            score_changes(changes_df, warehouse["provider"], patients_df, weights)
        )
        < 0.25
    )


def test_lookup_join_matches_hot_key_across_integer_types(crowded, table):
    int_key_df = table.withColumn("key", F.col("key").cast("int"))
    assert (
        lookup_join(crowded, int_key_df, ["key"], "inner").count()
        == crowded.join(table, "key").count()
    )


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(crowded, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(crowded, table, ["key"], "full")


def test_cumulative_sums_match_window_without_partition_skew(crowded):
    order_by = [F.desc("value"), "appointmentid"]
    window = Window.partitionBy("key")
    expected_df = crowded.withColumns(
        {
            "cum_one": F.sum("one").over(window.orderBy(*order_by)),
            "total_one": F.sum("one").over(window),
        }
    )
    actual_df = with_cumulative_sums(crowded, ["key"], order_by, ["one"])
    assert_same_records(
        collect_records(actual_df.select(expected_df.columns)),
        collect_records(expected_df),
    )
    assert get_largest_partition_fraction(actual_df.filter("cum_one > 0")) < 0.25


def test_row_number_and_lag_match_window_without_partition_skew(crowded):
    window = Window.partitionBy("key").orderBy(
        F.desc_nulls_last("value"), F.desc("appointmentid")
    )
    expected_df = crowded.withColumns(
        {
            "position": F.row_number().over(window),
            "previous": F.lag("value").over(window),
        }
    )
    actual_df = with_row_number_and_lag(
        crowded, ["key"], ["value", "appointmentid"], "value"
    )
    assert_same_records(collect_records(actual_df), collect_records(expected_df))
    assert get_largest_partition_fraction(actual_df.filter("position > 0")) < 0.25


def test_random_row_numbers_are_consecutive_and_independent_of_partitioning(crowded):
    numbered_df = with_random_row_number(crowded, "appointmentid")
    assert sorted(values(numbered_df, "position")) == list(range(1, ROW_COUNT + 1))
    repartitioned_df = with_random_row_number(crowded.repartition(3), "appointmentid")
    assert_same_records(collect_records(repartitioned_df), collect_records(numbered_df))


def test_partial_window_limit_precedes_single_slot_shuffle(spark, sample):
    plan = get_physical_plan(noshow_rate_by_weekday(spark, sample))
    assert plan.count("Exchange hashpartitioning(appointmentdate") == 1
    assert "row_number(), 2, Partial" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    noshow_rate_by_weekday(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(appointmentdate,2019-01-01)" in plan
    assert (
        "ReadSchema: struct<patientid:bigint,patientstatus:string,testpatientyn:string>"
        in plan
    )
    assert "appointmentfrozenreason" not in plan
