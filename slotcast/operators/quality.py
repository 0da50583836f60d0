"""Data quality checks for invalid rows and foreign keys that would silently distort reports."""

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import is_valid_time
from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.outcomes import CANCELLED, CHARGED, KNOWN_STATUSES, has_status
from slotcast.functions.predicates import any_of
from slotcast.operators.joins import lookup_join, split_skewed_keys
from slotcast.session import run_concurrently
from slotcast.sources.folders import materialize
from slotcast.sources.small import create_small_dataframe

_ID_COLUMNS = ("appointmentid", "parentappointmentid")


def find_duplicate_appointments(appointments: DataFrame) -> DataFrame:
    """Return appointments that duplicate one with a lower id, ignoring appointment id columns.

    Rows are first counted by a 64-bit hash, so only the few that share a hash are compared in full.
    """
    content_columns = [name for name in appointments.columns if name not in _ID_COLUMNS]
    hashed = appointments.withColumn("digest", F.xxhash64(*content_columns))
    dup_hashes = materialize(
        hashed.groupBy("digest").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = materialize(
        lookup_join(hashed, dup_hashes, ["digest"], "left_semi").drop("digest")
    )
    originals = candidates.groupBy(content_columns).agg(
        F.min("appointmentid").alias("appointmentid")
    )
    return candidates.join(
        originals.select("appointmentid"), "appointmentid", "left_anti"
    )


def find_rule_violations(appointments: DataFrame) -> DataFrame:
    """Return one row per invalid appointment, listing the failed rules in ``broken_rules``."""
    has_cancel_time = F.isnotnull("appointmentcancelleddatetime")
    rules = {
        "missing_date": F.isnull("appointmentdate"),
        "missing_created": F.isnull("appointmentcreateddatetime"),
        "unreadable_time": ~is_valid_time(F.col("appointmentstarttime")),
        "unknown_status": F.isnull("appointmentstatus") | ~has_status(*KNOWN_STATUSES),
        "cancelled_without_time": has_status(CANCELLED) & ~has_cancel_time,
        "charged_but_cancelled": has_status(CHARGED) & has_cancel_time,
    }
    violations = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.items()))
    )
    duplicates = find_duplicate_appointments(appointments)
    other_invalid = appointments.filter(any_of(rules.values())).join(
        duplicates, "appointmentid", "left_anti"
    )
    return other_invalid.withColumn("broken_rules", violations).unionByName(
        duplicates.withColumn(
            "broken_rules", F.array_append(violations, "duplicate_entry")
        )
    )


def audit_foreign_keys(
    relations: Mapping[str, tuple[DataFrame, DataFrame]], rows_per_task: int = 2_000_000
) -> DataFrame:
    """Count null and orphaned values for each named (foreign key, referenced key) column pair.

    Both sides are unioned and counted per value in a single aggregation. There is no join, so
    duplicate keys cause no fan-out, and skewed values are pre-aggregated before repartitioning.

    The aggregation uses one partition per ``rows_per_task`` rows. Spark would size partitions by
    shuffle bytes, and ids compress so well that each task would have to hold many millions.
    """
    relation_dfs = [
        _union_all(
            _select_key_values(source, index, False),
            _select_key_values(target, index, True),
        )
        for index, (source, target) in enumerate(relations.values())
    ]
    spark = relation_dfs[0].sparkSession
    jobs = [
        _union_all(*relation_dfs).count,
        *(partial(_preaggregate_skewed_values, df) for df in relation_dfs),
    ]
    total_rows, *preaggregated = run_concurrently(spark, jobs)
    num_partitions = max(
        math.ceil(total_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )

    # Add a null target row per relation so that relations with empty tables stay in the result.
    placeholders = [(index, 0, True) for index in range(len(relations))]
    combined = _union_all(
        create_small_dataframe(
            spark, placeholders, "link int, rows long, found boolean"
        ),
        *preaggregated,
    )
    value_columns = _value_columns(combined)
    counts = _count_key_values(
        combined.repartition(num_partitions, "link", *value_columns)
    )
    row_count = F.col("rows")
    has_value = any_of(map(F.isnotnull, value_columns))
    is_orphan = has_value & ~F.col("found")
    return counts.groupBy(F.get(F.lit(list(relations)), "link").alias("relation")).agg(
        F.sum(row_count).alias("total_rows"),
        coalesce_zero(F.sum(F.when(~has_value, row_count))).alias("null_rows"),
        coalesce_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def profile_table(df: DataFrame, group_by: Mapping[str, Column]) -> DataFrame:
    """Compute ``row_count``, ``distinct_rows`` and ``null_cells`` for each group.

    Rows are compared by their first column and a row hash to avoid shuffling entire rows.
    """
    null_flags = [F.isnull(name) for name in df.columns]
    hashed = df.select(
        *(value.alias(name) for name, value in group_by.items()),
        df[0].alias("key"),
        F.xxhash64(*df.columns, *null_flags).alias("digest"),
        sum(is_null.cast("int") for is_null in null_flags).alias("nulls"),
    )
    distinct = hashed.groupBy(hashed.columns).agg(F.count("*").alias("copies"))
    return distinct.groupBy(*group_by).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("nulls") * F.col("copies")).alias("null_cells"),
    )


def _select_key_values(
    key_df: DataFrame, relation_index: int, is_target: bool
) -> DataFrame:
    """Add audit columns and name the key column by type, so unions do not cast ids to strings."""
    value_column = f"{key_df.schema[0].dataType.typeName()}_value"
    tags = {"link": relation_index, "rows": 0 if is_target else 1, "found": is_target}
    return key_df.toDF(value_column).withColumns(
        {name: F.lit(value) for name, value in tags.items()}
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _value_columns(values: DataFrame) -> list[str]:
    return [name for name in values.columns if name.endswith("_value")]


def _count_key_values(values: DataFrame) -> DataFrame:
    """Count referencing ``rows`` per relation and value, and flag values ``found`` in the target."""
    return values.groupBy("link", *_value_columns(values)).agg(
        F.sum("rows").alias("rows"), F.bool_or("found").alias("found")
    )


def _preaggregate_skewed_values(values: DataFrame) -> DataFrame:
    """Pre-aggregate only skewed values. Aggregating the rest would hold a full scan in memory."""
    non_skewed, skewed = split_skewed_keys(values, _value_columns(values))
    return non_skewed.unionByName(_count_key_values(skewed))
