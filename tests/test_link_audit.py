"""Test that the foreign key audit scales partitions with input size and returns exact counts."""

import re

from pyspark.sql import functions as F

from slotcast.operators.quality import audit_foreign_keys
from tests.support import get_physical_plan


def get_shuffle_partition_count(audit_df):
    return int(
        re.search(r"hashpartitioning\(link.*?, (\d+)\)", get_physical_plan(audit_df))[1]
    )


def test_shuffle_partitions_scale_linearly_with_id_count(spark):
    size = 1_000_000 * spark.sparkContext.defaultParallelism
    small_audit_df, large_audit_df = (
        audit_foreign_keys({"id": (spark.range(num_ids), spark.range(num_ids))})
        for num_ids in (size, 3 * size)
    )
    assert get_shuffle_partition_count(
        large_audit_df
    ) == 3 * get_shuffle_partition_count(small_audit_df)


def test_counts_skewed_rare_and_null_keys(at_scale):
    id_col = F.col("id")
    foreign_key = (
        F.when(id_col % 4 == 0, 7)
        .when(id_col % 4 == 1, -1)
        .when(id_col % 4 == 2, id_col)
    )
    source_df = at_scale.range(4000).select(foreign_key.alias("value"))
    target_df = at_scale.range(4000).select((id_col % 2000).alias("value"))
    string_key = F.col("value").cast("string")
    relationships = {
        "ids": (source_df, target_df),
        "no source": (source_df.limit(0), target_df),
        "no target": (source_df, target_df.limit(0)),
        "text": (source_df.select(string_key), target_df.select(string_key)),
    }
    assert sorted(audit_foreign_keys(relationships).collect()) == [
        ("ids", 4000, 1000, 1500, 501),
        ("no source", 0, 0, 0, 0),
        ("no target", 4000, 1000, 3000, 1002),
        ("text", 4000, 1000, 1500, 501),
    ]
