"""SQL partition expressions for stored tables. A merge rewrites whole partitions."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.session import get_setting

# Length of the ISO date prefix that identifies each period.
_PERIOD_PREFIX_LENGTHS = {"month": 7, "day": 10}
_HASH_BUCKETS = 256


def date_partition_expr(spark: SparkSession, column: str = "appointmentdate") -> str:
    """Return an expression partitioning by ``spark.slotcast.partitionPeriod``, e.g. ``2022-07``."""
    prefix_length = _PERIOD_PREFIX_LENGTHS[get_setting(spark, "partitionPeriod")]
    return f"coalesce(left(cast({column} AS string), {prefix_length}), 'none')"


def key_partition_expr(keys_df: DataFrame) -> str:
    """Return a partition expression for the key columns.

    Uses the first date column if there is one, then ranges of the first integer column, and
    otherwise hash buckets of the whole key.
    """
    spark = keys_df.sparkSession
    for name, dtype in keys_df.dtypes:
        if dtype in ("date", "timestamp_ntz"):
            return date_partition_expr(spark, name)
    for name, dtype in keys_df.dtypes:
        if dtype in ("int", "bigint"):
            range_size = int(get_setting(spark, "partitionIds"))
            return f"coalesce(cast({name} div {range_size} AS string), 'none')"
    return (
        f"cast(pmod(xxhash64({', '.join(keys_df.columns)}), {_HASH_BUCKETS}) AS string)"
    )
