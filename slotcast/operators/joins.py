"""A many-to-one join that handles skewed keys by salting.

Hot keys are common in scheduling data: placeholder patients used to block time, walk-in
calendars, and null patient or claim ids.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.session import get_shuffle_partitions
from slotcast.sources.small import typed_literal

_SALT_COLUMN = "_lane"
_SALTS_PER_TASK = 4
_BUCKETS_PER_SALT = 4
_MIN_SALTS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    like: DataFrame | None = None,
    spread_by: str = "appointmentid",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise, a first
    pass counts the keys of ``df`` in a fixed number of hash buckets. Skewed buckets are then
    salted, and only their lookup rows are replicated, once per salt. A streaming DataFrame cannot
    be counted and is joined without salting, so call this on its micro-batches instead.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: Whether to compare join keys with null-safe equality.
        like: A DataFrame with a key distribution similar to ``df`` that is cheaper to count.
        spread_by: A column that varies within a key, used to derive the salt. The salt is a hash
            rather than a random value, so task retries are deterministic.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(on)
    stats_df = df if like is None else like
    if (
        df.isStreaming
        or fits_broadcast(lookup_df)
        or not (skew := _detect_skew(df, stats_df, keys))
    ):
        return _join(df, lookup_df, keys, how, nulls_match)

    bucket, num_salts = skew
    salted = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by, bucket), num_salts).cast("int")
    )
    replicated = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted, replicated, [*keys, _SALT_COLUMN], how, nulls_match).drop(
        _SALT_COLUMN
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed rows, whose key fits in one task, and skewed rows.

    Skew is detected as in ``lookup_join``. Rows with the same key always stay together.
    """
    skew = _detect_skew(df, df, keys)
    is_skewed = skew[1] > 1 if skew else F.lit(False)
    return df.filter(~is_skewed), df.filter(is_skewed)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough to broadcast without a hint."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= _get_broadcast_threshold(df)


def _detect_skew(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return expressions for a key's hash bucket and its salt count, or None if there is no skew."""
    if _is_small_input(stats_df):
        return None
    total_salts = max(
        _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MIN_SALTS
    )
    # Cast first: equal keys only have the same hash if their types match.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    bucket = F.pmod(key_hash, F.lit(_BUCKETS_PER_SALT * total_salts))
    salt_counts = _compute_salts_per_bucket(stats_df, bucket, total_salts)
    if max(salt_counts) == 1:
        return None
    # Embed the counts in the plan as a literal. Its size scales with task count, not data volume.
    return bucket, F.get(typed_literal(salt_counts, "array<int>"), bucket.cast("int"))


def _compute_salts_per_bucket(
    df: DataFrame, bucket: Column, total_salts: int
) -> list[int]:
    """Return the number of salts each bucket needs to stay within the target rows per salt."""
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(counts.values()) / total_salts, 1)
    buckets = range(_BUCKETS_PER_SALT * total_salts)
    return [
        math.ceil(counts.get(bucket_id, 1) / rows_per_salt) for bucket_id in buckets
    ]


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return df.join(lookup_df, keys, how)
    aliases = {key: f"_their_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _is_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is too small for skew to overload a task."""
    scans = df._jdf.queryExecution().withCachedData().collectLeaves()
    size_bytes = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    return size_bytes <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
