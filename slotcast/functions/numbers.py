"""Binary flags, safe division and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def deterministic_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)
