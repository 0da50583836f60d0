"""Helpers for joining results computed on a narrow projection back to the document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
_MAX_BROADCAST_ROWS = 1_000_000


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that disambiguates null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of fixed-width rows and add a broadcast hint if it is small.

    Broadcasting avoids shuffling the document text. Larger DataFrames fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df
