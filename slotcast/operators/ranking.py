"""Ranking and cumulative sums within groups that may be heavily skewed.

A standard window sorts each group in a single task. These operators either limit each group before
the shuffle or split it into ordered blocks that are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotcast.functions.numbers import coalesce_zero, deterministic_uniform
from slotcast.session import get_shuffle_partitions
from slotcast.sources.folders import materialize

Order = Sequence[Column | str]

_BLOCK = "_block"
_CARRY = "_carry"
_ROWS = "_rows"


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark pushes this form of limit below the shuffle, so even the largest group shuffles only
    ``n`` rows per task. By default this optimization applies for ``n`` up to 1,000.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= n
    )


def top_n_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def with_cumulative_sums(
    df: DataFrame, group_by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``cum_<column>`` and the group total ``total_<column>``.

    ``order_by`` must be unique within each group.
    """
    return _cumulative_sum_across_blocks(
        _range_partition_blocks(df, group_by, order_by), group_by, order_by, columns
    )


def with_random_row_number(
    df: DataFrame, key: str, group_by: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Add ``position``, a per-group row number in a random order set by the unique key and seed."""
    random_value = deterministic_uniform(key, seed, "position")
    block_id = F.floor(random_value * get_shuffle_partitions(df.sparkSession)).cast(
        "int"
    )
    blocks = df.withColumns({_BLOCK: block_id, _ROWS: F.lit(1)})
    numbered = _cumulative_sum_across_blocks(
        blocks, group_by, [random_value, key], [_ROWS]
    )
    return numbered.select(*df.columns, F.col(f"cum_{_ROWS}").alias("position"))


def with_row_number_and_lag(
    df: DataFrame, group_by: Sequence[str], sort_keys: Sequence[str], column: str
) -> DataFrame:
    """Add the per-group row number as ``position`` and the lag of ``column`` as ``previous``.

    Rows are sorted descending, nulls last, by ``sort_keys``, which must be unique within a group.
    """
    order_by = [F.desc_nulls_last(name) for name in sort_keys]
    blocks = _range_partition_blocks(df, group_by, order_by).withColumn(_ROWS, F.lit(1))

    # Only a block's last group can continue into the next block, so broadcast one hash per block.
    group_hash = F.xxhash64(*group_by)
    last_groups = (
        blocks.groupBy(_BLOCK)
        .agg(F.max(F.struct(*group_by)).alias("last"))
        .select("last.*")
    )
    boundary_hashes = F.broadcast(last_groups.select(group_hash.alias("_edge")))
    block_stats = (
        blocks.join(boundary_hashes, group_hash == F.col("_edge"), "left_semi")
        .groupBy(*group_by, _BLOCK)
        .agg(
            F.count("*").alias(_ROWS),
            F.min_by(column, F.struct(*sort_keys)).alias(column),
        )
    )
    by_block = Window.partitionBy(*group_by).orderBy(_BLOCK)
    carry_rows = block_stats.select(
        *group_by,
        _BLOCK,
        F.sum(_ROWS)
        .over(by_block.rowsBetween(Window.unboundedPreceding, -1))
        .alias(_ROWS),
        F.lag(column).over(by_block).alias(column),
    )

    combined, window = _prepend_carry_rows(blocks, carry_rows, group_by, order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = combined.withColumns(
        {
            "position": F.sum(_ROWS).over(running_window),
            "previous": F.lag(column).over(window),
        }
    )
    return numbered.filter(~F.col(_CARRY)).drop(_BLOCK, _CARRY, _ROWS)


def _range_partition_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows into numbered blocks of similar size.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across passes.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))


def _cumulative_sum_across_blocks(
    blocks: DataFrame, group_by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    block_sums = blocks.groupBy(*group_by, _BLOCK).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    by_block = Window.partitionBy(*group_by).orderBy(_BLOCK)
    prior_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = by_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = block_sums.select(
        *group_by,
        _BLOCK,
        *(
            coalesce_zero(F.sum(name).over(prior_blocks)).alias(name)
            for name in columns
        ),
        *(F.sum(name).over(all_blocks).alias(f"total_{name}") for name in columns),
    )

    combined, window = _prepend_carry_rows(blocks, carry_rows, group_by, order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = combined.withColumns(
        {f"cum_{name}": F.sum(name).over(running_window) for name in columns}
        | {
            f"total_{name}": F.first(f"total_{name}").over(running_window)
            for name in columns
        }
    )
    return summed.filter(~F.col(_CARRY)).drop(_BLOCK, _CARRY)


def _prepend_carry_rows(
    blocks: DataFrame, carry_rows: DataFrame, group_by: Sequence[str], order_by: Order
) -> tuple[DataFrame, WindowSpec]:
    """Prepend to each block a row summarizing prior blocks; return the result and its window."""
    combined = blocks.withColumn(_CARRY, F.lit(False)).unionByName(
        carry_rows.withColumn(_CARRY, F.lit(True)), allowMissingColumns=True
    )
    # Partition directly by block id. Hashing would give some tasks several blocks and others none.
    partitioned = combined.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), _BLOCK
    )
    return partitioned, Window.partitionBy(*group_by, _BLOCK).orderBy(
        F.desc(_CARRY), *order_by
    )
