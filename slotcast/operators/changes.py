"""Appointment change feed helpers. Changes may be duplicated, arrive late or undo deletions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.operators.ranking import top_n_per_group


def change_order() -> Column:
    """Return a sort key that orders an appointment's changes from oldest to latest."""
    return F.struct("changeddatetime", "changeid")


def is_deletion() -> Column:
    """Return whether a change deletes its appointment."""
    return F.col("deletedyn").eqNullSafe("Y")


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per appointment, optionally also grouped by ``group_cols``."""
    latest_first = [F.desc_nulls_last("changeddatetime"), F.desc_nulls_last("changeid")]
    return top_n_per_group(
        changes, ["appointmentid", *group_cols], latest_first, 1, "_rank"
    ).drop("_rank")
