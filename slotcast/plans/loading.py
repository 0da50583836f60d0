"""Load copies of the warehouse tables and run parameterised SQL queries against them."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.dates import month_start
from slotcast.operators.quality import profile_table
from slotcast.periods import DateLike, Period, as_date
from slotcast.session import run_concurrently
from slotcast.settings import RUN_DATE
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.partitions import date_partition_expr
from slotcast.sources.schemas import WAREHOUSE_TABLES
from slotcast.sources.tables import StoredTable, save
from slotcast.sources.warehouse import Source, Warehouse

# Default query when none is supplied. It also serves as a template for custom queries.
ACTIVITY_BY_SPECIALTY_SQL = """
SELECT p.specialty,
       count(*) AS appointments,
       count(DISTINCT a.patientid) AS patients,
       count(*) FILTER (WHERE a.appointmentstatus = '4 - Charge Entered') AS attended,
       count(*) FILTER (WHERE a.appointmentstatus = 'x - Cancelled') AS cancelled
FROM appointment AS a
LEFT JOIN provider AS p ON p.providerid = a.schedulingproviderid
WHERE a.appointmentdate BETWEEN :start_date AND :end_date
GROUP BY p.specialty
"""


def load_warehouse_tables(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    load_id: str | None = None,
    month: DateLike | None = None,
) -> DataFrame:
    """Validate and save copies of the seven warehouse tables, and return their profiling counts.

    Downstream jobs can use the output folder as their source for these tables. Each table is fully
    overwritten, so loads are idempotent. Streams cannot retract rows, so they can read a copy only
    until part of it is overwritten.

    Args:
        load_id: Identifier for this load. A rerun with the same ID skips completed tables.
        month: Any date in the ``appointment`` month to overwrite. All other data is unchanged.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output, "load_warehouse_tables")
    if month is None:
        warehouse.check(*WAREHOUSE_TABLES)
        load_tasks = (
            partial(_overwrite_table, warehouse, name, folder, load_id)
            for name in WAREHOUSE_TABLES
        )
        run_concurrently(spark, load_tasks)
    else:
        _overwrite_month(warehouse["appointment"], folder, Period.month_of(month))

    target = Warehouse(spark, {name: f"{folder}/{name}" for name in WAREHOUSE_TABLES})
    profiles = (
        profile_table(
            target[name],
            {"table_name": F.lit(name), "load_month": _load_month_column(name)},
        )
        for name in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def run_parameterised_query(
    spark: SparkSession,
    source: Source,
    sql: str = ACTIVITY_BY_SPECIALTY_SQL,
    *,
    dates: Mapping[str, DateLike] | None = None,
    run_date: DateLike = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL query against the warehouse tables, with dates as bind parameters.

    Reference tables by unqualified name and dates as ``:name``. The available parameters are those
    in ``dates``, ``:run_date``, and ``:start_date`` and ``:end_date``, which default to last month.
    If ``output`` is set, the rows are also saved there as ``result`` for downstream jobs.
    """
    last_month = Period.month_of(run_date, months_back=1)
    defaults = {
        "run_date": run_date,
        "start_date": last_month.start,
        "end_date": last_month.end,
    }
    params = {
        name: as_date(value) for name, value in {**defaults, **(dates or {})}.items()
    }
    result = Warehouse(spark, source).query(sql, params)
    return save(result, f"{output}/result") if output else result


def _load_month_column(table: str) -> Column:
    return month_start() if table == "appointment" else F.lit(None).cast("date")


def _overwrite_table(
    warehouse: Warehouse, table: str, folder: str, load_id: str | None
) -> None:
    partitioning = (
        date_partition_expr(warehouse.spark) if table == "appointment" else None
    )
    target = StoredTable(
        warehouse.spark, f"{folder}/{table}", partitioning=partitioning
    )
    target.replace(warehouse[table], load_id)


def _overwrite_month(appointments: DataFrame, folder: str, month: Period) -> None:
    target = StoredTable(appointments.sparkSession, f"{folder}/appointment")
    if not target.partitioning:
        raise FileNotFoundError(
            f"{folder} holds no full load in which to replace a month"
        )
    dates = F.explode(F.sequence(F.lit(month.start), F.lit(month.end))).alias(
        "appointmentdate"
    )
    partitions = target.partitions_of(appointments.sparkSession.range(1).select(dates))
    target.replace_partitions(appointments.filter(month.covers()), partitions)
