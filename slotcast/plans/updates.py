"""Jobs that process the appointment change feed.

The first run in an output folder writes the initial snapshot, unless a load job already has. Later
runs on that folder accept any batch of changes, new or replayed, and rewrite only the affected
partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.outcomes import (
    CANCELLED,
    CHARGED,
    FILLED,
    OPEN,
    has_status,
    noshow_label,
    classify_outcome,
)
from slotcast.functions.predicates import in_cohort, is_unfrozen
from slotcast.models.metrics import as_cases
from slotcast.models.serving import SERVED_MODEL, StoredModel, score_or_quarantine
from slotcast.models.volume import CALIBRATION_MONTHS, daily_counts
from slotcast.operators.changes import is_deletion, get_latest_changes
from slotcast.operators.current import CurrentAppointments
from slotcast.operators.features import build_slot_features
from slotcast.operators.slots import (
    SLOT_KEY,
    get_slot_rows,
    get_latest_slot_rows,
    resolve_slots,
)
from slotcast.periods import DateLike, Period, add_days
from slotcast.settings import CLINIC, FEED_RUN_DATE, RUN_DATE, ClinicRules
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.partitions import date_partition_expr
from slotcast.sources.schemas import SCHEDULING_TABLES
from slotcast.sources.tables import StoredTable, save
from slotcast.sources.warehouse import Source, Warehouse

BOOKING_OUTCOMES = ("deleted", "moved", "attended", "noshows", "cancelled", "pending")


def upsert_appointment_feed(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge appointment inserts, updates and deletes into the stored table, and return its rows.

    The table is ``appointment`` in the output folder, the same location ``load_warehouse_tables``
    writes to, so every report can use that folder as its source.
    """
    folder = resolve_output_folder(spark, output, "upsert_appointment_feed")
    return _merge_feed(
        Warehouse(spark, source), CurrentAppointments(spark, folder)
    ).read()


def refresh_resolved_slots(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh ``resolved_slots`` from the feed, and return the slots that changed.

    The feed is merged into the stored appointments, then slots are recomputed for the affected
    dates. Changes are relative to the initial snapshot, so a rerun returns the same result.
    """
    warehouse = Warehouse(spark, source)
    warehouse.check("appointment_feed", "provider")
    folder = resolve_output_folder(spark, output, "refresh_resolved_slots")
    current = CurrentAppointments(spark, folder)
    slots = StoredTable(
        spark, f"{folder}/resolved_slots", partitioning=date_partition_expr(spark)
    )

    def build_slots(appointments: DataFrame) -> DataFrame:
        slot_rows = get_slot_rows(appointments, warehouse["provider"])
        return resolve_slots(slot_rows).select(
            *SLOT_KEY, "appointmentid", "appointmentstatus"
        )

    # The slot table's label records the appointment table version it was built from.
    if not slots.exists():
        initial_df = (
            current.table.read() if current.table.exists() else warehouse["appointment"]
        )
        slots.replace(build_slots(initial_df), str(current.table.version))
    appointments = _merge_feed(warehouse, current)
    synced_version = int(slots.label)
    label = str(appointments.version)
    if synced_version and slots.partitioning == appointments.partitioning:
        stale = appointments.partitions_changed_since(synced_version)
        slots.replace_partitions(
            build_slots(appointments.read(partitions=stale)), stale, label
        )
    else:
        slots.replace(build_slots(appointments.read()), label)
    changed = slots.partitions_changed_since(1)
    return _find_changed_slots(slots.read(1, changed), slots.read(partitions=changed))


def nightly_noshow_forecast(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = FEED_RUN_DATE,
    model: StoredModel = SERVED_MODEL,
    output: str | None = None,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Merge a batch of changes, score upcoming bookings, and forecast no-shows per site.

    The batch is the source's ``appointment_feed``. Predicted counts are divided by a calibration
    factor: the mean daily ratio of predicted to actual no-shows over the last four settled months.
    Writes ``appointment``, ``scored_bookings`` and ``forecast``. Rows with a feature level unseen
    in training are quarantined in ``set_aside``.
    """
    warehouse = Warehouse(spark, source)
    weights = model.load(spark, source)
    warehouse.check(*SCHEDULING_TABLES, "appointment_feed")
    folder = resolve_output_folder(spark, output, "nightly_noshow_forecast")
    merged = _merge_feed(warehouse, CurrentAppointments(spark, folder)).read()

    lookback = Period.lookback(run_date)
    settled = Period.months_before(
        add_days(Period.settled(run_date).end, 1), CALIBRATION_MONTHS
    )
    is_upcoming = (
        in_cohort(weights.specialty, [FILLED]) & Period.since(run_date).covers()
    )
    is_settled = in_cohort(weights.specialty) & settled.covers()
    slots = build_slot_features(
        warehouse.with_tables(appointment=merged),
        Period.since(lookback.start),
        clinic,
        weights.spec.rules,
        keep=is_upcoming | is_settled,
        history_period=lookback,
        carry=["schedulingname", "departmentname"],
    )
    id_cols = (
        "appointmentid",
        "appointmentdate",
        "schedulingname",
        "departmentname",
        "patientid",
    )
    columns = dict.fromkeys(
        (*id_cols, "specialty", "slot_noshow", *weights.spec.features)
    )
    scored = score_or_quarantine(slots.select(*columns), weights, folder)

    daily_df = daily_counts(as_cases(scored.filter(settled.covers()), "slot_noshow"))
    (factor,) = daily_df.agg(
        F.avg(F.try_divide("number_predicted", "total_noshows"))
    ).first()
    upcoming = scored.select(*id_cols, "probability", "prediction").filter(
        ~settled.covers()
    )
    bookings = save(upcoming, f"{folder}/scored_bookings")
    forecast = bookings.groupBy("departmentname", "appointmentdate").agg(
        F.count("*").alias("bookings"),
        F.sum("prediction").alias("number_predicted"),
        F.lit(factor).cast("double").alias("calibration_factor"),
    )
    calibrated_count = F.try_divide("number_predicted", "calibration_factor")
    return save(
        forecast.withColumn("suggested", calibrated_count), f"{folder}/forecast"
    )


def point_in_time_fill_report(
    spark: SparkSession,
    source: Source,
    first_day: DateLike = add_days(RUN_DATE, 1),
    last_day: DateLike = add_days(FEED_RUN_DATE, -1),
) -> DataFrame:
    """Report each provider's slot counts as of the start of each day, with booking outcomes.

    A day's snapshot includes only changes made before that day began. Each booking's outcome comes
    from its state after all changes, and is the first of ``BOOKING_OUTCOMES`` that applies.
    """
    warehouse = Warehouse(spark, source)
    period = Period.of(first_day, last_day)
    warehouse.check("appointment", "appointment_feed", "provider")
    # Only a day's last change is in effect at midnight, so the period bounds the versions per ID.
    min_date = F.lit(add_days(period.start, -1))
    max_date = F.lit(period.end)
    valid_from = F.greatest(F.least(F.to_date("changeddatetime"), max_date), min_date)
    changes = get_latest_changes(
        warehouse["appointment_feed"].withColumn("since", valid_from), "since"
    )
    initial_df = warehouse["appointment"].filter(period.covers())

    window = Window.partitionBy("appointmentid").orderBy(F.desc_nulls_last("since"))
    slot = F.struct("appointmentdate", "appointmentstarttime", "schedulingproviderid")
    outcome = (
        F.when(is_deletion(), "deleted")
        .when(has_status(CHARGED), "attended")
        .when(noshow_label(classify_outcome()) == 1, "noshows")
        .when(has_status(CANCELLED), "cancelled")
        .otherwise("pending")
    )
    final_outcome = F.first(outcome).over(window)
    final_slot = F.first(slot).over(window)
    is_rescheduled = (final_outcome != "deleted") & (final_slot != slot)
    versions = changes.unionByName(initial_df, allowMissingColumns=True).withColumns(
        {
            "until": F.lag("since").over(window),
            "fate": F.when(is_rescheduled, "moved").otherwise(final_outcome),
        }
    )
    day = F.col("appointmentdate")
    is_effective = (F.coalesce("since", min_date) < day) & (
        day <= F.coalesce("until", max_date)
    )
    snapshot_df = versions.filter(is_effective & ~is_deletion() & is_unfrozen())
    slots = get_latest_slot_rows(get_slot_rows(snapshot_df, warehouse["provider"]))
    is_booked = has_status(FILLED)
    return slots.groupBy("schedulingname", "appointmentdate").agg(
        F.count("*").alias("total_slots"),
        F.count_if(has_status(OPEN)).alias("open_slots"),
        F.count_if(is_booked).alias("pre_booked"),
        *(
            F.count_if(is_booked & (F.col("fate") == name)).alias(name)
            for name in BOOKING_OUTCOMES
        ),
    )


def _merge_feed(warehouse: Warehouse, current: CurrentAppointments) -> StoredTable:
    if current.table.exists():
        current.merge(warehouse["appointment_feed"])
    else:
        current.start(warehouse["appointment"], warehouse["appointment_feed"])
    return current.table


def _find_changed_slots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return slots that were added or removed, or whose resolved appointment or status changed."""
    old = ("old_appointmentid", "old_status")
    new = ("new_appointmentid", "new_status")
    joined = old_df.toDF(*SLOT_KEY, *old).join(
        new_df.toDF(*SLOT_KEY, *new), list(SLOT_KEY), "full"
    )
    change_kind = (
        F.when(F.isnull("old_appointmentid"), "added")
        .when(F.isnull("new_appointmentid"), "removed")
        .otherwise("changed")
    )
    changed = joined.filter(F.struct(*old) != F.struct(*new))
    return changed.select(*SLOT_KEY, change_kind.alias("change_kind"), *old, *new)
