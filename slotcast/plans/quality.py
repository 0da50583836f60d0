"""Data quality jobs that report invalid input and the rows excluded from reports as a result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.names import strip_zip_extension
from slotcast.operators.funnel import build_cohort_funnel
from slotcast.operators.quality import audit_foreign_keys, find_rule_violations
from slotcast.operators.ranking import top_n_rows
from slotcast.periods import DateLike, Period
from slotcast.settings import CLINIC, RUN_DATE, ClinicRules
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "appointment.appointmenttypeid": "appointmenttype.appointmenttypeid",
    "appointment.departmentid": "department.departmentid",
    "appointment.schedulingproviderid": "provider.providerid",
    "appointment.patientid": "patient.patientid",
    "appointment.parentappointmentid": "appointment.appointmentid",
    "appointment.claimid": "claim_transaction.claimid",
    "claim_transaction.claimid": "appointment.claimid",
    "claim_transaction.procedurecode": "procedurecode.procedurecode",
    "patient.zip": "zip_centroid.zipcode",
}


def validate_appointments(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Validate appointments and return one row per rule violation.

    Writes invalid rows with their ``broken_rules`` to ``quarantine``, and the rest to ``accepted``.
    """
    appointments = Warehouse(spark, source)["appointment"]
    folder = resolve_output_folder(spark, output, "validate_appointments")
    quarantine = save(find_rule_violations(appointments), f"{folder}/quarantine")
    save(
        appointments.join(quarantine, "appointmentid", "left_anti"),
        f"{folder}/accepted",
    )
    return quarantine.select(
        "appointmentid", F.explode("broken_rules").alias("rule_name")
    )


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit every foreign key for null and orphaned values."""
    warehouse = Warehouse(spark, source)

    def select_key(name: str) -> DataFrame:
        table, column = name.split(".")
        return warehouse[table].select(
            strip_zip_extension(column) if column == "zip" else column
        )

    return audit_foreign_keys(
        {
            name: (select_key(name), select_key(target))
            for name, target in FOREIGN_KEYS.items()
        }
    )


def cohort_filter_funnel(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Count the rows dropped by each filter between the raw table and the model input."""
    return build_cohort_funnel(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )


def preview_rows(spark: SparkSession, source: Source, *, rows: int = 5) -> DataFrame:
    """Return the earliest appointments in a deterministic order, regardless of storage layout."""
    earliest_first = [F.asc_nulls_last("appointmentdate"), "appointmentid"]
    return top_n_rows(Warehouse(spark, source)["appointment"], earliest_first, rows)
