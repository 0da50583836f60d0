"""First stage of every report: filter to clinic sites, real providers and valid patients."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.names import physician_name, site_name
from slotcast.functions.predicates import (
    is_clinic_site,
    is_real_provider,
    is_valid_patient,
)
from slotcast.operators.joins import fits_broadcast, lookup_join
from slotcast.settings import ClinicRules
from slotcast.sources.folders import materialize
from slotcast.sources.schemas import SCHEDULING_TABLES
from slotcast.sources.warehouse import Warehouse


def get_clinic_departments(departments: DataFrame, clinic: ClinicRules) -> DataFrame:
    """Return the clinic's departments with their cleaned names, raw names and coordinates."""
    raw_name = F.col("departmentname")
    return departments.filter(is_clinic_site(raw_name, clinic)).select(
        "departmentid",
        site_name(raw_name, clinic).alias("departmentname"),
        raw_name.alias("raw_departmentname"),
        F.col("longitude").alias("department_longitude"),
        F.col("latitude").alias("department_latitude"),
    )


def get_provider_calendars(providers: DataFrame) -> DataFrame:
    """Return providers with ``providerid`` renamed to match the appointment join key."""
    return providers.withColumnRenamed("providerid", "schedulingproviderid")


def get_valid_provider_calendars(providers: DataFrame) -> DataFrame:
    """Return the calendars that belong to real providers, with ``physician_name`` added."""
    real_providers = get_provider_calendars(providers).filter(is_real_provider())
    return real_providers.withColumn("physician_name", physician_name())


def with_provider(
    df: DataFrame, providers: DataFrame, *columns: str, spread_by: str = "appointmentid"
) -> DataFrame:
    """Left join the given provider columns; they are null for unmatched rows."""
    provider_lookup = get_provider_calendars(providers).select(
        "schedulingproviderid", *columns
    )
    return lookup_join(
        df, provider_lookup, ["schedulingproviderid"], spread_by=spread_by
    )


def with_patient(
    df: DataFrame,
    patients: DataFrame,
    like: DataFrame | None = None,
    spread_by: str = "appointmentid",
) -> DataFrame:
    """Left join the patient columns. Unmatched rows get nulls, including for ``patientid``."""
    patient_lookup = patients.withColumn("_charted", F.lit(True))
    joined_df = lookup_join(
        df, patient_lookup, ["patientid"], like=like, spread_by=spread_by
    )
    matched_patient_id = F.when(F.col("_charted"), F.col("patientid"))
    return joined_df.withColumn("patientid", matched_patient_id).drop("_charted")


def get_eligible_appointments(
    warehouse: Warehouse,
    clinic: ClinicRules,
    condition: Column,
    patient_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return eligible appointments with site, provider, type (if known) and patient columns."""
    warehouse.check(*SCHEDULING_TABLES)
    appointments = warehouse["appointment"].filter(condition)
    patients = warehouse["patient"].select(
        "patientid", *patient_columns, (~is_valid_patient()).alias("_closed")
    )
    valid_df = with_patient(appointments, patients).filter(
        ~F.col("_closed").eqNullSafe(True)
    )
    return _with_dimensions(
        valid_df.drop("_closed"), warehouse, clinic, "left", like=appointments
    )


def get_bookable_appointments(
    warehouse: Warehouse,
    clinic: ClinicRules,
    condition: Column,
    **derived_columns: Column
) -> DataFrame:
    """Return eligible appointments of a known type, with no patient columns except the raw ID.

    The anti join uses only the few invalid patients, which keeps it small and the rows narrow.
    ``derived_columns`` are added before any join, so that their inputs are not shuffled.
    """
    warehouse.check(*SCHEDULING_TABLES)
    appointments = (
        warehouse["appointment"].filter(condition).withColumns(derived_columns)
    )
    invalid_patients = (
        warehouse["patient"].filter(~is_valid_patient()).select("patientid")
    )
    if not fits_broadcast(invalid_patients):
        # Spark estimates this subset at the full table's size and would shuffle every appointment.
        invalid_patients = materialize(invalid_patients)
    valid_df = lookup_join(appointments, invalid_patients, ["patientid"], "left_anti")
    return _with_dimensions(valid_df, warehouse, clinic, "inner", like=appointments)


def apply_on_narrow_rows(
    df: DataFrame,
    warehouse: Warehouse,
    clinic: ClinicRules,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform eligible rows without shuffling their provider, site and type attributes.

    ``transform`` still receives the dimension keys and ``schedulingname``, and must preserve its
    input columns. Only attributes that a broadcast join can restore are dropped. Each row carries
    a hash of them, so it regains its original values even if a dimension has duplicate keys.
    """
    dims = {
        key: dim.distinct() for key, dim in _load_dimensions(warehouse, clinic).items()
    }
    small_dims = {key: dim for key, dim in dims.items() if fits_broadcast(dim)}
    dim_columns = [
        name for key, dim in small_dims.items() for name in dim.columns if name != key
    ]
    if not dim_columns:
        return transform(df)
    dim_hash = F.hash(*dim_columns, *map(F.isnull, dim_columns))
    drop_columns = [name for name in dim_columns if name != "schedulingname"]
    result = transform(df.withColumn("_details", dim_hash).drop(*drop_columns)).drop(
        *dim_columns
    )
    for key, dim in small_dims.items():
        result = lookup_join(result, dim, [key])
    return result.filter(F.col("_details") == dim_hash).drop("_details")


def _load_dimensions(warehouse: Warehouse, clinic: ClinicRules) -> dict[str, DataFrame]:
    """Map each appointment join key to its provider, site or type dimension."""
    return {
        "schedulingproviderid": get_valid_provider_calendars(warehouse["provider"]),
        "departmentid": get_clinic_departments(warehouse["department"], clinic),
        "appointmenttypeid": warehouse["appointmenttype"].withColumn(
            "type_known", F.lit(1)
        ),
    }


def _with_dimensions(
    df: DataFrame,
    warehouse: Warehouse,
    clinic: ClinicRules,
    type_join: str,
    like: DataFrame,
) -> DataFrame:
    """Join providers first, as they may need a shuffle, before sites and types widen the rows."""
    providers, sites, appointment_types = _load_dimensions(warehouse, clinic).values()
    df = lookup_join(df, providers, ["schedulingproviderid"], "inner", like=like)
    df = lookup_join(df, sites, ["departmentid"], "inner", like=like)
    return lookup_join(
        df, appointment_types, ["appointmenttypeid"], type_join, like=like
    )
