"""Cohort funnel: appointment counts after each filter applied to build the model input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.outcomes import noshow_label, classify_outcome
from slotcast.functions.predicates import (
    in_cohort,
    in_working_time,
    all_not_null,
    is_physical_site,
    is_unfrozen,
    is_valid_patient,
)
from slotcast.operators.eligibility import (
    get_clinic_departments,
    get_valid_provider_calendars,
)
from slotcast.operators.features import derive_features
from slotcast.operators.joins import lookup_join
from slotcast.operators.slots import HISTORY_COLUMNS, resolve_slots
from slotcast.periods import Period
from slotcast.settings import MODEL_FEATURES, ClinicRules
from slotcast.sources.warehouse import Warehouse


def build_cohort_funnel(
    warehouse: Warehouse, period: Period, clinic: ClinicRules
) -> DataFrame:
    """Return one row per stage, counting remaining rows, removed rows and remaining no-shows."""
    row_rules = {
        "all": F.lit(True),
        "department": F.isnotnull("raw_departmentname"),
        "provider": F.isnotnull("schedulingname"),
        "patient": is_valid_patient(),
        "type": F.col("type_known"),
        "unfrozen": is_unfrozen(),
        "calendar": in_working_time(period),
        "site": is_physical_site(F.col("departmentname"), clinic),
    }
    slot_rules = {
        "resolved": F.lit(True),
        "cohort": in_cohort(),
        "complete": all_not_null(MODEL_FEATURES),
    }
    df = _join_all_dimensions(warehouse, clinic).select(
        *HISTORY_COLUMNS,
        noshow_label(classify_outcome()).alias("slot_noshow"),
        _count_rules_passed(row_rules).alias("row_rules"),
        _count_rules_passed(slot_rules).alias("slot_rules"),
    )
    resolved_slots = resolve_slots(df.filter(F.col("row_rules") == len(row_rules)))
    stage_counts = _count_by_stage(df, "row_rules", 0).unionByName(
        _count_by_stage(resolved_slots, "slot_rules", len(row_rules))
    )

    def count_remaining(position: int, count_col: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("position") == position, F.col(count_col)))
        )

    def count_removed(position: int) -> Column:
        return count_remaining(max(position - 1, 1), "rows") - count_remaining(
            position, "rows"
        )

    stages = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(stage).alias("stage"),
            count_remaining(position, "rows").alias("rows_left"),
            count_removed(position).alias("rows_removed"),
            count_remaining(position, "noshows").alias("noshows_left"),
        )
        for position, stage in enumerate([*row_rules, *slot_rules], 1)
    )
    return stage_counts.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def _join_all_dimensions(warehouse: Warehouse, clinic: ClinicRules) -> DataFrame:
    """Left join all appointments to site, provider, type and patient, then derive features."""
    appointments = df = warehouse["appointment"]
    dimensions = {
        "departmentid": get_clinic_departments(warehouse["department"], clinic),
        "schedulingproviderid": get_valid_provider_calendars(warehouse["provider"]),
        "appointmenttypeid": warehouse["appointmenttype"].withColumn(
            "type_known", F.lit(True)
        ),
        "patientid": warehouse["patient"],
    }
    for key, dim in dimensions.items():
        df = lookup_join(df, dim, [key], like=appointments)
    # The history feature is never null, so a placeholder value does not affect the counts.
    return derive_features(df.withColumn("noshow_count", F.lit(0)))


def _count_rules_passed(rules: dict[str, Column]) -> Column:
    """Count the rules that a row passes before its first failure."""
    passed_count = F.lit(len(rules))
    for index, rule in reversed(list(enumerate(rules.values()))):
        passed_count = F.when(rule, passed_count).otherwise(index)
    return passed_count


def _count_by_stage(df: DataFrame, passed_col: str, stage_offset: int) -> DataFrame:
    """Count rows and no-shows by number of rules passed, exploded to one row per stage passed."""
    counts = df.groupBy(passed_col).agg(
        F.count("*").alias("rows"), F.sum("slot_noshow").alias("noshows")
    )
    positions = F.sequence(F.lit(stage_offset + 1), F.col(passed_col) + stage_offset)
    return counts.select(F.explode(positions).alias("position"), "rows", "noshows")
