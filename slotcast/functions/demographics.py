"""Map patient demographics to categorical model features. Raw strings are matched exactly."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DECLINED = "Patient Declined"

# Mappings from source values to model categories.
LANGUAGES = {"English": "ENGLISH"}
RACE_CODES = {
    "1002-5": "American Indian or Alaska Native",
    "2028-9": "Asian",
    "2054-5": "Black or African American",
    "2076-8": "Native Hawaiian or Other Pacific Islander",
    "2106-3": "White",
}
ETHNICITIES = {
    "Not Hispanic or Latino": "Non-Hispanic or Latin American",
    DECLINED: DECLINED,
}
MARITAL_STATUSES = {
    "DIVORCED": "Single",
    "SEPARATED": "Single",
    "SINGLE": "Single",
    "WIDOWED": "Single",
    "MARRIED": "PARTNER",
    "PARTNER": "PARTNER",
}

# Input columns required by ``patient_codes``.
DEMOGRAPHIC_COLUMNS = (
    "sex",
    "language",
    "cdcracecode",
    "race",
    "ethnicity",
    "maritalstatus",
    "smsoptindate",
    "zip",
)


def recode(column: str, mapping: Mapping[str, str], default: Column | str) -> Column:
    """Map column values to categories, using ``default`` for unmapped values and nulls."""
    value = F.col(column)
    first, *rest = (
        (value == source_value, category) for source_value, category in mapping.items()
    )
    case_expr = F.when(*first)
    for condition, category in rest:
        case_expr = case_expr.when(condition, category)
    return case_expr.otherwise(default)


def patient_codes(unknown_ethnicity: str | None = None) -> dict[str, Column]:
    """Return the categorical patient features, keyed by column name.

    The stored models group null ethnicity with ``Hispanic or Latin American``.
    Set ``unknown_ethnicity`` to assign it a separate category.
    """
    race_declined = F.isnull("cdcracecode") & (F.col("race") == DECLINED)
    fallback_race = F.when(race_declined, DECLINED).otherwise("Other")
    ethnicity = recode("ethnicity", ETHNICITIES, "Hispanic or Latin American")
    if unknown_ethnicity is not None:
        ethnicity = F.when(F.isnull("ethnicity"), unknown_ethnicity).otherwise(
            ethnicity
        )
    return {
        "sex": F.col("sex"),
        "language": recode("language", LANGUAGES, "Other"),
        "race": recode("cdcracecode", RACE_CODES, fallback_race),
        "ethnicity": ethnicity,
        "maritalstatus": recode("maritalstatus", MARITAL_STATUSES, "OTHER"),
        "smsoptin": F.when(F.isnotnull("smsoptindate"), "Y").otherwise("N"),
        "patient_zip": F.col("zip"),
    }
