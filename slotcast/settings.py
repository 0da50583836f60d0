"""Per-clinic and per-run configuration. Jobs never read the system clock."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

# Extraction date of the sample clinic's tables (a morning snapshot).
RUN_DATE = date(2022, 7, 1)
# The day after the last change in the sample clinic's feed.
FEED_RUN_DATE = date(2022, 8, 16)

# Days that staff have after a visit to enter its charges or record a no-show.
CHARGE_ENTRY_DAYS = 14

# Lookback window for reports and models, in calendar years before the current one.
LOOKBACK_YEARS = 3

MODEL_SPECIALTY = "Internal Medicine"

# The no-show model's features, in encoding order.
MODEL_FEATURES = (
    "month",
    "specialty",
    "sex",
    "dayofweek",
    "date_diff_category",
    "age_category",
    "language",
    "ethnicity",
    "race",
    "maritalstatus",
    "smsoptin",
    "previous_noshow",
    "time_category",
)

SEED = 42


@dataclass(frozen=True)
class ClinicRules:
    """Site naming rules for a clinic group. The defaults describe the sample clinic.

    Attributes:
        organisation: Sites named ``<organisation> - <town>`` are reported as the town.
        site_prefixes: Case-insensitive name prefixes that identify the clinic's departments.
        site_aliases: ``(LIKE pattern, site name)`` pairs for other names; the first match wins.
        virtual_sites: Names of sites that are not physical locations.
    """

    organisation: str = "Acme Care"
    site_prefixes: tuple[str, ...] = ("ACME CARE", "ACX")
    site_aliases: tuple[tuple[str, str], ...] = (
        ("%COVID%", "COVID Clinic"),
        ("Acme Care-Hilltown", "Hilltown"),
        ("%SATELLITE%", "Satellite"),
    )
    virtual_sites: tuple[str, ...] = ("Remote", "Shared")


@dataclass(frozen=True)
class FeatureRules:
    """Feature engineering options. The defaults match those used to train the stored models.

    Attributes:
        history: ``all`` counts a patient's no-shows over the whole extract, including the current
            row, which causes label leakage. ``prior`` counts earlier dates only.
        reason_first: Classify a cancellation with a no-show reason as a no-show, regardless of
            when it was cancelled.
        ends_of_day: Distinguish start times before 10:00 or from 14:00 in ``time_category``.
        unknown_ethnicity: Separate feature level for patients with no recorded ethnicity.
    """

    history: Literal["all", "prior"] = "all"
    reason_first: bool = False
    ends_of_day: bool = False
    unknown_ethnicity: str | None = None

    def __post_init__(self) -> None:
        if self.history not in ("all", "prior"):
            raise ValueError(f"history must be 'all' or 'prior', not {self.history!r}")


CLINIC = ClinicRules()
STANDARD_FEATURES = FeatureRules()
