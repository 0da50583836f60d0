"""Numeric binning, and the bin definitions used by the model and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Labelled, right-inclusive bins. The last label applies to values above the highest edge."""

    edges: tuple[float, ...]
    labels: tuple[str | None, ...]

    def __post_init__(self) -> None:
        if not self.edges or any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"bin edges must rise: {self.edges}")
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bins need one more label than edges")

    @classmethod
    def between(cls, breaks: Sequence[float]) -> Bins:
        """Create bins labelled ``(a,b]`` from the breaks. Out-of-range values get a null label."""
        labels = (f"({low},{high}]" for low, high in pairwise(breaks))
        return cls(tuple(breaks), (None, *labels, None))

    def label(self, value: Column) -> Column:
        """Return the value's bin label, or null if the value is null."""
        case_expr = F.when(value <= self.edges[0], self.labels[0])
        for edge, label in zip(self.edges[1:], self.labels[1:]):
            case_expr = case_expr.when(value <= edge, label)
        return case_expr.when(value > self.edges[-1], self.labels[-1])


# Model feature bins: lead time in days, age in years and no-show count.
LEAD_TIME = Bins((3, 130, 649), ("0-3", "4-130", "131-649", ">649"))
AGE = Bins(
    (26, 34, 39, 53, 64, 82),
    ("<=26", "27-34", "35-39", "40-53", "54-64", "65-82", ">82"),
)
NOSHOW_HISTORY = Bins((0, 1, 2), ("0", "1", "2", ">2"))

# Reporting bands: no-show count, age, miles from the clinic and days of notice.
NOSHOW_HISTORY_BANDS = Bins((0, 4, 10), ("None", "Some", "Alot", "Aton"))
AGE_BANDS = Bins.between(range(0, 110, 5))
DISTANCE_BANDS = Bins.between((0, 1, 5, 20, 50, 100))
NOTICE_BANDS = Bins((-1, 0, 1, 7, 30), ("after", "0", "1", "2-7", "8-30", ">30"))


def age_spline(age: Column, knot: int = 75) -> dict[str, Column]:
    """Return linear spline terms for age above and up to the knot. Null age maps to the knot."""
    return {
        f"age_after{knot}": F.greatest(age - knot, F.lit(0)),
        f"age_before{knot}": F.least(age, F.lit(knot)),
    }
