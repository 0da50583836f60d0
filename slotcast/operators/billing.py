"""Office-visit codes on claims. Billing lines repeat, so they are reduced before joining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import lookup_join

# Prefix and level suffix of an office-visit code's upper-cased description.
VISIT_CODE_PREFIX = "OFFICE/OUT"
_LEVEL_SUFFIX = r"LEVEL ([1-5])\z"


def filter_visit_codes(codes: DataFrame, prefix: str = VISIT_CODE_PREFIX) -> DataFrame:
    """Filter billing codes to office visits."""
    return codes.filter(F.upper("procedurecodedescription").startswith(prefix))


def visit_level() -> Column:
    """Extract the visit level (1-5) from the end of a code's description; null if absent."""
    digit = F.regexp_extract(F.upper("procedurecodedescription"), _LEVEL_SUFFIX, 1)
    return digit.try_cast("int")


def get_claim_codes(billing_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per claim and billed code found in ``codes``, with the code's columns."""
    pairs = (
        billing_lines.filter(F.isnotnull("claimid"))
        .select("claimid", "procedurecode")
        .distinct()
    )
    # Spark pushes a broadcast semi-join below the shuffle, but does not do so for an inner join.
    matched = lookup_join(
        pairs, codes, ["procedurecode"], "left_semi", spread_by="claimid"
    )
    enriched = lookup_join(
        matched, codes, ["procedurecode"], "inner", spread_by="claimid"
    )
    return enriched.select("claimid", *codes.columns)


def aggregate_claim_lines(billing_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Count ``billing_lines`` per claim and set ``has_code`` if any line matches ``codes``."""
    claim_lines = billing_lines.filter(F.isnotnull("claimid"))
    code_lookup = codes.select("procedurecode", F.lit(True).alias("listed"))
    return (
        lookup_join(claim_lines, code_lookup, ["procedurecode"], spread_by="claimid")
        .groupBy("claimid")
        .agg(
            F.count("*").alias("billing_lines"),
            (F.count("listed") > 0).alias("has_code"),
        )
    )
