"""Join visits to their billing lines, where either side may arrive long before the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.outcomes import is_completed
from slotcast.operators.billing import filter_visit_codes
from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.tables import KeyedTable, StoredTable
from slotcast.sources.warehouse import Source, Warehouse
from slotcast.streaming.runner import CATCH_UP, Pace

_VISIT_COLUMNS = ("claimid", "appointmentid", "appointmentdate")
_LINE_KEY = ("claimid", "procedurecode")
_CODE_COLUMNS = (*_LINE_KEY, "procedurecodedescription")
_MATCH_COLUMNS = (
    "appointmentid",
    "procedurecode",
    "claimid",
    "appointmentdate",
    "procedurecodedescription",
)


def stream_visit_code_match(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``matches``: one row per completed visit and distinct visit code on its claim.

    A match can arrive arbitrarily late, so both sides are buffered in the ``visits`` and
    ``claim_codes`` tables. A stream-stream join would keep them all in the state store and send all
    visits that share a claim to a single task.
    """
    warehouse = Warehouse(spark, source)
    has_claim = F.isnotnull("claimid")
    visits = (
        pace.read(warehouse, "appointment")
        .filter(is_completed() & has_claim)
        .select(*_VISIT_COLUMNS)
    )
    billing_lines = pace.read(warehouse, "claim_transaction").filter(has_claim)
    events = visits.unionByName(billing_lines, allowMissingColumns=True)
    visit_codes = filter_visit_codes(warehouse["procedurecode"])
    enriched = events.join(visit_codes, "procedurecode")

    folder = resolve_output_folder(spark, output, "stream_visit_code_match")
    stored_visits = KeyedTable(spark, f"{folder}/visits", ["claimid"], visits.schema)
    stored_codes = KeyedTable(
        spark,
        f"{folder}/claim_codes",
        _LINE_KEY,
        enriched.select(*_CODE_COLUMNS).schema,
    )
    matches = StoredTable(
        spark, f"{folder}/matches", enriched.select(*_MATCH_COLUMNS).schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_visits = batch_df.filter(F.isnotnull("appointmentid")).select(
            *_VISIT_COLUMNS
        )
        billed_codes = (
            batch_df.filter(F.isnotnull("procedurecode")).select(*_LINE_KEY).distinct()
        )
        billed_visit_codes = lookup_join(
            billed_codes, visit_codes, ["procedurecode"], "inner", spread_by="claimid"
        )
        # Order matters: each write must see the same state of the other tables on a batch retry.
        new_codes = stored_codes.append_new(
            billed_visit_codes.select(*_CODE_COLUMNS), label
        )
        new_visit_matches = _join_visit_codes(new_visits, stored_codes.near(new_visits))
        stored_visit_matches = _join_visit_codes(
            stored_visits.near(new_codes), new_codes
        )
        matches.append(new_visit_matches.unionByName(stored_visit_matches), label)
        stored_visits.append(new_visits, label)

    pace.run(events, folder, write_batch)
    return matches.read()


def _join_visit_codes(visits: DataFrame, codes: DataFrame) -> DataFrame:
    return lookup_join(visits, codes, ["claimid"], "inner").select(*_MATCH_COLUMNS)
