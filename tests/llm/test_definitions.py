"""Test that corpus jobs with a SQL definition return the same rows as that SQL on the sample corpus."""

import duckdb
import pytest

from slotcast.definitions import build_sql_definition
from slotcast.llm.jobs import archived_pages, near_duplicate_groups
from tests.support import assert_same_records, collect_records


@pytest.mark.parametrize("job", [archived_pages, near_duplicate_groups])
def test_job_matches_sql_definition_on_sample_corpus(spark, sample, job):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        result = connection.sql(build_sql_definition(job.__name__))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert expected
    assert_same_records(collect_records(job(spark, sample)), expected)
