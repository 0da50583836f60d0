"""Helpers for building small test tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slotcast.definitions import build_sql_definition
from slotcast.sources.schemas import SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if name != "working_slot"]


def create_arrow_table(table_name, records):
    """Build an Arrow table with the named table's schema. Missing fields become null."""
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def create_dataframe(spark, table_name, records):
    return spark.createDataFrame(
        create_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def append_parquet_file(data_dir, table_name, records):
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, records), table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, tables):
    """Write every input table and return the directory path. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def collect_records(df):
    return df.toArrow().to_pylist()


def values(df, column):
    """Collect a column or expression into a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def query_duckdb(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            single_file = Path(data_dir) / f"{table_name}.parquet"
            parquet_path = (
                single_file
                if single_file.is_file()
                else Path(data_dir) / table_name / "*.parquet"
            )
            connection.read_parquet(str(parquet_path)).create_view(table_name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_sql_definition(data_dir, job_name):
    """Run a job's SQL definition in DuckDB and return the rows."""
    return query_duckdb(data_dir, build_sql_definition(job_name))


def assert_same_records(actual, expected, tolerance=1e-9):
    """Assert that two results are equal as multisets of rows, with the same column order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[col], expected_row[col], tolerance)
            for col in actual_row
        ), (actual_row, expected_row)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def running_ahead(request, fixture, run):
    """Submit ``run(job)`` for each selected test that uses the fixture; yield futures keyed by job.

    Query planning dominates runtime on small tables, so running jobs concurrently is much faster.
    """
    tests = [test for test in request.session.items if fixture in test.fixturenames]
    job_names = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    try:
        yield {job_name: pool.submit(run, job_name) for job_name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(record):
    non_float_keys = [
        repr(value) for value in record.values() if not isinstance(value, float)
    ]
    return non_float_keys, [
        value for value in record.values() if isinstance(value, float)
    ]
