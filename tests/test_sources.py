"""Tests for input table resolution, schema validation and safe writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import functions as F

from slotcast import KeyedTable, StoredTable, Warehouse
from slotcast.sources.folders import materialize, get_shared_folder
from slotcast.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from slotcast.sources.small import collect_bounded, create_small_dataframe
from slotcast.sources.tables import load, save
from tests.support import create_dataframe, values


@pytest.fixture
def lines(spark):
    return create_dataframe(
        spark, "claim_transaction", [{"claimid": 1, "procedurecode": "{A}"}]
    )


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key int, value string")


def test_conform_to_schema_ignores_column_case_and_widens_numeric_types(spark):
    df = create_small_dataframe(
        spark, [("A", 0, 1)], "ProcedureCode string, extra int, CLAIMID int"
    )
    conformed_df = conform_to_schema(df, "claim_transaction")
    assert conformed_df.schema == SCHEMAS["claim_transaction"]
    assert conformed_df.collect() == [(1, "A")]


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark):
    error_pattern = (
        "claim_transaction.*claimid is string, not bigint.*procedurecode is missing"
    )
    with pytest.raises(SchemaError, match=error_pattern):
        conform_to_schema(
            create_small_dataframe(spark, [], "claimid string"), "claim_transaction"
        )


def test_warehouse_resolves_tables_by_path_and_name(spark, lines, tmp_path):
    lines.write.parquet(f"{tmp_path}/plain/claim_transaction.parquet")
    save(lines, f"{tmp_path}/stored/claim_transaction")
    session = spark.newSession()
    session.sql("CREATE DATABASE billing")
    lines.write.saveAsTable("billing.claim_transaction")
    session.table("billing.claim_transaction").createTempView("claim_transaction")
    sources = [
        tmp_path / "plain",
        f"{tmp_path}/stored",
        "billing",
        "spark_catalog.billing",
        "",
        {"claim_transaction": "billing.claim_transaction"},
        {"claim_transaction": f"{tmp_path}/stored/claim_transaction"},
        {"claim_transaction": lines},
    ]
    for source in sources:
        assert Warehouse(session, source)["claim_transaction"].collect() == [(1, "{A}")]
    assert Warehouse(session, "billing").stream("claim_transaction").isStreaming


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table patient"):
        Warehouse(spark, tmp_path)["patient"]


def test_stream_with_missing_column_raises_schema_error(spark, lines, tmp_path):
    lines.drop("claimid").write.parquet(f"{tmp_path}/claim_transaction")
    with pytest.raises(SchemaError, match="claimid is missing"):
        Warehouse(spark, tmp_path).stream("claim_transaction")


def test_query_binds_parameters_and_leaves_no_temp_views(spark, lines):
    warehouse = Warehouse(spark, {"claim_transaction": lines})
    sql = """
        WITH coded AS (SELECT * FROM CLAIM_TRANSACTION WHERE procedurecode = '{A}')
        SELECT claimid, :note AS patient FROM coded; -- one row
    """
    assert warehouse.query(sql, {"note": "x' OR '1"}).collect() == [(1, "x' OR '1")]
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


def test_query_rejects_non_query_statements(spark, lines):
    with pytest.raises(ParseException):
        Warehouse(spark, {"claim_transaction": lines}).query(
            "DROP TABLE claim_transaction"
        )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    save(pairs(spark, (1, "old")), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        save(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()),
            tmp_path,
        )
    assert load(spark, tmp_path).collect() == [(1, "old")]
    assert save(pairs(spark, (2, "new")), tmp_path).collect() == [(2, "new")]


def test_save_preserves_unrelated_files_and_previous_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    save(pairs(spark, (1, "old")), tmp_path)
    save(pairs(spark, (1, "new")), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert StoredTable(spark, tmp_path).read(version=1).collect() == [(1, "old")]


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("first", "second", "second"):
        StoredTable(spark, tmp_path).append(pairs(spark, (1, label)), label)
    assert sorted(values(load(spark, tmp_path), "value")) == ["first", "second"]


def test_append_new_inserts_only_new_keys_and_returns_same_rows_on_retry(
    spark, tmp_path
):
    batches = [
        ("a", [1, 1]),
        ("b", [1, 2]),
        ("b", [1, 2]),
        ("c", [2]),
        ("d", [None, 1, None]),
    ]
    inserted_dfs = [
        KeyedTable(spark, tmp_path, ["key"]).append_new(
            pairs(spark, *zip(keys, "xxx")), label
        )
        for label, keys in batches
    ]
    assert [values(df, "key") for df in inserted_dfs] == [[1], [2], [2], [], [None]]
    assert values(load(spark, tmp_path).orderBy("key"), "key") == [None, 1, 2]


def test_stale_writer_fails_on_write_conflict(spark, tmp_path):
    stale_writer = StoredTable(spark, tmp_path)
    save(pairs(spark, (1, "faster")), tmp_path)
    with pytest.raises(FileExistsError):
        stale_writer.replace(pairs(spark, (1, "slower")))
    assert load(spark, tmp_path).collect() == [(1, "faster")]


@pytest.fixture
def narrow(spark):
    """Return a session configured for 100 IDs per table partition."""
    session = spark.newSession()
    session.conf.set("spark.slotcast.partitionIds", 100)
    return session


def test_upserts_apply_in_order_and_merge_can_empty_partition(narrow, tmp_path):
    table = KeyedTable(narrow, tmp_path, ["key"])
    table.upsert(pairs(narrow, (1, "a"), (200, "b"), (None, "c"), (-300, "d")))
    table.upsert(pairs(narrow, (None, "e"), (3, None)))
    table.merge(
        pairs(narrow, (1, "f"), (200, "g")), lambda df: df.filter("value = 'f'")
    )
    stored_df = load(narrow, tmp_path).orderBy("key")
    assert stored_df.collect() == [(None, "e"), (-300, "d"), (1, "f"), (3, None)]
    lookup_keys_df = pairs(narrow, (None, ""), (3, ""), (3, ""), (200, "")).select(
        "key"
    )
    assert table.matching(lookup_keys_df).orderBy("key").collect() == [
        (None, "e"),
        (3, None),
    ]


def test_upsert_with_late_arriving_row_reads_only_affected_partitions(narrow, tmp_path):
    table = KeyedTable(narrow, tmp_path, ["key"])
    table.upsert(pairs(narrow, *((key, "old") for key in range(1000))))
    # Corrupt the unaffected partitions so that any attempt to read them fails.
    unaffected_files = list(tmp_path.glob("*/part=[1-8]/*.parquet"))
    for file in unaffected_files:
        file.write_bytes(b"damaged")
    table.upsert(pairs(narrow, *((key, "new") for key in [3, *range(981, 1000)])))
    assert len(unaffected_files) == 8 and table.partitions_changed_since(1) == {
        "0",
        "9",
    }
    actual_values = values(table.read(partitions={"0", "9"}), "value")
    assert (actual_values.count("new"), actual_values.count("old")) == (20, 180)


def test_cleanup_removes_only_superseded_files_written_by_same_job(narrow, tmp_path):
    save(pairs(narrow, (1, "earlier job")), tmp_path)
    narrow.conf.set("spark.slotcast.removeSuperseded", "true")
    table = StoredTable(narrow, tmp_path)
    for value in "abcd":
        table.replace(pairs(narrow, (1, value)))
    remaining_df = narrow.read.parquet(*map(str, tmp_path.glob("rows-*")))
    assert sorted(values(remaining_df, "value")) == ["c", "d", "earlier job"]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
