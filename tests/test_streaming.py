"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slotcast.catalog import jobs
from slotcast.sources.folders import StoragePath
from slotcast.sources.tables import StoredTable
from slotcast.streaming.runner import Pace
from tests.messy import generate_messy_warehouse
from tests.support import (
    append_parquet_file,
    assert_same_records,
    run_sql_definition,
    create_dataframe,
    collect_records,
    running_ahead,
)

STREAMED_TABLES = {
    "stream_daily_outcome_counts": ["appointment_feed"],
    "stream_feed_upsert": ["appointment_feed"],
    "stream_patient_noshow_counts": ["appointment"],
    "stream_provider_day_fill": ["appointment"],
    "stream_resolved_slots": ["appointment"],
    "stream_score_bookings": ["appointment_feed"],
    "stream_score_monitor": ["risk_score"],
    "stream_visit_code_match": ["appointment", "claim_transaction"],
}
BATCH_COUNT = 3


class IncrementalFileSource:
    """A file source whose streamed tables start empty and receive shuffled rows in batches."""

    def __init__(self, folder, streamed_tables):
        self.folder = folder
        self._pending = {}
        for name, rows in generate_messy_warehouse().items():
            if name in streamed_tables:
                (folder / name).mkdir()
                random.Random(0).shuffle(rows)
                self._pending[name] = [
                    rows[start::BATCH_COUNT] for start in range(BATCH_COUNT)
                ]
            else:
                append_parquet_file(folder, name, rows)

    def deliver(self):
        for name, batches in self._pending.items():
            append_parquet_file(self.folder, name, batches.pop())


@pytest.fixture(scope="module")
def unlucky_folders():
    """Inject a failure after every table commit under the output folders in the yielded set."""
    failing_dirs = set()
    original_publish = StoragePath.publish_text

    def publish_then_fail(location, text):
        original_publish(location, text)
        if Path(location.path).parents[2] in failing_dirs:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "publish_text", publish_then_fail)
        yield failing_dirs


@pytest.fixture(scope="module")
def interrupted(request, at_scale, tmp_path_factory, unlucky_folders):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(job):
        source_dir = root / job / "source"
        output_dir = root / job / "output"
        source_dir.mkdir(parents=True)
        file_source = IncrementalFileSource(source_dir, STREAMED_TABLES[job])

        def process_available():
            return collect_records(
                jobs()[job](
                    at_scale, source_dir, output=output_dir, pace=Pace(max_files=1)
                )
            )

        empty_source_rows = process_available()
        file_source.deliver()
        process_available()
        for _ in range(BATCH_COUNT - 1):
            file_source.deliver()
        unlucky_folders.add(output_dir)
        for restart_count in range(10):
            try:
                return empty_source_rows, restart_count, process_available()
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
        raise AssertionError("the stream makes no progress")

    with running_ahead(request, "interrupted", run_with_restarts) as futures:
        yield futures


def test_every_stream_is_covered():
    assert set(STREAMED_TABLES) == {
        name for name in jobs() if name.startswith("stream_")
    }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_with_late_data_and_failure_after_each_commit(
    job, interrupted, messy
):
    empty_source_rows, restart_count, final_rows = interrupted[job].result()
    assert bool(empty_source_rows) == (job == "stream_daily_outcome_counts")
    assert restart_count >= BATCH_COUNT - 1
    assert_same_records(final_rows, run_sql_definition(messy, job))


def test_stream_reads_committed_appends_and_fails_on_overwrite(spark, messy, tmp_path):
    job = "stream_resolved_slots"
    rows = generate_messy_warehouse()["appointment"]
    source_dir = tmp_path / "in"

    def process_available():
        return collect_records(jobs()[job](spark, source_dir, output=tmp_path / "out"))

    empty_source = {"appointment": create_dataframe(spark, "appointment", [])}
    jobs()["load_warehouse_tables"](spark, [empty_source, messy], output=source_dir)
    assert process_available() == []

    table = StoredTable(spark, source_dir / "appointment")
    create_dataframe(spark, "appointment", rows).write.parquet(
        f"{table.path}/rows-of-an-unfinished-write"
    )
    for batch in (rows[::2], rows[1::2]):
        table.append(create_dataframe(spark, "appointment", batch))
        actual = process_available()
    assert_same_records(actual, run_sql_definition(messy, job))

    table.replace(create_dataframe(spark, "appointment", rows))
    with pytest.raises(ValueError, match="were replaced"):
        process_available()


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, messy, tmp_path):
    job = "stream_patient_noshow_counts"
    session = spark.newSession()
    file_source = IncrementalFileSource(tmp_path, STREAMED_TABLES[job])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs()[job], session, tmp_path, pace=Pace(every="100 milliseconds")
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            for _ in range(BATCH_COUNT):
                file_source.deliver()
                # The first call may return based on a file listing started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        assert_same_records(
            collect_records(future.result()), run_sql_definition(messy, job)
        )
