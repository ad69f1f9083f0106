"""Tests for keyed table sinks: idempotent writes, time travel, history retention and compaction."""

from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from footfall.functions.clock import WEEK_MS
from footfall.jobs.sessions import session_replay
from footfall.layouts import AGGREGATED_COUNTS, SESSION_DELIVERIES, SESSION_RESULTS
from footfall.sinks.output import OutputFolder
from footfall.sinks.parquet_table import DELETED
from tests.tables import make_df, collect_sorted, write_table


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, **SESSION_RESULTS.columns)


def test_writes_with_batch_id_are_idempotent_and_support_time_travel(output, rows):
    output.table(SESSION_RESULTS).upsert(rows(("a", 1, 0), ("b", 1, 0)), "first")
    table = output.table(SESSION_RESULTS)
    changes_df = rows(("a", 2, 0), ("b", 2, 0)).withColumn(
        DELETED, F.col("user_id") == "b"
    )
    table.upsert(changes_df, "next")
    table.upsert(rows(("a", 1, 0), ("b", 1, 0)), "first")
    assert collect_sorted(table.read(before="next")) == [("a", 1, 0), ("b", 1, 0)]
    assert collect_sorted(table.read()) == [("a", 2, 0)]
    table.compact()
    assert collect_sorted(output.table(SESSION_RESULTS).read()) == [("a", 2, 0)]


def test_discard_history_preserves_batches_from_other_writers(output, rows, tmp_path):
    output.table(SESSION_RESULTS).replace(rows(("a", 1, 0)), "foreign")
    table = output.table(SESSION_RESULTS)
    for batch_id in ("old", "previous", "current"):
        table.replace(rows((batch_id, 1, 0)), batch_id)
    table.discard_history(before="current")
    assert output.table(SESSION_RESULTS).batches() == ["foreign", "previous", "current"]


def test_compaction_bounds_directory_count_and_skips_unchanged_partitions(
    output, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.sinks.parquet_table.WRITES_BETWEEN_COMPACTIONS", 3)
    table = output.table(SESSION_RESULTS)
    history = [("old", 1, n * WEEK_MS) for n in range(3)]
    table.load(rows(*history))
    old_files = set(table.read().inputFiles())
    for batch_id in range(24):
        table.upsert(rows(("a", batch_id, 9 * WEEK_MS)), str(batch_id))
        assert len(list(tmp_path.glob("output/session_results/*"))) <= 1 + 2 * (3 + 1)

    reopened_table = output.table(SESSION_RESULTS)
    assert collect_sorted(reopened_table.read()) == [("a", 23, 9 * WEEK_MS), *history]
    assert old_files < set(reopened_table.read().inputFiles())
    assert not old_files & set(reopened_table.read(parts=[9]).inputFiles())


@pytest.mark.parametrize("job", [session_replay])
def test_job_is_idempotent(spark, awkward_dir, output, job):
    first_result = collect_sorted(job(spark, awkward_dir, output_dir=output.path))
    assert (
        collect_sorted(job(spark, awkward_dir, output_dir=output.path)) == first_result
    )
