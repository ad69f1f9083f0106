"""Tests for skew-handling operators and physical query plans."""

from itertools import accumulate
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from footfall.jobs import navigation
from footfall.operators import clicks, skew
from footfall.operators.ranking import lower_median
from footfall.operators.running import with_running_totals
from footfall.operators.sessions import sessionize
from footfall.plans.session_tables import replay_sessions
from footfall.runtime import shared
from footfall.sources.tables import read_topic_records
from tests.tables import make_df, sort_rows, collect_sorted

ROWS_PER_KEY = {"small": 2, "medium": 6, "large": 20, "huge": 40}


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def collect_hot_keys(spark) -> list[str]:
    keys = [(key,) for key, count in ROWS_PER_KEY.items() for _ in range(count)]
    routed_rows = skew.transform_by_skew(
        make_df(spark, keys, key="string"),
        ["key"],
        ordinary=lambda df: df.withColumn("is_busy", F.lit(False)),
        busy=lambda df: df.withColumn("is_busy", F.lit(True)),
    ).collect()
    assert len(routed_rows) == len(keys)
    return sorted({key for key, is_hot in routed_rows if is_hot})


def test_keys_are_routed_by_row_count(spark, busy_from):
    assert collect_hot_keys(spark) == []
    busy_from(6)
    assert collect_hot_keys(spark) == ["huge", "large", "medium"]


def test_hot_key_limit_only_excludes_keys_that_fit_in_one_task(
    spark, busy_from, monkeypatch
):
    busy_from(6)
    monkeypatch.setattr(skew, "LISTED_KEYS", 2)
    assert collect_hot_keys(spark) == ["huge", "large"]
    monkeypatch.setattr(skew, "HEADROOM", 3)
    assert collect_hot_keys(spark) == sorted(ROWS_PER_KEY)


@pytest.mark.parametrize("span_ms", [0, 1_000, 400_000_000])
def test_hot_key_is_spread_across_partitions(spark, span_ms):
    columns = ["'bot' AS user_id", f"id * {span_ms} DIV 399999 AS ts_ms", "'/' AS url"]
    events_df = spark.range(400_000).selectExpr(*columns)
    numbered_df = clicks.number_clicks(events_df)
    stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("click_number")
    )
    _, counts, sums = zip(*stats_df.collect(), strict=True)
    assert max(counts) < 400_000 / 3
    assert sum(sums) == 400_000 * 400_001 // 2
    assert collect_sorted(sessionize(events_df)) == [("bot", 0, span_ms, 400_000)]


def test_replay_reads_one_column_decodes_once_and_shuffles_once(
    spark, shop_dir, capsys
):
    plan = get_query_plan(replay_sessions(read_topic_records(spark, shop_dir)), capsys)
    assert "ReadSchema: struct<record_value:binary>" in plan
    assert plan.count("RLIKE") == 1
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_hot_and_normal_keys_share_single_input_scan(spark, busy_from):
    busy_from(50)
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(value):
        udf_calls.add(1)
        return value

    keys_df = spark.range(90).selectExpr(
        "if(id < 60, 'bot', 'person') AS user_id", "id"
    )
    events_df = keys_df.select(
        "user_id", count_calls.asNondeterministic()("id").alias("ts_ms")
    )
    sessions = collect_sorted(sessionize(events_df, 2, sampled_from=keys_df))
    assert sessions == [("bot", 0, 59, 60), ("person", 60, 89, 30)]
    assert udf_calls.value == 90


def test_session_aggregation_reuses_user_partitioning(spark, shop_dir, capsys):
    plan = get_query_plan(navigation.session_page_summary(spark, shop_dir), capsys)
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull" in plan


def test_running_totals(spark, either_plan):
    rng, rows, expected = Random(8), [], []
    for key, count in {"a": 1, "b": 700}.items():
        values = [rng.randrange(-50, i + 1) for i in range(count)]
        sums, maxima = accumulate(values, initial=0), [None, *accumulate(values, max)]
        key_rows = [(key, i // 300, i % 300, value) for i, value in enumerate(values)]
        rows += key_rows
        expected += [
            (*row, *totals)
            for row, *totals in zip(key_rows, sums, maxima, strict=False)
        ]

    totals_df = with_running_totals(
        make_df(
            spark,
            rng.sample(rows, len(rows)),
            key="string",
            x="int",
            y="int",
            value="int",
        ),
        keys=["key"],
        order=[F.col("x"), F.col("y")],
        sums={"sum": F.col("value")},
        maxima={"max": F.col("value")},
    )
    assert collect_sorted(totals_df) == sort_rows(expected)


def test_lower_median(spark):
    rng = Random(9)
    groups = {
        size: [rng.choice([0, rng.randrange(-(10**6), 10**6)]) for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    medians = lower_median(
        make_df(spark, rows, size="int", value="bigint"), ["size"], "value", "m"
    )
    assert collect_sorted(medians) == [
        (n, sorted(values)[(n - 1) // 2]) for n, values in groups.items()
    ]


def test_intermediate_results_persist_in_shared_folder_until_deleted(spark):
    output_file = Path(
        urlparse(shared.materialize(spark.range(3)).inputFiles()[0]).path
    )
    shared_dir = Path(urlparse(shared.get_shared_folder(spark)).path)
    assert output_file.exists() and output_file.is_relative_to(shared_dir)
    shared.delete_intermediates()
    assert shared_dir.exists() and not output_file.parent.exists()


def test_cluster_requires_shared_folder_config():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=shared.SHARED_FOLDER_SETTING):
        shared.get_shared_folder(mock_spark)
