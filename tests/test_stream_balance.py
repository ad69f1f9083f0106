"""Tests that streaming jobs avoid task skew when one user produces a third of the records."""

import json
import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path
from statistics import median

from tests.tables import FileTopicProducer

RECORDS = 150_000

# Event logging is configured per Spark application, so the streams run in a separate application.
_PROGRAM = """
import sys
from footfall.cli import main
for job in (["session_count_stream", "--no-echo"], ["stream_deduplicated_sessions"]):
    main([*job, sys.argv[1], "--batch-limit", "1"])
"""
_ALERTS_PROGRAM = """
import sys
from footfall.cli import main
main(["stream_long_session_alerts", sys.argv[1]])
"""


def measure_large_shuffles(tmp_path: Path, program: str) -> list[list[int]]:
    """Return per-task shuffle read counts for each stage that reads more than 10% of RECORDS."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": tmp_path.as_uri(),
    }
    conf_args = " ".join(f"--conf {name}={value}" for name, value in spark_conf.items())
    subprocess.run(
        [sys.executable, "-c", program, str(tmp_path)],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell"},
        capture_output=True,
        timeout=600,
        check=True,
    )

    reads_by_stage = defaultdict(list)
    for event in map(
        json.loads, next(tmp_path.glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerTaskEnd":
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            reads_by_stage[event["Stage ID"]].append(records_read)
    return [
        task_reads
        for task_reads in reads_by_stage.values()
        if sum(task_reads) > RECORDS / 10
    ]


def test_no_task_reads_more_than_twice_the_median(tmp_path):
    users = ("bot" if n % 3 == 0 else f"user {n % 5_000}" for n in range(RECORDS))
    FileTopicProducer(tmp_path).send(
        *(f"{user},{1 + 4 * n},/" for n, user in enumerate(users))
    )
    shuffles = measure_large_shuffles(tmp_path, _PROGRAM)
    assert len(shuffles) >= 4 and all(len(task_reads) == 16 for task_reads in shuffles)
    assert max(max(task_reads) / median(task_reads) for task_reads in shuffles) < 2


def test_alerts_shuffle_short_sessions_once_and_avoid_hot_key_skew(tmp_path):
    users = ("bot" if n % 3 == 0 else f"user {n // 6}" for n in range(RECORDS))
    FileTopicProducer(tmp_path).send(
        *(f"{user},{1 + 4 * n},/" for n, user in enumerate(users))
    )
    FileTopicProducer(tmp_path).send(*["bot,1,/"] * (RECORDS // 2), partition=1)
    shuffles = measure_large_shuffles(tmp_path, _ALERTS_PROGRAM)
    assert sum(map(sum, shuffles)) < 1.1 * RECORDS
    assert max(map(max, shuffles)) < RECORDS / 15
