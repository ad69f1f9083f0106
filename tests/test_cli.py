"""Test the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from footfall.cli import get_job_options, build_parser
from footfall.sources.topic import FileTopic
from tests.tables import FileTopicProducer, collect_sorted


def options(command_line: str) -> dict:
    return get_job_options(build_parser().parse_args(command_line.split()))


def test_passes_only_explicit_options_to_job():
    assert options("session_replay data") == {}
    assert options("sample_user_sessions --share 0.5 --gap-ms 7") == {
        "share": 0.5,
        "gap_ms": 7,
    }
    assert options("stream_live_sessions data --batch-limit 2 --quarantine") == {
        "topic": FileTopic("data/user_activity.parquet", 2),
        "quarantine": True,
    }


def test_rejects_option_unsupported_by_job():
    with pytest.raises(SystemExit):
        options("weekly_retention data --gap-ms 7")


def test_session_stream_prints_and_saves_same_results(spark, tmp_path):
    FileTopicProducer(tmp_path).send("a,1000,/", "a,2500,/", "not a view", "b,30000,/")
    arguments = [
        str(tmp_path),
        "--output-dir",
        f"{tmp_path}/out",
        "--save-to",
        f"{tmp_path}/saved",
    ]
    process = subprocess.run(
        [sys.executable, "-m", "footfall", "session_count_stream", *arguments],
        cwd=Path(__file__).parents[1],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    output = process.stdout + process.stderr
    expected_line = "SessionResult{userId='a', totalClicks=2, sessionStartTime=1970-01-01 00:00:01.0}"
    assert expected_line in output and output.count("SessionResult") == 1
    assert "1 malformed" in output
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/saved")) == [("a", 2, 1_000)]
