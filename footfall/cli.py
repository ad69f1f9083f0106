"""Command-line interface: ``python -m footfall JOB [DATA_DIR] [options]``.

A job's options are generated from its keyword parameters and listed by ``JOB --help``.
"""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Mapping, Sequence
from typing import Any, get_args, get_type_hints

from pyspark.sql import SparkSession

from footfall.jobs import Job, all_jobs
from footfall.layouts import USER_ACTIVITY
from footfall.runtime.shared import delete_intermediates
from footfall.sinks.database import Database
from footfall.sources.tables import table_path
from footfall.sources.topic import FileTopic, KafkaTopic

PASSWORD_ENV_VAR = "FOOTFALL_DATABASE_PASSWORD"

_HELP = {
    "output_dir": "folder for tables and checkpoints; give it again to resume",
    "results_dir": "read the results table from this output folder of another job",
    "group": "name of the saved progress; a new one starts at the earliest record",
    "gap_ms": "a longer pause ends a session",
    "delay_ms": "how far out of order events may arrive",
    "trigger_ms": "keep running, and look for new records at this interval",
    "quarantine": "also keep undecodable records in a table",
    "seed": "start from a copy of the data folder's table",
    "echo": "print each closed session",
    "overwrite": "upsert results instead of inserting them",
    "step_ms": "take a backlog in steps of this much broker time",
    "in_files": "keep the table as Parquet in the output folder instead of in a database",
}
_DATABASE_SETTINGS = {
    "batch_size": "rows in one JDBC batch",
    "chunk_rows": "rows that are committed, and retried, together",
    "retries": "further attempts for each chunk",
    "retry_pause_ms": "pause before the first retry; later ones are longer",
    "connections": "connections used at once",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then show the first rows of its result or save it as Parquet."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"footfall {args.job}").getOrCreate()
    try:
        result = args.function(spark, args.data_dir, **get_job_options(args))
        if args.save_to:
            result.write.parquet(args.save_to)
        else:
            result.show(truncate=60)
    finally:
        delete_intermediates()


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all session jobs."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Click-stream sessions on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "data_dir", nargs="?", default=".", help="folder of the input tables"
        )
        subparser.add_argument(
            "--save-to", metavar="PATH", help="new Parquet folder for the result"
        )
        for option, option_type in _get_option_types(job).items():
            _add_option(subparser, option, option_type)
    return parser


def get_job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Return the keyword arguments for the selected job, omitting unset options."""
    provided = {name: value for name, value in vars(args).items() if value is not None}
    if "kafka_servers" in provided:
        provided["topic"] = KafkaTopic(
            args.kafka_servers,
            args.kafka_topic,
            args.batch_limit,
            dict(args.kafka_option),
        )
    elif "batch_limit" in provided:
        path = table_path(args.data_dir, USER_ACTIVITY.name)
        provided["topic"] = FileTopic(path, args.batch_limit)
    if "database_url" in provided:
        password = os.environ.get(PASSWORD_ENV_VAR)
        setting_names = (
            name for name in _DATABASE_SETTINGS if f"database_{name}" in provided
        )
        settings = {name: provided[f"database_{name}"] for name in setting_names}
        connection_args = args.database_url, args.database_user, password
        provided["database"] = Database(*connection_args, **settings)
    return {
        name: provided[name]
        for name in _get_option_types(args.function)
        if name in provided
    }


def _get_option_types(job: Job) -> dict[str, Any]:
    types = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            types[name] = parameter.annotation
        elif parameter.kind is parameter.VAR_KEYWORD:
            (typed_dict,) = get_args(parameter.annotation)
            types |= get_type_hints(typed_dict)
    return types


def _add_option(parser: argparse.ArgumentParser, name: str, option_type: Any) -> None:
    add = parser.add_argument
    flag = f"--{name.replace('_', '-')}"
    if name == "topic":
        add(
            "--kafka-servers",
            metavar="HOST:PORT",
            help="use a Kafka topic instead of files",
        )
        add("--kafka-topic", metavar="NAME", default=USER_ACTIVITY.name)
        add(
            "--kafka-option",
            metavar=("NAME", "VALUE"),
            nargs=2,
            action="append",
            default=[],
        )
        add(
            "--batch-limit",
            type=int,
            help="most Kafka records, or files, in a micro-batch",
        )
    elif name == "database":
        add(
            "--database-url",
            metavar="JDBC_URL",
            help="the database of the results table",
        )
        add("--database-user", help=f"the password is taken from {PASSWORD_ENV_VAR}")
        for setting, help_text in _DATABASE_SETTINGS.items():
            add(
                f"--database-{setting.replace('_', '-')}",
                metavar="N",
                type=int,
                help=help_text,
            )
    elif bool in (option_type, *get_args(option_type)):
        add(flag, action=argparse.BooleanOptionalAction, help=_HELP.get(name))
    else:
        add(
            flag, type=(get_args(option_type) or [option_type])[0], help=_HELP.get(name)
        )
