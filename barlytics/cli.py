"""Publish price history, keep result tables current from a topic, or run any single job."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barlytics import catalog
from barlytics.functions.windows import ALLOWED_LATENESS
from barlytics.session import build_session
from barlytics.sinks.database import Database
from barlytics.sinks.parquet import ParquetStore
from barlytics.sinks.table import Store
from barlytics.sources.topics import open_topic
from barlytics.streaming.consumer import BAR_ARCHIVE, CHART_RESULTS, Consumer
from barlytics.streaming.monitor import progress_logged
from barlytics.streaming.producer import publish_downloads
from barlytics.streaming.runner import POLL_INTERVAL

# Read from the environment so that it stays out of process lists and shell histories.
PASSWORD_ENV_VAR = "BARLYTICS_DB_PASSWORD"

_RESULTS_BY_TABLE = {
    result.table.name: result for result in (*CHART_RESULTS, BAR_ARCHIVE)
}
_PARSERS_BY_TYPE = {
    bool: lambda text: text.lower() == "true",
    int: int,
    dt.date: dt.date.fromisoformat,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    _add_key_value_option(session_parser, "--conf", "a Spark setting")
    _add_key_value_option(
        session_parser,
        "--jdbc",
        f"a JDBC option; the password is read from ${PASSWORD_ENV_VAR}",
    )

    io_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    io_parser.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    io_parser.add_argument(
        "--tables", required=True, help="a jdbc: address, or a folder"
    )
    _add_key_value_option(
        io_parser,
        "--topic-option",
        "an option of the Kafka connector or the file source",
    )

    parser = argparse.ArgumentParser(prog="barlytics", description=__doc__)
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="describe every job").set_defaults(
        action=_list_jobs
    )

    publish = commands.add_parser(
        "publish", parents=[io_parser], help="send downloads to a topic"
    )
    publish.add_argument(
        "--history", required=True, help="folder with the downloads' tables"
    )
    publish.add_argument("--strict", action="store_true", help="fail on a bad line")
    publish.add_argument(
        "--changes-only", action="store_true", help="skip what the topic has"
    )
    publish.set_defaults(action=_publish)

    consume = commands.add_parser(
        "consume", parents=[io_parser], help="keep the result tables current"
    )
    consume.add_argument(
        "--progress", required=True, help="durable folder for checkpoints"
    )
    consume.add_argument(
        "--result",
        action="append",
        choices=_RESULTS_BY_TABLE,
        help="default: all but the archive",
    )
    consume.add_argument(
        "--interval", default=POLL_INTERVAL, help="default: %(default)s"
    )
    consume.add_argument(
        "--lateness", default=ALLOWED_LATENESS, help="default: %(default)s"
    )
    consume.add_argument(
        "--symbol", help="the symbol of all messages, if keys do not hold it"
    )
    consume.add_argument(
        "--once", action="store_true", help="stop when the topic is drained"
    )
    consume.set_defaults(action=_consume)

    run = commands.add_parser("run", parents=[session_parser], help="run one job")
    run.add_argument(
        "job",
        choices=catalog.get_all_jobs(),
        metavar="JOB",
        help="see the list command",
    )
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    _add_key_value_option(
        run, "--set", "a parameter of the job, such as out_dir, topic or store"
    )
    run.set_defaults(action=_run_job)
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _build_jdbc_options(arguments: argparse.Namespace) -> dict[str, str]:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return dict(arguments.jdbc) | ({"password": password} if password else {})


def _create_store(
    spark: SparkSession, location: str, arguments: argparse.Namespace
) -> Store:
    if location.startswith("jdbc:"):
        return Database(spark, location, _build_jdbc_options(arguments))
    return ParquetStore(spark, location)


def _list_jobs(_: argparse.Namespace) -> None:
    for module in catalog.JOB_MODULES:
        print(f"\n{catalog.get_doc_summary(module)}")
        for name, job in catalog.get_module_jobs(module).items():
            print(f"  {name:32}{catalog.get_doc_summary(job)}")


def _publish(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    topic = open_topic(arguments.topic, **dict(arguments.topic_option))
    store = _create_store(spark, arguments.tables, arguments)
    publish_downloads(
        spark, arguments.history, topic, store, arguments.strict, arguments.changes_only
    )


def _consume(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    consumer = Consumer(
        spark,
        open_topic(arguments.topic, **dict(arguments.topic_option)),
        _create_store(spark, arguments.tables, arguments),
        arguments.progress,
        (
            [_RESULTS_BY_TABLE[name] for name in arguments.result]
            if arguments.result
            else CHART_RESULTS
        ),
        arguments.lateness,
        arguments.symbol,
    )
    with progress_logged(spark):
        consumer.run(None if arguments.once else arguments.interval)


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.get_all_jobs()[arguments.job]
    _, _, *optional_params = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    job_kwargs = (
        {"jdbc_options": _build_jdbc_options(arguments)}
        if "jdbc_options" in defaults
        else {}
    )
    for name, raw_value in arguments.set:
        if name not in defaults:
            valid_names = ", ".join(defaults) or "nothing"
            raise SystemExit(f"{arguments.job} takes {valid_names}, not {name}")
        job_kwargs[name] = _PARSERS_BY_TYPE.get(type(defaults[name]), str)(raw_value)
    spark = _create_session(arguments)
    if "topic" in job_kwargs:
        job_kwargs["topic"] = open_topic(job_kwargs["topic"])
    if "store" in job_kwargs:
        job_kwargs["store"] = _create_store(spark, job_kwargs["store"], arguments)
    with progress_logged(spark):
        result_df = job(spark, arguments.data, **job_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barlytics").setLevel(logging.INFO)
    arguments.action(arguments)
