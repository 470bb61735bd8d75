"""Command-line interface for listing jobs, running a job, or querying tables with SQL."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starhatch.jobs import Job, discover_jobs, get_job_options
from starhatch.session import build_session
from starhatch.views import create_input_views, create_lake_views

_OPTION_HELP = {
    "out_dir": "the lake folder; give the same one again to resume (default: a fresh one in spark.checkpoint.dir)",
    "files_per_batch": "input files per batch (default: as many as suit the cluster)",
}


def _add_job(
    subparsers: argparse._SubParsersAction,
    name: str,
    job: Job,
    common_parser: argparse.ArgumentParser,
) -> None:
    """Register a job as a subcommand, with a flag for each of its parameters."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        parents=[common_parser],
        help=description.partition("\n")[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    for option, default in get_job_options(job).items():
        flag = f"--{option.replace('_', '-')}"
        type_hint = get_type_hints(job)[option]
        option_type = (get_args(type_hint) or [type_hint])[0]
        flag_kwargs = (
            {"action": "store_true"}
            if option_type is bool
            else {"type": option_type, "default": default}
        )
        parser.add_argument(
            flag, help=_OPTION_HELP.get(option, f"default: {default}"), **flag_kwargs
        )
    parser.set_defaults(command=partial(_execute_job, job))


def _execute_job(
    job: Job, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    return job(
        spark,
        arguments.data_dir,
        **{option: getattr(arguments, option) for option in get_job_options(job)},
    )


def _execute_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.data_dir:
        create_input_views(spark, arguments.data_dir)
    if arguments.out_dir:
        create_lake_views(spark, arguments.out_dir)
    return spark.sql(arguments.query)


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )

    parser = argparse.ArgumentParser(prog="starhatch", description=__doc__)
    commands = parser.add_subparsers(required=True)
    job_parsers = commands.add_parser("run", help="run a job; 'run --help' lists them")
    job_parsers = job_parsers.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_job(job_parsers, name, job, common_parser)

    sql_parser = commands.add_parser(
        "sql", parents=[common_parser], help="run a Spark SQL query"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--data-dir", help="offer the input tables in this folder by name"
    )
    sql_parser.add_argument(
        "--out-dir",
        help="offer this lake's tables by name, in place of inputs of the same name",
    )
    sql_parser.set_defaults(command=_execute_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the scheduler sees a non-zero exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starhatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = arguments.command(spark, arguments)
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    if arguments.show:
        result_df.show(arguments.show, truncate=60)
