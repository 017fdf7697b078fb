"""Command-line interface: ``python -m quoteflow COMMAND``. Exits with status 1 on failure."""

import argparse
import logging
import traceback
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteflow.commands import COMMANDS, Job
from quoteflow.session import build_session
from quoteflow.settings import VARIABLE_PREFIX, Settings
from quoteflow.streaming.runner import run_until_stopped

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="write resulting rows to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many of them"
    )
    settings_group = common_parser.add_argument_group(
        f"settings, also read from {VARIABLE_PREFIX}*"
    )
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        settings_group.add_argument(
            flag, metavar="TEXT", help=setting.metadata["about"]
        )

    parser = argparse.ArgumentParser(
        prog="quoteflow", description="Market quotes on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = command.run.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=[common_parser]
        )
        for flag, options in command.arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. A caller-provided session is not stopped."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings, session = Settings(), spark
    try:
        settings = Settings.load(vars(args))
        log.info("Running %s with %s", args.command, settings)
        session = spark or build_session(f"quoteflow {args.command}")
        _handle_result(COMMANDS[args.command].run(Job(session, settings, args)), args)
    except Exception:
        log.error(
            "%s failed\n%s",
            args.command,
            settings.without_secrets(traceback.format_exc()),
        )
        return 1
    finally:
        if session is not spark:
            session.stop()
    return 0


def _handle_result(result: object, args: argparse.Namespace) -> None:
    if isinstance(result, StreamingQuery):
        run_until_stopped(result)
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)
