"""CLI argument parsing. Each command's arguments are derived from its function signature."""

import argparse
import inspect
from datetime import datetime

from footfall.cli import commands
from footfall.functions.times import to_utc
from footfall.plans.index import all_plans
from footfall.sources.status import MAX_SILENCE
from footfall.sources.topic import BEGINNING, LATEST
from footfall.upkeep.retention import RETENTION


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall",
        description="Clickstream loading, upkeep and analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = _get_argument_specs()
    for command in commands.COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description,
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            flag = (
                parameter
                if parameter in arg_specs
                else f"--{parameter.replace('_', '-')}"
            )
            subparser.add_argument(flag, **arg_specs[flag])
    return parser


def moment(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def positive_number(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _get_argument_specs() -> dict[str, dict]:
    return {
        "plan": dict(
            choices=all_plans(),
            metavar="PLAN",
            help="a name that the plans command lists",
        ),
        "view": dict(choices=commands.VIEWS),
        "file": dict(help="SQL statements, separated by semicolons"),
        "month": dict(type=int, help="such as 202402"),
        "name": dict(help="the table's name in the catalog"),
        "--data": dict(
            required=True, help="a folder of exported tables, or a warehouse"
        ),
        "--warehouse": dict(required=True, help="the folder of the stored tables"),
        "--as-of": dict(
            type=moment, help="the time to take for now, UTC unless it has a zone"
        ),
        "--max-silence": dict(
            type=positive_number,
            default=MAX_SILENCE.seconds,
            help="seconds without a sign of life after which the loader counts as failed (default: %(default)s)",
        ),
        "--upkeep-every": dict(
            type=positive_number,
            metavar="BATCHES",
            help="expire and compact this often",
        ),
        "--days": dict(
            type=positive_number,
            default=RETENTION.days,
            help="retention (default: %(default)s)",
        ),
        "--rows": dict(
            type=positive_number,
            default=50,
            help="how many rows to print (default: %(default)s)",
        ),
        "--save-to": dict(
            metavar="WAREHOUSE",
            help="also store the whole result there, under the plan's name",
        ),
        "--start": dict(
            choices=[BEGINNING, LATEST],
            default=BEGINNING,
            help="where the first run begins",
        ),
        "--resume-from": dict(
            metavar="DATA",
            help="begin at the group's offsets in this export or warehouse",
        ),
        "--group": dict(
            help="the consumer group to take over from, if not the loader's own"
        ),
        "--with-rollup": dict(
            action="store_true",
            help="create the minute rollup if absent, and check it at the end",
        ),
        "--report": dict(
            action="store_true",
            help="also read the whole table and print each month's totals",
        ),
        "--drain": dict(
            action="store_true", help="end once the waiting messages are processed"
        ),
        "--every": dict(
            type=positive_number,
            default=10,
            help="seconds between batches (default: %(default)s)",
        ),
    }
