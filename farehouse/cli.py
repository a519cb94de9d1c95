"""The ``farehouse`` CLI: one subcommand per function in ``farehouse.commands``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farehouse.commands import (
    analysis,
    bronze,
    landing,
    silver,
    streams,
    summaries,
    warehouse,
)
from farehouse.quality.gates import QualityError
from farehouse.queries import get_public_functions, get_builtin_queries
from farehouse.session import configure

log = logging.getLogger("farehouse")

COMMANDS = get_public_functions(
    landing, bronze, silver, warehouse, summaries, streams, analysis
)

# Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
START_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}

OPTION_HELP = {
    "archive": "folder of the table that keeps the purged trips",
    "cutoff": "trips picked up before this time have expired; in ISO format, UTC unless it names a zone",
    "data": "a landing store, or a folder that holds the raw tables as <table>.parquet",
    "files_per_batch": "most files that one batch takes",
    "first_month": "first month to cover, as YYYY-MM",
    "interval": "keep running and look for new files this often, such as '5 minutes'",
    "landing": "root folder of the landing store",
    "load_id": "name of this load; a load of the same name is never appended twice",
    "location": "folder of the table, instead of <warehouse>/<layer>/<table>",
    "max_rows_per_file": "most rows in a rewritten file",
    "month_count": "number of missing months that one run takes",
    "months": "file months to read, as YYYY-MM and separated by commas",
    "name": "name of the query",
    "null_safe_hash": "hash so that rows which differ only in where their nulls are get different hashes",
    "publisher": "folder that holds the publisher's yellow_tripdata_YYYY-MM.parquet files",
    "report": "which report",
    "run_month": "last month to cover, as YYYY-MM; the present month if not given",
    "run_time": "time of the run in ISO format, UTC unless it names a zone; where optional, the present time",
    "source": "name of the table to read",
    "state_stores": "number of state stores of a running aggregate; fixed by the stream's first start",
    "table": "name of the table",
    "time": "time in ISO format, UTC unless it names a zone",
    "warehouse": "root folder of the warehouse",
    "zone_column": "which end of the trip to describe",
    "zone_csv": "path of the zone lookup CSV file",
    "zones": "name of the zone history table",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, options and help from command signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="farehouse", description="Load, maintain and query the trip warehouse."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command)
        _add_options(
            subcommands.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            ),
            command,
        )
    subcommands.add_parser("queries", help="List the ready-made queries.")
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add one option per keyword argument, plus ``--output`` and ``--show`` if the command returns a DataFrame."""
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        kwargs = {"help": OPTION_HELP[name], **_conversion(parameter.annotation)}
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default:
            kwargs.update(
                default=parameter.default,
                help=f"{OPTION_HELP[name]} (default: %(default)s)",
            )
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        parser.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print otherwise (default: %(default)s)",
        )


def _conversion(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments that parse an option as the annotated type."""
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    arg_type = (get_args(annotation) or [annotation])[0]
    return {"type": datetime.fromisoformat if arg_type is datetime else arg_type}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on a handled error, or if the command reports a failed month or file."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    output = options.pop("output", None)
    num_rows = options.pop("show", None)
    if name == "queries":
        for query_name, query in get_builtin_queries().items():
            print(f"{query_name:30}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = configure(
        SparkSession.builder.appName(f"farehouse {name}")
        .config(map=START_SETTINGS)
        .getOrCreate()
    )
    try:
        result = COMMANDS[name.replace("-", "_")](spark, **options)
    except (AnalysisException, OSError, QualityError, ValueError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1

    if result is None:
        return 0
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)
    return int(
        "status" in result.columns and not result.filter("status = 'failed'").isEmpty()
    )
