"""Link lounge entries to card swipes by time and name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from swipelink.config import (
    DEFAULT_CONFIG,
    DEFAULT_RULE,
    Band,
    LinkConfig,
    MatchRule,
    Weights,
)
from swipelink.operators.columns import MissingColumnError
from swipelink.operators.prepare import parse_entries, parse_visits
from swipelink.plans.incremental import relink_days
from swipelink.plans.linkage import read_logs, run_linkage
from swipelink.plans.resumable import ResumableRun
from swipelink.plans.travellers import TravellerRegistry
from swipelink.plans.validation import NoCommonYearError, validate_inputs
from swipelink.queries.catalog import all_queries
from swipelink.session import build_session
from swipelink.sources.outputs import Outputs
from swipelink.sources.parquet import scan_parquet

log = logging.getLogger("swipelink")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if input validation fails; any other exception propagates."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    try:
        options.run(
            spark or build_session(options.job_name, settings=settings), options
        )
    except (MissingColumnError, NoCommonYearError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--entries", required=True, help="Parquet file or folder of the entry log"
    )
    common.add_argument(
        "--visits", required=True, help="Parquet file or folder of the visit log"
    )
    common.add_argument("--job-name", default="link_records")
    common.add_argument("--year", type=int, default=DEFAULT_CONFIG.year)
    common.add_argument(
        "--all-years", action="store_true", help="every year that both logs have"
    )
    common.add_argument("--band-minutes", type=int, default=DEFAULT_RULE.band.minutes)
    common.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULE.threshold,
        help="lowest accepted name score",
    )
    common.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=DEFAULT_RULE.weights,
        metavar=Weights._fields,
    )
    common.add_argument(
        "--site-threshold", type=float, default=DEFAULT_CONFIG.site_threshold
    )
    common.add_argument(
        "--time-zone", default=DEFAULT_CONFIG.time_zone, help="the desk's clock"
    )

    parser = argparse.ArgumentParser(prog="swipelink", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    link = commands.add_parser(
        "link", parents=[common], help="write the daily table and the audit"
    )
    link.add_argument("--output", required=True)
    link.add_argument(
        "--instalment-days",
        type=int,
        help="record progress this often, and resume a stopped run",
    )
    link.set_defaults(run=_run_link)

    relink = commands.add_parser(
        "relink", parents=[common], help="link some days again in existing outputs"
    )
    relink.add_argument("--output", required=True)
    relink.add_argument("--days", type=date.fromisoformat, nargs="+", required=True)
    relink.set_defaults(run=_run_relink)

    commands.add_parser(
        "validate", parents=[common], help="check the two logs"
    ).set_defaults(run=_run_validate)

    travellers = commands.add_parser(
        "travellers", help="give every row of the logs a lasting traveller id"
    )
    for kind in ("entries", "visits"):
        travellers.add_argument(
            f"--{kind}",
            nargs="+",
            required=True,
            metavar="NAME=PATH",
            help="keep the names fixed",
        )
    travellers.add_argument(
        "--output",
        required=True,
        help="the folder of the ids, which later runs take over",
    )
    travellers.set_defaults(run=_run_travellers, job_name="travellers")

    query = commands.add_parser(
        "query", help="run a ready-made query on a folder of the standard tables"
    )
    query.add_argument("job_name", metavar="NAME", choices=all_queries())
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser


def _build_config(options: argparse.Namespace) -> LinkConfig:
    return LinkConfig(
        year=None if options.all_years else options.year,
        rule=MatchRule(
            Band(options.band_minutes), options.threshold, Weights(*options.weights)
        ),
        site_threshold=options.site_threshold,
        time_zone=options.time_zone,
    )


def _run_link(spark: SparkSession, options: argparse.Namespace) -> None:
    config = _build_config(options)
    if options.instalment_days:
        logs = read_logs(spark, options.entries, options.visits)
        ResumableRun(*logs, options.output, config, options.job_name).finish(
            options.instalment_days
        )
    else:
        run_linkage(
            spark,
            options.job_name,
            options.entries,
            options.visits,
            options.output,
            config.year,
            config,
        )


def _run_relink(spark: SparkSession, options: argparse.Namespace) -> None:
    logs = read_logs(spark, options.entries, options.visits)
    relink_days(
        *logs, Outputs(spark, options.output), options.days, _build_config(options)
    )


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    entries, visits = read_logs(spark, options.entries, options.visits)
    validate_inputs(
        {"entries": entries}, {"visits": visits}, _build_config(options)
    ).show(truncate=False)


def _run_travellers(spark: SparkSession, options: argparse.Namespace) -> None:
    entries, visits = (
        dict(spec.split("=", 1) for spec in specs)
        for specs in (options.entries, options.visits)
    )
    TravellerRegistry(spark, options.output).update(
        {
            name: parse_entries(scan_parquet(spark, path, row_id="entry_id"))
            for name, path in entries.items()
        },
        {
            name: parse_visits(scan_parquet(spark, path, row_id="visit_id"))
            for name, path in visits.items()
        },
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.job_name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
