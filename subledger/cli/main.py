"""Run a named query, a batch job or a stream. Jobs print their report as one line of JSON."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from subledger.cli import commands
from subledger.clock import DEFAULT_ZONE, Clock, to_instant
from subledger.functions.slices import MARKETS, PLANS, get_geo_codes
from subledger.models.renewal_risk import TRAINING_WEEKS
from subledger.operators.ledger.billing import USER_KEYS
from subledger.plans.catalog import get_named_queries
from subledger.session import build_session
from subledger.sources.inputs import Inputs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if part of a job failed, and 2 for invalid arguments."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("subledger").setLevel(logging.INFO)
    try:
        args.clock = Clock(args.as_of, args.zone)
        report = args.run(
            Inputs(
                build_session(settings=dict(args.conf)), args.data, dict(args.input)
            ),
            args,
        )
    except ValueError as error:
        parser.error(str(error))
    if report is not None:
        print(json.dumps(report, default=vars))
    return 1 if getattr(report, "failures", None) else 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per handler in `commands`."""
    parser = ArgumentParser(prog="subledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", metavar="FOLDER", help="holds each input table as NAME.parquet"
        )
        subparser.add_argument(
            "--input",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="where one input lies",
        )
        subparser.add_argument(
            "--as-of",
            type=_parse_instant,
            default=datetime.now(UTC),
            help="reporting time (default: now)",
        )
        subparser.add_argument(
            "--zone",
            default=DEFAULT_ZONE,
            help="time zone of install cohorts (default: %(default)s)",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    def add_ledger_command(
        name: str, handler: Callable, **path_options: str
    ) -> ArgumentParser:
        subparser = add_command(
            name, handler, ledger="the ledger table", **path_options
        )
        subparser.add_argument(
            "--no-history",
            action="store_true",
            help="the ledger started empty, not as stored_ledger",
        )
        subparser.add_argument(
            "--user-keys",
            nargs="+",
            choices=USER_KEYS,
            default=USER_KEYS,
            help="what names a web user",
        )
        return subparser

    def add_ad_command(
        name: str, handler: Callable, **path_options: str
    ) -> ArgumentParser:
        subparser = add_command(name, handler, **path_options)
        subparser.add_argument(
            "--markets",
            type=_parse_markets,
            default=MARKETS,
            metavar="NAME=CODE,...",
            help="all tracked ones",
        )
        return subparser

    add_command("list", commands.list_queries)

    query = add_ad_command("query", commands.run_query)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--app", type=int, help="one application id")
    query.add_argument("--plan", choices=PLANS)
    query.add_argument("--geo", help="all, or a market's code")
    query.add_argument("--users", nargs="+", metavar="ID")
    query.add_argument(
        "--lookback", type=int, metavar="DAYS", help="how many install days to cover"
    )
    query.add_argument("--only-app", metavar="NAME")
    query.add_argument("--supplier", choices=("app_mrr", "provider_mrr"))
    query.add_argument(
        "--spend",
        dest="spend_path",
        metavar="PATH",
        help="take ad spend from this table",
    )
    query.add_argument(
        "--ledger",
        dest="ledger_path",
        metavar="PATH",
        help="take the activity feed from this ledger",
    )
    query.add_argument(
        "--spend-only-days",
        action="store_const",
        const=True,
        help="count days without a buyer",
    )
    query.add_argument("--new-markets", type=_parse_markets, metavar="NAME=CODE,...")
    user = add_command("user", commands.user, table="the purchase table")
    subscription = add_ledger_command("subscription", commands.subscription)
    for subparser in (user, subscription):
        subparser.add_argument("id")
    refresh = add_ad_command(
        "refresh-ads", commands.refresh_ads, spend="the spend table"
    )
    remap = add_ad_command("remap-spend", commands.remap_spend, spend="the spend table")
    cohorts = add_ad_command(
        "merge-cohorts",
        commands.merge_cohorts,
        spend="the spend table",
        state="the reports' folder",
    )
    cohorts.add_argument(
        "--snapshots",
        metavar="PATH",
        help="also publish the reports to this snapshot store",
    )
    for subparser in (query, user, subscription, refresh, remap, cohorts):
        subparser.add_argument(
            "--out", metavar="PATH", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )

    score = add_command(
        "score",
        commands.score,
        model="a new folder for the fitted model",
        out="a new folder for scores",
    )
    score.add_argument("name", choices=("trial-conversion", "renewal-risk"))
    score.add_argument(
        "--cutoff",
        type=_parse_instant,
        required=True,
        help="learn from the events before this time",
    )
    score.add_argument(
        "--training-weeks",
        type=int,
        default=TRAINING_WEEKS,
        help="renewal-risk: weeks to learn from",
    )

    add_command("load", commands.load, table="the typed table").add_argument(
        "source", choices=commands.LOADABLE_INPUTS
    )
    add_command(
        "merge-facts",
        commands.merge_facts,
        events="the lifecycle event table",
        table="the facts table",
    )
    add_command("merge-purchases", commands.merge_purchases, table="the purchase table")

    add_ledger_command("ingest", commands.ingest).add_argument(
        "feed", choices=("store", "billing", "both")
    )
    add_ledger_command("rebuild", commands.rebuild)
    replay = add_ledger_command("replay", commands.replay)
    replay.add_argument(
        "--deliveries",
        action="store_true",
        help="also mend what late deliveries put out of date",
    )
    add_ledger_command("compact", commands.compact)
    backfill = add_ledger_command("backfill", commands.backfill)
    repair = add_ledger_command("repair", commands.repair)
    cutover = add_ledger_command("cutover", commands.cutover)
    for subparser in (backfill, cutover):
        subparser.add_argument(
            "--since",
            type=_parse_instant,
            help="import from this time on (default: 180 days back)",
        )
        subparser.add_argument(
            "--only-app",
            metavar="NAME",
            help="import this app alone, named in any case",
        )
    backfill_store = add_ledger_command("backfill-store", commands.backfill_store)
    backfill_store.add_argument(
        "--since",
        type=_parse_instant,
        help="import from this time on (default: from the beginning)",
    )
    backfill_store.add_argument(
        "--until",
        type=_parse_instant,
        help="import up to this time (default: the reporting time)",
    )
    for subparser in (backfill, backfill_store, repair):
        subparser.add_argument(
            "--dry-run",
            action="store_true",
            help="count, but leave the ledger as it is",
        )
    add_ledger_command("activity", commands.activity).add_argument(
        "--after",
        nargs=2,
        metavar=("RECEIVED_AT", "INGEST_ID"),
        help="the last row of the page before",
    )

    add_ad_command(
        "sync-spend", commands.sync_spend, table="the spend table"
    ).add_argument(
        "--pulls",
        type=_parse_instant,
        nargs="+",
        metavar="TIME",
        help="the pulls to apply (default: all)",
    )
    add_command("sync-mrr", commands.sync_mrr, table="the snapshot table")
    add_command("sync-web-mrr", commands.sync_web_mrr, table="the snapshot table")
    daily_tables = {"spend": "the spend table", "table": "the snapshot store"}
    add_ad_command("add-markets", commands.add_markets, **daily_tables)
    add_ad_command("sync-cohorts", commands.sync_cohorts, **daily_tables).add_argument(
        "--apps",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="REPORT=ID,ID",
        help="limit a report to some apps",
    )

    checkpoint_help = "where the stream keeps its progress"
    stream = add_command(
        "stream",
        commands.stream,
        table="the table to keep current",
        checkpoint=checkpoint_help,
    )
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--remember-days",
        type=float,
        metavar="N",
        help="first-deliveries: forget older keys",
    )
    stream_ledger = add_ledger_command(
        "stream-ledger", commands.stream_ledger, checkpoint=checkpoint_help
    )
    stream_ledger.add_argument(
        "--max-wait-hours",
        type=float,
        metavar="N",
        help="how long one feed waits for the other",
    )
    stream_ledger.add_argument(
        "--hold",
        action="store_true",
        help="after catching up, let deliveries go on waiting",
    )
    for subparser in (stream, stream_ledger):
        subparser.add_argument("--files-per-batch", type=int, metavar="N")
    stream_activity = add_ledger_command(
        "stream-activity",
        commands.stream_activity,
        table="the feed",
        checkpoint=checkpoint_help,
    )
    for subparser in (stream, stream_ledger, stream_activity):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, as in "1 minute" (default: catch up, end)',
        )
    return parser


def _parse_instant(text: str) -> datetime:
    try:
        return to_instant(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def _parse_markets(text: str) -> dict[str, str]:
    markets = dict(map(_parse_key_value, text.split(",")))
    try:
        get_geo_codes(markets)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None
    return markets


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
