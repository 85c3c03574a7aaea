"""Command-line interface. Run with ``python -m closemark COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from closemark.download import arguments, job
from closemark.download.vendors import PAUSE_SECONDS, Vendor, create_http_vendor
from closemark.layers.silver import known_symbols
from closemark.layers.tables import BRONZE_PRICES
from closemark.plans import bulk_job, download_job
from closemark.plans.bronze_job import run_bronze
from closemark.plans.daily_job import DEFAULT_ENV, compact_data_tables, run_daily
from closemark.plans.deployment import DEFAULT_CATALOG, Deployment
from closemark.plans.gold_job import run_gold
from closemark.plans.rehearsal import export_data_folder
from closemark.plans.silver_job import run_silver
from closemark.session import build_session, create_local_df, utc_now
from closemark.sources.schemas import INPUT_TABLE_SCHEMAS, TRADE_TICKETS_SCHEMA
from closemark.streaming import arrivals, marks, positions, tickets
from closemark.streaming.batches import Pace

# The vendor URL usually contains an API key, so it is read from the environment rather than a CLI argument.
VENDOR_URL_ENV_VAR = "CLOSEMARK_VENDOR_URL"

_QUERY_PACKAGES = (
    "plans",
    "layers",
    "download",
    "quality",
    "audit",
    "portfolio",
    "market",
    "models",
    "streaming",
)
_VALIDATING_STREAMS = {
    "validate": tickets.validate_tickets,
    "flow": tickets.count_hourly_flow,
    "positions": positions.keep_positions,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"closemark.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if options.command == "query":
        return _query(spark, options)
    return (
        options.run(Deployment(spark, options.root, options.catalog).set_up(), options)
        or 0
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _setup(deployment: Deployment, _: argparse.Namespace) -> None:
    """Create the schemas and the landing folder."""
    print(f"Land price files in {deployment.landing_folder}")


def _download(deployment: Deployment, options: argparse.Namespace) -> int:
    """Fetch a ticker list into the landing folder. Exits with 1 if it cannot start, 2 if it is incomplete."""
    symbols_df, windows_df, vendor = _build_download_plan(deployment.spark, options)
    requests_df = arguments.plan_requests(symbols_df, windows_df)
    outcomes_df = job.fetch_and_land(
        requests_df, vendor, deployment.landing_folder, options.connections
    )
    deployment.table(download_job.FETCH_OUTCOMES).replace(outcomes_df)
    summary = (
        job.summarize(windows_df, symbols_df, outcomes_df)
        .drop("downloaded_symbols", "skipped_symbols")
        .first()
    )
    print(summary)
    if summary.skipped:
        _failures(deployment, options)
    return summary.exit_code


def _download_and_run(deployment: Deployment, options: argparse.Namespace) -> int:
    """Fetch a ticker list and do the daily run. Exits with 2, having landed nothing, unless every symbol came."""
    plan = _build_download_plan(deployment.spark, options)
    tickets_df = _tickets(deployment, options)
    audit_df = download_job.run_from_vendor(
        deployment, *plan, tickets_df, options.env, connections=options.connections
    )
    (
        deployment.table(download_job.REJECTED_DOWNLOADS).read()
        if audit_df is None
        else audit_df
    ).show(truncate=False)
    return 2 if audit_df is None else 0


def _failures(deployment: Deployment, _: argparse.Namespace) -> None:
    """List the symbols that the latest download skipped, with the cause of each."""
    for failure in (
        download_job.read_fetch_failures(deployment).drop("fetch_id").toLocalIterator()
    ):
        print(failure)


def _daily(deployment: Deployment, options: argparse.Namespace) -> None:
    """Run bronze, silver and gold, and log the run."""
    tickets_df = _tickets(deployment, options)
    run_daily(
        deployment,
        tickets_df,
        options.env,
        options.run_date,
        incremental=options.incremental,
    ).show(truncate=False)


def _bronze(deployment: Deployment, options: argparse.Namespace) -> None:
    """Load the landing folder and a batch of tickets."""
    print(run_bronze(deployment, _tickets(deployment, options), utc_now()))


def _silver(deployment: Deployment, _: argparse.Namespace) -> None:
    """Rebuild the silver tables."""
    print(run_silver(deployment, utc_now()))


def _gold(deployment: Deployment, _: argparse.Namespace) -> None:
    """Rebuild the gold tables."""
    print(run_gold(deployment, utc_now()))


def _bulk(deployment: Deployment, options: argparse.Namespace) -> None:
    """Load a bulk price download."""
    load = bulk_job.load_archives if options.zipped else bulk_job.load_bulk_tree
    load(deployment, options.folder, utc_now())


def _watch(deployment: Deployment, options: argparse.Namespace) -> None:
    """Take in newly landed price files or archives, and refresh silver and gold."""
    trigger = Pace(options.every)
    if options.archives:
        arrivals.watch_archives(
            deployment, options.archives, pace=trigger
        ).awaitTermination()
    else:
        arrivals.watch_price_files(deployment, pace=trigger).awaitTermination()


def _stream(deployment: Deployment, options: argparse.Namespace) -> None:
    """Follow a folder in which raw tickets arrive as Parquet files."""
    trigger = Pace(options.every)
    if options.kind == "store":
        query = tickets.store_tickets(deployment, options.feed, trigger)
    elif options.kind == "marks":
        if not options.prices:
            raise SystemExit("The marks stream also needs --prices.")
        query = marks.start_trade_marks_stream(
            deployment, options.feed, options.prices, pace=trigger
        )
    else:
        known_symbols_df = known_symbols(deployment.table(BRONZE_PRICES).read())
        query = _VALIDATING_STREAMS[options.kind](
            deployment, options.feed, known_symbols_df, pace=trigger
        )
    query.awaitTermination()


def _export(deployment: Deployment, options: argparse.Namespace) -> None:
    """Copy the deployment and its waiting deliveries to a data folder, to keep that state or hand it on."""
    export_data_folder(deployment, _tickets(deployment, options), options.data_dir)


def _compact(deployment: Deployment, _: argparse.Namespace) -> None:
    """Merge the small files of the data tables."""
    for spec, outcome in compact_data_tables(deployment).items():
        print(deployment.name_of(spec), outcome)


def _superseded(deployment: Deployment, _: argparse.Namespace) -> None:
    """List the folders and files that no table uses any more."""
    for path in deployment.superseded_paths():
        print(path)


def _build_download_plan(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame, Vendor]:
    if VENDOR_URL_ENV_VAR not in os.environ:
        raise SystemExit(
            f"Set {VENDOR_URL_ENV_VAR} to a URL with {{symbol}}, {{start_key}} and {{end_key}}."
        )
    request = {
        "fetch_id": 1,
        "requested_at": utc_now(),
        "start_arg": options.start,
        "end_arg": options.end,
    }
    windows_df = arguments.resolve_date_windows(
        create_local_df(spark, [request], INPUT_TABLE_SCHEMAS["fetch_requests"])
    )
    symbols_df = arguments.normalize_symbols(
        arguments.read_ticker_list(spark, options.tickers, request["fetch_id"])
    )
    if options.max_symbols:
        arguments.validate_symbol_limit(symbols_df, options.max_symbols)
    return (
        symbols_df,
        windows_df,
        create_http_vendor(os.environ[VENDOR_URL_ENV_VAR], options.pause),
    )


def _tickets(deployment: Deployment, options: argparse.Namespace) -> DataFrame:
    return deployment.spark.read.schema(TRADE_TICKETS_SCHEMA).parquet(*options.tickets)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closemark")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Deployment, argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("root", help="shared folder that holds the deployments")
        subparser.add_argument(
            "--catalog", default=DEFAULT_CATALOG, help="name of the deployment"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup)

    download = add_command("download", _download)
    download_and_run = add_command("download-and-run", _download_and_run)
    for subparser in (download, download_and_run):
        subparser.add_argument(
            "--tickers", required=True, help="CSV file with one ticker per line"
        )
        subparser.add_argument(
            "--start", help="first day as yyyy-MM-dd; by default 90 days before the end"
        )
        subparser.add_argument("--end", help="last day as yyyy-MM-dd; by default today")
        subparser.add_argument(
            "--max-symbols",
            type=int,
            help="refuse a longer list; by default there is no limit",
        )
        subparser.add_argument(
            "--pause",
            type=float,
            default=PAUSE_SECONDS,
            help="seconds between requests",
        )
        subparser.add_argument(
            "--connections", type=int, default=8, help="requests in flight at a time"
        )
    add_command("failures", _failures)

    daily = add_command("daily", _daily)
    bronze = add_command("bronze", _bronze)
    for subparser in (daily, download_and_run):
        subparser.add_argument(
            "--env", default=DEFAULT_ENV, help="label for the audit rows"
        )
    daily.add_argument(
        "--run-date", default="", help="label for the audit rows; by default today"
    )
    daily.add_argument(
        "--incremental",
        action="store_true",
        help="recompute only what was loaded since the last run",
    )
    export = add_command("export", _export)
    export.add_argument("data_dir", help="the new data folder")
    for subparser in (daily, download_and_run, bronze, export):
        subparser.add_argument(
            "--tickets",
            nargs="*",
            default=[],
            help="Parquet files or folders of new tickets",
        )
    add_command("silver", _silver)
    add_command("gold", _gold)

    bulk = add_command("bulk", _bulk)
    bulk.add_argument("folder", help="the extracted tree, or the folder of archives")
    bulk.add_argument("--zipped", action="store_true", help="read ZIP archives")

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--archives",
        help="watch this folder of ZIP archives instead of the landing folder",
    )
    stream = add_command("stream", _stream)
    stream.add_argument(
        "kind",
        choices=["store", "marks", *_VALIDATING_STREAMS],
        help="what to keep current",
    )
    stream.add_argument("feed", help="folder in which tickets arrive")
    stream.add_argument(
        "--prices", help="folder in which raw prices arrive, for the marks stream"
    )
    for subparser in (watch, stream):
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    add_command("compact", _compact)
    add_command("superseded", _superseded)

    query = subparsers.add_parser(
        "query",
        help="Run a report, or rehearse a job, on a deployment or a data folder.",
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "data_dir", help="ROOT/CATALOG of a deployment, or a folder of Parquet tables"
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser
