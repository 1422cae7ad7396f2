"""Command-line interface to load deliveries into a warehouse, refresh its models and query them.

Exits with status 1 if data is missing or fails a check, so that a scheduler can stop the pipeline.
This is the only module that reads the system clock, to set the defaults for `--as-of` and `--now`.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from settlebook.functions.dates import GRAINS
from settlebook.metrics import answers
from settlebook.metrics.definitions import ALL_METRICS, DIMENSIONS
from settlebook.metrics.requests import query_metrics
from settlebook.operators.frames import create_literal_df
from settlebook.operators.merge import SchemaChangeError
from settlebook.plans import catalog, reclustering, retention, runs, trials
from settlebook.plans.incremental import LOOKBACK_DAYS
from settlebook.quality import checks, suite
from settlebook.session import build_session
from settlebook.sources import loading
from settlebook.sources.deliveries import read_csv_lines
from settlebook.sources.extracts import FEEDS
from settlebook.sources.lookups import lookup_by_keys
from settlebook.sources.patches import get_file_key_ranges
from settlebook.sources.upserts import MergeKeyError
from settlebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Errors caused by the data rather than by a bug, so they are logged without a stack trace.
_DATA_ERRORS = (
    suite.DataQualityError,
    loading.SourceContractError,
    MergeKeyError,
    SchemaChangeError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("settlebook").setLevel(logging.INFO)
    try:
        options.command(
            Warehouse(build_session(), options.warehouse, options.buckets), options
        )
    except _DATA_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the raw tables from CSV files."""
    loading.load_deliveries(warehouse, _get_deliveries(warehouse, options))


def _cmd_build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the CSV files, then rebuild and test every model."""
    runs.load_and_build(
        warehouse, _get_deliveries(warehouse, options), options.as_of
    ).raise_for_failure()


def _cmd_run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring the models up to date with the raw tables."""
    result = runs.run_models(
        warehouse,
        warehouse.extract(),
        options.as_of,
        lookback_days=options.lookback_days,
        full_refresh=options.full_refresh,
        select=options.select,
        test=options.test,
        keep_old_settlements=not options.window_only,
        follow_updates=options.follow_updates,
    )
    result.raise_for_failure()


def _cmd_test(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Evaluate the declared checks on the stored models."""
    selected_models = runs.resolve_model_selection(options.select)
    models = {
        model: runs.read_model(warehouse, warehouse.extract(), model)
        for model in selected_models
    }
    report = suite.quality_report(models)
    report.show(MAX_DISPLAY_ROWS, truncate=False)
    if options.offenders:
        suite.list_violations(models, report).write.parquet(options.offenders)
    suite.require_passed(report)


def _cmd_trial(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild an edited model and its dependants apart from the live ones, and count what would change."""
    trial_results = trials.try_edits(
        warehouse,
        warehouse.extract(),
        options.as_of,
        {options.model: options.statement},
    )
    _write_or_show(trial_results, options)
    if regressed_models := trials.worsened_models(trial_results):
        raise suite.DataQualityError(
            f"the edit adds failures to: {', '.join(regressed_models)}"
        )


def _cmd_find(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Look up transactions in the revenue report by their ids."""
    transaction_ids = create_literal_df(
        warehouse.spark, zip(options.ids), "transaction_id string"
    )
    _write_or_show(
        lookup_by_keys(warehouse.report, transaction_ids, "transaction_id"), options
    )


def _cmd_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the files of the revenue report with their ranges of merchants, those that overlap first."""
    file_ranges = get_file_key_ranges(warehouse.report)
    _write_or_show(
        file_ranges.orderBy("overlaps", "row_count", ascending=False), options
    )


def _cmd_recluster(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the days of the revenue report whose files overlap, so that a merchant filter can skip them."""
    reclustered_days = reclustering.recluster(
        warehouse.report, options.as_of, options.max_depth
    )
    log.info("%d days were out of order", len(reclustered_days))


def _cmd_freshness(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Tell how old the newest update of a raw transaction is."""
    result = checks.check_freshness(
        warehouse.extract().transactions, "updated_at", [options.now]
    ).first()
    message = f"freshness of the raw transactions: {result.status} (age in seconds: {result.age_seconds})"
    if result.status == "error":
        raise suite.DataQualityError(message)
    log.log(logging.WARNING if result.status == "warn" else logging.INFO, "%s", message)


def _cmd_metrics(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Answer a metric request from the stored revenue report."""
    result = query_metrics(
        warehouse.report.read(),
        options.metrics,
        options.by,
        options.where,
        options.grain,
    )
    _write_or_show(
        result if options.output else result.orderBy(*result.columns), options
    )


def _cmd_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL in which each model is a view of its own name."""
    runs.publish_models(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _cmd_ask(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Answer finance's usual questions from the stored marts."""
    params = answers.QuestionParams(
        **{
            field.name: getattr(options, field.name)
            for field in fields(answers.QuestionParams)
        }
    )
    _write_or_show(
        answers.answer_questions(warehouse, params, options.questions), options
    )


def _cmd_catalog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Profile every column of every model, and store the catalogue."""
    _write_or_show(catalog.store_catalog(warehouse, warehouse.extract()), options)


def _cmd_expired(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the day folders and files of the merged models that were superseded longer ago than the retention."""
    superseded_versions = retention.superseded_days(
        warehouse, options.as_of, options.retention_days
    )
    for (paths,) in (
        superseded_versions.filter("removable").select("paths").toLocalIterator()
    ):
        print(*paths, sep="\n")


def _cmd_unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the folders that no table needs any more, for a retention job to expire."""
    for folder in warehouse.unused_folders():
        print(folder)


def _get_deliveries(
    warehouse: Warehouse, options: argparse.Namespace
) -> loading.Deliveries:
    deliveries = {
        feed.name: read_csv_lines(warehouse.spark, getattr(options, feed.name))
        for feed in FEEDS
    }
    if options.strict_headers:
        loading.enforce_source_contract(loading.find_contract_violations(deliveries))
    return deliveries


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_lookback(text: str) -> int | None:
    if text != "all" and not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a number of days or 'all', not {text!r}"
        )
    return None if text == "all" else int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="settlebook", description="Settlement and revenue analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(timezone.utc)

    def add_command(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds the stored tables"
        )
        subparser.set_defaults(command=handler, buckets=None)
        return subparser

    load = add_command("load", _load)
    build = add_command("build", _cmd_build)
    run = add_command("run", _cmd_run)
    test = add_command("test", _cmd_test)
    freshness = add_command("freshness", _cmd_freshness)
    metrics = add_command("metrics", _cmd_metrics)
    sql = add_command("sql", _cmd_sql)
    ask = add_command("ask", _cmd_ask)
    catalog_parser = add_command("catalog", _cmd_catalog)
    expired = add_command("expired", _cmd_expired)
    trial = add_command("trial", _cmd_trial)
    find = add_command("find", _cmd_find)
    files = add_command("files", _cmd_files)
    recluster = add_command("recluster", _cmd_recluster)
    add_command("unused", _cmd_unused)

    for command_parser in (load, build):
        for feed in FEEDS:
            command_parser.add_argument(
                f"--{feed.name}",
                required=True,
                metavar="PATH",
                help="a CSV file, folder or pattern",
            )
        command_parser.add_argument(
            "--strict-headers",
            action="store_true",
            help="load nothing if any header is not exact",
        )
    for write_parser in (load, build, run):
        write_parser.add_argument(
            "--buckets",
            type=int,
            help="keep transactions in so many buckets, to spare runs a shuffle",
        )
    for as_of_parser in (build, run, ask, expired, trial, recluster):
        as_of_parser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=now.date(),
            help="default: today in UTC",
        )
    for select_parser in (run, test):
        select_parser.add_argument(
            "--select",
            nargs="+",
            default=["all"],
            choices=[*runs.LAYERS, *runs.MODEL_DEPENDENCIES],
        )
    for output_parser in (metrics, sql, ask, catalog_parser, trial, find, files):
        output_parser.add_argument(
            "--output", metavar="PATH", help="write all rows to this new Parquet folder"
        )

    run.add_argument(
        "--lookback-days",
        type=_parse_lookback,
        default=LOOKBACK_DAYS,
        help="days to merge again, or 'all'",
    )
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the models instead of merging",
    )
    run.add_argument(
        "--test", action="store_true", help="check each model before building on it"
    )
    run.add_argument(
        "--follow-updates",
        action="store_true",
        help="also refresh old sales updated in the lookback",
    )
    run.add_argument(
        "--window-only",
        action="store_true",
        help="blank settlements from before the lookback",
    )
    test.add_argument(
        "--offenders",
        metavar="PATH",
        help="write the failing keys and values to this new folder",
    )
    recluster.add_argument(
        "--max-depth",
        type=int,
        default=1,
        help="how many files of a day may share a key",
    )
    freshness.add_argument(
        "--now",
        type=_parse_timestamp,
        default=now,
        help="an ISO instant, in UTC unless it has a zone",
    )
    metrics.add_argument(
        "--metrics", nargs="+", default=ALL_METRICS, choices=ALL_METRICS
    )
    metrics.add_argument("--by", nargs="+", default=(), choices=DIMENSIONS)
    metrics.add_argument("--where", help="a SQL condition on the report's columns")
    metrics.add_argument("--grain", choices=GRAINS)
    sql.add_argument("statement")
    trial.add_argument("model", choices=runs.MODEL_DEPENDENCIES)
    trial.add_argument(
        "statement",
        type=trials.sql_definition,
        help="its new SQL, with inputs like {raw_merchants}",
    )
    find.add_argument("ids", nargs="+", metavar="TRANSACTION_ID")
    ask.add_argument(
        "--questions",
        nargs="+",
        default=list(answers.QUESTIONS),
        choices=answers.QUESTIONS,
    )
    ask.add_argument(
        "--start",
        type=date.fromisoformat,
        default=answers.QuestionParams.start,
        help="the first day of revenue",
    )
    ask.add_argument(
        "--method",
        default=answers.QuestionParams.method,
        help="the payment method of last month's volume",
    )
    ask.add_argument(
        "--merchant-id", help="only this merchant's volume and chargebacks"
    )
    ask.add_argument("--merchant-name", help="only the fees under this name")
    ask.add_argument(
        "--chargeback-limit",
        type=float,
        default=answers.QuestionParams.chargeback_limit,
    )
    expired.add_argument("--retention-days", type=int, default=retention.RETENTION_DAYS)
    return parser
