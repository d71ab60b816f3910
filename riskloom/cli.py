"""The command line: one command per job, for a scheduler or for a person."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import policy
from riskloom.errors import RiskloomError
from riskloom.jobs import (
    dashboard,
    deliveries,
    governance,
    medallion,
    monitoring,
    reports,
    runs,
    scoring,
    training,
)
from riskloom.models.bank import ModelBank
from riskloom.session import build_session, local_session
from riskloom.sources import schemas
from riskloom.sources.datamart import Datamart
from riskloom.streaming import arrivals, clickstream, ledger, scores

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_KWARGS = {"action": "store_true"}
OPTIONS = {
    "--extracts": {"required": True, "help": "folder with the four CSV extracts"},
    "--fold-case": _FLAG_KWARGS | {"help": "accept header names in any case"},
    "--single-line": _FLAG_KWARGS
    | {"help": "no value spans lines, so large files can be split between tasks"},
    "--monthly-files": _FLAG_KWARGS
    | {"help": "each file holds one month or few, so Bronze needs no shuffle"},
    "--force": _FLAG_KWARGS | {"help": "rebuild even what is complete"},
    "--start-date": _DATE_KWARGS | {"help": "first application date to keep"},
    "--end-date": _DATE_KWARGS
    | {
        "default": policy.MODELLING_END,
        "help": "last application date to keep (%(default)s)",
    },
    "--skip-model-store": _FLAG_KWARGS
    | {"help": "leave out the model-ready store and all that needs it"},
    "--skip-training": _FLAG_KWARGS
    | {"help": "leave out training, scoring and monitoring"},
    "--profile": _FLAG_KWARGS
    | {"help": "show row counts per table and split, and ten labels"},
    "--force-refresh": _FLAG_KWARGS
    | {"help": "train challengers even if there is a champion"},
    "--no-refresh": _FLAG_KWARGS
    | {"help": "only write the review table, and train nothing"},
    "--snapshot-date": _DATE_KWARGS | {"help": "the one month to work on"},
    "--past-champions": _FLAG_KWARGS
    | {"help": "also measure the inputs of earlier champions"},
    "--first-month": _DATE_KWARGS | {"required": True},
    "--last-month": _DATE_KWARGS | {"required": True},
    "--known-through": _DATE_KWARGS
    | {"required": True, "help": "last label date that monitoring has already seen"},
    "--versions": {"required": True, "help": "Parquet table of model versions"},
    "--inputs": {"required": True, "help": "Parquet table of their inputs"},
    "name": {"choices": [*reports.REPORTS, *reports.MODEL_REPORTS]},
    "--output": {
        "help": "new folder to write the whole report to, as Parquet; only its first rows are ever shown"
    },
    "job": {
        "choices": ["bronze", "silver", "labels", "scoring", "clickstream", "stability"]
    },
    "--inbox": {"required": True, "help": "folder in which the files arrive"},
    "--progress": {
        "required": True,
        "help": "shared folder for the job's saved progress",
    },
    "--interval": {
        "help": "keep running and look for files this often, as in '1 minute'"
    },
}
_CSV_OPTIONS = ("--extracts", "--fold-case", "--single-line", "--monthly-files")
_GOLD_OPTIONS = ("--start-date", "--end-date", "--skip-model-store")
COMMANDS = {
    "run": (
        "rebuild everything, train, score and monitor",
        *_CSV_OPTIONS,
        *_GOLD_OPTIONS,
        "--skip-training",
        "--profile",
    ),
    "bronze": ("land the extracts as text", *_CSV_OPTIONS, "--force"),
    "silver": ("clean Bronze into Silver", "--force"),
    "gold": (
        "build the feature, label and model-ready stores",
        *_GOLD_OPTIONS,
        "--force",
    ),
    "layers": (
        "build the unfinished layers in order",
        *_CSV_OPTIONS,
        *_GOLD_OPTIONS,
        "--force",
    ),
    "load": (
        "add a new delivery to the stored layers",
        *_CSV_OPTIONS,
        "--start-date",
        "--end-date",
    ),
    "adopt": ("take linear scorecards into the model bank", "--versions", "--inputs"),
    "train": (
        "train the candidates and promote the winner if it outranks the champion",
    ),
    "ensure-champion": ("train only if there is no champion", "--force-refresh"),
    "score": ("score one month or all with the champion", "--snapshot-date"),
    "monitor": (
        "measure drift and performance for one month or all",
        "--snapshot-date",
        "--past-champions",
    ),
    "monthly": (
        "the scheduled run for a month, by default the end date",
        *_CSV_OPTIONS,
        "--snapshot-date",
        "--end-date",
    ),
    "backfill": (
        "score and monitor a range of months",
        "--first-month",
        "--last-month",
    ),
    "refresh-labels": (
        "monitor again the months whose labels have matured",
        "--known-through",
    ),
    "review": (
        "decide from the monitoring evidence whether to retrain, and do so",
        "--no-refresh",
        "--output",
    ),
    "dashboard": (
        "publish the dashboard document, by default for the latest month",
        "--snapshot-date",
    ),
    "report": (
        "show a quality, selection or monitoring report on the stored tables",
        "name",
        "--output",
    ),
    "stream": (
        "keep a table current from arriving files",
        "job",
        "--inbox",
        "--progress",
        "--interval",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument("--datamart", required=True, help="root folder of the tables")
    parser.add_argument(
        "--model-bank", required=True, help="root folder of the saved models"
    )
    parser.add_argument(
        "--local", action="store_true", help="use a session sized for this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (summary, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _start_stream(
    args: argparse.Namespace, mart: Datamart, bank: ModelBank
) -> StreamingQuery:
    progress = arrivals.Progress(args.progress, args.interval)
    if args.job == "stability":
        scores_df = arrivals.score_stream(mart.spark, args.inbox)
        return scores.track_stability(scores_df, bank.versions.read(), mart, progress)
    if args.job == "clickstream":
        stream_df = arrivals.source_stream(mart.spark, "clickstream", args.inbox)
        return clickstream.aggregate_behaviour(stream_df, mart, progress)
    stream_df = arrivals.source_stream(mart.spark, "lms", args.inbox)
    if args.job == "bronze":
        return ledger.append_to_bronze(stream_df, mart.bronze["lms"], progress)
    if args.job == "silver":
        return ledger.upsert_silver(stream_df, "lms", mart, progress)
    if args.job == "labels":
        return ledger.upsert_labels(stream_df, mart, progress)
    sources = {name: mart.silver[name].read() for name in schemas.FEATURE_SOURCES}
    return ledger.score_applications(
        stream_df, sources, bank.champion(), mart, progress
    )


def _run_review(args: argparse.Namespace, mart: Datamart, bank: ModelBank) -> DataFrame:
    """Run the governance review and return it with any ``is_current`` row first, then newest version and month."""
    sort_cols = [F.desc("model_version"), F.desc("snapshot_date")]
    if args.no_refresh:
        review_df = governance.write_review(mart).orderBy(*sort_cols)
    else:
        review_df = governance.refresh_on_drift(mart, bank).orderBy(
            F.desc("is_current"), *sort_cols
        )
    if args.output:
        review_df.write.parquet(args.output)
    return review_df


def _run_command(args: argparse.Namespace, mart: Datamart, bank: ModelBank) -> object:
    csv_options = {}
    if "extracts" in args:
        csv_options = {
            "fold_case": args.fold_case,
            "multiline": not args.single_line,
            "monthly_files": args.monthly_files,
        }
    months = [args.snapshot_date] if getattr(args, "snapshot_date", None) else None
    match args.command:
        case "run":
            skip_flags = {
                "skip_model_store": args.skip_model_store,
                "skip_training": args.skip_training,
            }
            date_range = (args.start_date, args.end_date)
            return runs.full_run(
                mart,
                bank,
                args.extracts,
                *date_range,
                args.profile,
                **skip_flags,
                **csv_options,
            )
        case "bronze":
            return medallion.build_bronze(
                mart, args.extracts, args.force, **csv_options
            )
        case "silver":
            return medallion.build_silver(mart, args.force)
        case "gold":
            return medallion.build_gold(
                mart,
                args.start_date,
                args.end_date,
                not args.skip_model_store,
                args.force,
            )
        case "layers":
            gold_args = (args.start_date, args.end_date, not args.skip_model_store)
            return medallion.build_layers(
                mart, args.extracts, *gold_args, args.force, **csv_options
            )
        case "load":
            return deliveries.load_delivery(
                mart, args.extracts, args.start_date, args.end_date, **csv_options
            )
        case "adopt":
            versions_df = mart.spark.read.schema(schemas.MODEL_VERSIONS_SCHEMA).parquet(
                args.versions
            )
            return bank.adopt(
                versions_df,
                mart.spark.read.schema(schemas.MODEL_INPUTS_SCHEMA).parquet(
                    args.inputs
                ),
            )
        case "train":
            return training.train_champion(mart, bank)
        case "ensure-champion":
            return training.ensure_champion(mart, bank, args.force_refresh)
        case "score":
            return scoring.score_loans(mart, bank, months)
        case "monitor":
            monitoring.monitor_scores(mart, bank, months)
            return monitoring.monitor_features(mart, bank, months, args.past_champions)
        case "monthly":
            month = args.snapshot_date or args.end_date
            return runs.monthly_run(
                mart, bank, args.extracts, month, args.end_date, **csv_options
            )
        case "backfill":
            return {
                "months_without_loans": runs.backfill(
                    mart, bank, args.first_month, args.last_month
                )
            }
        case "refresh-labels":
            input_dfs = (
                mart.predictions.read(),
                mart.label_store.read(),
                bank.versions.read(),
            )
            return {
                "refreshed_months": monitoring.refresh_matured_months(
                    mart, *input_dfs, args.known_through
                )
            }
        case "review":
            return _run_review(args, mart, bank)
        case "dashboard":
            return dashboard.publish_dashboard(mart, bank, args.snapshot_date).drop(
                "content"
            )
        case "report":
            build_model_report = reports.MODEL_REPORTS.get(args.name)
            report_df = (
                build_model_report(mart, bank)
                if build_model_report
                else reports.REPORTS[args.name](mart)
            )
            return report_df.write.parquet(args.output) if args.output else report_df
        case "stream":
            return _start_stream(args, mart, bank).awaitTermination()


def _show_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, dict) and all(
        isinstance(report, DataFrame) for report in result.values()
    ):
        for name, report in result.items():
            print(name)
            _show_result(report)
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = local_session() if args.local else build_session()
    try:
        _show_result(
            _run_command(
                args, Datamart(spark, args.datamart), ModelBank(spark, args.model_bank)
            )
        )
    except RiskloomError as error:
        log.error("%s", error)
        return 1
    return 0
