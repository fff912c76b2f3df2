"""Run the churn jobs from the command line. Cluster settings come from spark-submit."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs import churn, estimates, features, ingest, updates
from lapsewatch.jobs.promotion import Candidate
from lapsewatch.model.splitting import ClassBalanceError
from lapsewatch.model.tone import ToneModel
from lapsewatch.model.training import ChurnModel, train
from lapsewatch.plans.features import get_row_key
from lapsewatch.queries.catalog import all_queries
from lapsewatch.schemas import MissingColumnsError
from lapsewatch.session import create_session_builder
from lapsewatch.settings import FeatureSettings, ModelSettings
from lapsewatch.sources.feature_csv import read_feature_csv
from lapsewatch.sources.files import decode_files, read_files, stream_files
from lapsewatch.sources.quoted_csv import HeaderMismatchError
from lapsewatch.sources.tables import Tables, read_stop_words
from lapsewatch.sources.workbooks import PROGRAM_LAYOUT, ROSTER_LAYOUT
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.reports import RunOutputs
from lapsewatch.streaming import files as file_streams
from lapsewatch.streaming import tables as table_streams
from lapsewatch.streaming.notes import score_note_stream
from lapsewatch.streaming.sinks import StreamJob

_LAYOUTS = {"programs": PROGRAM_LAYOUT, "roster": ROSTER_LAYOUT}
_INPUT_ERRORS = (
    MissingColumnsError,
    HeaderMismatchError,
    ClassBalanceError,
    updates.ChangedExportError,
    FileNotFoundError,
)


def run_workbooks(spark: SparkSession, args: Namespace) -> None:
    """From folders of ODS exports and XLSX rosters to the programs likely to cancel."""
    finished = churn.run_from_workbooks(
        read_files(spark, args.exports, PROGRAM_LAYOUT.extension),
        read_files(spark, args.rosters, ROSTER_LAYOUT.extension),
        read_stop_words(spark, args.stop_words),
        args.output,
        args.run_date,
        _settings(FeatureSettings, args),
        _settings(ModelSettings, args),
        business_headers=args.business_headers,
    )
    _print_summary(finished.outputs)


def run(spark: SparkSession, args: Namespace) -> None:
    """From the landed export and roster to the programs likely to cancel."""
    finished = churn.run_from_tables(
        *Tables(spark, args.tables).raw_inputs(),
        args.output,
        args.run_date,
        _settings(FeatureSettings, args),
        _settings(ModelSettings, args),
        business_headers=args.business_headers,
    )
    _print_summary(finished.outputs)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """From prepared features to the programs likely to cancel."""
    prepared = _read_features(spark, args.prepared)
    settings = _settings(ModelSettings, args)
    finished = churn.run_from_features(
        prepared, args.output, args.run_date, settings, args.business_headers
    )
    _print_summary(finished.outputs)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Check a published run against the cancellations in later exports."""
    later = Tables(spark, args.tables).read("program_updates")
    churn.backtest(RunOutputs(spark, args.output, args.run_date), later).read(
        "quality"
    ).show()


def fit(spark: SparkSession, args: Namespace) -> None:
    """Train on prepared features and save the model."""
    prepared = _read_features(spark, args.prepared)
    model, _ = train(prepared, get_row_key(prepared), _settings(ModelSettings, args))
    model.save(Output(spark, args.output))


def promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain with new feature files, and replace the saved model if the new one does better."""
    prepared = _read_features(spark, args.prepared)
    files = decode_files(read_files(spark, args.files, "csv"))
    in_use = Output(spark, args.model)
    trials = Output(spark, args.output)
    print(f"model in use: {in_use.current()}")
    Candidate.fit(prepared, files, _settings(ModelSettings, args)).challenge(
        in_use, trials
    )
    trials.read("decision").show()


def estimate(spark: SparkSession, args: Namespace) -> None:
    """Fit one of the small models, and write its estimates with how good they are."""
    tables = Tables(spark, args.tables)
    if args.subject == "tenures":
        built = features.write_feature_table(
            *tables.raw_inputs(), f"{args.output}/features"
        )
        estimates.write_remaining_tenures(built, args.output)
    elif args.subject == "fees":
        estimates.write_fee_estimates(tables.read("program_export"), args.output)
    elif args.subject == "tones":
        estimates.write_note_sentiment(
            tables.read("program_notes"), tables.stop_words(), args.output
        )
    elif args.subject == "matches":
        export = tables.read("program_export")
        estimates.write_holder_matches(export, tables.stop_words(), args.output)
    elif args.subject == "customers":
        estimates.write_customers(
            tables.read("program_export"), tables.stop_words(), args.output
        )
    elif args.subject == "scorecard":
        estimates.write_scorecard(tables.read("prepared_features"), args.output)
    else:
        estimates.write_target_encoding(tables.read("prepared_features"), args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a folder of feature CSV files with a saved model."""
    churn.score_files(
        decode_files(read_files(spark, args.files, "csv")), args.model, args.output
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Land a folder of delivered files as a typed table, and list what was rejected."""
    if args.kind in _LAYOUTS:
        layout = _LAYOUTS[args.kind]
        ingest.land_workbooks(
            read_files(spark, args.files, layout.extension), layout, args.output
        )
    else:
        ingest.land_feature_folder(spark, args.files, args.output)


def build_features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table, and the export rows and payloads that it leaves out."""
    export, roster, stop_words = Tables(spark, args.tables).raw_inputs()
    settings = _settings(FeatureSettings, args)
    features.write_feature_table(
        export, roster, stop_words, f"{args.output}/table", settings
    )
    features.quarantine_excluded_rows(
        export, roster, stop_words, f"{args.output}/rows", settings
    )
    features.quarantine_payloads(export, f"{args.output}/payloads")


def apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored programs, status history and feature table up to the latest export."""
    tables = Tables(spark, args.tables)
    export, roster, stop_words = tables.raw_inputs()
    later = updates.build_incremental_batches(tables.read("program_updates"))
    export_mark, roster_mark = (
        updates.table_fingerprint(tables, name, f"{args.output}/inputs")
        for name in ("program_export", "member_roster")
    )
    deliveries = [updates.build_initial_batch(export, export_mark), *later]
    for name, apply in (
        ("current", updates.merge_exports),
        ("history", updates.extend_history),
    ):
        table = apply(spark, deliveries, f"{args.output}/{name}")
        if args.compact:
            table.compact()
    settings = _settings(FeatureSettings, args)
    store = updates.FeatureStore(spark, f"{args.output}/features", stop_words, settings)
    store.create(export, roster, export_mark, roster_mark)
    store.refresh(later)


def stream_table(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current as files are added to an input table."""
    tables = Tables(spark, args.tables)
    if args.job == "programs":
        job = table_streams.deduplicate_programs(
            tables.stream("program_export"), args.output
        )
    elif args.job == "invoices":
        job = table_streams.summarize_invoices(
            tables.stream("program_updates"), args.output
        )
    elif args.job == "cancellations":
        job = table_streams.count_cancellations(
            tables.stream("program_updates"), args.output
        )
    else:
        roster = tables.stream("member_roster")
        job = table_streams.validate_households(
            roster, tables.stop_words(), args.output
        )
    _run_streaming_job(job, args.every)


def stream_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Land workbooks as they arrive in a folder."""
    layout = _LAYOUTS[args.layout]
    arriving = stream_files(spark, args.files, layout.extension)
    _run_streaming_job(
        file_streams.ingest_workbook_stream(arriving, layout, args.output), args.every
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score feature CSV files as they arrive in a folder, and keep a watchlist."""
    arriving = decode_files(stream_files(spark, args.files, "csv"))
    job = file_streams.score_file_stream(
        arriving, lambda: ChurnModel.load(Output(spark, args.model)), args.output
    )
    _run_streaming_job(job, args.every)


def stream_notes(spark: SparkSession, args: Namespace) -> None:
    """Score service notes from their text as they arrive, with the scorer of `estimate tones`."""
    arriving = Tables(spark, args.tables).stream("program_notes")
    saved = Output(spark, args.model)
    _run_streaming_job(
        score_note_stream(arriving, lambda: ToneModel.load(saved), args.output),
        args.every,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Write a ready-made query's result as the table `result`, and show its first rows."""
    result = all_queries()[args.name](spark, args.tables)
    Output(spark, args.output).write({"result": result}).read("result").show(
        truncate=40
    )


def _read_features(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_feature_csv(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def _settings(kind: type, args: Namespace):
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _names(listed: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in listed.split(","))


def _print_summary(outputs: RunOutputs) -> None:
    for name, value in outputs.read_summary().items():
        print(f"{name}: {value}")
    print(f"published: {outputs.path}")


def _run_streaming_job(job: StreamJob, interval: str | None) -> None:
    if interval is None:
        job.catch_up()
    else:
        job.start(interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    def path(meaning: str) -> dict:
        return {"required": True, "metavar": "PATH", "help": meaning}

    arguments = {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "kind": {"choices": [*_LAYOUTS, "features"]},
        "layout": {"choices": list(_LAYOUTS)},
        "job": {"choices": ["programs", "invoices", "cancellations", "households"]},
        "subject": {
            "choices": [
                "tenures",
                "fees",
                "tones",
                "matches",
                "customers",
                "scorecard",
                "rates",
            ]
        },
        "--tables": path("folder with the input tables, each as <name>.parquet"),
        "--exports": path("folder of ODS program exports"),
        "--rosters": path("folder of XLSX member rosters"),
        "--features": path(
            "prepared features: CSV if the path ends in .csv, else Parquet"
        )
        | {"dest": "prepared"},
        "--files": path("folder of delivered files"),
        "--model": path("folder of a saved model"),
        "--output": path("folder for the results"),
        "--stop-words": {
            "metavar": "PATH",
            "help": "text, one word per line (default: Spark's)",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "yyyy-mm-dd",
        },
        "--business-headers": {
            "action": "store_true",
            "help": "head the CSV in camel case",
        },
        "--compact": {
            "action": "store_true",
            "help": "rewrite the tables so that they read fast",
        },
        "--every": {"help": 'keep running at an interval such as "5 minutes"'},
    }
    parser = argparse.ArgumentParser("lapsewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable, *names: str, settings: Sequence[type] = ()) -> None:
        title = action.__name__.replace("_", "-")
        command = commands.add_parser(
            title, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for name in (*names, "--output"):
            command.add_argument(name, **arguments[name])
        for kind in settings:
            for field in fields(kind):
                is_list = field.name == "features"
                command.add_argument(
                    (
                        "--model-columns"
                        if is_list
                        else "--" + field.name.replace("_", "-")
                    ),
                    dest=field.name,
                    type=_names if is_list else field.type,
                    default=field.default,
                    help="separated by commas" if is_list else "default: %(default)s",
                )

    both = FeatureSettings, ModelSettings
    dated = "--run-date", "--business-headers"
    add(run_workbooks, "--exports", "--rosters", "--stop-words", *dated, settings=both)
    add(run, "--tables", *dated, settings=both)
    add(retrain, "--features", *dated, settings=[ModelSettings])
    add(backtest, "--tables", "--run-date")
    add(fit, "--features", settings=[ModelSettings])
    add(promote, "--features", "--files", "--model", settings=[ModelSettings])
    add(estimate, "subject", "--tables")
    add(score, "--files", "--model")
    add(land, "kind", "--files")
    add(build_features, "--tables", settings=[FeatureSettings])
    add(apply_updates, "--tables", "--compact", settings=[FeatureSettings])
    add(stream_table, "job", "--tables", "--every")
    add(stream_workbooks, "layout", "--files", "--every")
    add(stream_scores, "--files", "--model", "--every")
    add(stream_notes, "--tables", "--model", "--every")
    add(query, "name", "--tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Input that a job can't work with ends it with a plain message."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    try:
        args.action(create_session_builder().getOrCreate(), args)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"lapsewatch: {error}") from error
