"""Find the students who may lose a scholarship: ingest marks, train models, score and report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewatch.jobs.dashboard import refresh_dashboard
from gradewatch.jobs.ingestion import ingest
from gradewatch.jobs.repair import repair
from gradewatch.jobs.retraining import retrain_if_due
from gradewatch.jobs.standings import publish_standings
from gradewatch.jobs.targets import train_for_target
from gradewatch.jobs.training import train_and_register
from gradewatch.jobs.uploads import SCORED_FILES, score_uploads
from gradewatch.models.catalog import NoModelError
from gradewatch.models.training_set import NotEnoughDataError, TrainingSettings
from gradewatch.operators.preparation import FeatureSet
from gradewatch.operators.registry import get_importances_by_version
from gradewatch.operators.what_if import predict
from gradewatch.plans.directory import get_named_queries
from gradewatch.schema import (
    ACADEMIC_RECORDS,
    COURSE_MARKS,
    MODEL_KINDS,
    SCORING_ROWS,
    WHAT_IF_PROFILES,
    MissingColumnsError,
    require_columns,
)
from gradewatch.session import build_session
from gradewatch.sources.csv_files import (
    read_csv_by_header,
    read_lines,
    read_multi_line_records,
)
from gradewatch.sources.journal import Journal
from gradewatch.sources.models_folder import ModelsFolder
from gradewatch.sources.publication import Publication
from gradewatch.sources.record_store import RecordStore
from gradewatch.sources.tables import TableFolder, read_stored_columns, read_stream
from gradewatch.streaming.marks import ingest_continuously
from gradewatch.streaming.retraining import retrain_as_store_grows
from gradewatch.streaming.scoring import score_requests

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_TRAINING_OPTIONS = ("seed", "forest_trees", "forest_max_rows", "boosting_stages")
_PATH_OPTIONS = {
    "input": "input file, folder or glob",
    "store": "folder of the record store",
    "models": "models folder",
    "output": "folder for the results",
    "tables": "folder that holds the input tables as NAME.parquet",
    "marks": "folder in which Parquet files of course marks arrive, each with whole runs",
    "requests": "folder in which Parquet files of score requests arrive",
}


def _read_input(
    spark: SparkSession, options: argparse.Namespace, schema: StructType
) -> DataFrame:
    if options.format == "csv":
        return read_csv_by_header(spark, options.input, schema)
    return read_stored_columns(spark, [options.input], schema)


def _optional_publication(spark: SparkSession, path: str | None) -> Publication | None:
    return Publication(spark, path) if path else None


def _publish_table(spark: SparkSession, path: str, name: str, df: DataFrame) -> None:
    Publication(spark, path).publish(**{name: df})
    log.info("Wrote %s/%s", path, name)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Grade and label course marks, and store them."""
    marks_df = _read_input(
        spark, options, ACADEMIC_RECORDS if options.labelled else COURSE_MARKS
    )
    if options.run_id:
        marks_df = marks_df.withColumn("run_id", F.lit(options.run_id))
    store = RecordStore(spark, options.store)
    exports = _optional_publication(spark, options.csv)
    batch = ingest(
        marks_df,
        store,
        exports,
        reset=options.mode == "reset",
        labelled=options.labelled,
        delivery_id=options.delivery_id,
    )
    batch.summary().orderBy("run_id").show(truncate=False)


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a store, and optionally a models folder, from already labelled tables."""
    tables = TableFolder(spark, options.tables)
    RecordStore(spark, options.store).import_tables(
        tables.read_as_stored("academic_records"), tables.read("data_runs")
    )
    if options.models:
        models = ModelsFolder(spark, options.models)
        models.import_catalog(tables.catalog())
        models.move_marker(tables.marker())


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate the store's course rows, relabel complete semesters and update the ledger's row counts."""
    repair(RecordStore(spark, options.store))


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the three candidate models on the whole store, and register the best."""
    store = RecordStore(spark, options.store)
    store.require()
    train_and_register(
        store.records_as_stored(),
        ModelsFolder(spark, options.models),
        _build_training_settings(options),
    )


def _run_retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train only if the store has runs not yet processed for the models folder."""
    retrain_if_due(
        RecordStore(spark, options.store),
        ModelsFolder(spark, options.models),
        _build_training_settings(options),
    )


def _run_train_target(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit, evaluate and save a model for any 0/1 column of a Parquet table."""
    features = FeatureSet(tuple(options.categorical), tuple(options.numeric))
    settings = replace(
        _build_training_settings(options),
        target=options.target,
        features=features,
        test_share=options.test_share,
    )
    train_for_target(
        spark.read.parquet(options.input),
        Publication(spark, options.output),
        settings,
        options.kind,
    )


def _run_importances(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the feature importances of every registered model."""
    catalog = ModelsFolder(spark, options.models).catalog()
    _publish_table(
        spark,
        options.output,
        "importances",
        get_importances_by_version(catalog.registry, catalog.artifacts),
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score CSV files with the latest model."""
    latest_model = ModelsFolder(spark, options.models).latest()
    output = _optional_publication(spark, options.output)
    reader = read_multi_line_records if options.multi_line else read_lines
    score_uploads(reader(spark, options.input), latest_model, output)
    if output:
        log.info("Wrote %s/%s", output.path, SCORED_FILES)


def _run_what_if(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a prediction and its top factors for each what-if profile."""
    profiles_df = _read_input(spark, options, WHAT_IF_PROFILES)
    require_columns(profiles_df, tuple(WHAT_IF_PROFILES.names))
    predictions_df = predict(
        profiles_df, ModelsFolder(spark, options.models).latest().model
    )
    _publish_table(spark, options.output, "verdicts", predictions_df)


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the tables behind the dashboard."""
    records_df = RecordStore(spark, options.store).records()
    catalog = ModelsFolder(spark, options.models).catalog()
    refresh_dashboard(records_df, catalog, Publication(spark, options.output))[
        "kpi"
    ].show()


def _run_standings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish every student's standing and risk history as CSV."""
    store = RecordStore(spark, options.store)
    store.require()
    publish_standings(store.records(), Publication(spark, options.output))


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the ingestion, retraining and scoring streams concurrently until stopped. Requires a registered model."""
    store = RecordStore(spark, options.store)
    models = ModelsFolder(spark, options.models)
    log.info("Starting with model version %d", models.latest().version)
    marks_df = read_stream(spark, options.marks, COURSE_MARKS, whole_runs=True)
    requests_df = read_stream(spark, options.requests, SCORING_ROWS)
    streams = [
        ingest_continuously(marks_df, store, options.interval),
        retrain_as_store_grows(
            store, models, _build_training_settings(options), options.interval
        ),
        score_requests(
            requests_df, models.latest, Journal(spark, options.output), options.interval
        ),
    ]
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for stream in streams:
            stream.stop()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result_df = get_named_queries()[options.name](spark, options.tables)
    if options.output:
        _publish_table(spark, options.output, options.name, result_df)
    else:
        result_df.show()


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{setting: getattr(options, setting) for setting in _TRAINING_OPTIONS}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gradewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    defaults = TrainingSettings()

    def add_command(
        name: str, handler: Command, *paths: str, optional: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for path in filter(None, (*paths, optional)):
            subparser.add_argument(
                f"--{path}", required=path != optional, help=_PATH_OPTIONS[path]
            )
        return subparser

    ingest_parser = add_command("ingest", _run_ingest, "input", "store")
    ingest_parser.add_argument(
        "--mode", choices=("append", "reset"), default="append", help="default: append"
    )
    ingest_parser.add_argument(
        "--csv", help="folder for a CSV copy of each delivered run"
    )
    ingest_parser.add_argument(
        "--labelled",
        action="store_true",
        help="keep the grades and labels that the rows have",
    )
    ingest_parser.add_argument(
        "--run-id", help="store all rows as this run, whatever run_id they carry"
    )
    ingest_parser.add_argument(
        "--delivery-id", help="a name under which the delivery is stored at most once"
    )
    add_command("import", _run_import, "tables", "store", optional="models")
    add_command("repair", _run_repair, "store")
    train_parser = add_command("train", _run_train, "store", "models")
    retrain_parser = add_command("retrain", _run_retrain, "store", "models")
    target_parser = add_command("train-target", _run_train_target, "input", "output")
    target_parser.add_argument("--target", required=True, help="the column to predict")
    for kind in ("categorical", "numeric"):
        target_parser.add_argument(
            f"--{kind}",
            nargs="*",
            default=(),
            metavar="COLUMN",
            help=f"the {kind} features",
        )
    target_parser.add_argument(
        "--kind",
        choices=MODEL_KINDS,
        default=MODEL_KINDS[0],
        help="default: %(default)s",
    )
    target_parser.add_argument(
        "--test-share",
        type=float,
        default=defaults.test_share,
        help="default: %(default)s",
    )
    add_command("importances", _run_importances, "models", "output")
    score_parser = add_command(
        "score", _run_score, "input", "models", optional="output"
    )
    score_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    what_if_parser = add_command("what-if", _run_what_if, "input", "models", "output")
    add_command("dashboard", _run_dashboard, "store", "models", "output")
    add_command("standings", _run_standings, "store", "output")
    live_parser = add_command(
        "live", _run_live, "marks", "requests", "store", "models", "output"
    )
    live_parser.add_argument(
        "--interval",
        default="1 minute",
        help="how often to look for files; default: 1 minute",
    )
    query_parser = add_command("query", _run_query, "tables", optional="output")
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in get_named_queries().items()
    )

    for subparser in (ingest_parser, what_if_parser):
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="default: parquet",
        )
    for subparser in (train_parser, retrain_parser, target_parser, live_parser):
        for setting in _TRAINING_OPTIONS:
            flag = f"--{setting.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=int,
                default=getattr(defaults, setting),
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with an error message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gradewatch").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (
        AnalysisException,
        OSError,
        MissingColumnsError,
        NoModelError,
        NotEnoughDataError,
    ) as error:
        raise SystemExit(f"gradewatch: {error}") from error
