"""Run the batch jobs from the command line."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from claimsieve.features.encoding import load_levels, save_levels
from claimsieve.features.files import FeatureFiles, read_features
from claimsieve.models.explanations import explain_scores
from claimsieve.models.oversampling import APPROXIMATE, EXACT
from claimsieve.models.store import import_model
from claimsieve.models.tuning import BOOSTING_GRID, FOREST_GRID
from claimsieve.plans import feature_build, scoring
from claimsieve.plans.backtest import backtest
from claimsieve.plans.feature_store import FeatureStore
from claimsieve.plans.full_run import FULL_MODELS, QUICK_MODELS, run_all
from claimsieve.plans.training import MODELS, Lineup, train_and_save
from claimsieve.schema import extend_schemas
from claimsieve.session import build_session
from claimsieve.sources.csv_delivery import CsvPaths
from claimsieve.sources.database import Database, TableNames, export_database
from claimsieve.sources.tables import read_tables
from claimsieve.storage import write_table

# Credentials come from the environment, which keeps them out of process lists and shell history.
_CREDENTIAL_ENV_VARS = {
    "user": "CLAIMSIEVE_DB_USER",
    "password": "CLAIMSIEVE_DB_PASSWORD",
}

_PARQUET_HELP = "folder with the four input tables as <name>.parquet"
_NUMERIC_COLUMNS_HELP = (
    'further numeric CSV columns by file kind, such as {"bene": ["Falls"]}'
)
_INPUT_ORDER = "beneficiary, inpatient, outpatient and labels"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimsieve").setLevel(logging.INFO)
    options.job(build_session(options.master), options)


def _cmd_features(spark: SparkSession, options: Namespace) -> None:
    """Build the provider features and write them as CSV."""
    levels = load_levels(spark, options.levels) if options.levels else None
    if options.csv:
        paths = CsvPaths(*options.csv)
        schemas = extend_schemas(options.numbers)
        feature_build.build_features_from_csv(
            spark, paths, options.out, levels, options.strict, schemas, options.discover
        )
    else:
        feature_build.build_features(
            read_tables(spark, options.parquet), options.out, levels
        )


def _levels(spark: SparkSession, options: Namespace) -> None:
    """Save a batch's category levels so that later batches are encoded consistently."""
    save_levels(read_tables(spark, options.parquet), options.out)


def _cmd_refresh(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a stored feature table with one delivery of claims."""
    FeatureStore(spark, options.out).apply(
        options.delivery, read_tables(spark, options.parquet)
    )


def _cmd_train(spark: SparkSession, options: Namespace) -> None:
    """Fit, tune and rank nine models and save three, or fit and save the selected models."""
    files = FeatureFiles(options.features)
    output_dir = options.out
    paths = options.csv or (files.features, files.labels)
    config = Lineup(
        options.only,
        options.forest_grid,
        options.boosting_grid,
        neighbours=APPROXIMATE if options.approximate_neighbours else EXACT,
    )
    result = train_and_save(
        spark, *paths, f"{output_dir}/models", f"{output_dir}/reports", config
    )
    result.leaderboard.orderBy("f1_rank").show(truncate=False)


def _cmd_import(spark: SparkSession, options: Namespace) -> None:
    """Import an externally saved MLlib model into a model folder, adding it to the ensemble."""
    import_model(spark, options.model, options.name, options.features, options.out)


def _cmd_explain(spark: SparkSession, options: Namespace) -> None:
    """Compute feature contributions to each provider's scores and write them as Parquet."""
    write_table(
        explain_scores(read_features(spark, options.merged), options.models),
        options.out,
    )


def _cmd_backtest(spark: SparkSession, options: Namespace) -> None:
    """Rerun feature building, training and scoring on the claims known as of each cutoff date."""
    backtest(read_tables(spark, options.parquet), options.cutoffs, options.out)


def _cmd_score(spark: SparkSession, options: Namespace) -> None:
    """Apply the saved models and write the predictions."""
    models_dir = options.models
    output_dir = options.out
    if options.merged:
        scoring.score_feature_csv(spark, options.merged, models_dir, output_dir)
    elif options.csv:
        paths = CsvPaths(*options.csv)
        schemas = extend_schemas(options.numbers)
        scoring.score_csv_delivery(
            spark, paths, models_dir, output_dir, layouts=schemas
        )
    elif options.jdbc:
        scoring.score_database(
            spark,
            _database_from_options(options),
            models_dir,
            output_dir,
            TableNames(*options.tables),
        )
    else:
        scoring.score_tables(
            read_tables(spark, options.parquet, with_labels=False),
            models_dir,
            output_dir,
        )


def _cmd_export(spark: SparkSession, options: Namespace) -> None:
    """Export the four database tables to CSV."""
    export_database(
        spark, _database_from_options(options), options.out, TableNames(*options.tables)
    )


def _cmd_run(spark: SparkSession, options: Namespace) -> None:
    """Build features, fit three models and score, resuming an earlier run in the same folder."""
    learners = QUICK_MODELS if options.quick else FULL_MODELS
    run_all(read_tables(spark, options.parquet), options.out, learners)


def _database_from_options(options: Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(options.jdbc, credentials)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimsieve", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--out", required=True, help="output folder")
        subparser.set_defaults(job=job)
        return subparser

    features_parser = add_command("features", _cmd_features)
    source_group = features_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--parquet", help=_PARQUET_HELP)
    source_group.add_argument("--csv", nargs=4, metavar="PATH", help=_INPUT_ORDER)
    features_parser.add_argument("--levels", help="output folder of the levels command")
    features_parser.add_argument(
        "--strict", action="store_true", help="fail on any faulty CSV line"
    )
    features_parser.add_argument(
        "--discover", action="store_true", help="follow the CSV files' headers"
    )

    add_command("levels", _levels).add_argument(
        "--parquet", required=True, help=_PARQUET_HELP
    )

    refresh_parser = add_command("refresh", _cmd_refresh)
    refresh_parser.add_argument("--parquet", required=True, help=_PARQUET_HELP)
    refresh_parser.add_argument(
        "--delivery", required=True, help="its id; a known one is ignored"
    )

    train_parser = add_command("train", _cmd_train)
    source_group = train_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--features", help="output folder of the features command"
    )
    source_group.add_argument(
        "--csv", nargs=2, metavar="PATH", help="a feature file and a label file"
    )
    train_parser.add_argument(
        "--only", nargs="+", choices=MODELS, default=(), help="the models to fit"
    )
    train_parser.add_argument(
        "--approximate-neighbours", action="store_true", help="when oversampling"
    )
    train_parser.add_argument(
        "--forest-grid", type=json.loads, default=FOREST_GRID, metavar="JSON"
    )
    train_parser.add_argument(
        "--boosting-grid", type=json.loads, default=BOOSTING_GRID, metavar="JSON"
    )

    import_parser = add_command("import", _cmd_import)
    import_parser.add_argument(
        "--model", required=True, help="a saved MLlib classifier or pipeline"
    )
    import_parser.add_argument(
        "--name", required=True, help="its name in the folder of models"
    )
    import_parser.add_argument(
        "--features", nargs="+", required=True, help="its features, in order"
    )

    explain_parser = add_command("explain", _cmd_explain)
    explain_parser.add_argument("--merged", required=True, help="merged feature CSV")
    explain_parser.add_argument(
        "--models", required=True, help="folder of saved models"
    )

    backtest_parser = add_command("backtest", _cmd_backtest)
    backtest_parser.add_argument("--parquet", required=True, help=_PARQUET_HELP)
    backtest_parser.add_argument(
        "--cutoffs", nargs="+", required=True, type=date.fromisoformat
    )

    score_parser = add_command("score", _cmd_score)
    score_parser.add_argument("--models", required=True, help="folder of saved models")
    source_group = score_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--merged", help="merged feature CSV")
    source_group.add_argument(
        "--parquet", help="folder of input tables; scores every billing provider"
    )
    source_group.add_argument(
        "--csv", nargs="+", metavar="PATH", help=f"{_INPUT_ORDER} (optional)"
    )
    source_group.add_argument("--jdbc", metavar="URL")

    for csv_parser in (features_parser, score_parser):
        csv_parser.add_argument(
            "--numbers", type=json.loads, default={}, help=_NUMERIC_COLUMNS_HELP
        )

    export_parser = add_command("export", _cmd_export)
    export_parser.add_argument("--jdbc", required=True, metavar="URL")
    for jdbc_parser in (score_parser, export_parser):
        jdbc_parser.add_argument("--tables", nargs="+", default=(), help=_INPUT_ORDER)

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("--parquet", required=True, help=_PARQUET_HELP)
    run_parser.add_argument(
        "--quick", action="store_true", help="fit much smaller models"
    )
    return parser
