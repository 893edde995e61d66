"""Command-line interface with one subcommand per job. Arguments are derived from the job function's signature."""

import argparse
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from clicksieve.operators.features import Counting
from clicksieve.plans import (
    address_history,
    champion,
    daily,
    encoded_trees,
    evaluation,
    feature_store,
    graph_model,
    graph_scoring,
    ingestion,
    monitoring,
    preprocessing,
    retraining,
    stages,
    streams,
    traffic,
    tree_features,
    tree_model,
)
from clicksieve.session import build_session
from clicksieve.sources import files


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_folder: str | None = None
) -> None:
    """Run a query such as traffic.daily_traffic and show its first rows, or write it to a table named after it."""
    try:
        query = pkgutil.resolve_name(f"clicksieve.plans.{name}")
    except (AttributeError, ValueError) as error:
        raise SystemExit(
            f"there is no query {name!r}; the README lists them by module"
        ) from error
    result_df = query(spark, data_dir)
    if output_folder is None:
        result_df.show(truncate=False)
    else:
        files.write_table(result_df, files.join(output_folder, query.__name__))


COMMANDS: dict[str, Callable] = {
    "workflow": stages.run_workflow,
    "ingest": ingestion.run_csv_ingestion,
    "validate": ingestion.run_validation,
    "bucket": ingestion.run_bucketing,
    "arrange-by-address": address_history.run_address_layout,
    "address-history": address_history.run_address_history,
    "update-app-totals": traffic.run_app_totals_update,
    "preprocess": preprocessing.run_preprocessing,
    "append-dates": daily.run_daily_append,
    "train": graph_model.run_graph_training,
    "calibrate": graph_scoring.run_calibration,
    "score": graph_scoring.run_bulk_scoring,
    "retrain": retraining.run_retraining,
    "attack": graph_model.run_robustness_benchmark,
    "prepare-tree-sets": tree_features.run_training_set_preparation,
    "normalize": tree_features.run_normalization,
    "train-trees": tree_model.run_tree_training,
    "regularize-trees": tree_model.run_leaf_regularization,
    "train-encoded-trees": encoded_trees.run_encoded_tree_training,
    "submit": tree_model.run_submission,
    "tune-thresholds": evaluation.run_threshold_tuning,
    "publish": feature_store.run_publishing,
    "drift": monitoring.run_drift_evaluation,
    "train-serving-model": streams.run_serving_model_training,
    "serve": streams.run_serving,
    "serve-files": streams.run_file_serving,
    "serve-monitored": champion.run_monitored_serving,
    "serving-reports": champion.run_serving_reports,
    "stream": streams.run_stream,
    "stream-upserts": streams.run_store_upserts,
    "stream-drift": streams.run_drift_monitor,
    "query": run_query,
}

# Parameters of other types, such as model configs, are only available through the Python API.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    Counting: Counting,
    datetime: datetime.fromisoformat,
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=_ARGUMENT_PARSERS[arg_type])
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif arg_type in _ARGUMENT_PARSERS:
        parser.add_argument(
            option, type=_ARGUMENT_PARSERS[arg_type], default=parameter.default
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="clicksieve", description="Ad-click fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its summary as JSON if it returns one."""
    options = vars(build_parser().parse_args(argv))
    result = COMMANDS[options.pop("command")](spark or build_session(), **options)
    if isinstance(result, (dict, list, int)):
        print(json.dumps(result))
