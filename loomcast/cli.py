"""Command-line interface with one subcommand per job. Run `python -m loomcast --help` for the list."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loomcast.errors import InputError
from loomcast.features.styles import Styles
from loomcast.plans import (
    diagnosis,
    exploration,
    feature_build,
    ingestion,
    overview,
    planning,
    season,
    training,
    validation,
)
from loomcast.queries import (
    demand,
    loading,
    looks,
    modelling,
    preparation,
    profiling,
    review,
)
from loomcast.queries import planning as planning_queries
from loomcast.runtime import clear_scratch, log
from loomcast.sources import schemas
from loomcast.sources.delivered import read_text_files
from loomcast.sources.outputs import write_table
from loomcast.sources.tables import read_anchors, read_history
from loomcast.streaming import products, reports
from loomcast.streaming.flow import read_file_stream

PREVIEW_ROWS = 20

# Default session config, applied unless already set by the cluster or `spark-submit`.
SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

STREAMS = {
    "latest-weeks": (schemas.FEED, reports.track_latest_weeks),
    "family-demand": (schemas.FEED, reports.track_family_demand),
    "launch-velocity": (schemas.FEED, reports.track_launch_velocity),
    "production-plan": (schemas.SCORES, products.track_production_plan),
}


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in analyses that run on a data directory, keyed by name."""
    modules = (
        loading,
        preparation,
        demand,
        looks,
        modelling,
        planning_queries,
        review,
        profiling,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def analyse(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    rounds: int | None = None,
    trials: int | None = None,
) -> DataFrame:
    """Run a built-in analysis on a directory of input tables and write the result."""
    analysis = analyses()[name]
    overrides = {
        option: value
        for option, value in (("rounds", rounds), ("trials", trials))
        if value is not None
    }
    if unsupported := sorted(overrides.keys() - inspect.signature(analysis).parameters):
        raise InputError(f"The analysis {name} takes no {' or '.join(unsupported)}.")
    return write_table(analysis(spark, data_dir, **overrides), output)


def ingest_history(spark: SparkSession, delivered: str, output: str) -> DataFrame:
    """Load semicolon-separated history files into `rows` and write malformed lines to `quarantine`."""
    return (
        ingestion.ingest_history(read_text_files(spark, delivered), output)
        .groupBy("status")
        .count()
    )


def ingest_catalogue(spark: SparkSession, delivered: str, output: str) -> DataFrame:
    """Load semicolon-separated catalogue files into `rows` and write malformed lines to `quarantine`."""
    return (
        ingestion.ingest_catalogue(read_text_files(spark, delivered), output)
        .groupBy("status")
        .count()
    )


def follow(
    spark: SparkSession,
    table: str,
    inbox: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a table from a file stream of weekly reports or scores."""
    schema, start_stream = STREAMS[table]
    return start_stream(
        read_file_stream(spark, inbox, schema, files_per_batch), output, every=every
    ).finish()


def follow_catalogue(
    spark: SparkSession,
    inbox: str,
    history: str,
    anchors: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich a file stream of new products with their style cluster and its historical launch velocity."""
    catalogue = read_file_stream(spark, inbox, schemas.CATALOGUE, files_per_batch)
    lookups = products.StyleLookups.of(
        read_history(spark, history), Styles.from_anchors(read_anchors(spark, anchors))
    )
    return products.track_product_styles(catalogue, lookups, output, every).finish()


COMMANDS = {
    "ingest-history": ingest_history,
    "ingest-catalogue": ingest_catalogue,
    "merge-reports": ingestion.upsert_weekly_reports,
    "explore": exploration.explore_history,
    "build-features": feature_build.build_features,
    "build-history-features": feature_build.build_history_features,
    "build-catalogue-features": feature_build.build_catalogue_features,
    "build-channel-features": feature_build.build_channel_features,
    "build-anchored-features": feature_build.build_anchored_features,
    "overview": overview.model_overview,
    "validate": validation.validate_without_leakage,
    "train": training.train_and_forecast,
    "train-with-lags": training.train_and_forecast_with_lags,
    "forecast": training.forecast_from_saved_models,
    "plan": planning.plan_production,
    "apply-minimums": planning.apply_group_minimums,
    "report": planning.report_on_plan,
    "diagnose": diagnosis.diagnose_low_forecasts,
    "explain": diagnosis.explain_low_forecasts,
    "season": season.forecast_and_diagnose,
    "follow": follow,
    "follow-catalogue": follow_catalogue,
    "analyse": analyse,
}


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


# The argparse options for each job parameter. Defaults come from the job's signature.
OPTIONS = {
    "history": {
        "help": "the weekly history; raw or processed, as the job's description says"
    },
    "catalogue": {
        "help": "the new products; raw or processed, as the job's description says"
    },
    "scores": {"help": "the weekly scores"},
    "feed": {"help": "the weekly reports"},
    "anchors": {"help": "the style anchors"},
    "plan": {"help": "the stored production plan"},
    "models": {"help": "the folder of saved models"},
    "fitted": {"help": "the `fitted` folder of an earlier feature build"},
    "delivered": {"help": "a delivered text file, or a folder of them"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "data_dir": {"help": "a folder with the input tables under their standard names"},
    "output": {"help": "where to write"},
    "name": {
        "choices": sorted(analyses()),
        "metavar": "NAME",
        "help": "the analysis: %(choices)s",
    },
    "table": {"choices": list(STREAMS), "help": "the table to keep current"},
    "factor": {"type": float, "help": "the safety factor"},
    "max_weeks": {"type": int, "help": "the planning horizon in weeks"},
    "ensemble_size": {"type": int, "help": "the number of models"},
    "rounds": {"type": int, "help": "the number of trees per model"},
    "trials": {"type": int, "help": "the number of tree settings to try"},
    "tune": {
        "action": "store_true",
        "help": "search for tree settings on a held-out season first",
    },
    "training_seasons": {"type": int, "nargs": "+", "help": "the seasons to fit on"},
    "validation_season": {"type": int, "help": "the season to measure on"},
    "first_week": {
        "type": int,
        "choices": (0, 1),
        "help": "the age of the first planned week; 0 is the launch week",
    },
    "lag_for_new": {
        "action": argparse.BooleanOptionalAction,
        "help": "describe families by the last season but one",
    },
    "dates": {
        "action": argparse.BooleanOptionalAction,
        "help": "also check launch and end dates",
    },
    "recall": {
        "type": float,
        "help": "find look-alikes approximately, aiming at this share of the true ones",
    },
    "csv": {
        "action": "store_true",
        "help": "also export the processed tables as comma-separated text",
    },
    "ids": {
        "type": int,
        "nargs": "+",
        "help": "look at these products instead of the low ones",
    },
    "first": {
        "type": _count_or_all,
        "help": "how many low products to look at, or `all`",
    },
    "features": {"nargs": "+", "help": "further features to check"},
    "product_id": {"type": int, "help": "also list the rows of this product"},
    "num_stores": {"type": int, "help": "also list the rows with this store count"},
    "every": {
        "help": "keep running and take in new files at this interval, such as '5 minutes'"
    },
    "files_per_batch": {"type": int, "help": "the most files to take in at once"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loomcast", description="Demand forecasts for clothing retail, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = dict(
                OPTIONS[parameter.name], required=parameter.default is parameter.empty
            )
            if not option["required"]:
                option["default"] = parameter.default
                option["help"] += " (default: %(default)s)" if parameter.default else ""
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job, show a preview of its results and return the exit code."""
    parameters = dict(vars(args))
    try:
        result = COMMANDS[parameters.pop("command")](spark, **parameters)
    except InputError as error:
        log.error("%s", error)
        return 1
    for df in result if isinstance(result, tuple) else (result,):
        df.show(PREVIEW_ROWS)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"loomcast {args.command}").getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    try:
        return run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()
