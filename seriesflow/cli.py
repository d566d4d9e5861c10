"""Forecast vehicle counts on Spark: run one of the jobs or any named query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from seriesflow.models.arima import (
    DEFAULT_ORDER,
    SEARCH_D,
    SEARCH_P,
    SEARCH_Q,
    Order,
    order_grid,
)
from seriesflow.models.estimators import ESTIMATORS, LEAST_SQUARES
from seriesflow.models.forecast import DEFAULT_HORIZON
from seriesflow.plans.batch import run_batch_forecast
from seriesflow.plans.feeds import run_feeds
from seriesflow.plans.ingest import run_ingest_forecast
from seriesflow.plans.refresh import run_refresh
from seriesflow.plans.replay import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_SECONDS_PER_BATCH,
    run_replay,
)
from seriesflow.plans.retrain import run_retraining
from seriesflow.queries.catalog import all_queries
from seriesflow.session import get_spark_session
from seriesflow.sources.tables import MissingInputError, read_with_schema
from seriesflow.sources.versioned import overwrite_table

log = logging.getLogger("seriesflow")

# Exit codes. 1 (unhandled exception) and 2 (usage error) are already in use.
MISSING_INPUT, NO_MODEL = 3, 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except MissingInputError as exc:
        log.error("%s", exc)
        return MISSING_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, **path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(f"--{arg_name}", required=True, help=help_text)
        return subparser

    train_help = "training CSV file or folder"
    output_help = "folder for the results"
    batch = add_command(
        "batch",
        _run_batch,
        train=train_help,
        test="test CSV file or folder",
        output=output_help,
    )
    for name, values in [("p", SEARCH_P), ("d", SEARCH_D), ("q", SEARCH_Q)]:
        batch.add_argument(
            f"-{name}", type=int, nargs="+", default=values, help="values to try"
        )

    replay = add_command(
        "replay", _run_replay, train=train_help, output="folder for the batches"
    )
    replay.add_argument(
        "--seconds-per-batch", type=float, default=DEFAULT_SECONDS_PER_BATCH
    )
    replay.add_argument(
        "--paced", action="store_true", help="release each batch only when due"
    )

    state_help = "folder that remembers earlier runs"
    ingest = add_command(
        "ingest",
        _run_ingest,
        feed="folder of the feed",
        state=state_help,
        output=output_help,
    )
    ingest.add_argument(
        "--json-files", action="store_true", help="the feed is a replay's folder"
    )
    ingest.add_argument(
        "--files-per-batch", type=int, help="default: all that are there"
    )
    ingest.add_argument("--seconds-per-batch", type=float, help="default: no pause")

    table_help = {
        "history": "Parquet table of counts",
        "updates": "Parquet table of the delivery",
    }
    refresh = add_command("refresh", _run_refresh, **table_help, state=state_help)

    feed_help = "folder for the feeds"
    feeds = add_command(
        "feeds",
        _run_feeds,
        train=train_help,
        feed=feed_help,
        state=state_help,
        output=output_help,
    )
    models_help = "Parquet table of stored models"
    add_command(
        "retrain",
        _run_retrain,
        history=table_help["history"],
        models=models_help,
        output=output_help,
    )

    for job in (replay, feeds):
        job.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    for job in (batch, replay, feeds):
        job.add_argument(
            "--lenient", action="store_true", help="allow quotes and other time forms"
        )
    for job in (batch, ingest):
        job.add_argument(
            "--by-junction", action="store_true", help="one series per junction"
        )
        job.add_argument("--estimator", choices=ESTIMATORS, default=LEAST_SQUARES)
    for job in (ingest, refresh, feeds):
        job.add_argument(
            "--order", type=int, nargs=3, default=DEFAULT_ORDER, metavar=tuple("PDQ")
        )
        job.add_argument(
            "--horizon", type=int, default=DEFAULT_HORIZON, help="hours to forecast"
        )

    query = add_command("query", _run_query, data="folder of Parquet tables")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--output", help=output_help)
    add_command("list", _list_queries)
    return parser


def _run_batch(options: argparse.Namespace) -> int | None:
    """Search ARIMA orders on training CSV files and forecast every test row."""
    result = run_batch_forecast(
        get_spark_session(),
        options.train,
        options.test,
        options.output,
        by_junction=options.by_junction,
        estimator=options.estimator,
        orders=order_grid(options.p, options.d, options.q),
        lenient=options.lenient,
    )
    print(result.submission)
    return None if result.has_model else NO_MODEL


def _run_replay(options: argparse.Namespace) -> None:
    """Replay training CSV files in timestamp order as batches of JSON lines."""
    replay = run_replay(
        get_spark_session(),
        options.train,
        options.output,
        batch_size=options.batch_size,
        seconds_per_batch=options.seconds_per_batch,
        paced=options.paced,
        lenient=options.lenient,
    )
    print(replay.folder)


def _run_ingest(options: argparse.Namespace) -> int | None:
    """Ingest a feed of JSON lines and forecast from the closed sessions that have changed."""
    result = run_ingest_forecast(
        get_spark_session(),
        options.feed,
        options.state,
        options.output,
        json_files=options.json_files,
        by_junction=options.by_junction,
        order=Order(*options.order),
        horizon=options.horizon,
        estimator=options.estimator,
        files_per_batch=options.files_per_batch,
        seconds_per_batch=options.seconds_per_batch,
    )
    if result.predictions:
        print(result.predictions)
    return NO_MODEL if result.forecasts.isEmpty() else None


def _run_feeds(options: argparse.Namespace) -> int | None:
    """Replay each training CSV file as a separate feed, then ingest and forecast it."""
    forecasts_df = run_feeds(
        get_spark_session(),
        options.train,
        options.feed,
        options.state,
        options.output,
        batch_size=options.batch_size,
        order=Order(*options.order),
        horizon=options.horizon,
        lenient=options.lenient,
    )
    forecasts_df.show()
    return NO_MODEL if forecasts_df.isEmpty() else None


def _run_retrain(options: argparse.Namespace) -> None:
    """Retrain each junction's model and promote those that outperform the stored ones."""
    spark = get_spark_session()
    history_df = read_with_schema(spark, options.history, "traffic_counts")
    stored_models_df = read_with_schema(spark, options.models, "stored_models")
    run_retraining(history_df, stored_models_df, options.output).show()


def _run_refresh(options: argparse.Namespace) -> None:
    """Merge a batch of count updates into the stored history and refresh the forecasts."""
    spark = get_spark_session()
    history_df = read_with_schema(spark, options.history, "traffic_counts")
    updates_df = read_with_schema(spark, options.updates, "count_updates")
    run_refresh(
        history_df, updates_df, options.state, Order(*options.order), options.horizon
    ).show()


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query and show its first rows."""
    query = all_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        result_df = query(get_spark_session(), options.data, options.output)
    else:
        result_df = query(get_spark_session(), options.data)
        result_df = (
            overwrite_table(result_df, options.output) if options.output else result_df
        )
    result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")
