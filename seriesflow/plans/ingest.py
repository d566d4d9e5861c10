"""Receiver job that lands the feed, then validates and forecasts the closed sessions that changed."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, inline, lit, struct, when

from seriesflow.models.arima import DEFAULT_ORDER, OK, Order, required_lags
from seriesflow.models.estimators import LEAST_SQUARES, validate_estimator, fit_final
from seriesflow.models.forecast import DEFAULT_HORIZON, collect_steps, hourly_forecast
from seriesflow.models.validation import validate
from seriesflow.operators.issued import union_actuals_and_forecasts
from seriesflow.operators.series import Series
from seriesflow.operators.skew import Lookup
from seriesflow.operators.summaries import summarize
from seriesflow.operators.traffic import count_series
from seriesflow.sources.feed import get_session_states
from seriesflow.sources.lines import filter_records, filter_complete_records
from seriesflow.sources.sinks import write_forecast_csv
from seriesflow.sources.tables import read_table, table_path
from seriesflow.sources.versioned import VersionedFolder, VersionedTable
from seriesflow.streaming.landing import land_lines
from seriesflow.streaming.runner import read_feed, read_json_lines
from seriesflow.workspace import (
    exists,
    hadoop_path,
    has_success_marker,
    write_success_marker,
    materialize,
    scratch_scope,
)

log = logging.getLogger(__name__)

SESSION = "session_id"
JUNCTION = "junction"

# Statuses for sessions that are not fitted individually: still open or broken, without any complete
# records, or pooled with other sessions for training.
NOT_CLOSED = "not_closed"
EMPTY = "empty"
POOLED = "pooled"


@dataclass(frozen=True)
class IngestResult:
    """The current forecast and ``mae`` of every series, and the audit table of all ``sessions``.

    ``predictions`` is the CSV directory of this run's forecasts, or None if it produced none.
    """

    forecasts: DataFrame
    sessions: DataFrame
    predictions: str | None


def run_ingest_forecast(
    spark: SparkSession,
    feed: str,
    state: str,
    output: str,
    *,
    json_files: bool = False,
    by_junction: bool = False,
    order: Order = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
    estimator: str = LEAST_SQUARES,
    files_per_batch: int | None = None,
    seconds_per_batch: float | None = None,
) -> IngestResult:
    """Land new feed lines under ``state`` and reprocess sessions that closed or received new lines.

    ``feed`` is a directory with the tables ``feed_lines`` and ``feed_sessions``, either of which may
    be ahead of the other. With ``json_files`` it instead contains the JSON lines files of one
    session, as written by the replay job. A ``_SUCCESS`` file marks that session as closed, and each
    such directory gets the next session id. Open and broken sessions are landed but excluded from
    training. There is one series per session, or with ``by_junction`` one per junction across
    sessions.

    Under ``output``, each run upserts these tables, and writes nothing if nothing has changed:

    - ``summaries`` of all records of each closed session;
    - ``forecasts``, with each series' status, coefficients, ``mae`` and forecast ``steps``;
    - ``chart``, with each series' actual counts and forecasts;
    - ``sessions``, an audit table with each session's complete record count, status and own model.

    New forecasts are also written to ``predictions/<run stamp>`` as CSV. Use a separate ``output``
    for each model configuration.
    """
    validate_estimator(estimator)
    if json_files:
        lines = read_json_lines(spark, feed, files_per_batch, with_paths=True)
        landed, sessions = _land_as_session(
            lines, feed, state, output, seconds_per_batch
        )
    else:
        sessions = get_session_states(read_table(spark, feed, "feed_sessions"))
        lines = read_feed(spark, table_path(feed, "feed_lines"), files_per_batch)
        landed = land_lines(lines, state, seconds_per_batch)

    outputs = _OutputTables(spark, output, JUNCTION if by_junction else SESSION)
    if json_files and by_junction:
        landed, sessions = _union_earlier_feeds(
            landed, sessions, state, outputs.sessions
        )
    forecast = partial(
        validate_and_forecast, order=order, horizon=horizon, estimator=estimator
    )
    with scratch_scope(spark):
        predictions_path = outputs.catch_up(landed, sessions, forecast)
    if not predictions_path:
        log.warning(
            "Nothing was forecast: no closed session with enough records has changed."
        )
    log.info("Summaries are in %s/summaries, errors in %s/forecasts.", output, output)
    log.info("The table %s/sessions accounts for every session.", output)
    forecasts = _steps(outputs.forecasts.read(), outputs.key)
    return IngestResult(forecasts, outputs.sessions.read(), predictions_path)


def validate_and_forecast(
    series: Series,
    order: Order = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
    estimator: str = LEAST_SQUARES,
) -> DataFrame:
    """Return the :func:`validate` result per series, with forecast ``steps`` if its status is ok.

    The steps come from a ``refit`` on the full series. Both columns are null if the refit fails.
    """
    keys = list(series.keys)
    steps = hourly_forecast(
        fit_final(series, order, estimator), required_lags([order]), horizon
    )
    refit = struct("ar", "ma", "loglik", "converged").alias("refit")
    steps = steps.select(*keys, refit, "step", "date_time", "forecast")
    collected_steps = collect_steps(steps, [*keys, "refit"])
    joined = validate(series, order).join(collected_steps.hint("merge"), keys, "left")
    return joined.withColumn("steps", when(col("status") == OK, col("steps")))


class _OutputTables:
    """Output tables of the receiver job, with series identified by ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.folder, self.key = folder, key
        self.summaries = VersionedTable(spark, f"{folder}/summaries", key=[SESSION])
        self.forecasts = VersionedTable(spark, f"{folder}/forecasts", key=[key])
        self.chart = VersionedTable(spark, f"{folder}/chart", key=[key], unique=False)
        self.sessions = VersionedTable(spark, f"{folder}/sessions", key=[SESSION])

    def catch_up(
        self,
        landed: DataFrame,
        sessions: DataFrame,
        forecast: Callable[[Series], DataFrame],
    ) -> str | None:
        """Reprocess sessions whose state or line count differs from the stored ``sessions`` table.

        That table is written last, so an interrupted run can safely be retried. Returns the
        directory of the new forecasts, or None if there are none.
        """
        line_counts = landed.groupBy(SESSION).agg(count("*").alias("lines"))
        changed = sessions.join(line_counts, SESSION, "left").fillna({"lines": 0})
        is_first_run = self.sessions.current() is None
        if not is_first_run:
            changed = changed.join(self.sessions.read(), changed.columns, "left_anti")
        changed = Lookup(materialize(changed), [SESSION])
        if changed.is_empty and not is_first_run:
            return None

        session_lines = changed.join(landed)
        self.summaries.add(
            summarize(filter_records(session_lines.filter("closed")), [SESSION])
        )
        records = filter_complete_records(session_lines.filter("closed"))
        if self.key != SESSION and not is_first_run:
            # Include records from earlier sessions when refitting a series that spans sessions.
            closed_records = _filter_by_keys(
                sessions.filter("closed").select(SESSION),
                filter_complete_records(landed),
            )
            records = _filter_by_keys(
                materialize(records.select(self.key).distinct()), closed_records
            )

        models, predictions_path = self._publish(
            records, forecast(count_series(records, [self.key]))
        )
        session_stats = summarize(filter_complete_records(session_lines), [SESSION])
        self.sessions.add(self._account(changed.table, session_stats, models))
        return predictions_path

    def _publish(
        self, records: DataFrame, models: DataFrame
    ) -> tuple[DataFrame, str | None]:
        observation = Observation()
        metrics = count("steps").alias("made"), expr(
            "count_if(NOT refit.converged) AS adrift"
        )
        models = self.forecasts.rows_of(
            self.forecasts.add(models.observe(observation, *metrics))
        )
        if observation.get["adrift"]:
            log.warning("%d fits did not converge.", observation.get["adrift"])
        steps = _steps(models, self.key)
        self.chart.add(union_actuals_and_forecasts(records, steps, [self.key]))
        if not observation.get["made"]:
            return models, None
        num_dirs = observation.get["made"] if self.key == SESSION else None
        return models, write_forecast_csv(steps, self.folder, [self.key], num_dirs)

    def _account(
        self, sessions: DataFrame, session_stats: DataFrame, models: DataFrame
    ) -> DataFrame:
        audit = sessions.join(session_stats, SESSION, "left").fillna(
            0, ["records", "junctions"]
        )
        fit_status = lit(POOLED)
        if self.key == SESSION:
            audit = audit.join(models.drop("steps"), SESSION, "left")
            fit_status = col("status")
        untrained_status = when(~col("closed"), NOT_CLOSED).when(
            col("records") == 0, EMPTY
        )
        return audit.withColumn("status", untrained_status.otherwise(fit_status))


def _land_as_session(
    lines: DataFrame,
    feed: str,
    state: str,
    output: str,
    seconds_per_batch: float | None,
) -> tuple[DataFrame, DataFrame]:
    """Land a directory of JSON lines under the session id registered for it in ``<output>/feeds``."""
    spark = lines.sparkSession
    file_system, feed_path = hadoop_path(spark, feed)
    label = hashlib.sha256(
        file_system.makeQualified(feed_path).toString().encode()
    ).hexdigest()[:24]
    registry = VersionedFolder(spark, f"{output}/feeds")
    entry = registry.find(label) or registry.next_version(label)
    write_success_marker(spark, entry.path)

    session_id = lit(entry.number - 1).cast("bigint").alias(SESSION)
    sessions = spark.range(1).select(
        session_id, lit(has_success_marker(spark, feed)).alias("closed")
    )
    landing_dir = f"{state}/feed-{entry.number - 1}"
    return (
        land_lines(lines.select(session_id, "line"), landing_dir, seconds_per_batch),
        sessions,
    )


def _union_earlier_feeds(
    landed: DataFrame, sessions: DataFrame, state: str, audit_table: VersionedTable
) -> tuple[DataFrame, DataFrame]:
    """Union in the lines and sessions of other feeds landed by earlier runs with the same output."""
    if audit_table.current() is None:
        return landed, sessions
    other_sessions = (
        audit_table.read().select(sessions.columns).join(sessions, SESSION, "left_anti")
    )
    reader = landed.sparkSession.read.schema(landed.schema)
    for session_id, _ in other_sessions.toLocalIterator():
        if exists(landed.sparkSession, path := f"{state}/feed-{session_id}/landed"):
            landed = landed.unionByName(reader.parquet(path))
    return landed, sessions.union(other_sessions)


def _steps(models: DataFrame, key: str) -> DataFrame:
    return models.select(key, inline("steps"), "mae")


def _filter_by_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    return Lookup(keys, keys.columns).join(rows, "left_semi")
