"""Multi-feed sender and receiver. Each CSV file is sent, received and forecast independently.

The sender writes the batches of new files as one *delivery*, then commits them to a manifest. The
receiver lands all available data and forecasts a feed once its control totals match the manifest.
Lines from a partially written delivery are therefore never used, and either side can be restarted.

Most feeds are small, so the batches of a delivery share files. Each batch is written in order to a
single file, and each line has ``Feed`` and ``Batch`` fields before the record's own fields.
"""

import logging
import math

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from seriesflow.functions.wire import encode_record
from seriesflow.models.arima import DEFAULT_ORDER, Order
from seriesflow.models.forecast import (
    DEFAULT_HORIZON,
    forecast_hours,
    collect_steps,
    explode_steps,
)
from seriesflow.operators.numbering import POS
from seriesflow.operators.skew import Lookup, compute_rows_per_task
from seriesflow.operators.traffic import count_series
from seriesflow.plans.replay import DEFAULT_BATCH_SIZE, ControlTotals
from seriesflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from seriesflow.sources.csv import open_csv
from seriesflow.sources.lines import (
    COMPLETE,
    STATUS,
    filter_complete_records,
    clear_redundant_raw_text,
)
from seriesflow.sources.sinks import write_forecast_csv
from seriesflow.sources.versioned import VersionedFolder, VersionedTable
from seriesflow.streaming.landing import land_lines
from seriesflow.streaming.runner import read_json_lines
from seriesflow.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

FEED_KEY = "file_id"

_MANIFEST_SCHEMA = f"{FEED_KEY} bigint, records bigint, checksum bigint, delivery int"
_FORECASTS_SCHEMA = f"{_MANIFEST_SCHEMA}, steps array<struct<step int, date_time timestamp_ntz, forecast double>>"

# Captures a path's delivery number and, for a single-batch file of unprefixed records, its feed id.
_BATCH_PATH_PATTERN = rf"/v(\d+)-full/(?:{FEED_KEY}=(-?\d+)/batch_id=\d+/)?[^/]+$"

# Matches the Feed and Batch prefix of each line in a multi-feed file.
_FEED_PREFIX_PATTERN = r'\A\{"Feed":(-?\d+),"Batch":\d+,'


def run_feeds(
    spark: SparkSession,
    train: str,
    feed: str,
    state: str,
    output: str,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    order: Order = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
    lenient: bool = False,
) -> DataFrame:
    """Run :func:`send_feeds`, then :func:`forecast_feeds`."""
    send_feeds(spark, train, feed, batch_size, lenient)
    return forecast_feeds(spark, feed, state, output, order, horizon)


def send_feeds(
    spark: SparkSession,
    train: str,
    feed: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    lenient: bool = False,
) -> None:
    """Send the complete records of every new or changed file, in time order.

    Batches are written to ``<feed>/batches``. All other lines are quarantined in ``<feed>/set_aside``.
    """
    manifest = _open_manifest(spark, feed)
    with scratch_scope(spark):
        parsed = open_csv(spark, train, RECORD_SCHEMA, lenient, stable_ids=True).parse()
        parsed = materialize(clear_redundant_raw_text(parsed))
        control_totals = parsed.groupBy(FEED_KEY).agg(*ControlTotals.aggregates())
        changed_files = materialize(
            control_totals.join(manifest.read(), control_totals.columns, "left_anti")
        )
        file_lookup = Lookup(changed_files.select(FEED_KEY), [FEED_KEY])
        if file_lookup.is_empty:
            return
        lines = file_lookup.join(parsed, "left_semi")
        quarantine = VersionedTable(
            spark, f"{feed}/set_aside", key=[FEED_KEY], unique=False
        )
        quarantine.add(lines.filter(col(STATUS) != COMPLETE))

        rows = count_series(
            filter_complete_records(lines), [FEED_KEY], RECORD_COLUMNS
        ).rows()
        rows = rows.withColumn("batch_id", expr(f"({POS} - 1) div {batch_size}"))
        totals = changed_files.agg(
            F.sum("records"), F.sum(ceil(col("records") / batch_size))
        )
        num_records, num_batches = totals.first()
        delivery = VersionedFolder(spark, f"{feed}/batches").publish(
            _build_multi_feed_writer(rows, num_records)
        )
        manifest.add(changed_files.withColumn("delivery", lit(delivery.number)))
        log.info("Sent %d batches to %s.", num_batches, delivery.path)


def forecast_feeds(
    spark: SparkSession,
    feed: str,
    state: str,
    output: str,
    order: Order = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Land new batches under ``state`` and forecast the feeds that are now fully received.

    Forecasts are written to ``<output>/predictions/<run stamp>`` as CSV and upserted into
    ``<output>/forecasts``. Returns the forecasts of all feeds processed so far. A feed without a
    unique fit has no forecast.
    """
    forecasts = VersionedTable(
        spark, f"{output}/forecasts", _FORECASTS_SCHEMA, key=[FEED_KEY]
    )
    manifest = _open_manifest(spark, feed).read()
    pending_feeds = manifest.join(forecasts.read(), manifest.columns, "left_anti")
    if not pending_feeds.isEmpty():
        with scratch_scope(spark):
            landed = _land_batches(spark, feed, state)
            records = Lookup(pending_feeds, [FEED_KEY, "delivery"]).join(
                landed, "left_semi"
            )
            received_totals = records.groupBy(FEED_KEY, "delivery").agg(
                *ControlTotals.aggregates()
            )
            reconciled_feeds = pending_feeds.join(
                received_totals, pending_feeds.columns, "left_semi"
            )
            complete_feeds = materialize(
                reconciled_feeds.union(pending_feeds.filter("records = 0"))
            )
            records = Lookup(complete_feeds, [FEED_KEY, "delivery"]).join(
                landed, "left_semi"
            )
            steps = forecast_hours(count_series(records, [FEED_KEY]), order, horizon)

            new_forecasts, observation = (
                collect_steps(steps, [FEED_KEY], complete_feeds),
                Observation(),
            )
            new_forecasts = materialize(
                new_forecasts.observe(observation, count("steps").alias("feeds"))
            )
            if observation.get["feeds"]:
                write_forecast_csv(
                    explode_steps(new_forecasts),
                    output,
                    [FEED_KEY],
                    observation.get["feeds"],
                )
            forecasts.add(new_forecasts)
    return explode_steps(forecasts.read()).select(
        FEED_KEY, "step", "records", "date_time", "forecast"
    )


def _open_manifest(spark: SparkSession, feed: str) -> VersionedTable:
    return VersionedTable(spark, f"{feed}/manifest", _MANIFEST_SCHEMA, key=[FEED_KEY])


def _build_multi_feed_writer(df: DataFrame, num_records: int) -> DataFrameWriter:
    """Build a writer with one file per task, sized by record count regardless of feed count."""
    spark = df.sparkSession
    num_files = math.ceil(
        num_records
        / compute_rows_per_task(
            spark, num_records, spark.sparkContext.defaultParallelism
        )
    )
    sorted_df = df.repartition(
        max(num_files, 2), FEED_KEY, "batch_id"
    ).sortWithinPartitions(FEED_KEY, POS)
    prefix = concat(lit('{"Feed":'), FEED_KEY, lit(',"Batch":'), "batch_id", lit(","))
    line = concat(prefix, substr(encode_record(df), lit(2)))
    return sorted_df.select(line).write.format("text")


def _land_batches(spark: SparkSession, feed: str, state: str) -> DataFrame:
    lines = read_json_lines(spark, f"{feed}/batches", with_paths=True)
    delivery, path_feed_id = (
        regexp_extract("path", _BATCH_PATH_PATTERN, group) for group in (1, 2)
    )
    line_feed_id = regexp_extract("line", _FEED_PREFIX_PATTERN, 1)
    parsed_columns = {
        "delivery": delivery.try_cast("int"),
        FEED_KEY: coalesce(
            line_feed_id.try_cast("bigint"), path_feed_id.try_cast("bigint")
        ),
        "line": regexp_replace("line", _FEED_PREFIX_PATTERN, "{"),
    }
    return filter_complete_records(
        land_lines(lines.withColumns(parsed_columns).drop("path"), state)
    )
