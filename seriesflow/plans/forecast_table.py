"""Recurring job that upserts forecast files into a table of the latest forecasts."""

from pyspark.sql import DataFrame

from seriesflow.operators.issued import get_latest_per_timestamp, get_valid_forecasts
from seriesflow.sources.versioned import VersionedTable

_UPSERT_KEY = ["junction", "date_time"]


def upsert_forecast_runs(forecast_runs: DataFrame, output_dir: str) -> DataFrame:
    """Upsert forecast runs into ``<output_dir>/latest`` and return that table.

    New rows are first appended to the archive ``<output_dir>/runs``. The latest forecast for each
    affected junction and timestamp is then recomputed from the archive and upserted. Loads are
    therefore idempotent and order-independent, even after a failure between the two writes.
    """
    spark = forecast_runs.sparkSession
    incoming = get_valid_forecasts(forecast_runs)
    archive = VersionedTable(spark, f"{output_dir}/runs", incoming.schema)
    latest = VersionedTable(spark, f"{output_dir}/latest", key=_UPSERT_KEY)
    if archive.current() is None:
        affected = archive.rows_of(archive.add(incoming))
    else:
        archive.add(
            incoming.join(archive.read(), [*_UPSERT_KEY, "issued_at"], "left_anti")
        )
        affected = archive.read().join(
            incoming.select(*_UPSERT_KEY).distinct(), _UPSERT_KEY, "left_semi"
        )
    latest.add(get_latest_per_timestamp(affected))
    return latest.read()
