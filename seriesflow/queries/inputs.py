"""Load the traffic history from a data directory as time series."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriesflow.operators.series import Series
from seriesflow.operators.traffic import BY_JUNCTION, WHOLE_NETWORK, count_series
from seriesflow.sources.tables import read_table


def load_junction_series(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> Series:
    """Load one series of vehicle counts per junction."""
    return count_series(
        read_table(spark, data_dir, "traffic_counts"), BY_JUNCTION, keep
    )


def load_network_series(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = (), lags: int = 0
) -> Series:
    """Load the counts of all junctions as a single series with ``lags`` lagged values available."""
    return count_series(
        read_table(spark, data_dir, "traffic_counts"), WHOLE_NETWORK, keep, lags
    )
