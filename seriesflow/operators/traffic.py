"""Build time series from vehicle count records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seriesflow.functions.columns import all_not_null
from seriesflow.operators.series import Series, order_series
from seriesflow.operators.skew import HotKeys

BY_JUNCTION = ("junction",)
WHOLE_NETWORK = ()

# Time order, with every other field as a tie-breaker so that no result depends on arrival order.
RECORD_ORDER = ("date_time", "id", "junction", "vehicles")


def filter_valid_counts(
    records: DataFrame, keys: Sequence[str] = BY_JUNCTION
) -> DataFrame:
    """Return records whose timestamp, vehicle count and series keys are all non-null."""
    return records.filter(all_not_null([*keys, "date_time", "vehicles"]))


def build_record_series(
    records: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    lags: int = 0,
    sized_by: DataFrame | HotKeys | None = None,
) -> Series:
    """Build a time-ordered series of ``vehicles`` per key, including null values."""
    order_by = [name for name in RECORD_ORDER if name not in keys]
    return order_series(records, keys, order_by, "vehicles", keep, lags, sized_by)


def count_series(
    records: DataFrame,
    keys: Sequence[str] = BY_JUNCTION,
    keep: Sequence[str] = (),
    lags: int = 0,
    sized_by: DataFrame | HotKeys | None = None,
) -> Series:
    """Build a time-ordered series of valid counts per key, used as the input to every model."""
    return build_record_series(
        filter_valid_counts(records, keys), keys, keep, lags, sized_by
    )
