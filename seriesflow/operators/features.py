"""Calendar features, lag features and chronological train/validation splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, expr, hour, month, when, year

from seriesflow.functions.columns import all_not_null
from seriesflow.operators.numbering import LENGTH, POS, lag_column_names
from seriesflow.operators.series import BLOCK, Series

DEFAULT_LAGS = 10
DEFAULT_TRAIN_RATIO = 0.8

TRAIN = "train"
VALIDATION = "validation"

CALENDAR_COLUMNS = {"hour": hour, "dayofweek": dayofweek, "month": month, "year": year}


def add_calendar_features(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Add ``hour`` (0-23), ``dayofweek`` (1 is Sunday), ``month`` and ``year`` columns."""
    return df.withColumns(
        {name: extract(time_col) for name, extract in CALENDAR_COLUMNS.items()}
    )


def build_lag_features(
    series: Series,
    lags: int = DEFAULT_LAGS,
    required: Sequence[str] = (),
    blocks: bool = False,
) -> DataFrame:
    """Return the series' rows with ``pos`` and ``lags`` lag columns.

    Rows with a null value, lag or ``required`` column are dropped after ``pos`` is assigned.
    Set ``blocks`` to retain the ``block`` column.
    """
    df = series.rows(lags).drop(*([LENGTH] if blocks else [LENGTH, BLOCK]))
    return df.filter(all_not_null([series.value, *lag_column_names(lags), *required]))


@dataclass(frozen=True)
class HoldoutSplit:
    """A chronological train/validation split applied to each series.

    The first ``warm_up`` values lack lag features and are excluded. Of the remainder, the first
    ``train_ratio`` (rounded down) form the training set and the rest form the validation set.
    """

    train_ratio: float = DEFAULT_TRAIN_RATIO
    warm_up: int = DEFAULT_LAGS

    def __post_init__(self):
        if not 0 <= self.train_ratio <= 1 or self.warm_up < 0:
            raise ValueError(f"Not a valid split: {self}")

    @property
    def first_train_pos(self) -> int:
        """Position of the first training value."""
        return self.warm_up + 1

    @property
    def last_train_pos(self) -> Column:
        """Position of the last training value; integer arithmetic keeps the split point exact."""
        ratio = Fraction(self.train_ratio).limit_denominator(10**6)
        usable_length = f"greatest({LENGTH} - {self.warm_up}, 0)"
        return expr(
            f"{self.warm_up} + ({usable_length} * {ratio.numerator}) div {ratio.denominator}"
        )


def chronological_split(
    series: Series, train_ratio: float = DEFAULT_TRAIN_RATIO
) -> DataFrame:
    """Return the series' rows with ``pos`` and a ``subset`` label of ``train`` or ``validation``.

    The split is by position, so duplicates are preserved and every row is in exactly one subset.
    """
    is_train = col(POS) <= HoldoutSplit(train_ratio, warm_up=0).last_train_pos
    df = series.rows().withColumn("subset", when(is_train, TRAIN).otherwise(VALIDATION))
    return df.drop(LENGTH, BLOCK)
