"""Join two ordered tables by row position."""

from pyspark.sql import DataFrame

from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import BLOCK, Series


def join_by_position(left: Series, right: Series) -> DataFrame:
    """Join the k-th row of each left series to the k-th row of the right series with the same key.

    Each series is truncated to the length of the shorter side. If both sides have a column of the
    same name, the left one is kept. The join key includes the position, so long series do not
    cause skew.
    """
    join_keys = [*left.keys, POS]
    right_only_cols = [name for name in right.columns if name not in left.columns]
    return (
        left.rows()
        .drop(LENGTH, BLOCK)
        .join(right.rows().select(*join_keys, *right_only_cols), join_keys)
    )
