"""Time series differencing and integration (inverse differencing)."""

from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import IntegralType

from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import BLOCK, Series, order_series


def difference_term(
    series: Series, times: int, lag: int = 0, as_type: str = "double"
) -> str:
    """Build SQL for the difference of order ``times``, lagged by ``lag`` positions.

    Requires ``times + lag`` lag columns from :meth:`Series.rows`.
    """
    terms = (
        f"{(-1) ** k * comb(times, k)} * CAST({series.lagged(lag + k)} AS {as_type})"
        for k in range(times + 1)
    )
    return f"({' + '.join(terms)})"


def difference(series: Series, times: int) -> DataFrame:
    """Return rows with ``pos`` and ``diff_1..diff_<times>``, null where history is too short.

    Integers are widened first, so their differences are exact and cannot overflow.
    """
    df = series.rows(times)
    is_integral = isinstance(df.schema[series.value].dataType, IntegralType)
    diff_exprs = (
        f"{difference_term(series, order, as_type='bigint' if is_integral else 'double')} AS diff_{order}"
        for order in range(1, times + 1)
    )
    return df.select(*series.columns, POS, *map(expr, diff_exprs))


def difference_with_initial_values(series: Series, times: int) -> DataFrame:
    """Return the differences and initial values :func:`integrate` needs to rebuild the series.

    ``diff_<times>`` starts at position ``times + 1``. The preceding row holds the initial values:
    the original value in ``anchor_0`` and the lower-order differences in ``anchor_1`` onward.
    """
    is_initial_row = col(POS) == times
    source_cols = [series.value, *(f"diff_{order}" for order in range(1, times))]
    initial_values = {
        f"anchor_{k}": when(is_initial_row, col(name))
        for k, name in enumerate(source_cols)
    }
    df = difference(series, times).filter(col(POS) >= times).withColumns(initial_values)
    return df.select(*series.keys, POS, f"diff_{times}", *initial_values)


def integrate(differenced_df: DataFrame, keys: Sequence[str], times: int) -> DataFrame:
    """Reconstruct the lower-order differences and the original ``level``.

    Expects the output of :func:`difference_with_initial_values`. Each stage is a cumulative sum
    seeded with that stage's initial value.
    """
    initial_value_cols = [f"anchor_{order}" for order in range(times)]
    renamed_df = differenced_df.withColumnRenamed(POS, "_place")
    series = order_series(
        renamed_df, keys, ["_place"], f"diff_{times}", keep=initial_value_cols
    )
    df = series.rows()
    for order in reversed(range(times)):
        output_col = f"diff_{order}" if order else "level"
        df = series.running(
            df, {output_col: f"coalesce(anchor_{order}, diff_{order + 1})"}
        )
    integrated_df = df.filter(col("_place") > times).drop(
        POS, LENGTH, BLOCK, *initial_value_cols
    )
    return integrated_df.withColumnRenamed("_place", POS)
