"""Searching ARIMA orders: scoring them all at once, choosing, and refitting the winner."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    when,
)

from seriesflow.models.arima import (
    OK,
    SEARCH_ORDERS,
    STATUSES,
    Order,
    fit_arima,
    required_lags,
)
from seriesflow.models.validation import (
    DEFAULT_HOLDOUT,
    accumulate_errors,
    fit_training,
)
from seriesflow.operators.features import HoldoutSplit
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import Series
from seriesflow.workspace import materialize

# Orders whose errors differ by no more than this are tied, and the smallest (p, d, q) wins.
TIE_TOLERANCE = 1e-4


def score_orders(
    series: Series,
    orders: Sequence[Order] = SEARCH_ORDERS,
    holdout: HoldoutSplit = DEFAULT_HOLDOUT,
    one_step: bool = False,
) -> DataFrame:
    """``(keys, p, d, q, status, mae)`` for every series and order; failed fits have a null error.

    One pass fits all orders and a second scores them side by side. Orders with equal d and equal
    p + q predict alike, so each such family is scored once. Errors of a differenced model
    accumulate over the validation values unless ``one_step``.
    """
    families = {_family_name(order): order for order in orders}
    models = _pivot_fits(fit_training(series, orders, holdout), series.keys, orders)
    if series.is_single:
        # Its passes share no shuffle anyway, and this way the models are solved only once.
        models = materialize(models)
    if series.is_empty:
        scored = models.withColumns(dict.fromkeys(families, lit(None).cast("double")))
    else:
        # A series' last row is always taken, so one with nothing to validate on is still reported.
        cut = holdout.last_train_pos
        rows = series.rows_after(least(cut, col(LENGTH) - 1), required_lags(orders))
        if series.is_single and not one_step and any(order.d for order in orders):
            # Errors add up by block, and the lags are far fewer bytes to move than the errors.
            rows = series.by_block(rows)
        actual = when(col(POS) > cut, col(series.value))
        errors = series.attach(rows.withColumn("_actual", actual), models).select(
            *series.block_keys,
            POS,
            "statuses",
            *map(_one_step_error, families.values()),
        )
        if not one_step:
            errors = accumulate_errors(
                series, errors, {_family_name(o): o.d for o in orders}
            )
        means = (avg(F.abs(family)).alias(family) for family in families)
        scored = errors.groupBy(*series.keys, "statuses").agg(*means)
    return scored.select(
        *series.keys,
        inline(array(*map(_build_score_struct, orders, range(len(orders))))),
    )


def mark_best(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``best``, true for each series' smallest order among those tied for the lowest error."""
    orders_of_series = Window.partitionBy(*keys)
    tied = col("mae") <= F.min("mae").over(orders_of_series) + TIE_TOLERANCE
    place = count_if("best").over(orders_of_series.orderBy("p", "d", "q"))
    return scores.withColumn("best", tied.eqNullSafe(True)).withColumn(
        "best", col("best") & (place == 1)
    )


def select_best_orders(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, p, d, q, mae)`` of the winning order of each series that has a solvable one."""
    return mark_best(scores, keys).filter("best").select(*keys, "p", "d", "q", "mae")


def refit(
    series: Series,
    chosen: DataFrame,
    orders: Sequence[Order] = SEARCH_ORDERS,
    drift: bool = True,
) -> DataFrame:
    """Fit each series' chosen order, one of ``orders``, to all of its values."""
    return fit_arima(series, orders, drift).join(chosen, [*series.keys, "p", "d", "q"])


def _family_name(order: Order) -> str:
    return f"family_{order.d}_{order.depth}"


def _pivot_fits(
    fits: DataFrame, keys: Sequence[str], orders: Sequence[Order]
) -> DataFrame:
    """One row per series: each order's number in ``STATUSES``, and each family's coefficients.

    These are plain numbers, which keeps the work on every validation row within generated code.
    """
    status = f"CAST(array_position(array{STATUSES}, status) AS tinyint)"
    statuses = ", ".join(
        f"max(IF(p = {p} AND d = {d} AND q = {q}, {status}, NULL))"
        for p, d, q in orders
    )
    coefficients = {
        f"{_family_name(o)}_{index}": f"max(IF(d = {o.d} AND p + q = {o.p + o.q}, {term}, NULL))"
        for o in orders
        for index, term in enumerate(
            ["constant", *(f"weights[{k}]" for k in range(o.depth))]
        )
    }
    return fits.groupBy(*keys).agg(
        expr(f"array({statuses}) AS statuses"),
        *(expr(f"{term} AS {name}") for name, term in coefficients.items()),
    )


def _one_step_error(order: Order) -> Column:
    family = _family_name(order)
    weighted = "".join(f" + {family}_{k} * lag_{k}" for k in range(1, order.depth + 1))
    return expr(f"{family}_0{weighted} - _actual AS {family}")


def _build_score_struct(order: Order, index: int) -> Column:
    status = f"element_at(array{STATUSES}, statuses[{index}])"
    return expr(
        f"struct({order.p} AS p, {order.d} AS d, {order.q} AS q, {status} AS status, "
        f"IF({status} = '{OK}', {_family_name(order)}, NULL) AS mae)"
    )
