"""Retraining job: replace a stored model only when the new model has a lower holdout error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seriesflow.models.arima import fit_arima, filter_solved_models
from seriesflow.models.search import TIE_TOLERANCE
from seriesflow.models.stored import get_latest_valid_models, predict_history
from seriesflow.models.validation import DEFAULT_HOLDOUT, held_out_errors
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import order_series
from seriesflow.operators.traffic import count_series
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import materialize, scratch_scope

# Columns needed to convert a refitted model to the stored model schema.
_REFIT_FIELDS = ("last_time", "constant", "weights", "mse")


def run_retraining(
    history: DataFrame, stored_models: DataFrame, output: str
) -> DataFrame:
    """Compare a new ARIMA(2,1,1) with each junction's stored model on its holdout set.

    Returns the ``<output>/decisions`` table, with both one-step MAEs and a ``promoted`` flag for
    each junction that has holdout data. Ties keep the stored model, and a failed fit has a null
    MAE. Writes one current model per junction to ``<output>/models``, using the schema of
    ``stored_models``. Both tables depend only on the inputs, so the job is idempotent.
    """
    with scratch_scope(history.sparkSession):
        series = count_series(history)
        latest_models = materialize(get_latest_valid_models(stored_models))
        last_train_pos = DEFAULT_HOLDOUT.last_train_pos
        stored_errors = (
            predict_history(series, latest_models)
            .filter(col(POS) > last_train_pos)
            .groupBy("junction", "model_id")
            .agg(expr("avg(abs(prediction - actual)) AS stored_mae"))
        )
        new_errors = held_out_errors(series).selectExpr(
            "junction", "one_step_mae AS new_mae"
        )
        should_promote = f"new_mae IS NOT NULL AND coalesce(stored_mae - new_mae > {TIE_TOLERANCE}D, true)"
        # Compute the full fits and both errors in one plan so the history is shuffled only once.
        evaluations = materialize(
            fit_arima(series)
            .filter(col(LENGTH) > last_train_pos)
            .select("junction", "status", *_REFIT_FIELDS)
            .join(stored_errors, "junction", "left")
            .join(new_errors, "junction", "left")
            .withColumn("promoted", expr(should_promote))
        )
        decisions = evaluations.select(
            "junction", "model_id", "stored_mae", "new_mae", "promoted"
        )
        decisions = overwrite_table(decisions, f"{output}/decisions")

        refits = (
            filter_solved_models(evaluations)
            .filter("promoted")
            .select("junction", *_REFIT_FIELDS)
        )
        retained_ids = latest_models.join(refits, "junction", "left_anti").select(
            "model_id"
        )
        retained_models = stored_models.join(retained_ids, "model_id", "left_semi")
        current_models = retained_models.unionByName(
            _to_stored_models(refits, stored_models), allowMissingColumns=True
        )
        overwrite_table(current_models, f"{output}/models")
    return decisions


def _to_stored_models(refits: DataFrame, stored_models: DataFrame) -> DataFrame:
    """Convert refits to stored models, with IDs and timestamps that rank latest per junction.

    A stored model's MA term uses its own innovations, whereas the two-stage fit uses first-stage
    residuals. Each refit is therefore stored as the ARIMA(3,1,0) that gives identical predictions.
    """
    max_model_id = stored_models.agg(F.max("model_id")).first()[0] or 0
    last_saved = stored_models.groupBy("junction").agg(
        F.max("saved_at").alias("last_saved")
    )
    numbered = order_series(refits, [], ["junction"], keep=_REFIT_FIELDS).rows()
    return numbered.join(last_saved, "junction", "left").selectExpr(
        f"{max_model_id}L + {POS} AS model_id",
        "junction",
        "greatest(last_time, last_saved) AS saved_at",
        *("3 AS p", "1 AS d", "0 AS q"),
        "constant AS intercept",
        "weights[0] - 1 AS ar1",
        "weights[0] - 1 + weights[1] AS ar2",
        "-weights[3] AS ar3",
        "sqrt(mse) AS sigma",
    )
