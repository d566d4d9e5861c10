"""MLlib regression helpers for fitting a single model across all rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesflow.sources.versioned import VersionedFolder
from seriesflow.workspace import cached, write_success_marker

FEATURES = "features"


def assemble_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into a ``features`` vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES).transform(rows)


def condense(rows: DataFrame, weight: str) -> DataFrame:
    """Compress each partition to two synthetic rows per non-weight column.

    The total weight, means and covariances are preserved. These are sufficient statistics for
    weighted least squares, so the fitted model is unchanged. Each task holds only one batch and
    one small matrix in memory, regardless of partition size.
    """
    value_cols = [name for name in rows.columns if name != weight]
    numeric_df = rows.select(
        *(col(name).cast("double").alias(name) for name in [*value_cols, weight])
    )
    return numeric_df.mapInArrow(_condense_batches, numeric_df.schema.toNullable())


def fit_stages(
    stages: Sequence[Estimator | Transformer], rows: DataFrame
) -> PipelineModel | None:
    """Fit a pipeline with ``rows`` cached. Return None if the input is empty."""
    with cached(rows):
        return None if rows.isEmpty() else Pipeline(stages=list(stages)).fit(rows)


def train_regression(
    rows: DataFrame, target: str = "target", exclude: Sequence[str] = ()
) -> PipelineModel | None:
    """Regress ``target`` on all other columns except ``exclude``, using OLS with an intercept."""
    feature_cols = [
        name for name in rows.columns if name != target and name not in exclude
    ]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol=FEATURES),
        LinearRegression(featuresCol=FEATURES, labelCol=target, solver="normal"),
    ]
    return fit_stages(stages, rows.select(*feature_cols, target))


def apply_model(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return rows.filter(lit(False)).withColumn(
            "prediction", lit(None).cast("double")
        )
    return model.transform(rows)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the next version in ``path``, retaining earlier versions."""
    version = VersionedFolder(spark, path).next_version()
    model.save(version.path)
    write_success_marker(spark, version.path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version that :func:`save_model` committed to ``path``."""
    version = VersionedFolder(spark, path).current()
    if version is None:
        raise FileNotFoundError(f"No saved model in {path}")
    return PipelineModel.load(version.path)


def _condense_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    origin = None
    total_weight = 0.0
    weighted_sums = 0.0
    cross_products = 0.0
    for batch in batches:
        *columns, weights = (column.to_numpy() for column in batch.columns)
        values = np.stack(columns)
        # Shift by the first row so that constant columns have exactly zero variance.
        origin = values[:, 0].copy() if origin is None else origin
        values -= origin[:, None]
        total_weight += weights.sum()
        weighted_sums += values @ weights
        cross_products += (values * weights) @ values.T
    if origin is None:
        return

    mean = weighted_sums / total_weight
    covariance = cross_products / total_weight - np.outer(mean, mean)
    std = np.sqrt(np.maximum(covariance.diagonal(), 0))
    safe_std = np.where(std > 0, std, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(safe_std, safe_std)
    )
    offsets = (
        std[:, None] * eigenvectors * np.sqrt(len(mean) * np.maximum(eigenvalues, 0))
    )
    sigma_points = (origin + mean)[:, None] + np.hstack([offsets, -offsets])
    point_weights = np.full(sigma_points.shape[1], total_weight / sigma_points.shape[1])
    yield pa.RecordBatch.from_arrays(
        [*sigma_points, point_weights], names=batch.schema.names
    )
