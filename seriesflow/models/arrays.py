"""Conversions between Arrow list columns and NumPy matrices inside a task."""

import numpy as np
import pyarrow as pa


def to_vector(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a float vector, replacing nulls with 0."""
    return column.cast(pa.float64(), safe=False).fill_null(0.0).to_numpy()


def to_vectors(column: pa.ListArray) -> list[np.ndarray]:
    """Convert a column of variable-length lists to one vector per row."""
    ends = np.cumsum(column.value_lengths().to_numpy())
    return np.split(to_vector(column.flatten()), ends)[:-1]


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to matrix rows, replacing null elements with 0."""
    values = to_vector(column.flatten())
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_matrix(matrix: np.ndarray, valid: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, with nulls where ``valid`` is false."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1, dtype=np.int32) * width)
    mask = None if valid is None else pa.array(~valid)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)
