"""Moving between Arrow list columns and NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def densify(indexes: ArrowColumn, values: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Sparse vectors as the sorted indexes that any of them uses, and a matrix with one column for each."""
    all_indexes = pc.list_flatten(indexes)
    used = pc.unique(all_indexes).sort()
    rows = np.repeat(np.arange(len(indexes)), pc.list_value_length(indexes).to_numpy())
    matrix = np.zeros((len(indexes), len(used)))
    matrix[rows, pc.index_in(all_indexes, used).to_numpy()] = pc.list_flatten(
        values
    ).to_numpy()
    return used.to_numpy(), matrix


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Between every row of ``left`` and every row of ``right``. Good for ranking; near zero it loses digits."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
