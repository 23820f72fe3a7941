"""Int8 quantization of unit vectors (one byte per day), used to prune nearly all pairs with no false negatives.

Each vector's quantization ``error`` is its distance from its quantized form. The cosine similarity of two vectors
differs from the dot product of their quantized forms by at most ``error_a + error_b + error_a * error_b``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from candlemill.functions.vectors import densify

_ROWS_PER_MATMUL = 256
# Conservative bound on the float32 rounding error in a dot product of unit vectors.
_ARITHMETIC_ERROR = 1e-3


def coarsen(vectors: DataFrame) -> DataFrame:
    """Replace ``days`` and ``weights`` with int8 ``codes`` for all trading days, a scale ``step`` and an ``error``."""
    trading_days = np.sort(
        vectors.select(explode("days")).distinct().toArrow()[0].to_numpy()
    )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, matrix = densify(batch["days"], batch["weights"])
            steps = np.abs(matrix).max(axis=1, keepdims=True) / 127
            codes = np.zeros((len(batch), len(trading_days)), np.int8)
            codes[:, np.searchsorted(trading_days, days)] = quantized = np.rint(
                matrix / steps
            )
            errors = (
                np.linalg.norm(matrix - quantized * steps, axis=1) + _ARITHMETIC_ERROR
            )
            passthrough = {
                name: batch[name]
                for name in batch.schema.names
                if name not in ("days", "weights")
            }
            yield pa.record_batch(
                {
                    **passthrough,
                    "codes": list(map(bytes, codes)),
                    "step": steps[:, 0],
                    "error": errors,
                }
            )

    schema = f"{vectors.drop('days', 'weights').schema.toDDL()}, codes binary, step double, error double"
    return vectors.mapInArrow(quantize_batches, schema)


def iter_candidate_pairs(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query, candidate) indices of quantized vectors whose true cosine may reach ``threshold``."""

    def to_augmented_matrix(table: pa.Table) -> np.ndarray:
        """Dequantize and append a ``1 + error`` coordinate, so a dot product is the cosine's upper bound plus 1."""
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.int8).reshape(
            table.num_rows, -1
        )
        return np.column_stack(
            [codes * table["step"].to_numpy()[:, None], 1 + table["error"].to_numpy()]
        ).astype("f4")

    left = to_augmented_matrix(queries)
    right = to_augmented_matrix(candidates)
    for start in range(0, len(left), _ROWS_PER_MATMUL):
        rows, columns = np.nonzero(
            left[start : start + _ROWS_PER_MATMUL] @ right.T >= 1 + threshold
        )
        yield start + rows, columns
