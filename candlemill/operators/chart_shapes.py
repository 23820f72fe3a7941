"""Approximate nearest-neighbour search over tickers' recent price charts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.functions.numbers import has_multiple_values
from candlemill.functions.vectors import squared_distances, to_list_array, to_matrix
from candlemill.operators.indicators import get_latest_bars
from candlemill.operators.tiles import TILE_SIZE, compare_in_tiles
from candlemill.workspace import checkpoint_dataframe

_NUM_TRIAL_QUERIES = 256
_MIN_CELL_SIZE = 32
_ROWS_PER_MATMUL = 1024


def compute_chart_shapes(priced_bars: DataFrame, length: int = 20) -> DataFrame:
    """Return each ticker's last ``length`` closes as a z-scored ``shape``, dropping shorter or flat histories."""
    charts = (
        get_latest_bars(priced_bars, length)
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("bar_date", "close_price")))[
                "close_price"
            ].alias("closes"),
            avg("close_price").alias("mean"),
            when(has_multiple_values("close_price"), stddev_samp("close_price")).alias(
                "deviation"
            ),
        )
    )
    shape = transform("closes", lambda close: (close - col("mean")) / col("deviation"))
    return charts.where((F.size("closes") == length) & (col("deviation") > 0)).select(
        "ticker", shape.alias("shape")
    )


def find_nearest_shapes(
    shapes: DataFrame,
    neighbours: int = 5,
    recall: float = 0.98,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each ticker's approximate nearest ``neighbours`` by shape, with their exact Euclidean ``distance``.

    Uses an inverted file (IVF) index: each shape is assigned to the cell of its nearest sampled pivot, and each
    query probes only its nearest cells. The number of probes needed to reach the target ``recall`` depends on the
    data, so it is estimated first.
    """
    shapes = checkpoint_dataframe(shapes)
    pivots = _select_pivots(shapes)
    # Every cell contains at least its pivot, so neighbours + 1 probes always return enough candidates.
    num_probes = neighbours + 1
    if len(pivots) > num_probes:
        num_probes = max(
            num_probes, _estimate_probe_count(shapes, pivots, neighbours, recall)
        )
    shapes_with_cells = checkpoint_dataframe(
        _with_nearest_cells(shapes, pivots, num_probes)
    )
    # Duplicate shapes are equidistant from any query, so only neighbours + 1 of them need to be indexed.
    duplicate_rank = row_number().over(Window.partitionBy("shape").orderBy("ticker"))
    indexed = shapes_with_cells.withColumn("twin", duplicate_rank).where(
        col("twin") <= neighbours + 1
    )
    members = indexed.select(
        "ticker", "shape", col("cells")[0].alias("cell"), lit(False).alias("is_query")
    ).union(shapes_with_cells.select("ticker", "shape", explode("cells"), lit(True)))

    def find_tile_neighbours(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        left = to_matrix(queries["shape"])
        right = to_matrix(candidates["shape"])
        nearest_indices = _argsort_smallest_k(
            squared_distances(left, right), neighbours + 1
        )
        rows = np.repeat(np.arange(len(left)), nearest_indices.shape[1])
        columns = nearest_indices.ravel()
        pairs = pa.table(
            {
                "ticker": queries["ticker"].take(rows),
                "neighbour": candidates["ticker"].take(columns),
                "distance": np.linalg.norm(left[rows] - right[columns], axis=1),
            }
        )
        return pairs.filter(pc.not_equal(pairs["ticker"], pairs["neighbour"]))

    matches = compare_in_tiles(
        members,
        find_tile_neighbours,
        "ticker string, neighbour string, distance double",
        tile_size,
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy("distance", "neighbour")
    )
    return (
        matches.withColumn("place", rank)
        .where(col("place") <= neighbours)
        .drop("place")
    )


def _sample_shapes(shapes: DataFrame, size: int, seed: int) -> np.ndarray:
    return to_matrix(
        shapes.orderBy(xxhash64("ticker", lit(seed))).limit(size).toArrow()["shape"]
    )


def _select_pivots(shapes: DataFrame) -> np.ndarray:
    """Sample pivot shapes, dropping near-duplicates so that each pivot is always assigned to its own cell.

    Pivots are collected to the driver and sent to every task. Their size is O(sqrt(n)): 20 MB for a billion shapes.
    """
    num_shapes = shapes.count()
    if not num_shapes:
        return np.empty((0, 0))
    sample_size = min(
        math.ceil(num_shapes / _MIN_CELL_SIZE), math.ceil(4 * math.sqrt(num_shapes))
    )
    sample = _sample_shapes(shapes, sample_size, seed=0)
    first_match_indices = [
        (
            squared_distances(sample[start : start + _ROWS_PER_MATMUL], sample) < 1e-6
        ).argmax(axis=1)
        for start in range(0, len(sample), _ROWS_PER_MATMUL)
    ]
    return sample[np.concatenate(first_match_indices) == np.arange(len(sample))]


def _estimate_probe_count(
    shapes: DataFrame, pivots: np.ndarray, neighbours: int, recall: float
) -> int:
    """Estimate the number of probes needed to reach ``recall`` by running an exact search for sampled queries."""
    trial_queries = _sample_shapes(shapes, _NUM_TRIAL_QUERIES, seed=1)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_ranks = (
            squared_distances(trial_queries, pivots).argsort(axis=1).argsort(axis=1) + 1
        )
        for batch in batches:
            matrix = to_matrix(batch["shape"])
            distances = squared_distances(trial_queries, matrix)
            nearest_indices = _argsort_smallest_k(distances, neighbours + 1)
            cells = np.stack(
                [
                    squared_distances(matrix[rows], pivots).argmin(axis=1)
                    for rows in nearest_indices
                ]
            )
            yield pa.record_batch(
                {
                    "trial": np.repeat(
                        np.arange(len(trial_queries)), nearest_indices.shape[1]
                    ),
                    "distance": np.take_along_axis(
                        distances, nearest_indices, axis=1
                    ).ravel(),
                    "probe": np.take_along_axis(probe_ranks, cells, axis=1).ravel(),
                }
            )

    matches = shapes.mapInArrow(
        search_batches, "trial bigint, distance double, probe bigint"
    )
    rank = row_number().over(Window.partitionBy("trial").orderBy("distance", "probe"))
    true_neighbours = matches.withColumn("place", rank).where(
        (col("place") > 1) & (col("place") <= neighbours + 1)
    )
    return true_neighbours.agg(percentile_approx("probe", recall)).first()[0]


def _with_nearest_cells(
    shapes: DataFrame, pivots: np.ndarray, num_cells: int
) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_MATMUL):
                chunk = batch.slice(start, _ROWS_PER_MATMUL)
                cells = _argsort_smallest_k(
                    squared_distances(to_matrix(chunk["shape"]), pivots), num_cells
                )
                yield chunk.append_column("cells", to_list_array(cells))

    return shapes.mapInArrow(
        assign_cells, "ticker string, shape array<double>, cells array<bigint>"
    )


def _argsort_smallest_k(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, in ascending order of value."""
    k = min(k, distances.shape[1])
    indices = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(distances, indices, axis=1).argsort(axis=1), axis=1
    )
