"""Leading common factors of daily returns, computed by truncated singular value decomposition (SVD).

The returns matrix has one row per ticker and one column per day. It is tall and skinny, since the calendar bounds the
number of days. Matrix products run on the executors; only matrices with one row per day are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    unix_date,
)

from candlemill.functions.numbers import clip
from candlemill.functions.vectors import densify, to_list_array, to_matrix
from candlemill.operators.market import returns
from candlemill.workspace import checkpoint_dataframe

_DAYS_PER_BLOCK = 64


def compute_return_factors(
    priced_bars: DataFrame,
    num_factors: int = 3,
    min_returns: int = 30,
    clip_limit: float = 10.0,
) -> DataFrame:
    """Compute each ticker's ``loading`` on each ``factor``, with the factor's singular value as ``strength``.

    Returns are clipped to ``clip_limit`` percent, zero-filled where missing, and not centred. Fewer factors are
    returned if the matrix rank is below ``num_factors``.
    """
    histories = (
        returns(priced_bars)
        .groupBy("ticker")
        .agg(
            collect_list(unix_date("bar_date")).alias("days"),
            collect_list(clip(col("daily_return"), clip_limit)).alias("returns"),
        )
    )
    rows = checkpoint_dataframe(histories.where(size("days") >= min_returns))
    calendar = np.sort(rows.select(explode("days")).distinct().toArrow()[0].to_numpy())
    singular_values, right_vectors = _compute_truncated_svd(rows, calendar, num_factors)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, matrix = densify(batch["days"], batch["returns"])
            loadings = (
                matrix
                @ right_vectors[np.searchsorted(calendar, days)]
                / singular_values
            )
            yield pa.record_batch(
                {"ticker": batch["ticker"], "loadings": to_list_array(loadings)}
            )

    projected = rows.mapInArrow(project, "ticker string, loadings array<double>")
    return projected.select(
        "ticker", posexplode("loadings").alias("index", "loading")
    ).select(
        "ticker",
        (col("index") + 1).alias("factor"),
        lit(singular_values.tolist())
        .cast("array<double>")[col("index")]
        .alias("strength"),
        "loading",
    )


def _compute_truncated_svd(
    rows: DataFrame, calendar: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact top ``k`` singular values and their right singular vectors in a single pass."""
    if not len(calendar):
        return np.empty(0), np.empty((0, 0))
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_gram_matrix(rows, calendar))
    top_indices = np.flatnonzero(
        eigenvalues > max(eigenvalues[-1], 0) * len(calendar) * np.finfo(float).eps
    )[::-1][:k]
    return np.sqrt(eigenvalues[top_indices]), eigenvectors[:, top_indices]


def _compute_gram_matrix(rows: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Compute ``transpose(M) * M`` from per-partition partial sums, reducing each block of days separately."""
    shape = len(calendar), len(calendar)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros(shape)
        for batch in batches:
            days, matrix = densify(batch["days"], batch["returns"])
            day_indices = np.searchsorted(calendar, days)
            partial_gram[np.ix_(day_indices, day_indices)] += matrix.T @ matrix
        for start in range(0, len(partial_gram), _DAYS_PER_BLOCK):
            block = partial_gram[start : start + _DAYS_PER_BLOCK]
            yield pa.record_batch(
                {"start": [start], "cells": to_list_array(block.reshape(1, -1))}
            )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            start = batch["start"][:1]
            total = total + to_matrix(batch["cells"]).sum(axis=0, keepdims=True)
        yield pa.record_batch({"start": start, "cells": to_list_array(total)})

    schema = "start bigint, cells array<double>"
    blocks = (
        rows.mapInArrow(compute_partials, schema)
        .groupBy("start")
        .applyInArrow(sum_partials, schema)
        .toArrow()
    )
    return (
        blocks.sort_by("start")["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(shape)
    )
