"""Find pairs and groups of tickers whose daily returns move together.

Tickers are compared by the cosine similarity of their return vectors over all days, with missing returns treated as
zero. Similarities are compared with the threshold to nine decimal places.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    min_by,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from candlemill.functions.vectors import densify
from candlemill.operators.coarse_vectors import coarsen, iter_candidate_pairs
from candlemill.operators.components import find_connected_components
from candlemill.operators.hyperplanes import find_lsh_candidate_pairs
from candlemill.operators.indicators import daily_window
from candlemill.operators.lookups import look_up
from candlemill.operators.market import returns
from candlemill.operators.tiles import TILE_SIZE, compare_in_tiles
from candlemill.workspace import checkpoint_dataframe

MIN_RETURNS = 30

# Number of quantized vectors that fit in the memory of one full vector. Their tiles can be larger by this factor.
_COARSE_PER_FULL_VECTOR = 8


def find_comovement_groups(
    priced_bars: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.0,
    min_returns: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group tickers into connected components, where an edge is a similarity of at least ``threshold``.

    The result is exact by default. Full vectors are compared only within candidate groups found by screening their
    quantized forms, but screening is quadratic in the number of concurrently traded tickers. If that is too costly,
    set a per-edge ``miss_rate`` to generate candidates with LSH, as in :func:`find_comoving_pairs`.

    Each tile emits one row per ticker with its degree and local root, rather than the edges, whose count is quadratic
    in a large group. Tickers with identical returns are deduplicated to the smallest ticker, whose result they share.
    """
    digest = sha2(sort_array(arrays_zip("days", "weights")).cast("string"), 256)
    all_vectors = checkpoint_dataframe(
        build_return_vectors(priced_bars, threshold, min_returns).withColumn(
            "digest", digest
        )
    )
    vectors = checkpoint_dataframe(_deduplicate_vectors(all_vectors))
    if miss_rate:
        members = _assign_cells_by_lsh(vectors, threshold, miss_rate, tile_size)
    else:
        members = _assign_cells_by_screening(
            vectors, threshold, _COARSE_PER_FULL_VECTOR * tile_size
        )

    def summarize_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        tickers, query_ids, candidate_ids = _encode_tickers(queries, candidates)
        rows, columns, _ = _find_similar_pairs(queries, candidates, threshold)
        is_ordered = query_ids[rows] < candidate_ids[columns]
        edges = np.stack(
            [query_ids[rows[is_ordered]], candidate_ids[columns[is_ordered]]]
        )
        neighbour_copies = [
            candidates["copies"].to_numpy()[columns[is_ordered]],
            queries["copies"].to_numpy()[rows[is_ordered]],
        ]
        degrees = np.bincount(
            edges.ravel(), np.concatenate(neighbour_copies), len(tickers)
        ).astype(np.int64)
        linked_ids = np.flatnonzero(degrees)
        roots = _find_local_component_roots(edges, len(tickers))[linked_ids]
        return pa.table(
            {
                "ticker": tickers.take(linked_ids),
                "local_root": tickers.take(roots),
                "links": degrees[linked_ids],
            }
        )

    tile_results = checkpoint_dataframe(
        compare_in_tiles(
            members,
            summarize_tile,
            "ticker string, local_root string, links bigint",
            tile_size,
        )
    )
    roots = find_connected_components(
        tile_results.select("ticker", "local_root")
    ).withColumnRenamed("node", "ticker")
    duplicate_degree = (col("copies") - 1).alias("links")
    combined = vectors.select(
        "ticker", "digest", "copies", col("ticker").alias("root"), duplicate_degree
    )
    for partial_result in (roots, tile_results.drop("local_root")):
        combined = combined.unionByName(partial_result, allowMissingColumns=True)
    grouped = combined.groupBy("ticker").agg(
        F.min("root").alias("group_ticker"),
        F.sum("links").alias("links"),
        *(F.max(name).alias(name) for name in ("digest", "copies")),
    )
    group_sizes = grouped.groupBy("group_ticker").agg(
        F.sum("copies").alias("group_size")
    )
    by_digest = look_up(grouped, group_sizes, ["group_ticker"]).select(
        "digest", "group_ticker", "group_size", "links"
    )
    return look_up(all_vectors.select("digest", "ticker"), by_digest, ["digest"]).drop(
        "digest"
    )


def find_comoving_pairs(
    priced_bars: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.005,
    min_returns: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return nearly all ticker pairs that reach ``threshold``, with their exact similarity and no false positives.

    Candidates are generated with LSH, which misses a pair at the threshold with a probability of about ``miss_rate``.
    """
    vectors = checkpoint_dataframe(
        build_return_vectors(priced_bars, threshold, min_returns).select(
            "ticker", "days", "weights"
        )
    )
    members = _assign_cells_by_lsh(vectors, threshold, miss_rate, tile_size)

    def verify_pairs(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows, columns, similarity = _find_similar_pairs(queries, candidates, threshold)
        tickers_a = queries["ticker"].take(rows)
        tickers_b = candidates["ticker"].take(columns)
        pairs = pa.table(
            {"ticker_a": tickers_a, "ticker_b": tickers_b, "similarity": similarity}
        )
        return pairs.filter(pc.less(tickers_a, tickers_b))

    return compare_in_tiles(
        members,
        verify_pairs,
        "ticker_a string, ticker_b string, similarity double",
        tile_size,
    )


def build_return_vectors(
    priced_bars: DataFrame, threshold: float, min_returns: int
) -> DataFrame:
    """Build each ticker's sparse unit vector of returns (``days`` and ``weights``) and its core interval.

    The core interval is the date range covering the middle ``sqrt(1 - threshold^2)`` of the squared norm. If two
    intervals are disjoint, splitting the dot product between them bounds it below the threshold (Cauchy-Schwarz).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    half_core = math.sqrt(1 - (threshold * (1 - 1e-6)) ** 2) / 2
    window = daily_window()
    squared_return = col("daily_return") * col("daily_return")
    day = unix_date("bar_date")
    total = col("total")
    running_total = col("so_far")
    returns_with_totals = returns(priced_bars).withColumns(
        {
            "total": F.sum(squared_return).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "so_far": F.sum(squared_return).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    vectors = (
        returns_with_totals.where(total > 0)
        .groupBy("ticker")
        .agg(
            collect_list(day).alias("days"),
            collect_list(col("daily_return") / sqrt(total)).alias("weights"),
            F.min(when(running_total >= (0.5 - half_core) * total, day)).alias(
                "core_start"
            ),
            F.min(when(running_total >= (0.5 + half_core) * total, day)).alias(
                "core_end"
            ),
        )
    )
    return vectors.where(size("days") >= min_returns)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, keeping the smallest ticker's row and recording the row count as ``copies``."""
    min_ticker_row = min_by(struct(*vectors.columns), "ticker").alias("least")
    return (
        vectors.groupBy("digest")
        .agg(min_ticker_row, count("*").alias("copies"))
        .select("least.*", "copies")
    )


def _assign_cells_by_screening(
    vectors: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Assign one cell to each connected component of candidate pairs, dropping tickers with no candidates."""

    def screen_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        tickers, query_ids, candidate_ids = _encode_tickers(queries, candidates)
        roots = np.arange(len(tickers))
        for rows, columns in iter_candidate_pairs(queries, candidates, threshold):
            roots = _find_local_component_roots(
                roots[np.stack([query_ids[rows], candidate_ids[columns]])], len(tickers)
            )[roots]
        return pa.table({"ticker": tickers, "local_root": tickers.take(roots)})

    period_cells = _assign_cells_by_period(
        checkpoint_dataframe(coarsen(vectors.drop("digest", "copies"))), tile_size
    )
    roots = find_connected_components(
        compare_in_tiles(
            period_cells, screen_tile, "ticker string, local_root string", tile_size
        )
    )
    cells = roots.union(roots.select("root", "root").distinct()).toDF("ticker", "cell")
    return cells.join(vectors, "ticker").withColumn(
        "is_query", explode(lit([True, False]))
    )


def _assign_cells_by_period(vectors: DataFrame, tile_size: int) -> DataFrame:
    """Bucket tickers by period, so overlapping core intervals are compared in the period where the later one starts.

    A ticker is a query in the first period of its core interval, and a candidate in every period the interval spans.
    """
    num_tickers, span_days = vectors.agg(
        count("*"), F.max("core_end") - F.min("core_start") + 1
    ).first()
    period_days = math.ceil(
        (span_days or 1) / math.ceil(2 * (num_tickers or 1) / tile_size)
    )
    first_period, last_period = (
        floor(col(name) / period_days) for name in ("core_start", "core_end")
    )
    queries = vectors.withColumns({"cell": first_period, "is_query": lit(True)})
    candidates = vectors.withColumn(
        "cell", explode(sequence(first_period, last_period))
    ).withColumn("is_query", lit(False))
    return queries.unionByName(candidates)


def _assign_cells_by_lsh(
    vectors: DataFrame, threshold: float, miss_rate: float, tile_size: int
) -> DataFrame:
    """Assign cells with LSH so that nearly every similar pair shares one, with the smaller ticker as the query."""
    candidate_pairs = checkpoint_dataframe(
        find_lsh_candidate_pairs(vectors, threshold, miss_rate, tile_size)
    )
    return checkpoint_dataframe(_assign_cells_from_pairs(candidate_pairs)).join(
        vectors, "ticker"
    )


def _assign_cells_from_pairs(pairs: DataFrame) -> DataFrame:
    """Assign cells so that every pair is compared exactly once.

    A ticker is a query in the cell of its smallest neighbour, with its larger neighbours as candidates. A densely
    connected group therefore shares one cell, and each vector is shuffled once per group rather than once per pair.
    """
    anchors = pairs.groupBy("ticker_b").agg(F.min("ticker_a").alias("anchor"))
    anchored = look_up(
        pairs, anchors.withColumnRenamed("ticker_b", "ticker_a"), ["ticker_a"], "left"
    )
    endpoints = anchored.select(
        coalesce("anchor", "ticker_a").alias("cell"), posexplode(array(*pairs.columns))
    )
    return endpoints.select(
        "cell", col("col").alias("ticker"), (col("pos") == 0).alias("is_query")
    ).distinct()


def _encode_tickers(
    queries: pa.Table, candidates: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a tile's tickers, returning the sorted distinct tickers, query ids and candidate ids."""
    tickers = pc.unique(
        pa.chunked_array(queries["ticker"].chunks + candidates["ticker"].chunks)
    ).sort()
    return tickers, *(
        pc.index_in(table["ticker"], tickers).to_numpy()
        for table in (queries, candidates)
    )


def _find_similar_pairs(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and similarities of the pairs that reach ``threshold``."""
    combined = pa.concat_tables([queries, candidates])
    _, matrix = densify(combined["days"], combined["weights"])
    similarities = matrix[: queries.num_rows] @ matrix[queries.num_rows :].T
    rows, columns = np.nonzero(similarities >= threshold - 5e-10)
    return rows, columns, similarities[rows, columns]


def _find_local_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node id in its connected component within the tile."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[edges[0]] != labels[edges[1]]).any():
        edges = labels[edges[:, is_unmerged]]
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
