"""Locality-sensitive hashing (LSH) to find similar vectors without an all-pairs comparison.

Random hyperplanes hash similar vectors into the same buckets (Charikar, 2002). The hash length grows with the number
of tickers, and the number of hash tables is chosen to meet a target miss rate for pairs at the threshold. Only compact
bit sketches are shuffled to the buckets, not the full vectors.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_xor, col, count, explode, lit, xxhash64

from candlemill.functions.vectors import densify, to_list_array
from candlemill.operators.tiles import TILE_KEY, assign_tiles
from candlemill.workspace import checkpoint_dataframe

_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS

# Sketches are cheap to replicate, so use many small tiles.
_SKETCH_TILE_SIZE = 256


def find_lsh_candidate_pairs(
    vectors: DataFrame, threshold: float, miss_rate: float, tile_size: int
) -> DataFrame:
    """Return pairs that share an LSH bucket and whose sketches are close enough in Hamming distance to be a match.

    ``vectors`` has a ``ticker`` and a sparse unit vector (``days``, ``weights``); ``threshold`` is a cosine similarity.
    """
    flip_rate = math.acos(threshold) / math.pi
    num_bits = math.ceil(math.log2(vectors.count() + 1)) + 1
    collision_rate = min((1 - flip_rate) ** num_bits, 1 - miss_rate)
    num_tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
    # By Hoeffding's inequality, a true match exceeds this Hamming distance with probability below ``miss_rate``.
    max_distance = _SKETCH_BITS * flip_rate + math.sqrt(
        -_SKETCH_BITS * math.log(miss_rate) / 2
    )

    entries = _build_bucket_entries(
        checkpoint_dataframe(_compute_hyperplane_hashes(vectors, num_tables, num_bits))
    )
    tiled = assign_tiles(
        entries.withColumn("is_query", explode(lit([True, False]))),
        min(tile_size, _SKETCH_TILE_SIZE),
    )
    left = tiled.where("is_query").select(
        *TILE_KEY, col("ticker").alias("ticker_a"), col("sketch").alias("a")
    )
    right = tiled.where("not is_query").select(
        *TILE_KEY, col("ticker").alias("ticker_b"), col("sketch").alias("b")
    )
    hamming_distance = sum(
        bit_count(col("a")[word].bitwiseXOR(col("b")[word]))
        for word in range(_SKETCH_WORDS)
    )
    pairs = left.join(right, list(TILE_KEY)).where(
        (col("ticker_a") < col("ticker_b")) & (hamming_distance <= max_distance)
    )
    return pairs.select("ticker_a", "ticker_b").distinct()


def _build_bucket_entries(hashed: DataFrame) -> DataFrame:
    """Return one row per ticker and bucket (``cell``), dropping buckets with a single ticker.

    Duplicate vectors collide in every hash table, so buckets with the same set of tickers are deduplicated.
    """
    entries = hashed.select("ticker", "sketch", explode("buckets").alias("cell"))
    buckets = entries.groupBy("cell").agg(
        count("*").alias("size"), bit_xor(xxhash64("ticker")).alias("digest")
    )
    distinct_buckets = (
        buckets.where(col("size") > 1)
        .groupBy("size", "digest")
        .agg(F.min("cell").alias("cell"))
    )
    return checkpoint_dataframe(entries.join(distinct_buckets, "cell", "left_semi"))


def _compute_hyperplane_hashes(
    vectors: DataFrame, num_tables: int, num_bits: int
) -> DataFrame:
    """Compute each ticker's bit ``sketch`` and its bucket in every hash table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_normals(day: int) -> np.ndarray:
            """Return the hyperplane normals' components for ``day``, seeded by it so tasks agree without a broadcast."""
            return np.random.default_rng(day % 2**32).standard_normal(
                _SKETCH_BITS + num_tables * num_bits, np.float32
            )

        for batch in batches:
            days, matrix = densify(batch["days"], batch["weights"])
            signs = (
                matrix.astype(np.float32)
                @ np.stack([get_normals(int(day)) for day in days])
                > 0
            )
            sketches = np.packbits(signs[:, :_SKETCH_BITS], axis=1).view(np.int64)
            hash_codes = signs[:, _SKETCH_BITS:].reshape(-1, num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
            buckets = to_list_array(hash_codes * num_tables + np.arange(num_tables))
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "sketch": to_list_array(sketches),
                    "buckets": buckets,
                }
            )

    return vectors.mapInArrow(
        hash_batches, "ticker string, sketch array<bigint>, buckets array<bigint>"
    )
