"""Pairwise comparison of tickers within a cell, using tiles of bounded size.

A similarity search first buckets tickers into cells so that candidate pairs share a cell. Cells can be arbitrarily
large, so each is split into tiles of about ``tile_size`` queries by ``tile_size`` candidates, and the tiles are
distributed across the cluster.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.operators.lookups import look_up
from candlemill.session import get_shuffle_parallelism

TILE_KEY = ("cell", "query_part", "candidate_part")
TILE_SIZE = 2048


def assign_tiles(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Assign rows to tiles so that each query-candidate pair in a cell shares exactly one tile.

    ``members`` must have ``cell``, ``ticker`` and ``is_query`` columns. Cells with no queries or no candidates are
    dropped. Tiles are small but compute-intensive, so the partition count is set explicitly rather than by Spark.
    """
    is_query = col("is_query")
    part_counts_df = members.groupBy("cell").agg(
        ceil(count_if(is_query) / tile_size).alias("query_parts"),
        ceil(count_if(~is_query) / tile_size).alias("candidate_parts"),
    )

    def hash_or_replicate(should_hash: Column, count_col: str) -> Column:
        hashed_part = array(pmod(xxhash64("ticker"), col(count_col)))
        return explode(
            when(should_hash, hashed_part).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        look_up(
            members,
            part_counts_df.where(least("query_parts", "candidate_parts") > 0),
            ["cell"],
        )
        .withColumn("query_part", hash_or_replicate(is_query, "query_parts"))
        .withColumn("candidate_part", hash_or_replicate(~is_query, "candidate_parts"))
        .drop("query_parts", "candidate_parts")
        .repartition(get_shuffle_parallelism(members.sparkSession), *TILE_KEY)
    )


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Apply ``compare(queries, candidates)`` to every tile that has both and return the combined results."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_query"])
        candidates = tile.filter(pc.invert(tile["is_query"]))
        if not queries.num_rows or not candidates.num_rows:
            return empty_table
        return compare(queries, candidates).cast(empty_table.schema)

    return (
        assign_tiles(members, tile_size)
        .groupBy(*TILE_KEY)
        .applyInArrow(compare_tile, schema)
    )
