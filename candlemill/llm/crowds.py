"""Prune candidate pairs in dense clusters: large sets of similar texts, such as templated pages, that aren't duplicates.

Comparing all pairs would be quadratic and find no near-duplicates; a single shingle count can rule them out instead.
Each cluster is split into small families of likely near-duplicates, and a shingle found in only one family is exclusive
to it. A text with ``own`` exclusive shingles out of ``n`` shares at most ``n - own`` with any text of another
family, so their Jaccard similarity is at most

- ``(n - own) / n``, regardless of the other text;
- the larger of their two values of ``(n - own) / (n + own)``.

Both bounds hold for any assignment of families. Each family is also compared as its own group, so no match is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from candlemill.llm.frames import stored
from candlemill.llm.words import Ragged, iter_text_slices
from candlemill.operators.lookups import look_up

DENSE_CLUSTER_SIZE = 256

# Values of ``remoteness``. A pair's sum exceeds the linking step's limit if and only if a bound rules out the pair.
_OUTSIDE_CROWDS, _TYPICAL, _DISTINCTIVE, _ISOLATED = range(4)


def with_pruning_flags(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_fn: Callable[[pa.Array], Ragged],
    threshold_pct: int,
) -> DataFrame:
    """Add a ``remoteness`` column to ``nodes`` indicating which of the two Jaccard bounds are below ``threshold_pct``.

    Both inputs need ``node`` and ``crowded``. ``nodes`` also needs ``n_shingles``; ``texts``, ``family`` and ``text``.
    """
    if nodes.where("crowded").isEmpty():
        return nodes.withColumn("remoteness", lit(_OUTSIDE_CROWDS))
    num_shingles = col("n_shingles")
    num_exclusive = col("own")
    pruning_flag = (
        when(~col("crowded"), _OUTSIDE_CROWDS)
        .when(
            100 * (num_shingles - num_exclusive) < threshold_pct * num_shingles,
            _ISOLATED,
        )
        .when(
            100 * (num_shingles - num_exclusive)
            < threshold_pct * (num_shingles + num_exclusive),
            _DISTINCTIVE,
        )
        .otherwise(_TYPICAL)
    )
    with_counts = nodes.join(
        _count_exclusive_shingles(texts.where("crowded"), shingle_fn), "node", "left"
    )
    return stored(
        with_counts.withColumn("remoteness", pruning_flag).drop("own"), "remoteness"
    )


def build_group_memberships(
    nodes: DataFrame, groups: Column, payload: Column
) -> DataFrame:
    """Explode each node by its non-negative ``groups``, adding a row for its family if it is in a dense cluster.

    The bounds don't apply within a family, so even an isolated text must be compared with the typical ones there.
    """
    group = col("group")
    pruning_flag = col("remoteness")
    all_groups = when(
        pruning_flag >= _TYPICAL, array_append(groups, -1 - col("family"))
    ).otherwise(groups)
    members = nodes.withColumn("payload", payload).withColumn(
        "group", explode(all_groups)
    )
    effective_flag = when(group >= 0, pruning_flag).otherwise(_OUTSIDE_CROWDS)
    return members.select(
        "group", "node", "priority", effective_flag.alias("remoteness"), "payload"
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_fn: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Count the shingles of each ``node`` that are exclusive to its family, as ``own``. Nodes with none are omitted.

    A shingle shared by several families within one slice of texts is emitted as a single row with a null node, so
    template shingles are shuffled once per slice rather than once per text.
    """

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            shingles = shingle_fn(rows["text"])
            nodes, families = (
                np.repeat(rows[name].to_numpy(), shingles.sizes)
                for name in ("node", "family")
            )
            distinct, first_indices, inverse = np.unique(
                shingles.values, return_index=True, return_inverse=True
            )
            is_shared = np.zeros(len(distinct), bool)
            is_shared[inverse[families != families[first_indices][inverse]]] = True
            emit_mask = ~is_shared[inverse]
            emit_mask[first_indices] = True
            null_mask = is_shared[inverse[emit_mask]]
            yield pa.record_batch(
                {
                    "shingle": shingles.values[emit_mask].view(np.int64),
                    "family": np.where(null_mask, -1, families[emit_mask]),
                    "node": pa.array(nodes[emit_mask], mask=null_mask),
                }
            )

    postings = texts.select("node", "family", "text").mapInArrow(
        emit_shingles, "shingle long, family long, node long"
    )
    in_one_family = (F.min("family") == F.max("family")) & (F.min("family") >= 0)
    exclusive = (
        postings.groupBy("shingle")
        .agg(in_one_family.alias("owned"))
        .where("owned")
        .select("shingle")
    )
    return (
        look_up(postings.where(isnotnull("node")), exclusive, ["shingle"])
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
