"""Find connected nodes within groups, without enumerating all pairs or processing a whole group in one task.

Every member is first compared with its group's leader. Members that match the leader are transitively connected and
need no pairwise comparison, so a group of near-duplicates takes linear time. Pairs whose combined ``remoteness`` rules
out a match are pruned. The remaining pairs are compared in tiles of bounded size, and each tile skips pairs that it
has already connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.llm.expressions import ascending_sequence
from candlemill.llm.frames import stored
from candlemill.llm.words import iter_text_slices
from candlemill.operators.lookups import look_up

# Takes an array of payloads and returns a predicate that matches one payload against several others, all by index.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_BYTES = 1 << 20
MAX_PRUNING_FLAGS = 3

_ROW_BYTES = 256
# A member's kind is encoded as 2 * remoteness, plus 1 if it matches the leader.
_NUM_MEMBER_KINDS = 2 * (MAX_PRUNING_FLAGS + 1)


def find_spanning_edges(
    members: DataFrame, build_matcher: Comparison, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return edges ``(node, other)`` that give the same connected components as all matching pairs within the groups.

    ``members`` has one row per ``group`` and ``node``, with the node's ``payload``. The member with the highest
    ``priority`` is the group's leader, which affects performance but not the result. ``remoteness`` ranges from 0 to
    ``MAX_PRUNING_FLAGS``. The caller guarantees that two members cannot match if their ``remoteness`` values sum to
    more than ``MAX_PRUNING_FLAGS``.
    """
    leader = F.max(struct("priority", "node", "payload"))
    leaders = members.groupBy("group").agg(
        leader["node"].alias("leader"), leader["payload"].alias("leader_payload")
    )
    followers = look_up(members, leaders, ["group"]).where(col("node") != col("leader"))
    passthrough_columns = ("group", "node", "remoteness", "payload")
    leader_comparisons = followers.select(
        *passthrough_columns, "leader", "leader_payload"
    ).mapInArrow(
        lambda batches: _compare_with_leaders(batches, build_matcher, block_bytes),
        members.select(*passthrough_columns)
        .schema.add("leader", "long")
        .add("settled", "boolean"),
    )
    leader_comparisons = stored(leader_comparisons, "followers")
    tile_edges = (
        _assign_to_tiles(leader_comparisons, block_bytes)
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, build_matcher), "node long, other long"
        )
    )
    return (
        leader_comparisons.where("settled")
        .select("node", col("leader").alias("other"))
        .union(tile_edges)
    )


def _compare_with_leaders(
    batches: Iterator[pa.RecordBatch], build_matcher: Comparison, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["payload"], block_bytes)
    ):
        _, first_indices, leader_codes = np.unique(
            rows["leader"].to_numpy(), return_index=True, return_inverse=True
        )
        is_match = build_matcher(
            pa.concat_arrays(
                [rows["payload"], rows["leader_payload"].take(first_indices)]
            )
        )
        matches_leader = np.zeros(len(rows), bool)
        indices_by_leader = np.split(
            np.argsort(leader_codes, kind="stable"),
            np.cumsum(np.bincount(leader_codes))[:-1],
        )
        for leader_index, member_indices in enumerate(
            indices_by_leader, start=len(rows)
        ):
            matches_leader[member_indices] = is_match(leader_index, member_indices)
        yield rows.drop_columns("leader_payload").append_column(
            "settled", pa.array(matches_leader)
        )


def _assign_to_tiles(leader_comparisons: DataFrame, block_bytes: int) -> DataFrame:
    """Partition each group into blocks by member kind, and pair the blocks that could produce new edges."""
    matches_leader = col("settled")
    remoteness = col("remoteness")
    blocks = col("blocks")
    kind = 2 * remoteness + matches_leader.cast("int")
    block_fraction = (octet_length("payload") + _ROW_BYTES) / block_bytes
    block_counts = (
        ceil(F.sum(when(kind == kind_id, block_fraction).otherwise(0))).cast("int")
        for kind_id in range(_NUM_MEMBER_KINDS)
    )
    groups = leader_comparisons.groupBy("group").agg(
        array(*block_counts).alias("blocks"),
        ((count("*") > 1) & ~bool_and(matches_leader)).alias("open"),
    )
    members = look_up(leader_comparisons, groups.where("open"), ["group"])

    def needs_comparison(other_kind: Column) -> Column:
        return ~(matches_leader & (other_kind % 2 == 1)) & (
            remoteness + shiftright(other_kind, 1) <= MAX_PRUNING_FLAGS
        )

    def get_block_ids(other_kind: Column) -> Column:
        return transform(
            ascending_sequence(lit(0), blocks[other_kind] - 1),
            lambda i: i * _NUM_MEMBER_KINDS + other_kind,
        )

    block_id = pmod(xxhash64("node"), blocks[kind]) * _NUM_MEMBER_KINDS + kind
    other_block_ids = flatten(
        transform(
            F.filter(lit(list(range(_NUM_MEMBER_KINDS))), needs_comparison),
            get_block_ids,
        )
    )
    assignments = members.select(
        "group",
        "node",
        "payload",
        block_id.alias("block"),
        explode(other_block_ids).alias("partner"),
    )
    return assignments.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _find_tile_edges(tile: pa.Table, build_matcher: Comparison) -> pa.Table:
    nodes = tile["node"].to_numpy()
    block_ids = tile["block"].to_numpy()
    is_match = build_matcher(tile["payload"].combine_chunks())
    is_candidate = block_ids == tile["high"][0].as_py()
    components, edges = np.arange(len(nodes)), []
    for source in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_candidate[source] = False
        targets = np.flatnonzero(is_candidate & (components != components[source]))
        targets = targets[is_match(source, targets)] if len(targets) else targets
        if len(targets):
            matched_components, first_indices = np.unique(
                components[targets], return_index=True
            )
            edges.extend((source, target) for target in targets[first_indices])
            components[np.isin(components, matched_components)] = components[source]
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})
