"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with the same shingle set become one node, indexed by each coordinate and value of its signature.
2. Two nodes match if they collide in at least ``t`` of ``k`` coordinates. They then share one of their ``k - t + 1``
   rarest postings, so only those prefixes are merged. The ``t - 1`` longest posting lists are skipped, and collisions
   in them are counted by probing the signatures (Li, Lu and Lu, 2008).
3. Nodes connected by signature matches are verified on their full shingle sets. The connected components of the
   verified edges form the groups.

Texts generated from the same template collide without being near-duplicates. The ``crowds`` module prunes those pairs.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    mode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from candlemill.llm.crowds import (
    DENSE_CLUSTER_SIZE,
    build_group_memberships,
    with_pruning_flags,
)
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    filter_documents_by_keys,
    stored,
)
from candlemill.llm.linking import BLOCK_BYTES, find_spanning_edges
from candlemill.llm.words import (
    Ragged,
    bounds_of,
    factorise,
    generate_odd_multipliers,
    concat_ranges,
    build_shingles,
    iter_text_slices,
    to_utf8_bytes,
    hash_words,
)
from candlemill.operators.components import find_connected_components
from candlemill.operators.lookups import look_up

_POSTING_BITS = 42
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. ``miss_rate`` bounds the false negative rate: the probability that a pair exactly at the threshold collides
    in too few of the ``coordinates``. That probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def least_collisions(self) -> int:
        k, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, count) * p**count * (1 - p) ** (k - count)
            for count in range(k)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        return build_shingles(hash_words(texts), self.shingle_words).distinct()

    def compare_signatures(
        self, codes: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate that checks whether signatures collide in enough coordinates.

        Each code holds one byte per coordinate. This truncation can add false collisions, but never loses a true one.
        """
        signatures = to_utf8_bytes(codes).values.reshape(-1, self.coordinates)
        min_collisions = self.least_collisions
        return (
            lambda source, targets: (signatures[targets] == signatures[source]).sum(
                axis=1
            )
            >= min_collisions
        )

    def compare_texts(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_sets = self.shingle_sets(texts)
        distinct_shingles, shingle_ids = factorise(shingle_sets.values)
        # A shingle that occurs in only one text cannot be in any intersection.
        shared = Ragged(shingle_ids, shingle_sets.bounds).where(
            np.bincount(shingle_ids)[shingle_ids] > 1
        )
        sizes = shingle_sets.sizes
        shared_sizes = shared.sizes
        in_source = np.zeros(len(distinct_shingles), bool)

        def is_match(source: int, targets: np.ndarray) -> np.ndarray:
            def meets_threshold(overlap: np.ndarray, indices: np.ndarray) -> np.ndarray:
                return 100 * overlap >= self.percent * (
                    sizes[source] + sizes[indices] - overlap
                )

            matches = meets_threshold(
                np.minimum(shared_sizes[source], shared_sizes[targets]), targets
            )
            candidates = targets[matches]
            source_shingles = shared.values[
                shared.bounds[source] : shared.bounds[source + 1]
            ]
            in_source[source_shingles] = True
            hits = in_source[
                shared.values[
                    concat_ranges(shared.bounds[candidates], shared_sizes[candidates])
                ]
            ]
            in_source[source_shingles] = False
            matches[matches] = meets_threshold(
                Ragged(hits, bounds_of(shared_sizes[candidates])).sums(hits, np.int64),
                candidates,
            )
            return matches

        return is_match


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    dense_cluster_size: int = DENSE_CLUSTER_SIZE,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first``.

    The full text is split on whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    A text that is null or has no words has no shingles and matches nothing. ``component_id`` is the smallest ID in the
    connected component (nulls last), and ``is_first`` flags that document. Rows that share only an ID are separate
    documents, ordered by ``text_hash``. Duplicate rows get the same result, and other columns are ignored.
    ``block_bytes`` and ``dense_cluster_size`` affect performance but not the result.
    """
    sketches = select_keyed_texts(docs).mapInArrow(
        lambda batches: _compute_sketches(batches, config),
        "doc_id long, text_hash long, n_shingles long, digest binary, postings array<long>, code binary",
    )
    sketches = stored(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    nodes = stored(
        by_digest.agg(F.min("node").alias("node"), F.min(sort_key).alias("first")),
        "distinct-sets",
    )
    prefixes = _build_prefixes(
        sketches.join(nodes, "node", "left_semi"), sketches, config, dense_cluster_size
    )
    texts = _get_candidate_texts(prefixes, docs)
    flagged_nodes = with_pruning_flags(
        prefixes, texts, config.shingle_sets, config.percent
    )

    posting_members = build_group_memberships(flagged_nodes, col("prefix"), col("code"))
    signature_components = _find_connected_components(
        find_spanning_edges(posting_members, config.compare_signatures, block_bytes)
    )
    candidates = stored(
        signature_components.join(
            flagged_nodes.select("node", "priority", "family", "remoteness"), "node"
        ),
        "candidates",
    )
    candidate_members = build_group_memberships(
        texts.select("node", "text").join(candidates, "node"),
        array("group"),
        col("text"),
    )
    verified_components = _find_connected_components(
        find_spanning_edges(candidate_members, config.compare_texts, block_bytes)
    )

    node_groups = nodes.join(verified_components, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    representatives = look_up(
        node_groups.drop("first"),
        node_groups.groupBy("group").agg(F.min("first").alias("first")),
        ["group"],
    )
    representative = coalesce("first", sort_key)
    return look_up(
        sketches, representatives.select("digest", "first"), ["digest"], "left"
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        representative.eqNullSafe(sort_key).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row for the first document of each near-duplicate group.

    The schema is unchanged. Documents without words are never treated as duplicates and are all kept.
    """
    groups = find_near_duplicate_groups(docs, config).where("n_shingles > 0")
    duplicate_keys = stored(
        groups.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .where("NOT is_first OR count > 1"),
        "surplus",
    )
    duplicated_representatives = filter_documents_by_keys(
        docs, duplicate_keys.where("is_first"), listed=True
    )
    return filter_documents_by_keys(docs, duplicate_keys, listed=False).union(
        duplicated_representatives.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_hashes = config.coordinates
    multipliers = generate_odd_multipliers(num_hashes, seed=0)[:, None]
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        shingle_sets = config.shingle_sets(rows["text"])
        signatures = np.full(
            (len(rows), num_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets.runs()):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        # The high bits of a MinHash value are mostly zero; the low bits identify its shingle.
        values = (signatures % 2**_POSTING_BITS).astype(np.int64)
        postings = values * num_hashes + np.arange(num_hashes)
        yield pa.record_batch(
            {
                **{name: rows[name] for name in DOCUMENT_KEY},
                "n_shingles": shingle_sets.sizes,
                "digest": [
                    hashlib.sha256(shingles).digest()[:16]
                    for shingles in shingle_sets.runs()
                ],
                "postings": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * num_hashes, postings.ravel()
                ),
                "code": [code.tobytes() for code in values.astype(np.uint8)],
            }
        )


def _build_prefixes(
    nodes: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    dense_cluster_size: int,
) -> DataFrame:
    """Return the nodes with enough shared postings to match, each with a prefix of its rarest shared postings.

    Postings unique to one node are the rarest but cannot produce a match, so the prefix is the shared postings minus
    the most frequent ones. ``priority`` is the sum of the posting list lengths. It is highest for the node most similar
    to all others, which makes that node a good leader. A node is ``crowded`` if even its prefix includes a posting list
    of more than ``dense_cluster_size`` nodes. Its ``family`` is the most frequent head (smallest node ID) of its
    shorter posting lists, which is almost always the same for near-duplicates.
    """
    suffix_length = config.least_collisions - 1
    postings = nodes.select("node", explode("postings").alias("posting"))
    posting_stats = postings.groupBy("posting").agg(
        F.count("*").alias("count"), F.min("node").alias("head")
    )
    by_node = look_up(postings, posting_stats.where("count > 1"), ["posting"]).groupBy(
        "node"
    )
    sorted_postings = by_node.agg(
        sort_array(collect_list(struct("count", "posting"))).alias("shared"),
        F.sum("count").alias("priority"),
        coalesce(
            mode(when(col("count") <= dense_cluster_size, col("head")), True), "node"
        ).alias("family"),
    )
    prefix = F.slice("shared", 1, size("shared") - suffix_length)
    candidates = sorted_postings.where(size("shared") > suffix_length).withColumns(
        {
            "prefix": prefix["posting"],
            "crowded": array_max(prefix["count"]) > dense_cluster_size,
        }
    )
    node_attributes = sketches.select("node", *DOCUMENT_KEY, "n_shingles", "code")
    return stored(candidates.drop("shared").join(node_attributes, "node"), "prefixes")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its connected component ID as ``group``."""
    roots = find_connected_components(edges)
    return roots.union(roots.select("root", "root").distinct()).withColumnRenamed(
        "root", "group"
    )


def _get_candidate_texts(prefixes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = select_keyed_texts(filter_documents_by_keys(docs, prefixes, listed=True))
    join_key = struct(*DOCUMENT_KEY).alias("key")
    distinct_texts = texts.groupBy(join_key).agg(first("text").alias("text"))
    return stored(
        prefixes.select("node", "crowded", "family", join_key)
        .join(distinct_texts, "key")
        .drop("key"),
        "candidate-texts",
    )
